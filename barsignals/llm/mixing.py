"""Mix sources to target weights using weighted sampling without replacement.

Each source is allocated a share of the words or tokens and contributes as many full epochs as fit that target.
For the remainder, each document gets an exponentially distributed key divided by its quality, and documents are
selected in ascending key order while their cumulative size fits (Efraimidis and Spirakis, "Weighted Random
Sampling with a Reservoir", 2006). Documents are never truncated; instead, the one that best fills
the remaining gap is added if that brings the source closer to its target.

Only sizes and keys are sorted, within narrow key-range buckets, so heavily skewed sources are supported.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.batches import spread, text_or_empty
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import with_global_row_number
from barsignals.sources.scratch import materialize

LOWEST_QUALITY, HIGHEST_QUALITY = 1e-9, 1e100

# Adds a ``weight`` column to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources, ["source IS NULL", "source"], "place"
        )
        weight = F.lit([float(value) for value in pattern])[
            ((F.col("place") - 1) % len(pattern)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace."""
    return F.size(_extract_words())


def prose_quality() -> Column:
    """Return a heuristic quality score from 0 to 1 that penalizes symbols and repeated words in ``text``."""
    text = text_or_empty("text")
    words = _extract_words()
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, r"[!-@\[-`{-~]+", "")
    )
    lexical_diversity = F.log(F.size(F.array_distinct(words)) + 2) / F.log(
        F.size(words) + 2
    )
    return lexical_diversity * (1 - symbol_count / (F.octet_length(text) + 1)) ** 4


@dataclass(frozen=True)
class Mixture:
    """A data mixture that allocates ``budget`` times the corpus size across sources according to ``weights``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed. ``size`` and
    ``quality`` are arbitrary column expressions, such as a token count and a classifier score. A document's
    probability of being sampled next is proportional to its quality.

    A null text has no words, a null or negative size counts as 0, and a null source is treated as a separate source.
    Rows with a null, NaN or non-positive quality are sampled last, and those with infinite quality first. Sampling
    keys depend only on ``seed``, id, text and quality, so results are deterministic. Duplicate rows all count
    and are sampled together. Empty input produces empty output.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 2
    quality: Column = field(default_factory=prose_quality)
    seed: int = 0
    size: Column = field(default_factory=word_count)

    def __post_init__(self):
        if not 0 <= self.budget < math.inf or self.max_epochs < 1:
            raise ValueError(
                "The budget must be finite and not negative, and max_epochs at least 1."
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row."""
        keyed_docs = materialize(self._draws(spread(docs), "doc_id"))
        with_rules = join_dimension(
            keyed_docs, self._rules(keyed_docs), "source_key", spread_by="key"
        )
        return with_rules.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row repeated by its copy count and its columns unchanged."""
        rules = self._rules(materialize(self._draws(spread(docs))))
        with_rules = join_dimension(
            self._draws(docs, F.struct("*").alias("row")),
            rules,
            "source_key",
            spread_by="key",
        )
        return with_rules.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("row.*")

    def _draws(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12)
            + 0.5
        ) / 2**52
        quality = F.greatest(
            F.nanvl(self.quality.cast("double"), F.lit(0.0)), F.lit(LOWEST_QUALITY)
        )
        return docs.select(
            *extra_cols,
            "source",
            # Use a non-null join key so that the null source joins like any other.
            F.concat_ws(":", F.lit(""), "source").alias("source_key"),
            F.greatest(self.size.cast("long"), F.lit(0)).alias("size"),
            (-F.log(uniform) / F.least(quality, F.lit(HIGHEST_QUALITY))).alias("key"),
        )

    def _rules(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's full ``epochs``, partial-epoch cutoff ``last_key`` and gap-filling ``filler`` key."""
        targets = materialize(self._targets(keyed_docs))
        remainders = targets.filter("rest > 0").select("source_key", "rest")
        cumulative_sizes = materialize(
            join_dimension(
                _compute_cumulative_sizes(keyed_docs),
                remainders,
                "source_key",
                spread_by="key",
            )
        )

        prefixes = cumulative_sizes.groupBy("source_key").agg(
            F.expr("max(IF(so_far <= rest, key, NULL)) AS last_key"),
            F.expr("min(IF(so_far <= rest, rest - so_far, rest)) AS gap"),
        )
        filler_candidates = join_dimension(
            cumulative_sizes.filter("so_far > rest"),
            materialize(prefixes),
            "source_key",
            spread_by="key",
        )
        cutoffs = filler_candidates.groupBy("source_key", "last_key").agg(
            F.expr(
                "min(IF(abs(size - gap) < gap, struct(abs(size - gap), key), NULL)).key AS filler"
            )
        )
        return materialize(targets.join(cutoffs, "source_key", "left"))

    def _targets(self, keyed_docs: DataFrame) -> DataFrame:
        source_sizes = materialize(
            keyed_docs.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = self.weights(source_sizes).withColumn(
            "most", self.max_epochs * F.col("source_size").cast("double")
        )
        target = F.least("most", F.col("weight") * self._size_per_weight(sources))
        epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        ).cast("int")
        return (
            sources.select("source_key", "source_size", target.alias("target"))
            .withColumn("epochs", epochs)
            .withColumn("rest", F.expr("target - epochs * source_size"))
        )

    def _size_per_weight(self, sources: DataFrame) -> float:
        """Compute the size per unit weight by redistributing the budget until no more sources reach their cap."""
        size_per_weight = 0.0
        while True:
            is_capped = F.col("most") < size_per_weight * F.col("weight")
            remaining_budget, uncapped_weight = sources.agg(
                self.budget * F.sum("source_size")
                - F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if (
                not uncapped_weight
                or remaining_budget / uncapped_weight <= size_per_weight
            ):
                return size_per_weight
            size_per_weight = remaining_budget / uncapped_weight


def _compute_cumulative_sizes(keyed_docs: DataFrame) -> DataFrame:
    """Compute the ``size`` per source and key, and its running total ``so_far`` in key order.

    Exponential keys are spread evenly enough on a log scale, regardless of the weights, to be bucketed without
    sampling. Buckets per source and rows per bucket are both about the square root of the total row count.
    """
    bucket = F.floor(F.log("key") * (math.isqrt(keyed_docs.count()) // 4 + 1))
    key_sizes = keyed_docs.groupBy("source_key", bucket.alias("band"), "key").agg(
        F.sum("size").alias("size")
    )
    preceding_window = (
        Window.partitionBy("source_key")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = key_sizes.groupBy("source_key", "band").agg(
        F.sum(F.sum("size")).over(preceding_window).alias("before")
    )
    bucket_window = Window.partitionBy("source_key", "band").orderBy("key")
    running_total = F.coalesce("before", F.lit(0)) + F.sum("size").over(bucket_window)
    return key_sizes.join(bucket_offsets, ["source_key", "band"]).select(
        "source_key", "key", "size", running_total.alias("so_far")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty("text"), F.lit(r"\S+"), 0)


def _copy_count() -> Column:
    return F.expr("epochs + IF(key <= last_key OR key = filler, 1, 0)")
