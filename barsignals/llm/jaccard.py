"""Exact Jaccard similarity join and near-duplicate removal on word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
n-grams of ``width`` words, or its whole word sequence if that is shorter. Two documents match when
their intersection is at least ``percent`` of their union.

``fragments`` counts partial overlaps per group of documents sharing shingles (the ``circle``
column); this module sums them per pair. Two filters prune pairs that cannot reach the threshold.
The prefix filter orders groups by ascending size and requires the first common group to leave
enough remaining shingles in both sets. The bitmap filter limits how much their group signatures
may differ. Neither produces false negatives. Identical sets are represented by their lowest id
and are never expanded into pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.batches import compute_table_stats, text_or_empty
from barsignals.llm.fragments import SHINGLES_PER_FRAGMENT, compute_group_overlaps
from barsignals.operators.components import find_connected_components
from barsignals.operators.joins import join_dimension
from barsignals.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80

_BITMAP_LONGS = 4
_PROFILE_COLUMNS = ("doc_id", "n_shingles", "n_shared", "bitmap")


class JaccardJoin:
    """Jaccard similarity self-join on the ``doc_id`` and ``text`` of ``docs``. Construction scans the texts eagerly.

    A null text or one without words has an empty set and matches nothing; long texts are not truncated.
    Rows are deduplicated by id, keeping the maximum text. Rows with a null id are ignored.
    The threshold is inclusive. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_THRESHOLD_PERCENT,
        fragment_shingles: int = SHINGLES_PER_FRAGMENT,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )
        self._percent = percent
        texts = docs.select(
            F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
        ).dropna()
        stats = compute_table_stats(texts, "doc_id", F.octet_length("text"))
        if not stats.ids_are_unique:
            texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        shingle_sets = materialize(
            self._summaries(
                compute_group_overlaps(texts, stats, width, fragment_shingles)
            )
        )
        self._sets = materialize(_with_representatives(shingle_sets))
        self._linkable = self._sets.filter("prefix IS NOT NULL")

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative``, the lowest id with an identical set."""
        return self._sets.select("doc_id", "n_shingles", "representative")

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives (``one`` < ``other``) with ``overlap`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids that cost.
        """
        entries = self._linkable.select(*_PROFILE_COLUMNS, F.inline("prefix"))
        candidate_pairs = _side(entries, "one").join(_side(entries, "other"), "circle")
        return self._qualifying(candidate_pairs.filter("one.doc_id < other.doc_id"))

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``, its number of matches."""
        links = materialize(self.links())
        members = self.membership()
        member_counts = members.groupBy(
            F.col("representative").alias("partner")
        ).count()
        directed_edges = links.selectExpr(
            "stack(2, one, other, other, one) AS (representative, partner)"
        )
        neighbor_counts = join_dimension(
            directed_edges, member_counts, "partner", spread_by="representative"
        ).select("representative", "count")
        totals = (
            neighbor_counts.union(member_counts)
            .groupBy("representative")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        representative_stats = _relabel_components(
            totals.withColumn("component_id", F.col("representative")),
            _find_component_roots(links),
        )
        doc_stats = join_dimension(
            members, representative_stats, "representative", spread_by="doc_id"
        )
        return doc_stats.select("doc_id", "n_shingles", "component_id", "n_links")

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Each set is first compared with the most central set in each of its groups, which connects a cluster
        of near duplicates in linear time. A second pass compares the pairs still in different components.
        """
        shingle_sets = self._linkable.select(
            *_PROFILE_COLUMNS, F.col("doc_id").alias("component_id"), "prefix"
        )
        initial_roots = _find_component_roots(
            materialize(
                self._qualifying(self._pairs_with_centres(_entries(shingle_sets)))
            )
        )

        entries = _entries(
            materialize(_relabel_components(shingle_sets, initial_roots))
        )
        cross_component_edges = self._qualifying(
            self._pairs_apart(entries),
            "one.component_id AS a",
            "other.component_id AS b",
        )
        merged_roots = _find_component_roots(
            materialize(cross_component_edges.selectExpr("a AS one", "b AS other"))
        )

        members = self.membership().withColumnRenamed("representative", "component_id")
        return _relabel_components(
            _relabel_components(members, initial_roots), merged_roots
        )

    def _summaries(self, overlaps: DataFrame) -> DataFrame:
        """Collect each document's ``overlaps`` by group and its ``prefix`` groups for prefix filtering.

        ``remaining`` counts the shingles in a group and in all larger groups.
        """
        doc_window = Window.partitionBy("doc_id").orderBy(
            F.desc("circle_size"), "circle"
        )
        running_window = doc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = doc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_group = F.col("circle_size") > 0
        shared_sum = F.sum(F.when(is_group, F.col("shared")))

        def meets_threshold(count_col: str) -> Column:
            return 100 * F.col(count_col) >= self._percent * F.col("n_shingles")

        with_counts = overlaps.select(
            "*",
            F.last("shared").over(full_window).alias("n_shingles"),
            shared_sum.over(full_window).alias("n_shared"),
            shared_sum.over(running_window).alias("remaining"),
        )
        return (
            with_counts.filter(~is_group | meets_threshold("n_shared"))
            .groupBy("doc_id", "n_shingles", "n_shared")
            .agg(
                F.sort_array(
                    F.collect_list(F.when(is_group, F.struct("circle", "shared")))
                ).alias("overlaps"),
                F.collect_list(
                    F.when(
                        is_group & meets_threshold("remaining"),
                        F.struct("circle", "remaining"),
                    )
                ).alias("prefix"),
            )
        )

    def _pairs_with_centres(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its group's centre: the entry with the lowest fraction of rarer shingles."""
        rarity = F.expr("struct(1 - other.remaining / other.n_shingles, other.doc_id)")
        centres = (
            _side(entries, "other")
            .groupBy("circle")
            .agg(F.min_by("other", rarity).alias("other"))
        )
        candidate_pairs = join_dimension(
            _side(entries, "one"), centres, "circle", spread_by="one.doc_id"
        )
        return candidate_pairs.filter("one.doc_id != other.doc_id")

    def _pairs_apart(self, entries: DataFrame) -> DataFrame:
        """Return each group's cross-component pairs without self-joining its largest component."""
        component_stats = entries.groupBy("circle", "component_id").agg(
            F.count("*").alias("members"), F.min("n_shingles").alias("smallest")
        )
        group_stats = component_stats.groupBy("circle").agg(
            F.expr("max(struct(members, component_id)).component_id AS largest"),
            F.min("smallest").alias("smallest"),
        )
        minor_component_entries = (
            join_dimension(entries, group_stats, "circle", spread_by="doc_id")
            .filter("component_id != largest")
            .filter(self._suffices(F.col("remaining"), F.expr("n_shingles + smallest")))
            .drop("smallest")
        )
        candidate_pairs = _side(minor_component_entries, "one").join(
            _side(entries, "other").hint("merge"), "circle"
        )
        dedup_condition = (
            "other.component_id = one.largest OR one.doc_id < other.doc_id"
        )
        return candidate_pairs.filter("one.component_id != other.component_id").filter(
            dedup_condition
        )

    def _qualifying(self, candidate_pairs: DataFrame, *extra_exprs: str) -> DataFrame:
        """Prune candidate pairs by an overlap upper bound, then keep those whose exact overlap meets the threshold."""
        hamming_distance_sql = " + ".join(
            f"bit_count(one.bitmap[{i}] ^ other.bitmap[{i}])"
            for i in range(_BITMAP_LONGS)
        )
        bitmap_bound = F.expr(
            f"(one.n_shared + other.n_shared - ({hamming_distance_sql})) DIV 2"
        )
        max_overlap = F.least("one.remaining", "other.remaining", bitmap_bound)
        pairs = (
            candidate_pairs.withColumn(
                "sizes", F.expr("one.n_shingles + other.n_shingles")
            )
            .filter(self._suffices(max_overlap, F.col("sizes")))
            .selectExpr(
                "one.doc_id AS one", "other.doc_id AS other", "sizes", *extra_exprs
            )
            .distinct()
        )
        for side in ("one", "other"):
            overlaps = self._linkable.selectExpr(
                f"doc_id AS {side}", f"overlaps AS {side}_overlaps"
            )
            pairs = pairs.join(overlaps, side)
        intersection_sql = "map_zip_with(one_overlaps, other_overlaps, (circle, mine, theirs) -> IF(mine = theirs, mine, 0))"
        return (
            pairs.withColumn(
                "overlap",
                F.expr(
                    f"aggregate(map_values({intersection_sql}), 0L, (total, part) -> total + part)"
                ),
            )
            .filter(self._suffices(F.col("overlap"), F.col("sizes")))
            .withColumn("similarity", F.expr("overlap / (sizes - overlap)"))
            .drop("one_overlaps", "other_overlaps", "sizes")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return 100 * overlap >= self._percent * (total_size - overlap)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns.

    Rows are deduplicated by id, keeping the maximum text. Texts without words and rows with
    a null id match nothing, so they are all kept.
    """
    components = JaccardJoin(docs, width=width, percent=percent).components()
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not compute_table_stats(docs, "doc_id", F.lit(0)).ids_are_unique:
        max_text_row = F.max_by(
            F.struct("*"), F.struct(text_or_empty("text"), F.to_json(F.struct("*")))
        )
        unique_docs = (
            deduplicated.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(max_text_row.alias("row"))
            .select("row.*")
        )
        deduplicated = unique_docs.unionByName(docs.filter("doc_id IS NULL"))
    return deduplicated


def _with_representatives(shingle_sets: DataFrame) -> DataFrame:
    """Represent identical sets (same groups, no unshared shingles) by their lowest id."""
    fingerprint = F.expr(
        "IF(n_shared = n_shingles, sha2(to_json(overlaps), 256), string(doc_id))"
    )
    fingerprinted = shingle_sets.withColumn("identity", fingerprint)
    representatives = fingerprinted.groupBy("identity").agg(
        F.min("doc_id").alias("representative")
    )
    is_candidate = F.expr("doc_id = representative AND size(prefix) > 0")
    return join_dimension(
        fingerprinted, representatives, "identity", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        "n_shared",
        "representative",
        F.when(is_candidate, _bitmap_signature(F.col("overlaps.circle"))).alias(
            "bitmap"
        ),
        F.when(is_candidate, F.map_from_entries("overlaps")).alias("overlaps"),
        F.when(is_candidate, F.col("prefix")).alias("prefix"),
    )


def _bitmap_signature(group_ids: Column) -> Column:
    """XOR one bit per group into a bitmap, so each differing bit implies a shingle missing from one of two sets."""

    def build_word(word_index: int) -> Column:
        word_group_ids = F.filter(
            group_ids,
            lambda group_id: F.pmod(F.shiftright(group_id, 6), F.lit(_BITMAP_LONGS))
            == word_index,
        )
        one = F.lit(1).cast("long")
        bits = F.transform(
            word_group_ids,
            lambda group_id: F.call_function(
                "shiftleft", one, group_id.bitwiseAND(63).cast("int")
            ),
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
        )

    return F.array(*map(build_word, range(_BITMAP_LONGS)))


def _entries(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.select(*_PROFILE_COLUMNS, "component_id", F.inline("prefix"))


def _side(entries: DataFrame, alias: str) -> DataFrame:
    return entries.select(
        "circle", F.struct(*entries.drop("circle").columns).alias(alias)
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links, "one", "other").withColumnRenamed(
        "node", "component_id"
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with its root. The first column of ``df`` must be its key."""
    with_roots = join_dimension(
        df, roots, "component_id", "left", spread_by=df.columns[0]
    )
    return with_roots.withColumn(
        "component_id", F.coalesce("root", "component_id")
    ).select(*df.columns)
