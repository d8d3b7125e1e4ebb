"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is a run of ``k`` symbols. It is a closed syncmer if its s-mer (run of ``s`` symbols) with
the lowest hash is at its start or end (Edgar, "Syncmers are more sensitive than minimizers", 2021).
Selection depends only on the k-mer itself, so a passage has the same anchors regardless of its
position, and any ``k - s`` consecutive k-mers include at least one anchor.

A fingerprint lists the anchors in order as ``position:hash``, with the hash in base 36.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import spread, text_or_empty

# Delimiters for splitting text into symbols. Split by character for scripts written without spaces.
WORD_DELIMITER = r"\s+"
CHARACTER_DELIMITER = ""

_HASH_BITS = 41


@dataclass(frozen=True)
class Syncmers:
    """A closed syncmer scheme that selects about ``2 / (k - s + 1)`` of all k-mers as anchors."""

    k: int = 8
    s: int = 2
    separator: str = WORD_DELIMITER

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k.")

    def fingerprint(self, text_col: str) -> Column:
        """Compute the fingerprint of the full text in ``text_col``. It is empty if the text is null or has no symbols.

        The text is padded on both sides, so even one shorter than ``k`` has anchors. A position is
        the index of a k-mer's first symbol, and is negative in the leading padding. If several s-mers
        tie for the lowest hash, the k-mer is selected as long as one of them is at its start or end.
        """
        symbols = F.array_remove(F.split(text_or_empty(text_col), self.separator), "")
        padding = F.array_repeat(F.lit(0).cast("long"), self.k - 1)
        return _bind(
            F.concat(
                padding,
                F.transform(symbols, lambda symbol: F.xxhash64(symbol)),
                padding,
            ),
            self._listed,
        )

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output_col`` with each row's fingerprint. Identical texts get identical fingerprints."""
        return spread(docs).withColumn(output_col, self.fingerprint(text_col))

    def shared_passages(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Align two fingerprint columns, returning one row for each ``shift`` at which anchors match.

        ``shift`` is the passage's position in ``right_col`` minus its position in ``left_col``. The passage
        spans symbols ``[start, end)`` of ``left_col``, including padding, and has ``n_anchors`` anchors.
        Only the first occurrence of a repeated anchor is used. Pairs with no shared anchor are dropped.
        Existing columns with the output names are replaced.
        """
        aligned_anchors = F.map_zip_with(
            _first_positions(F.col(left_col)),
            _first_positions(F.col(right_col)),
            lambda _, left_pos, right_pos: F.struct(
                (right_pos - left_pos).alias("shift"), left_pos.alias("position")
            ),
        )
        matches = F.sort_array(
            F.filter(
                F.map_values(aligned_anchors), lambda match: match["shift"].isNotNull()
            )
        )
        return pairs.drop("shift", "start", "end", "n_anchors").select(
            "*", F.inline(_bind(matches, self._passages))
        )

    def _listed(self, symbols: Column) -> Column:
        def hash_window(start: Column, length: int) -> Column:
            return F.xxhash64(*_elements(symbols, start, length))

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                left, *middle, right = _elements(hashes, start, self.k - self.s + 1)
                return _is_minimum(left, middle) | _is_minimum(right, middle)

            return F.filter(_indexes(F.size(symbols) - self.k + 1), is_closed_syncmer)

        def format_anchor(start: Column) -> Column:
            base36_hash = F.conv(
                F.shiftrightunsigned(hash_window(start, self.k), 64 - _HASH_BITS).cast(
                    "string"
                ),
                10,
                36,
            )
            return F.concat(
                (start - (self.k - 1)).cast("string"), F.lit(":"), base36_hash
            )

        smer_hashes = F.transform(
            _indexes(F.size(symbols) - self.s + 1),
            lambda start: hash_window(start, self.s),
        )
        fingerprint = F.concat_ws(
            " ", F.transform(_bind(smer_hashes, find_syncmer_starts), format_anchor)
        )
        return F.when(F.size(symbols) > 2 * (self.k - 1), fingerprint).otherwise("")

    def _passages(self, matches: Column) -> Column:
        """Aggregate ``matches`` into one passage per shift. They must be sorted by shift and position."""

        def is_boundary(i: Column) -> Column:
            return ~F.get(matches, i)["shift"].eqNullSafe(
                F.get(matches, i - 1)["shift"]
            )

        def build_passage(start: Column, end: Column) -> Column:
            return F.struct(
                matches[start]["shift"].alias("shift"),
                matches[start]["position"].alias("start"),
                (matches[end - 1]["position"] + self.k).alias("end"),
                (end - start).alias("n_anchors"),
            )

        def split_into_passages(boundaries: Column) -> Column:
            return F.transform(
                F.array_remove(boundaries, 0),
                lambda end, i: build_passage(boundaries[i], end),
            )

        return _bind(
            F.filter(_indexes(F.size(matches) + 1), is_boundary), split_into_passages
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchors. Null is treated as empty; two empty sets score 1."""

    def compute_jaccard(sets: Column) -> Column:
        total_size = F.size(sets[0]) + F.size(sets[1])
        intersection_size = F.size(F.array_intersect(sets[0], sets[1]))
        return _bind(
            intersection_size,
            lambda overlap: F.coalesce(
                F.try_divide(overlap, total_size - overlap), F.lit(1.0)
            ),
        )

    return _bind(
        F.array(
            *(
                F.array_distinct(F.transform(_entries(side), _extract_hash))
                for side in (left, right)
            )
        ),
        compute_jaccard,
    )


def parse_anchors(fingerprint: Column) -> Column:
    """Parse a fingerprint into an array of (``hash``, ``position``) structs, in text order."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            _extract_hash(entry).alias("hash"),
            F.substring_index(entry, ":", 1).cast("long").alias("position"),
        )

    return F.transform(_entries(fingerprint), parse_entry)


def _entries(fingerprint: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(fingerprint, F.lit("")), " "), "")


def _extract_hash(entry: Column) -> Column:
    return F.substring_index(entry, ":", -1)


def _first_positions(fingerprint: Column) -> Column:
    def deduplicate_by_hash(sorted_anchors: Column) -> Column:
        return F.filter(
            sorted_anchors,
            lambda anchor, i: ~anchor["hash"].eqNullSafe(
                F.get(sorted_anchors, i - 1)["hash"]
            ),
        )

    return F.map_from_entries(
        _bind(F.sort_array(parse_anchors(fingerprint)), deduplicate_by_hash)
    )


def _elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` elements from ``start`` by index, avoiding the array copying of ``slice`` inside a lambda."""
    return [array[start + offset] for offset in range(count)]


def _is_minimum(value: Column, others: list[Column]) -> Column:
    return reduce(and_, (value <= other for other in others), F.lit(True))


def _indexes(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]
