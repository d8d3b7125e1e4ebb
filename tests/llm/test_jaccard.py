"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm.jaccard import JaccardJoin, drop_near_duplicates
from barsignals.llm.words import build_shingle_sets, split_words
from tests.building import rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(sets: list[set], percent: int) -> set[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return {
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    }


def reference_component_roots(num_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate near duplicates, exact duplicates (a third), an edit chain, a shared passage and borderline pairs."""
    rng = Random(0)

    def replace_words(original: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(
                rng.sample(range(len(original)), num_edits),
                generate_words(rng, num_edits),
            )
        )
        return [replacements.get(index, word) for index, word in enumerate(original)]

    base = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 90)]
    for _ in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 1))
    near_duplicates = [
        replace_words(base, rng.randint(1, 4))[: rng.randint(100, 120)]
        for _ in range(60)
    ]
    overlapping = [passage + generate_words(rng, rng.randint(2, 40)) for _ in range(20)]
    at_threshold, below_threshold = (
        [f"{prefix}{index}" for index in range(104)] for prefix in "ab"
    )
    borderline = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    joined = [
        " ".join(words)
        for words in [
            *near_duplicates,
            *edit_chain,
            *overlapping,
            *borderline,
            *[near_duplicates[0]] * 60,
        ]
    ]
    corpus = [
        *joined,
        joined[3].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        "one two",
    ]
    return rng.sample(corpus, len(corpus))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\0 \n\u00a0", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_union_sizes(sample_texts, width):
    words = split_words(pa.array(["skipped", *sample_texts])[1:])
    hashes, sizes = build_shingle_sets(words.hashes(), words.counts, width)
    sets = [shingles(text, width) for text in sample_texts]
    assert sizes.tolist() == list(map(len, sets))
    assert len(set(hashes.tolist())) == len(set().union(*sets))


@pytest.mark.parametrize(
    ("width", "percent", "fragment_shingles"), [(5, 80, 2**20), (3, 65, 100)]
)
def test_edges_and_components_match_brute_force(
    spark, request, texts, width, percent, fragment_shingles
):
    if fragment_shingles < len(texts):
        request.getfixturevalue("as_if_large")
    sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, percent)
    expected = [
        {"doc_id": doc_id, "n_shingles": len(sets[doc_id]), "component_id": root}
        for doc_id, root in enumerate(reference_component_roots(len(sets), edges))
    ]
    join = JaccardJoin(
        documents(spark, texts),
        width=width,
        percent=percent,
        fragment_shingles=fragment_shingles,
    )
    assert rows_of(join.components(), "doc_id") == expected
    expected_counts = [
        {**row, "n_links": sum(row["doc_id"] in edge for edge in edges)}
        for row in expected
    ]
    assert rows_of(join.link_counts(), "doc_id") == expected_counts
    assert sorted(
        (row["one"], row["other"], row["overlap"]) for row in rows_of(join.links())
    ) == sorted(
        (a, b, len(sets[a] & sets[b]))
        for a, b in edges
        if (a, b) == (sets.index(sets[a]), sets.index(sets[b]))
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    docs = documents(
        spark,
        ["a b", "A B", "A B", "c", "d", "a b", None, None],
        ids=[5, 3, 3, 7, 7, None, 8, 9],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        (row["doc_id"], row["text"]) for row in rows_of(deduplicated, "doc_id")
    ] == [
        (3, "A B"),
        (7, "d"),
        (8, None),
        (9, None),
        (None, "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
