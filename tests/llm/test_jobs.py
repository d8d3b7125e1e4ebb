"""Tests for the corpus jobs and pipeline, run against the sample tables."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from barsignals.definitions import build_query_sql
from barsignals.llm import queries
from barsignals.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from barsignals.llm.secret_scan import REDACTION_PLACEHOLDER, SecretRules
from barsignals.llm.tables import read_table
from barsignals.sources.scratch import materialize
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.near_duplicate_components, "documents"),
        (queries.nearest_embeddings, "embeddings"),
    ],
)
def test_result_matches_reference_sql(spark, sample_folder, job, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
        expected = connection.sql(build_query_sql(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, sample_folder).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path, job, label
):
    labels = read_table(spark, sample_folder, "labels")
    scores = materialize(job(spark, sample_folder))
    eval_df = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .selectExpr(label, f"int(predicted = {label}) AS is_right")
    )
    assert (
        min(recall for _, recall in eval_df.groupBy(label).avg("is_right").collect())
        >= 0.8
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    flipped = labels.join(scores, "doc_id").selectExpr(
        "doc_id", f"IF(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows_of(job(spark, str(tmp_path)), "doc_id") == rows_of(scores, "doc_id")


def test_each_stage_transforms_previous_stage_output(spark, sample_folder):
    sample = read_table(spark, sample_folder, "documents")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip([None, -1, -1, *range(-9, -1)], EDGE_CASE_TEXTS)
    ]
    docs = with_clashing_columns(
        sample.union(make_df(spark, edge_cases * 2, sample.schema.toDDL()))
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_folder)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    input_rows, filtered, deduplicated, redacted, mixed, segments = map(
        rows_of, results
    )

    def count_ids(rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in rows)

    quality_by_id = dict(
        read_table(spark, sample_folder, "labels").select("doc_id", "quality").collect()
    )
    label_counts = Counter(quality_by_id.get(doc_id) for doc_id in count_ids(filtered))
    assert label_counts[0] <= 2 and label_counts[1] >= 0.99 * sum(
        quality_by_id.values()
    )
    assert (
        count_ids(input_rows)
        > count_ids(filtered)
        > count_ids(deduplicated)
        == count_ids(redacted)
    )
    assert (
        max(
            Counter(
                row["text"] for row in deduplicated if (row["text"] or "").strip()
            ).values()
        )
        == 1
    )
    changed_rows = [row for row in redacted if row not in deduplicated]
    assert (
        len(changed_rows)
        == sum(bool(SecretRules().spans(row["text"] or "")) for row in deduplicated)
        > 0
    )
    assert not any(SecretRules().spans(row["text"] or "") for row in redacted)
    assert all(
        REDACTION_PLACEHOLDER in row["text"] and row["n_chars"] == len(row["text"])
        for row in changed_rows
    )
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.2)
    assert count_ids(
        [segment for segment in segments if segment["start"] == 0]
    ) == count_ids(mixed)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, sample_folder, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("chosen", "expected"), [(None, BATCH_BYTES), (2**26, 2**26)])
def test_arrow_batch_size_uses_project_default_unless_overridden(
    spark, chosen, expected
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(config_key, chosen)
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(expected)
