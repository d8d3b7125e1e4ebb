"""Tests for atomic table writes, the landing area, and the scratch directory."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from barsignals.ingest.queries import clean_feed_bars
from barsignals.sources import schemas
from barsignals.sources.inputs import Inputs
from barsignals.sources.landing import FORMATS, write_to_landing, read_landed
from barsignals.sources.periods import by_month
from barsignals.sources.scratch import materialize, scratch_scope
from barsignals.sources.table import Table
from tests.building import START, at, collect_column, make_feed_row, make_df, rows_of
from tests.comparing import assert_matches_reference_sql

NOTES_SCHEMA = "time TIMESTAMP, note STRING"
JANUARY = at("2026-01-31 23:59")
FEBRUARY = at("2026-02-01")
MARCH = at("2026-03-15")


@pytest.fixture
def notes(spark):
    return lambda *pairs: make_df(
        spark, ({"time": time, "note": note} for time, note in pairs), NOTES_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, notes) -> Table:
    notes_table = Table(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, ("time",), by_month("time")
    )
    notes_table.overwrite(notes((JANUARY, "a"), (FEBRUARY, "b")))
    return notes_table


def test_upsert_rewrites_only_affected_partitions(table, notes):
    january_files = table.read(["2026_01"]).inputFiles()
    table.upsert(notes((FEBRUARY, "new b"), (MARCH, "c")))
    assert collect_column(table.read(), "note", "time") == ["a", "new b", "c"]
    assert table.read(["2026_01"]).inputFiles() == january_files
    assert collect_column(table.spark.read.parquet(*table.paths()), "note", "time") == [
        "a",
        "new b",
        "c",
    ]


def test_upsert_rewrites_only_files_with_matching_keys(table, notes):
    files_before = set(table.read().inputFiles())
    table.upsert(notes((at("2026-02-02"), "c"), (at("2026-02-03"), "d")))
    table.upsert(notes((at("2026-02-03"), "new d")))
    assert files_before < set(table.read().inputFiles())
    assert collect_column(table.read(), "note", "time") == ["a", "b", "c", "new d"]


def test_upsert_preserves_unaffected_files_in_same_directory(
    spark, tmp_path, notes, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    table = Table(
        spark,
        str(tmp_path / "a table, 100% odd"),
        NOTES_SCHEMA,
        ("time",),
        by_month("time"),
    )
    table.overwrite(notes(*((at(f"2026-02-0{day}"), "old") for day in (1, 2, 3))))
    files_before = set(table.read().inputFiles())
    for day in (1, 3):
        table.upsert(notes((at(f"2026-02-0{day}"), "new")))
    assert collect_column(table.read(["2026_02"]), "note", "time") == [
        "new",
        "old",
        "new",
    ]
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_read_snapshot_is_isolated_from_overwrite(table, notes):
    snapshot_df = table.read()
    table.overwrite(notes((MARCH, "c")))
    assert collect_column(snapshot_df, "note") == ["a", "b"]
    assert collect_column(table.read(), "note") == ["c"]


@pytest.mark.parametrize(
    "write", [Table.overwrite, Table.append, Table.upsert, Table.insert_missing]
)
def test_failed_write_leaves_table_unchanged(table, notes, write):
    df = materialize(notes((FEBRUARY, "fine"), (MARCH, "fatal")))
    with pytest.raises(PySparkException):
        write(
            table,
            df.selectExpr(
                "time", "IF(note = 'fatal', raise_error(note), note) AS note"
            ),
        )
    assert collect_column(table.read(), "note") == ["a", "b"]


def test_replayed_batch_is_skipped(table, notes):
    table.append(notes((MARCH, "c")), batch=0)
    table.append(notes((MARCH, "c again")), batch=0)
    assert collect_column(table.read(), "note") == ["a", "b", "c"]


def test_version_log_tolerates_expired_versions_and_unrelated_files(table, notes):
    table.append(notes((MARCH, "c")))
    versions_dir = Path(table.path) / "_versions"
    (versions_dir / "00000001.json").unlink()
    assert collect_column(table.read(), "note") == ["a", "b", "c"]
    for name in ("notes.txt", "00000009.json.bak", "zz.json"):
        (versions_dir / name).write_text("stray")
    table.append(notes((at("2026-03-16"), "d")))
    assert collect_column(table.read(), "note") == ["a", "b", "c", "d"]


def test_adopted_files_are_read_in_place_and_never_modified(spark, tmp_path, notes):
    existing_path = str(tmp_path / "existing")
    notes((JANUARY, "a"), (FEBRUARY, "b")).write.parquet(existing_path)
    table = Table(
        spark, str(tmp_path / "adopter"), NOTES_SCHEMA, ("time",), by_month("time")
    )
    table.create(adopt=existing_path)
    table.upsert(notes((FEBRUARY, "new b")))
    table.create(adopt=existing_path)
    assert collect_column(table.read(), "note") == ["a", "new b"]
    assert collect_column(table.read(["2026_01"]), "note") == ["a"]
    assert collect_column(spark.read.parquet(existing_path), "note") == ["a", "b"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("file_format", FORMATS)
def test_landing_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic strings that cover serialization edge cases.
    texts = [
        None,
        "",
        " ",
        " padded ",
        "null",
        "NULL",
        "1.5000",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "\\N",
    ]
    texts += [
        "line\nbreak",
        "\n",
        "\r",
        "a\r\nb",
        "\t",
        "#remark",
        "Ünï１２𝒳",
        "\ufeffmark",
        "\u2028",
        "x" * 10_000,
    ]
    rows = [
        make_feed_row(
            feed_id,
            text,
            START,
            text,
            datetime=text,
            volume=text,
            received_at=at("2026-03-30 23:59:59.999999"),
        )
        for feed_id, text in enumerate(texts)
    ]
    rows.append(rows[-1])
    write_to_landing(make_df(spark, rows, schemas.BAR_FEED), str(tmp_path), file_format)
    expected = [
        {**row, "landed_on": date(2026, 3, 30), "file_format": file_format}
        for row in rows
    ]
    assert rows_of(read_landed(spark, str(tmp_path)), "feed_id") == expected


def test_empty_landing_area_has_expected_columns(spark, tmp_path):
    landed_df = read_landed(spark, str(tmp_path))
    assert landed_df.isEmpty()
    assert landed_df.columns == [
        *make_df(spark, [], schemas.BAR_FEED).columns,
        "landed_on",
        "file_format",
    ]


def test_job_reads_feed_from_landing_area(
    spark, tmp_path, awkward_folder, empty_folder
):
    write_to_landing(Inputs(spark, awkward_folder).bar_feed, str(tmp_path), "csv")
    assert_matches_reference_sql(
        clean_feed_bars(spark, empty_folder, landing=str(tmp_path)),
        "clean_feed_bars",
        awkward_folder,
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark, notes):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(notes((MARCH, "kept"))))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(notes((MARCH, "removed"))))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists()
    assert not scoped_file.exists()
