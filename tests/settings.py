"""Helpers for temporarily overriding Spark session settings and reading executor metrics."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barsignals.operators.segments import SEGMENT_ROWS_SETTING
from barsignals.sources.sizing import SMALL_BYTES_SETTING

# Force the large-input code paths (segmented series and salted joins) on small tables, in a non-UTC time zone.
LARGE_INPUT_SETTINGS = {
    SEGMENT_ROWS_SETTING: 20,
    SMALL_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by the session's tasks."""
    spark_context = spark.sparkContext._jsc.sc()
    executor_source = (
        spark_context.env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_source.metricRegistry().counter("recordsRead").getCount()
