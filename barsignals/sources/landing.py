"""Landing zone for provider rows, stored as JSON Lines and CSV files partitioned by arrival date.

Both formats are standard and preserve text losslessly. In CSV, null is an unquoted empty field
and the empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barsignals.functions.clock import utc_date
from barsignals.sources import schemas

FORMATS = ("json", "csv")

# Multiline CSV files are not splittable across tasks, so keep files small.
ROWS_PER_FILE = 1_000_000

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_FORMAT_OPTIONS = {
    "json": {"lineSep": "\n"},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_to_landing(feed: DataFrame, folder: str, file_format: str) -> None:
    """Append feed rows to the landing zone in the given format."""
    (
        feed.withColumn("landed_on", utc_date("received_at"))
        .write.mode("append")
        .partitionBy("landed_on")
        .options(**_FORMAT_OPTIONS[file_format])
        .options(
            timestampFormat=_TIMESTAMP_FORMAT,
            timeZone="UTC",
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        .format(file_format)
        .save(folder)
    )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed rows with ``landed_on`` and ``file_format`` columns, failing fast on malformed files."""
    json_df, csv_df = (
        _load(spark.read, folder, file_format) for file_format in FORMATS
    )
    return json_df.unionByName(csv_df)


def stream_landed(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the same rows as ``read_landed`` as files arrive."""
    json_df, csv_df = (
        _load(spark.readStream.options(**options), folder, file_format)
        for file_format in FORMATS
    )
    return json_df.unionByName(csv_df)


def _load(
    reader: DataFrameReader | DataStreamReader, folder: str, file_format: str
) -> DataFrame:
    if file_format == "csv":
        # Spark parses any field equal to `nullValue` as null, quoted or not. Use a sentinel that never
        # appears in the data so that only unquoted empty fields become null.
        reader = reader.options(
            multiLine="true", nullValue=uuid.uuid4().hex, emptyValue=""
        )
    return (
        reader.schema(f"{schemas.BAR_FEED}, landed_on DATE")
        .options(
            **_FORMAT_OPTIONS[file_format],
            pathGlobFilter=f"*.{file_format}",
            mode="FAILFAST",
            timeZone="UTC",
        )
        .format(file_format)
        .load(folder)
        .withColumn("file_format", F.lit(file_format))
    )
