"""Read and write CSV files with headers. Round trips are lossless, except that empty strings become null."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    monotonically_increasing_id,
    regexp_extract,
    row_number,
)

from tallyhawk.schemas import Schema, to_ddl
from tallyhawk.sources.files import Folder

QUEUE_FILE_PREFIX = "review_queue_"
LATEST_EXPORT_DIR = "latest"
PREVIOUS_EXPORTS_DIR = "_earlier"

# An explicit line separator stops the reader from normalizing line breaks inside quoted fields.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # This defaults to the NUL character, which would then be stripped from quoted text.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(spark: SparkSession, path: str | list[str], schema: Schema) -> DataFrame:
    """Read CSV files whose quoted fields may span lines. Fail on a mismatched header or a malformed value."""
    return spark.read.schema(to_ddl(schema)).options(**_READ_OPTIONS).csv(path)


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Export a DataFrame to `<export_dir>/latest`, one file per partition, and return that path.

    The directory only ever holds one complete export. The previous export stays until the new one is written, and is
    then moved to `_earlier`, which Hadoop-based readers ignore, for a retention job to remove.
    """
    folder = Folder(df.sparkSession, export_dir)
    with folder.staging() as staging_dir:
        df.write.options(**_WRITE_OPTIONS).csv(folder.child(staging_dir))
        if folder.exists(LATEST_EXPORT_DIR):
            folder.rename(
                LATEST_EXPORT_DIR,
                f"{PREVIOUS_EXPORTS_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
            )
        folder.rename(staging_dir, LATEST_EXPORT_DIR)
    return folder.child(LATEST_EXPORT_DIR)


def write_queue_files(
    queues: DataFrame, date_col: str, schema: Schema, queue_dir: str
) -> list[str]:
    """Write each day's small review queue to `review_queue_<date>.csv`, sorted by `rank`, and return the paths.

    Each file is written atomically and overwrites any existing file for that date. Other dates are unaffected.
    """
    folder = Folder(queues.sparkSession, queue_dir)
    sorted_df = (
        queues.repartition(date_col)
        .sortWithinPartitions(date_col, "rank")
        .select(date_col, *schema)
    )
    output_paths = []
    with folder.staging() as staging_dir:
        sorted_df.write.partitionBy(date_col).options(
            **_WRITE_OPTIONS, maxRecordsPerFile=0
        ).csv(folder.child(staging_dir))
        for partition in sorted(folder.sizes(staging_dir)):
            (part_file,) = folder.sizes(f"{staging_dir}/{partition}")
            name = f"{QUEUE_FILE_PREFIX}{date.fromisoformat(partition.removeprefix(f'{date_col}='))}.csv"
            folder.rename(f"{staging_dir}/{partition}/{part_file}", name, replace=True)
            output_paths.append(folder.child(name))
    return output_paths


def read_queue_files(
    spark: SparkSession, queue_dir: str, date_col: str, schema: Schema
) -> DataFrame:
    """Read the queue files, deriving `date_col` from the file name and `rank` from the row order within each file."""
    file_date = regexp_extract(
        "_metadata.file_name", rf"^{QUEUE_FILE_PREFIX}(.+)\.csv$", 1
    ).cast("date")
    reader = spark.read.schema(to_ddl(schema)).options(
        **_READ_OPTIONS, pathGlobFilter=f"{QUEUE_FILE_PREFIX}*.csv"
    )
    records = reader.csv(queue_dir).withColumns(
        {date_col: file_date, "position": monotonically_increasing_id()}
    )
    return records.select(
        date_col,
        row_number()
        .over(Window.partitionBy(date_col).orderBy("position"))
        .alias("rank"),
        *schema,
    )
