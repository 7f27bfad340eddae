"""Scoring of nightly batches delivered as raw CSV files, which may contain malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhawk.functions.reasons import reason_text
from tallyhawk.operators.scoring import Bundle, score_invoices
from tallyhawk.schemas import QUEUE, Schema, to_ddl
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming.csv_landing import (
    QUARANTINE,
    REJECTED_FILES,
    CsvLanding,
    ParsedBatch,
)

_FILE_SCHEMA: Schema = {"file_name": "string"}
OUTPUT_SCHEMAS: dict[str, Schema] = {
    "scores": {**_FILE_SCHEMA, "line_no": "bigint", **QUEUE, "is_flagged": "int"},
    "files": {
        **_FILE_SCHEMA,
        "n_scored": "bigint",
        "n_flagged": "bigint",
        "n_rejected": "bigint",
    },
    QUARANTINE: {
        **_FILE_SCHEMA,
        "line_no": "bigint",
        "line": "string",
        "problem": "string",
    },
    REJECTED_FILES: {
        **_FILE_SCHEMA,
        "problem": "string",
        "header": "string",
        "n_records": "bigint",
        "checksum": "bigint",
    },
}


def score_landed_csv(
    spark: SparkSession, landing_dir: str, output_dir: str, bundle: Bundle
) -> None:
    """Score every valid record in the pending files exactly once, then stop.

    A single commit appends the results to `scores`, malformed records to `quarantine`, and per-file counts to `files`.
    Records and ids are not deduplicated. A file whose header has reordered columns is not scored, and is listed in
    `refused_files` until it is fixed.
    """

    def update(store: TableStore, batch: ParsedBatch) -> None:
        scored = score_invoices(batch.invoices, bundle).withColumn(
            "reason", reason_text()
        )
        by_file = store.append_part(
            "scores", scored.select(*OUTPUT_SCHEMAS["scores"])
        ).groupBy("file_name")
        counts = by_file.agg(
            count("*").alias("n_scored"), F.sum("is_flagged").alias("n_flagged")
        )
        store.append_part(
            "files",
            batch.files.join(counts, "file_name", "left")
            .fillna(0)
            .select(*OUTPUT_SCHEMAS["files"]),
        )

    CsvLanding(spark, landing_dir, any_header=True).feed(output_dir, update)


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the last committed version of a table in `OUTPUT_SCHEMAS`, or an empty DataFrame if there is none yet."""
    store = TableStore(spark, output_dir)
    return (
        store.read(name)
        if name in store
        else spark.createDataFrame([], to_ddl(OUTPUT_SCHEMAS[name]))
    )
