"""Streaming jobs for nightly scoring and for updating the standing review queue from the scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.functions.reasons import reason_text
from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.operators.review import QUEUE_LENGTH, update_queue_head, get_queue_head
from tallyhawk.operators.scoring import Bundle, score_invoices
from tallyhawk.schemas import QUEUE, to_ddl
from tallyhawk.sources.files import Folder
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert
from tallyhawk.streaming.csv_landing import BatchSource, CsvLanding
from tallyhawk.streaming.landing import PROGRESS, update_store

SCORES = {"batch_date": "date", **QUEUE, "is_flagged": "int"}
# Number of extra ranked rows kept below the queue cutoff to replace rows that drop out.
QUEUE_RESERVE = 500


def score_arrivals(batches: BatchSource, output_dir: str, bundle: Bundle) -> None:
    """Score each pending batch file exactly once and append the results to the output.

    The stream is stateless and has no watermark, so a back-dated invoice is scored like any other. For raw CSV input,
    scores are committed together with the quarantined records and rejected files.
    """

    def score_batch(invoices: DataFrame) -> DataFrame:
        return (
            score_invoices(invoices, bundle)
            .withColumn("reason", reason_text())
            .select(*SCORES)
        )

    if isinstance(batches, CsvLanding):
        batches.feed(
            output_dir,
            lambda store, batch: store.append_part(
                "scores", score_batch(batch.invoices)
            ),
        )
    else:
        writer = score_batch(batches).writeStream.option(
            "checkpointLocation", f"{output_dir}/{PROGRESS}"
        )
        writer.trigger(availableNow=True).start(
            f"{output_dir}/scores", format="parquet"
        ).awaitTermination()


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all scores committed by `score_arrivals`."""
    if Folder(spark, output_dir).exists("scores"):
        return spark.read.schema(to_ddl(SCORES)).parquet(f"{output_dir}/scores")
    store = TableStore(spark, output_dir)
    return (
        store.read("scores")
        if "scores" in store
        else spark.createDataFrame([], to_ddl(SCORES))
    )


def refresh_standing_queue(
    runs: DataFrame, store_dir: str, length: int = QUEUE_LENGTH
) -> None:
    """Ingest pending scoring runs and store the updated `queue` after each micro-batch.

    `latest` holds every invoice's latest row, not just the queued ones, so a rescored invoice that drops out can be
    replaced. Incoming rows are ranked only against `contenders`, which holds the queue and its reserve. `latest` is
    fully rescanned only when too few candidates remain to fill the queue.
    """
    max_candidates = length + QUEUE_RESERVE

    def update(store: TableStore, batch_df: DataFrame) -> None:
        latest = upsert(
            store,
            "latest",
            get_latest_rows(batch_df, ["invoice_id"], ["run_date"]),
            ["run_date"],
        )
        candidates = store.get("contenders")
        if candidates is not None:
            changed_rows = KeyedTable(store, "latest").rows_for(batch_df)
            candidates = store.replace(
                "contenders",
                update_queue_head(candidates, changed_rows, max_candidates),
            )
        if candidates is None or candidates.count() < length:
            candidates = store.replace(
                "contenders",
                get_queue_head(latest, length=max_candidates).select(
                    "rank", *batch_df.columns
                ),
            )
        store.replace("queue", candidates.filter(f"rank <= {length}").orderBy("rank"))

    update_store(runs.select("run_date", *QUEUE), store_dir, update)
