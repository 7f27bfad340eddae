"""Landing directory sources, and the checkpoint and commit handling shared by the streaming jobs."""

import logging
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, unix_micros
from pyspark.sql.types import DateType

from tallyhawk.schemas import Schema, to_ddl
from tallyhawk.sources.files import Folder
from tallyhawk.sources.scratch import scratch_scope
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)

PROGRESS = "progress"

UpdateFn = Callable[[TableStore, DataFrame], object]


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory, oldest files first, with up to `files_per_batch` (default: all) per micro-batch."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def update_store(stream_df: DataFrame, store_dir: str, update: UpdateFn) -> None:
    """Call `update(store, batch_df)` for each pending micro-batch and commit its writes, then stop.

    The batch id is committed with the tables, so a batch that Spark replays after a restart is skipped. If the
    stream's checkpoint is lost, all files are redelivered, so `update` must be idempotent.

    State is kept in tables rather than in Spark's state store because no watermark can bound it: an invoice counts
    however far it is back-dated.
    """
    checkpoint_dir = f"{store_dir}/{PROGRESS}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, store_dir)
        query_id = Folder(batch_df.sparkSession, checkpoint_dir).read_json("metadata")[
            "id"
        ]
        batch_key = f"{query_id}/{batch_id}"
        if batch_key != store.notes.get("last_batch"):
            with scratch_scope(stream_df.sparkSession):
                update(store, batch_df)
            store.commit(last_batch=batch_key)
            log.info("took micro-batch %d into %s", batch_id, store_dir)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    arrival_col: str,
    landing_dir: str,
    run_job: Callable[[], None],
    n_runs: int = 2,
) -> None:
    """Backfill a streaming job by writing a stored table's rows, unchanged, to `landing_dir` in `arrival_col` order.

    The arrival time range is split into `n_runs` equal intervals. After each is written, `run_job` starts the job,
    which resumes from its checkpoint.
    """
    is_date = isinstance(df.schema[arrival_col].dataType, DateType)
    arrival_time = unix_date(arrival_col) if is_date else unix_micros(arrival_col)
    min_time, max_time = (
        bound or 0 for bound in df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    )
    for start, stop in pairwise(
        min_time + (max_time + 1 - min_time) * run // n_runs
        for run in range(n_runs + 1)
    ):
        df.filter((arrival_time >= start) & (arrival_time < stop)).write.mode(
            "append"
        ).parquet(landing_dir)
        run_job()
