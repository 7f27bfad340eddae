"""The stored invoice history, used for subsequent training runs and vendor context."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.schemas import BATCH, INVOICE
from tallyhawk.sources.ledgers import HISTORY
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert


def merge_batches(
    batches: DataFrame, history_dir: str, opening_ledger: DataFrame | None = None
) -> DataFrame:
    """Upsert batches into the history by invoice id and return the stored table.

    The row from the latest batch replaces the entire stored row, so merges are order-independent and idempotent.
    If no history exists yet, it is initialised from `opening_ledger` with a null `batch_date`.
    """
    store = TableStore(batches.sparkSession, history_dir)
    updates = get_latest_rows(batches.select(*BATCH), ["invoice_id"], ["batch_date"])
    initial_history = (
        None if opening_ledger is None else _with_null_batch_date(opening_ledger)
    )
    merged = upsert(store, HISTORY, updates, ["batch_date"], initial_history)
    store.commit()
    return merged


def merge_ledger_and_batches(
    ledger: DataFrame, batches: DataFrame, history_dir: str
) -> DataFrame:
    """Like `merge_batches`, but also upsert the ledger's new and corrected invoices into an existing history.

    Batch rows still take priority over ledger rows. An unchanged ledger causes no write.
    """
    store = TableStore(ledger.sparkSession, history_dir)
    if HISTORY in store:
        upsert(store, HISTORY, _with_null_batch_date(ledger), ["batch_date"])
        store.commit()
    return merge_batches(batches, history_dir, ledger)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the history as of the last committed merge."""
    return TableStore(spark, history_dir).read(HISTORY)


def _with_null_batch_date(ledger: DataFrame) -> DataFrame:
    return ledger.select(*INVOICE, lit(None).cast("date").alias("batch_date"))
