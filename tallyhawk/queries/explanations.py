"""Queries that build prompts and explanations for scored review queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhawk.functions.prompts import SYSTEM_MESSAGE, build_vendor_context
from tallyhawk.functions.reasons import split_reasons
from tallyhawk.operators import explanations
from tallyhawk.operators.review import get_queue_head
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.operators.vendor_history import attach_vendor_history
from tallyhawk.schemas import QUEUE
from tallyhawk.sources.chat_backends import ReplayChatBackend, configured_backend
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.tables import read_table

ROW_KEY = ("run_date", "invoice_id")


def reason_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each queue row's reasons into a cleaned array."""
    return read_table(spark, data_dir, "scored_queue").select(
        *ROW_KEY, split_reasons().alias("reasons")
    )


def vendor_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each queue row's vendor history as grounding context for its explanation."""
    queue, ledger = (
        read_table(spark, data_dir, name) for name in ("scored_queue", "invoices")
    )
    summaries = attach_vendor_history(repartition_if_small(queue), ledger)
    return summaries.select(*ROW_KEY, build_vendor_context().alias("context"))


def explanation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages for each queue row, without vendor history."""
    requests = explanations.build_requests(
        repartition_if_small(read_table(spark, data_dir, "scored_queue"))
    )
    return requests.select(
        *ROW_KEY, lit(SYSTEM_MESSAGE).alias("system_message"), "user_message"
    )


def grounded_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete chat requests, with vendor history, for the top 25 rows of each queue."""
    top_rows = materialize(
        get_queue_head(read_table(spark, data_dir, "scored_queue"), ["run_date"])
    )
    requests = explanations.build_requests(
        top_rows, read_table(spark, data_dir, "invoices")
    )
    return requests.select(
        "run_date", "rank", "invoice_id", "user_message", "request_body"
    )


def explain_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an explanation or a failure message for each queue row, using the recorded replies."""
    return _replay_replies(spark, data_dir).select(*ROW_KEY, "status", "explanation")


def chat_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue rows whose chat call failed, with the cause: an outage, a refusal or a malformed reply."""
    failure_columns = (
        "reply_id",
        "status",
        "failure_cause AS cause",
        "failure_detail AS detail",
    )
    return explanations.filter_failed_calls(
        _replay_replies(spark, data_dir).selectExpr(*ROW_KEY, *failure_columns)
    )


def explanation_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded explanation is one short paragraph whose numbers all come from its prompt."""
    replayed = _replay_replies(spark, data_dir).select(
        "run_date", *QUEUE, "status", "explanation"
    )
    explained = repartition_if_small(
        materialize(explanations.filter_successful_calls(replayed))
    )
    checked = explanations.check_explanations(
        explanations.build_requests(explained, read_table(spark, data_dir, "invoices"))
    )
    return checked.select(*ROW_KEY, "n_numbers", "unsupported", "n_sentences", "passes")


def explained_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows in each queue and explain the top 25 using the recorded replies."""
    queue, ledger = (
        read_table(spark, data_dir, name) for name in ("scored_queue", "invoices")
    )
    backend = ReplayChatBackend(read_table(spark, data_dir, "chat_replies"))
    explained = explanations.explain_queue(queue, ledger, backend, per=["run_date"])
    return explained.select(
        *ROW_KEY, "rank", "anomaly_score", "history_count", "explanation"
    )


def generated_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each queued invoice in up to three sentences using the chat service at `spark.tallyhawk.chat.endpoint`.

    Falls back to a template with the same facts if no service is configured or the call fails. The `written_by` column
    records which was used.
    """
    queue, ledger = (
        read_table(spark, data_dir, name) for name in ("scored_queue", "invoices")
    )
    explained = explanations.explain_with_template_fallback(
        repartition_if_small(queue), ledger, configured_backend(spark)
    )
    return explained.select(
        *ROW_KEY, "user_message", "status", "failure_cause", "written_by", "explanation"
    )


def _replay_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    backend = ReplayChatBackend(read_table(spark, data_dir, "chat_replies"))
    return explanations.explain_rows(
        repartition_if_small(read_table(spark, data_dir, "scored_queue")), None, backend
    )
