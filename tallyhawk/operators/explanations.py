"""Plain-language explanations of queued invoices, grounded in their fields, reasons and vendor history."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, when

from tallyhawk.functions import prompts, replies
from tallyhawk.functions.grounding import check_grounding
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.review import QUEUE_LENGTH, get_queue_head, rank_queue
from tallyhawk.operators.vendor_history import (
    attach_vendor_history,
    filter_history_by_vendors,
)
from tallyhawk.session import run_concurrently
from tallyhawk.sources.chat_backends import ChatBackend
from tallyhawk.sources.chat_service import CallResult
from tallyhawk.sources.scratch import materialize

log = logging.getLogger(__name__)

BACKEND_DOWN = "backend_down"
BACKEND_DOWN_NOTICE = "(služba pro vysvětlení neodpovídá)"


def build_requests(
    queue_df: DataFrame,
    history: DataFrame | None = None,
    settings: prompts.ChatSettings = prompts.ChatSettings(),
    digests: DataFrame | None = None,
) -> DataFrame:
    """Add the `user_message` and `request_body` columns.

    If `history` is given, also add the vendor summary columns and append their text to the message. The summaries
    come from the precomputed vendor `digests` when provided.
    """
    message = prompts.build_invoice_message(queue_df.columns)
    if history is not None:
        vendor_history_df = (
            materialize(filter_history_by_vendors(history, queue_df))
            if digests is None
            else history
        )
        queue_df = attach_vendor_history(queue_df, vendor_history_df, digests)
        message = concat_ws("\n", message, prompts.build_vendor_context())
    messages_df = queue_df.withColumn("user_message", message)
    return messages_df.withColumn(
        "request_body", prompts.request_body(col("user_message"), settings)
    )


def explain_requests(requests_df: DataFrame, backend: ChatBackend) -> DataFrame:
    """Send the requests to the backend and add `status`, `explanation` and any backend-specific columns.

    A failed call yields a fallback message instead of raising, with `failure_cause` and `failure_detail` taken from
    that same call.
    """
    return (
        backend.answer(requests_df)
        .withColumn("content", replies.extract_reply_content())
        .withColumn("text", replies.extract_reply_text())
        .withColumns(
            {"status": replies.reply_status(), "failure_cause": replies.failure_cause()}
        )
        .withColumns(
            {
                "failure_detail": replies.failure_detail(),
                "explanation": replies.text_or_fallback(),
            }
        )
        .drop(*CallResult._fields, "content", "text")
    )


def filter_failed_calls(explained_df: DataFrame) -> DataFrame:
    """Return the rows that have a fallback message instead of an explanation."""
    return _filter_without_pushdown(explained_df, col("status") != "ok")


def filter_successful_calls(explained_df: DataFrame) -> DataFrame:
    """Return the rows that have a model-generated explanation."""
    return _filter_without_pushdown(explained_df, col("status") == "ok")


def check_explanations(explained_df: DataFrame) -> DataFrame:
    """Add the `check_grounding` fields as columns. Requires `explanation` and the `user_message` that prompted it."""
    return explained_df.select("*", inline(array(check_grounding())))


def explain_rows(
    queue_df: DataFrame,
    history: DataFrame | None,
    backend: ChatBackend | None,
    digests: DataFrame | None = None,
) -> DataFrame:
    """Request an explanation for every row. If the backend is missing or down, all rows get `BACKEND_DOWN_NOTICE`."""
    return _explain(queue_df, history, _get_available_backend(backend), digests)


def explain_with_template_fallback(
    queue_df: DataFrame, history: DataFrame, backend: ChatBackend | None
) -> DataFrame:
    """Run `explain_rows`, falling back to a templated summary for rows that the model did not explain.

    `written_by` is "model" or "template", and `status` still reports the outcome of the request.
    """
    is_success = col("status") == "ok"
    return explain_rows(queue_df, history, backend).withColumns(
        {
            "written_by": when(is_success, "model").otherwise("template"),
            "explanation": when(is_success, col("explanation")).otherwise(
                prompts.build_template_summary()
            ),
        }
    )


def explain_queue(
    queue_df: DataFrame,
    history: DataFrame | None,
    backend: ChatBackend | None,
    per: Sequence[str] = (),
    top_n: int = QUEUE_LENGTH,
) -> DataFrame:
    """Rank every row of each queue and explain the first `top_n`. Only those rows are sent to the backend.

    If `history` is given, they also get their vendor's invoice count as `history_count`. The remaining rows get an
    empty `explanation`. If the backend is unavailable, every row gets `BACKEND_DOWN_NOTICE` instead.
    """
    backend = _get_available_backend(backend)
    join_keys = [*per, "invoice_id"]
    ranked_df, explained_df = run_concurrently(
        queue_df.sparkSession,
        lambda: rank_queue(queue_df, per),
        lambda: _explain(
            materialize(get_queue_head(queue_df, per, top_n)), history, backend
        ),
    )
    lookup_df = explained_df.selectExpr(
        *join_keys,
        *([] if history is None else ["n_invoices AS history_count"]),
        "explanation"
    )
    return join_lookup(ranked_df, lookup_df, join_keys).fillna(
        {"explanation": BACKEND_DOWN_NOTICE if backend is None else ""}
    )


def with_grounding(explained_df: DataFrame) -> DataFrame:
    """Add the `check_grounding` struct as `grounding`. It is null for rows that the model did not explain."""
    return explained_df.withColumn(
        "grounding", when(col("status") == "ok", check_grounding())
    )


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter with a generator expression to block predicate pushdown, which would parse each reply several times."""
    return df.select(inline(when(condition, array(struct("*")))))


def _get_available_backend(backend: ChatBackend | None) -> ChatBackend | None:
    if backend is None or backend.is_up():
        return backend
    log.warning("the chat service does not answer, so nothing will be explained by it")
    return None


def _explain(
    queue_df: DataFrame,
    history: DataFrame | None,
    backend: ChatBackend | None,
    digests: DataFrame | None = None,
) -> DataFrame:
    if backend is None:
        return build_requests(queue_df, history, digests=digests).withColumns(
            {
                "status": lit(BACKEND_DOWN),
                "failure_cause": lit("no_reply"),
                "failure_detail": lit("no service answers"),
                "explanation": lit(BACKEND_DOWN_NOTICE),
            }
        )
    requests_df = build_requests(queue_df, history, backend.settings, digests)
    # A backend may read the requests twice, so materialize them to avoid recomputing the history summary.
    return explain_requests(
        requests_df if history is None else materialize(requests_df), backend
    )
