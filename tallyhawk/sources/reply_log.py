"""A persistent cache of chat service replies, keyed by request, that avoids repeating slow, paid calls."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2

from tallyhawk.functions import replies
from tallyhawk.operators.joins import join_skewed, prefilter_by_keys
from tallyhawk.operators.ordering import get_latest_rows, number_rows
from tallyhawk.sources.chat_service import CallResult
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)

REPLIES = "replies"
# Each chunk adds a folder. At this many folders, they are compacted into one.
MAX_FOLDERS = 256


def fetch_replies_in_chunks(
    requests_df: DataFrame,
    store_dir: str,
    call_service: Callable[[DataFrame], DataFrame],
    chunk_size: int,
) -> DataFrame:
    """Add the `CallResult` fields to each row, calling the service only if `request_body` has no usable cached reply.

    Duplicate requests are sent once. Each chunk is committed before the next starts, so an interruption or a lost task
    repeats at most `chunk_size` calls. Failures are also logged, and a later run retries those requests.
    """
    store = TableStore(requests_df.sparkSession, store_dir)
    keyed_df = materialize(
        requests_df.withColumn("request_key", sha2("request_body", 256))
    )
    pending_df = keyed_df.select("request_key", "request_body").distinct()
    if REPLIES in store:
        cached_replies_df = prefilter_by_keys(
            store.read(REPLIES).filter("is_usable"), keyed_df, ["request_key"]
        )
        pending_df = pending_df.join(cached_replies_df, "request_key", "left_anti")
    # Materialize in sorted order, so that the scan for one chunk skips the others.
    numbered_df = materialize(number_rows(pending_df, [], ["request_key"], "call_no"))

    n_chunks = max(
        math.ceil(numbered_df.count() / chunk_size), int(REPLIES not in store)
    )
    for chunk_no in range(n_chunks):
        chunk_df = numbered_df.filter(
            col("call_no").between(
                chunk_no * chunk_size + 1, (chunk_no + 1) * chunk_size
            )
        )
        store.append_part(
            REPLIES, _build_log_entries(call_service(chunk_df), store.version + 1)
        )
        store.commit()
        log.info(
            "stored the replies of chunk %d of %d in %s",
            chunk_no + 1,
            n_chunks,
            store_dir,
        )
        if len(store.paths(REPLIES)) >= MAX_FOLDERS:
            store.compact()

    latest_df = get_latest_rows(
        prefilter_by_keys(store.read(REPLIES), keyed_df, ["request_key"]),
        ["request_key"],
        ["commit_no"],
    )
    results_df = latest_df.select("request_key", *CallResult._fields)
    return join_skewed(keyed_df, results_df, ["request_key"]).drop("request_key")


def _build_log_entries(results_df: DataFrame, commit_no: int) -> DataFrame:
    parsed_df = results_df.withColumn(
        "content", replies.extract_reply_content()
    ).withColumn("text", replies.extract_reply_text())
    is_usable = (replies.reply_status() == "ok").alias("is_usable")
    return parsed_df.select(
        "request_key", *CallResult._fields, is_usable, lit(commit_no).alias("commit_no")
    )
