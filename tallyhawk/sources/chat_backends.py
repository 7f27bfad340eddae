"""Chat backends for explanations: call a live service, or replay recorded replies from a table."""

import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhawk.functions.prompts import ChatSettings
from tallyhawk.operators.joins import prefilter_by_keys
from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.schemas import TABLES
from tallyhawk.sources.chat_service import (
    HttpChatService,
    CallResult,
    SendFn,
    send_sequentially,
)
from tallyhawk.sources.reply_log import fetch_replies_in_chunks
from tallyhawk.sources.scratch import new_scratch_path

ENDPOINT_SETTING = "spark.tallyhawk.chat.endpoint"
MODEL_SETTING = "spark.tallyhawk.chat.model"
MAX_IN_FLIGHT_SETTING = "spark.tallyhawk.chat.maxInFlight"
TIMEOUT_SETTING = "spark.tallyhawk.chat.timeoutSeconds"
CHUNK_SETTING = "spark.tallyhawk.chat.callsPerChunk"
REPLIES_SETTING = "spark.tallyhawk.chat.repliesDir"
# Spark redacts settings with "token" in their name from its logs.
TOKEN_SETTING = "spark.tallyhawk.chat.token"


class ChatBackend(Protocol):
    """Interface for fetching replies to a DataFrame of chat requests."""

    settings: ChatSettings

    def is_up(self) -> bool:
        """Return whether the backend is available."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the `CallResult` fields to rows with an `invoice_id` and a `request_body`, preserving every row."""


@dataclass(frozen=True)
class ReplayChatBackend:
    """Replays each invoice's latest reply, with its `reply_id`. An invoice without one gets a null `transport`."""

    replies: DataFrame
    settings: ChatSettings = ChatSettings()

    def is_up(self) -> bool:
        """Return True, since recorded replies are always available."""
        return True

    def answer(self, requests: DataFrame) -> DataFrame:
        """Left join the latest replies. For a small request set, replies are filtered by invoice before any shuffle."""
        replies = prefilter_by_keys(
            self.replies.select(*TABLES["chat_replies"]), requests, ["invoice_id"]
        )
        latest_replies = get_latest_rows(replies, ["invoice_id"], ["reply_id"])
        return requests.join(latest_replies, "invoice_id", "left").selectExpr(
            "*", "nullif(transport, 'ok') AS error"
        )


@dataclass(frozen=True)
class LiveChatBackend:
    """Sends each request through `send`, with at most `max_in_flight` concurrent calls across the cluster.

    Replies are committed to `replies_dir` every `calls_per_chunk` calls so that later runs can reuse them. If no
    directory is set, they are kept only for the lifetime of the application.
    """

    send: SendFn
    probe: Callable[[float], bool] | None = None
    settings: ChatSettings = ChatSettings()
    max_in_flight: int = 5
    timeout: float = 60.0
    calls_per_chunk: int = 250
    replies_dir: str | None = None

    def is_up(self) -> bool:
        """Check availability with `probe`, or if there is none, with a test request that contains no invoice data."""
        if self.probe is not None:
            return self.probe(self.timeout)
        request = {
            "model": self.settings.model,
            "messages": [{"role": "user", "content": "OK?"}],
            "max_tokens": 1,
        }
        (result,) = send_sequentially(self.send, [json.dumps(request)], self.timeout)
        return result.transport not in ("unreachable", "timeout")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Eagerly send the pending requests. Reusing the returned DataFrame does not repeat any calls."""
        replies_dir = self.replies_dir or new_scratch_path(
            requests.sparkSession, "replies"
        )
        return fetch_replies_in_chunks(
            requests, replies_dir, self._call, self.calls_per_chunk
        )

    def _call(self, requests: DataFrame) -> DataFrame:
        """Send requests sequentially within each of `max_in_flight` partitions."""
        send, timeout = self.send, self.timeout

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            request_batches, output_batches = itertools.tee(batches)
            bodies = (
                body
                for batch in request_batches
                for body in batch["request_body"].to_pylist()
            )
            replies = send_sequentially(send, bodies, timeout)
            for batch in output_batches:
                results = list(itertools.islice(replies, len(batch)))
                for name in CallResult._fields:
                    batch = batch.append_column(
                        name,
                        pa.array(
                            [getattr(result, name) for result in results], pa.string()
                        ),
                    )
                yield batch

        schema = StructType(
            [
                *requests.schema,
                *(StructField(name, StringType()) for name in CallResult._fields),
            ]
        )
        return requests.repartition(self.max_in_flight).mapInArrow(
            send_partition, schema
        )


def configured_backend(
    spark: SparkSession, default_replies_dir: str | None = None
) -> LiveChatBackend | None:
    """Build an HTTP backend from the `spark.tallyhawk.chat.*` settings, or return None if no endpoint is set."""
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if not endpoint:
        return None
    service = HttpChatService(endpoint, spark.conf.get(TOKEN_SETTING, None))
    return LiveChatBackend(
        service.send,
        service.probe,
        ChatSettings(spark.conf.get(MODEL_SETTING, ChatSettings.model)),
        max_in_flight=int(
            spark.conf.get(MAX_IN_FLIGHT_SETTING, str(LiveChatBackend.max_in_flight))
        ),
        timeout=float(spark.conf.get(TIMEOUT_SETTING, str(LiveChatBackend.timeout))),
        calls_per_chunk=int(
            spark.conf.get(CHUNK_SETTING, str(LiveChatBackend.calls_per_chunk))
        ),
        replies_dir=spark.conf.get(REPLIES_SETTING, None) or default_replies_dir,
    )
