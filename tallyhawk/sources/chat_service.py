"""Calls to a live chat service, made from inside tasks."""

import http.client
import json
import logging
import queue
import re
import sys
import threading
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import cloudpickle

# This module travels with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a JSON request body and a time limit in seconds, and returns the reply's body. It should raise
# `ConnectionError` if the service cannot be reached.
SendFn = Callable[[str, float], str]

REDACTED = "[redacted]"
# Where an error message may quote a credential: in a URL, after an authorization scheme, or as a named value.
_CREDENTIAL_PATTERNS = (
    r"(://)[^/\s]+(?=@)",
    r"(?i)\b((?:bearer|basic)\s+)[\w.~+/=-]+",
    r"""(?i)((?:token|key|secret|password|signature|authorization)["']?\s*[=:]\s*["']?(?:token\s+)?)[^\s"'&,;]+""",
)


class CallResult(NamedTuple):
    """What became of a call: its `transport` status, and the reply's `body` or its `error`'s kind and message."""

    transport: str
    body: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class HttpChatService:
    """A service with the common chat-completions HTTP interface, under a base URL such as `https://host/v1`."""

    base_url: str
    api_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(
                "the chat service's URL must start with http:// or https://"
            )

    def send(self, request_body: str, timeout: float) -> str:
        """Post one request and return the body of the reply. An error reply that quotes the key loses it."""
        body = self._fetch("chat/completions", request_body.encode(), timeout)
        return body if '"choices"' in body else self._without_key(body)

    def probe(self, timeout: float) -> bool:
        """Whether the service answers a request for its models."""
        try:
            self._fetch("models", None, timeout)
        except (OSError, http.client.HTTPException) as error:
            logging.getLogger(__name__).warning(
                "the chat service failed its probe: %s", error
            )
            return False
        return True

    def _fetch(self, resource: str, payload: bytes | None, timeout: float) -> str:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{resource}", payload
        )
        request.add_header("Content-Type", "application/json")
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            raise ConnectionError(
                self._without_key(f"{error}{_extract_error_message(error)}")
            ) from error
        except urllib.error.URLError as error:
            raise ConnectionError(self._without_key(str(error))) from error

    def _without_key(self, text: str) -> str:
        return text.replace(self.api_key, REDACTED) if self.api_key else text


def send_sequentially(
    send: SendFn, request_bodies: Iterable[str], timeout: float
) -> Iterator[CallResult]:
    """Yield the outcome of each request, with one call in flight at most. It never raises.

    A call that overruns its time is given up, but it keeps its place until it returns: later requests wait for it,
    and time out in their turn if it still has not.
    """
    in_flight = threading.Lock()

    def call(request_body: str, outcome: queue.SimpleQueue) -> None:
        try:
            outcome.put(_try_send(send, request_body, timeout))
        finally:
            in_flight.release()

    for request_body in request_bodies:
        if not in_flight.acquire(timeout=timeout):
            yield CallResult("timeout", error="an earlier call was still running")
            continue
        outcome = queue.SimpleQueue()
        threading.Thread(target=call, args=(request_body, outcome), daemon=True).start()
        try:
            yield outcome.get(timeout=timeout)
        except queue.Empty:
            yield CallResult("timeout", error=f"no reply within {timeout} seconds")


def _extract_error_message(refusal: urllib.error.HTTPError) -> str:
    """The `error.message` in the body of a refusal, in brackets, if it has one."""
    try:
        return f" ({json.load(refusal)['error']['message']})"
    except (OSError, http.client.HTTPException, ValueError, LookupError, TypeError):
        return ""


def _try_send(send: SendFn, request_body: str, timeout: float) -> CallResult:
    try:
        return CallResult(
            "ok", send(request_body, timeout).encode(errors="replace").decode()
        )
    except TimeoutError as error:
        return _build_error_result("timeout", error)
    except ConnectionError as error:
        return _build_error_result("unreachable", error)
    except Exception as error:
        return _build_error_result("error", error)


def _build_error_result(transport: str, error: Exception) -> CallResult:
    message = str(error).encode(errors="replace").decode()
    for pattern in _CREDENTIAL_PATTERNS:
        message = re.sub(pattern, rf"\1{REDACTED}", message)
    return CallResult(transport, error=f"{type(error).__name__}: {message}")
