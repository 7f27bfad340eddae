"""Tests for chat requests and response handling. All services, API keys and responses are fake."""

import io
import json
import time
import urllib.error
import urllib.request
import uuid

from tallyhawk.functions.prompts import SYSTEM_MESSAGE
from tallyhawk.functions.replies import FALLBACK_MESSAGES
from tallyhawk.operators import explanations
from tallyhawk.queries.explanations import (
    generated_explanations,
    grounded_chat_requests,
)
from tallyhawk.queries.explanations_sql import GROUNDED_MESSAGES
from tallyhawk.schemas import INVOICE, SCORED_QUEUE
from tallyhawk.session import overridden
from tallyhawk.sources import chat_backends
from tallyhawk.sources.chat_backends import LiveChatBackend, ReplayChatBackend
from tallyhawk.sources.chat_service import HttpChatService, send_sequentially
from tallyhawk.sources.tables import read_table
from tests.support import assert_matches_sql, collect_column, invoices, queue


def make_fake_service(call_log_dir):
    """Return a fake send function whose behaviour depends on the vendor name, logging call start and end times to a directory."""

    def send(request_body, timeout):
        start = time.time()
        message = json.loads(request_body)["messages"][1]["content"]
        vendor = message.partition("vendor: ")[2].partition("\n")[0]
        time.sleep(0.02)
        (call_log_dir / uuid.uuid4().hex).write_text(json.dumps([start, time.time()]))
        if vendor in ("refuse", "crash"):
            raise ConnectionRefusedError if vendor == "refuse" else KeyError(vendor)
        content = {"blank": " \n", "null": None}.get(vendor, f" About {vendor}. ")
        return (
            "<html>"
            if vendor == "garble"
            else json.dumps({"choices": [{"message": {"content": content}}]})
        )

    return send


def test_each_failure_gets_its_fallback_message_without_dropping_rows(spark, tmp_path):
    status_by_vendor = {
        "Acme": "ok",
        "refuse": "unreachable",
        "crash": "failed",
        "null": "failed",
        "garble": "malformed",
        "blank": "empty",
    }
    queue_df = queue(spark, [{"vendor": vendor} for vendor in status_by_vendor])
    explained_df = explanations.explain_rows(
        queue_df, None, LiveChatBackend(make_fake_service(tmp_path))
    )
    assert collect_column(explained_df, "status") == list(status_by_vendor.values())
    assert collect_column(explained_df, "explanation") == [
        FALLBACK_MESSAGES.get(status, "About Acme.")
        for status in status_by_vendor.values()
    ]
    assert collect_column(explained_df, "failure_cause") == [
        None,
        "transport",
        "transport",
        "not_text",
        "invalid_json",
        "blank",
    ]
    assert collect_column(explained_df, "failure_detail")[:3] == [
        None,
        "ConnectionRefusedError: ",
        "KeyError: 'crash'",
    ]
    assert len(list(tmp_path.iterdir())) == len(status_by_vendor)


def test_only_top_ranked_rows_are_sent_within_concurrency_limit(spark, tmp_path):
    queue_df = queue(spark, [{"anomaly_score": i / 100} for i in range(60)])
    backend = LiveChatBackend(make_fake_service(tmp_path), max_in_flight=2)
    explained_df = explanations.explain_queue(
        queue_df, invoices(spark, [{"invoice_id": "old"}]), backend, per=["run_date"]
    )
    assert (
        collect_column(explained_df, "explanation", order="rank")
        == ["About Acme."] * 25 + [""] * 35
    )
    assert (
        collect_column(explained_df, "history_count", order="rank")
        == [1] * 25 + [None] * 35
    )

    calls = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert len(calls) == 25
    assert (
        max(
            sum(start <= timestamp < end for start, end in calls)
            for timestamp, _ in calls
        )
        <= 2
    )


def test_failed_probe_gives_every_row_the_backend_down_notice(spark, tmp_path):
    backend = LiveChatBackend(make_fake_service(tmp_path), probe=lambda timeout: False)
    explained_df = explanations.explain_queue(
        queue(spark, [{}] * 4), None, backend, top_n=2
    )
    assert (
        collect_column(explained_df, "explanation")
        == [explanations.BACKEND_DOWN_NOTICE] * 4
    )
    assert list(tmp_path.iterdir()) == []


def test_timed_out_call_holds_its_concurrency_slot():
    in_flight, overlaps = [], []

    def send(seconds, timeout):
        overlaps.append(len(in_flight))
        in_flight.append(seconds)
        time.sleep(float(seconds))
        return in_flight.pop()

    outcomes = [
        outcome[:2]
        for outcome in send_sequentially(send, ["0", "1.25", "0", "0"], timeout=0.5)
    ]
    assert outcomes == [("ok", "0"), ("timeout", None), ("timeout", None), ("ok", "0")]
    assert overlaps == [0, 0, 0]


def test_http_service_posts_body_with_bearer_token(monkeypatch):
    sent_requests = []

    def urlopen(request, timeout):
        authorization = request.get_header("Authorization")
        sent_requests.append(
            (
                request.get_method(),
                request.full_url,
                request.data,
                authorization,
                timeout,
            )
        )
        return io.BytesIO("odpověď".encode())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    service = HttpChatService("https://chat.invalid/v1/", "made-up-key")
    assert service.send("{}", 3) == "odpověď" and service.probe(2)
    assert sent_requests == [
        (
            "POST",
            "https://chat.invalid/v1/chat/completions",
            b"{}",
            "Bearer made-up-key",
            3,
        ),
        ("GET", "https://chat.invalid/v1/models", None, "Bearer made-up-key", 2),
    ]
    assert "made-up-key" not in repr(service)


def test_unreachable_configured_backend_is_reported_down(spark, monkeypatch):
    def urlopen(request, timeout):
        raise urllib.error.URLError("no such host")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert chat_backends.configured_backend(spark) is None
    with overridden(
        spark,
        {
            chat_backends.ENDPOINT_SETTING: "https://chat.invalid",
            chat_backends.MODEL_SETTING: "m",
        },
    ):
        backend = chat_backends.configured_backend(spark)
    assert backend.settings.model == "m" and not backend.is_up()
    (outcome,) = send_sequentially(backend.send, ["{}"], 5)
    assert outcome[:2] == ("unreachable", None) and "no such host" in outcome.error


def test_authentication_failure_is_distinguishable_from_outage(monkeypatch):
    def urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 401, "Unauthorized", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    (outcome,) = send_sequentially(
        HttpChatService("https://chat.invalid", "made-up-key").send, ["{}"], 5
    )
    assert "401" in outcome.error and "made-up-key" not in outcome.error


def test_outage_is_detected_by_one_trial_request_when_backend_has_no_probe(spark):
    sent_requests = []

    def send(request_body, timeout):
        sent_requests.append(request_body)
        raise ConnectionRefusedError

    explained_df = explanations.explain_queue(
        queue(spark, [{}] * 4), None, LiveChatBackend(send), top_n=2
    )
    assert (
        collect_column(explained_df, "explanation")
        == [explanations.BACKEND_DOWN_NOTICE] * 4
    )
    assert len(sent_requests) == 1 and "Acme" not in sent_requests[0]


def test_reply_with_duplicate_keys_is_valid_json(spark):
    status_by_body = {
        '{"id":1,"id":2,"choices":[{"message":{"content":" hi "}}]}': "ok",
        '{"id":1,"id":2,"choices":[{"message":{"content":null}}]}': "failed",
        '{"id":1,"id":2,"choices":[{"message":{"content":7}}]}': "failed",
        '{"id":1,"id":2,"choices":[{"message":{}}]}': "malformed",
        '{"id":1,"id":2,"choices":[{"message":{"content":"hi"}}]} trailing': "malformed",
        """{'id':1,"choices":[{"message":{"content":"hi"}}]}""": "malformed",
    }
    rows = [(i, f"I{i:03d}", "ok", body) for i, body in enumerate(status_by_body)]
    replies_df = spark.createDataFrame(
        rows, "reply_id long, invoice_id string, transport string, body string"
    )
    explained_df = explanations.explain_rows(
        queue(spark, [{}] * len(rows)), None, ReplayChatBackend(replies_df)
    )
    assert collect_column(explained_df, "explanation") == [
        FALLBACK_MESSAGES.get(status, "hi") for status in status_by_body.values()
    ]


def test_user_message_includes_category_and_due_date_when_present(spark):
    row = {
        "amount_czk": 2.5e7,
        "po_number": "",
        "approver": None,
        "anomaly_score": -0.0004,
        "reason": " ;",
    }
    requests_df = explanations.build_requests(
        invoices(spark, [row], {**INVOICE, **SCORED_QUEUE})
    )
    assert requests_df.first().user_message.splitlines() == [
        "Faktura:",
        "  - invoice_id: I000",
        "  - vendor: Acme",
        "  - amount_czk: 25000000.0",
        "  - category: tools",
        "  - issued_on: 2025-03-04",
        "  - due_on: 2025-04-03",
        "Anomaly score: 0.000",
        "Důvodové kódy (deterministické):",
        "  - (žádné)",
    ]


def test_grounded_request_body_preserves_user_message(spark, any_scale, hostile_dir):
    requests_df = grounded_chat_requests(spark, hostile_dir)
    assert_matches_sql(requests_df.drop("request_body"), hostile_dir, GROUNDED_MESSAGES)
    for row in requests_df.collect():
        messages = [
            {"role": "system", "content": SYSTEM_MESSAGE},
            {"role": "user", "content": row.user_message},
        ]
        sampling_params = {"temperature": 0.2, "top_p": 0.9, "max_tokens": 220}
        assert json.loads(row.request_body) == {
            "model": "invoice-explainer",
            **sampling_params,
            "messages": messages,
        }


def test_falls_back_to_template_when_model_returns_no_explanation(spark, tmp_path):
    queue_df = queue(
        spark,
        [
            {},
            {"vendor": "crash", "anomaly_score": 0.1, "reason": "a; b; a"},
            {"vendor": "blank"},
        ],
    )
    history_df = invoices(
        spark, [{"invoice_id": "old", "vendor": "crash", "amount_czk": 1000.0}]
    )
    explained_df = explanations.explain_with_template_fallback(
        queue_df, history_df, LiveChatBackend(make_fake_service(tmp_path))
    )
    assert collect_column(explained_df, "written_by") == [
        "model",
        "template",
        "template",
    ]
    assert collect_column(explained_df, "explanation") == [
        "About Acme.",
        "Faktura I001 od dodavatele crash na 1 234 Kč má anomaly score 0.100. Důvody ke kontrole: a, b. "
        "Obvyklá částka dodavatele je 1 000 Kč (počet jeho faktur v historii: 1).",
        "Faktura I002 od dodavatele blank na 1 234 Kč má anomaly score ?. "
        "Dodavatel nemá v historii žádnou jinou fakturu.",
    ]


def test_explanations_are_attributed_to_template_when_no_backend_is_configured(
    spark, tiny_dir
):
    rows = generated_explanations(spark, tiny_dir).collect()
    assert {(row.status, row.written_by) for row in rows} == {
        (explanations.BACKEND_DOWN, "template")
    }
    assert all(row.invoice_id in row.explanation for row in rows)


def test_model_explains_every_queued_invoice(spark, tiny_dir, monkeypatch):
    def send(request_body, timeout):
        id_line = json.loads(request_body)["messages"][-1]["content"].splitlines()[1:2]
        return json.dumps({"choices": [{"message": {"content": "".join(id_line)}}]})

    monkeypatch.setattr(
        "tallyhawk.queries.explanations.configured_backend",
        lambda spark: LiveChatBackend(send),
    )
    rows = generated_explanations(spark, tiny_dir).collect()
    queued_keys = (
        read_table(spark, tiny_dir, "scored_queue")
        .select("run_date", "invoice_id")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(queued_keys)
    assert all(
        (row.written_by, row.explanation)
        == ("model", f"- invoice_id: {row.invoice_id}")
        for row in rows
    )
