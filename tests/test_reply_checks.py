"""Tests for classifying failed calls and validating explanations against prompts. Replies and credentials are fake."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tallyhawk.operators.explanations import (
    check_explanations,
    explain_rows,
    filter_failed_calls,
)
from tallyhawk.schemas import TABLES, to_ddl
from tallyhawk.sources.chat_backends import ReplayChatBackend
from tallyhawk.sources.chat_service import send_sequentially
from tests.support import queue

WHOLE_BODY = object()


def answer(content, **extra_fields):
    return json.dumps({"choices": [{"message": {"content": content}}], **extra_fields})


def test_failed_calls_report_cause_and_detail(spark):
    cases = [
        ("OK", answer("fine"), "transport", "OK"),
        ("ok", None, "no_body", None),
        ("ok", "", "invalid_json", WHOLE_BODY),
        ("ok", "{'error': {'message': 'x'}}", "invalid_json", WHOLE_BODY),
        ("ok", '{"error": {"message": "x"}} more', "invalid_json", WHOLE_BODY),
        (
            "ok",
            '{"error": {"message": " Kv\\u00f3ta\\n"}}',
            "service_error",
            " Kvóta\n",
        ),
        (
            "ok",
            '{"error": {"message": "first", "message": "last"}}',
            "service_error",
            "last",
        ),
        ("ok", '{"error": {"message": 429}}', "no_content", WHOLE_BODY),
        ("ok", '{"error": {"message": "first"}, "error": 7}', "no_content", WHOLE_BODY),
        (
            "ok",
            '{"choices": [{"message": {"content": "first"}}], "choices": 7}',
            "no_content",
            WHOLE_BODY,
        ),
        ("ok", "null", "no_content", WHOLE_BODY),
        ("ok", answer(None, error={"message": "x"}), "not_text", WHOLE_BODY),
        (
            "ok",
            '{"id": 1, "id": 2, "choices": [{"message": {"content": null}}]}',
            "not_text",
            WHOLE_BODY,
        ),
        (
            "ok",
            '{"choices": [{"message": {"content": {"a": 1, "a": 2}}}]}',
            "not_text",
            WHOLE_BODY,
        ),
        (
            "ok",
            '{"choices": [{"message": {"content": "first", "content": " "}}, 3]}',
            "blank",
            None,
        ),
    ]
    replies = [
        (i + 1, f"I{i:03d}", transport, body)
        for i, (transport, body, _, _) in enumerate(cases)
    ]
    extra_replies = [
        replies[0],
        (0, "I001", "ok", answer("earlier")),
        (99, "answered", "ok", answer("fine")),
    ]
    backend = ReplayChatBackend(
        spark.createDataFrame(replies + extra_replies, to_ddl(TABLES["chat_replies"]))
    )
    queue_df = queue(
        spark,
        [{}] * len(cases) + [{"invoice_id": "answered"}, {"invoice_id": "unheard"}],
    )
    failed_df = filter_failed_calls(explain_rows(queue_df, None, backend)).orderBy(
        "invoice_id"
    )
    assert [
        tuple(row)
        for row in failed_df.select(
            "reply_id", "failure_cause", "failure_detail"
        ).collect()
    ] == [
        *(
            (i, cause, body if detail is WHOLE_BODY else detail)
            for i, (_, body, cause, detail) in enumerate(cases, 1)
        ),
        (None, "no_reply", None),
    ]


@pytest.mark.parametrize(
    "quoted",
    [
        "Authorization: Bearer s3cr3t",
        "{'Authorization': 'Basic s3cr3t=='}",
        "https://clerk:s3cr3t@chat.invalid/v1",
        "https://chat.invalid/v1?api_key=s3cr3t&v=1",
        '{"password": "s3cr3t"}',
    ],
)
def test_error_keeps_type_and_message_but_redacts_credentials(quoted):
    def failing_send(request_body, timeout):
        raise PermissionError(f"401 for {quoted} today")

    (result,) = send_sequentially(failing_send, ["{}"], 5)
    assert (
        re.fullmatch("PermissionError: 401 for .* today", result.error)
        and "s3cr3t" not in result.error
    )


def run_explanation_checks(spark, pairs):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        ["i", "explanation", "user_message"],
    )
    return (
        check_explanations(df)
        .orderBy("i")
        .select("n_numbers", "unsupported", "n_sentences", "passes")
        .collect()
    )


def test_explanations_are_validated_against_prompt_constraints(spark):
    prompt = "INV-007 of 2025-03-04, amount 249999.96, usually 12 500 Kč, score -0.125"
    cases = {
        "Faktura 7 na 250 000 Kč, obvykle 12500,00.": (3, [], 1, True),
        "Skóre 0,13, ne 0.12 ani 0.12.": (3, ["0.12", "0.12"], 1, False),
        "Dne 4. 3. 2025 za 249 999 Kč.": (4, ["249 999"], 1, False),
        "7 2025 a 12\xa0500": (4, ["12", "500"], 1, False),
        "Ano. Čtu?\xa0 Živě! malé.Bez mezery": (0, [], 3, True),
        "A. B. C. D.": (0, [], 4, False),
        "Dva\nřádky": (0, [], 1, False),
    }
    assert run_explanation_checks(spark, [(text, prompt) for text in cases]) == list(
        cases.values()
    )


def test_rounding_is_exact_at_arbitrary_precision(spark):
    rng = random.Random(7)
    decimal_context = Context(prec=200, rounding=ROUND_HALF_UP)

    def generate_digits():
        return "".join(rng.choices("0459999", k=rng.choice([1, 2, 3, 45])))

    pairs, expected = [], []
    for _ in range(300):
        prompt_number = f"{generate_digits()}.{generate_digits()}"
        unit = Decimal(1).scaleb(-rng.choice([0, 1, 2, 44]))
        rounded = decimal_context.quantize(Decimal(prompt_number), unit)
        off_by_one = f"{decimal_context.add(rounded, unit):f}"
        pairs.append((f"{rounded:f}; {off_by_one}", prompt_number))
        expected.append([off_by_one])
    assert [row.unsupported for row in run_explanation_checks(spark, pairs)] == expected
