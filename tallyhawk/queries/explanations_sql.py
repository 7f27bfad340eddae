"""DuckDB reference SQL for the queries in `explanations`."""

from tallyhawk.functions.prompts import SYSTEM_MESSAGE
from tallyhawk.queries.exports_sql import RANKED_QUEUES
from tallyhawk.queries.vendors_sql import build_vendor_summaries_sql


def _stripped(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _round_half_even(decimal: str) -> str:
    """Build a SQL expression that rounds to the nearest integer, with ties to even."""
    return f"if(abs({decimal}) % 2 = 0.5, trunc({decimal}), round({decimal}))::HUGEINT"


def _format_decimal(decimal: str, places: int) -> str:
    return f"({_round_half_even(f'({decimal} * {10**places})')}::DECIMAL(30, 0) * {10**-places})::VARCHAR"


def _format_whole_czk(amount: str) -> str:
    return f"coalesce(replace(format('{{:,}}', {_round_half_even(f'{amount}::VARCHAR::DECIMAL(30, 6)')}), ',', ' '), '?')"


_REASONS = f"[r FOR r IN [{_stripped('p')} FOR p IN string_split(coalesce(reason, ''), ';')] IF r != '']"

REASON_SPLIT = f"SELECT run_date, invoice_id, {_REASONS} AS reasons FROM scored_queue"

VENDOR_CONTEXT_TEXT = f"""
SELECT run_date, invoice_id, 'Historie dodavatele ' || coalesce(vendor, '?') || if(is_new_vendor,
    ': žádná předchozí faktura, dodavatel je nový.',
    concat_ws(chr(10),
        format(' (z {{}} předchozích faktur):', n_invoices),
        format('- typická částka: {{}} Kč (rozpětí {{}}–{{}} Kč, max {{}} Kč)', {_format_whole_czk("amount_median")},
               {_format_whole_czk("amount_p10")}, {_format_whole_czk("amount_p90")}, {_format_whole_czk("amount_max")}),
        format('- typická kategorie: {{}} ({{}}/{{}})', coalesce(typical_category, '?'), typical_category_count,
               n_invoices),
        format('- bez PO: {{}}/{{}}', missing_po_count, n_invoices),
        format('- o víkendu: {{}}/{{}}', weekend_count, n_invoices),
        format('- kulaté částky (≥ 10 000): {{}}/{{}}', round_sum_count, n_invoices),
        '- poslední faktura: ' || coalesce(last_seen::VARCHAR, '?'),
        CASE WHEN multiple_of_median >= 2 OR multiple_of_median <= 0.5
             THEN '- aktuální faktura je **' || {_format_decimal("multiple_of_median::VARCHAR::DECIMAL(30, 6)", 1)}
                  || '× nad/pod mediánem** jeho historie' END)) AS context
FROM scored_queue JOIN ({build_vendor_summaries_sql("scored_queue", "run_date")}) USING (run_date, invoice_id)
"""

_FIELD_BULLETS = ", ".join(
    f"'  - {name}: ' || nullif({name}::VARCHAR, '')"
    for name in (
        "invoice_id",
        "vendor",
        "amount_czk",
        "issued_on",
        "po_number",
        "approver",
    )
)
EXPLANATION_PROMPT = f"""
SELECT run_date, invoice_id, '{SYSTEM_MESSAGE}' AS system_message,
       concat_ws(chr(10), 'Faktura:', {_FIELD_BULLETS},
                 'Anomaly score: ' || {_format_decimal("coalesce(anomaly_score, 0)::VARCHAR::DECIMAL(32, 24)", 3)},
                 'Důvodové kódy (deterministické):',
                 array_to_string(['  - ' || r FOR r IN if(len(reasons) = 0, ['(žádné)'], reasons)], chr(10))
       ) AS user_message
FROM (SELECT *, {_REASONS} AS reasons FROM scored_queue)
"""

EXPLANATIONS_BY_INVOICE = f"""
WITH latest AS (
    SELECT invoice_id, transport, if(json_valid(body), body, '{{}}') AS json FROM chat_replies
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY reply_id DESC) = 1),
contents AS (
    SELECT *, json_type(json, '$.choices[0].message.content') AS kind,
           {_stripped("json_extract_string(json, '$.choices[0].message.content')")} AS text
    FROM latest)
SELECT invoice_id, unnest(CASE
    WHEN transport = 'unreachable' THEN {{status: 'unreachable', explanation: '(LLM nedostupné)'}}
    WHEN transport != 'ok' OR kind != 'VARCHAR' THEN {{status: 'failed', explanation: '(LLM selhalo)'}}
    WHEN kind IS NULL THEN {{status: 'malformed', explanation: '(LLM odpověď v neočekávaném tvaru)'}}
    WHEN text = '' THEN {{status: 'empty', explanation: '(prázdná odpověď)'}}
    ELSE {{status: 'ok', explanation: text}} END)
FROM contents
"""
EXPLANATION_OR_NO_REPLY = "coalesce(explanation, '(LLM nedostupné)')"
HISTORY_COUNT = "(SELECT count(*) FROM invoices h WHERE h.vendor = q.vendor AND h.invoice_id != q.invoice_id)"

EXPLAIN_BATCH = f"""
SELECT run_date, invoice_id, coalesce(status, 'unreachable') AS status, {EXPLANATION_OR_NO_REPLY} AS explanation
FROM scored_queue LEFT JOIN ({EXPLANATIONS_BY_INVOICE}) USING (invoice_id)
"""

EXPLAINED_QUEUE = f"""
SELECT run_date, invoice_id, rank, anomaly_score, if(rank <= 25, {HISTORY_COUNT}, NULL) AS history_count,
       if(rank <= 25, {EXPLANATION_OR_NO_REPLY}, '') AS explanation
FROM ({RANKED_QUEUES}) q LEFT JOIN ({EXPLANATIONS_BY_INVOICE}) USING (invoice_id)
"""

GROUNDED_MESSAGES = f"""
SELECT run_date, rank::INT AS rank, invoice_id, user_message || chr(10) || context AS user_message
FROM ({RANKED_QUEUES}) JOIN ({EXPLANATION_PROMPT}) USING (run_date, invoice_id)
JOIN ({VENDOR_CONTEXT_TEXT}) USING (run_date, invoice_id)
WHERE rank <= 25
"""

CHAT_FAILURE_CAUSES = f"""
WITH latest AS (
    SELECT *, if(json_valid(body), body, '{{}}') AS json, json_type(json, '$.choices[0].message.content') AS kind
    FROM chat_replies QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY reply_id DESC) = 1)
SELECT run_date, invoice_id, reply_id, status,
       CASE WHEN reply_id IS NULL THEN 'no_reply'
            WHEN transport != 'ok' THEN 'transport'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN kind IS NULL AND json_type(json, '$.error.message') = 'VARCHAR' THEN 'service_error'
            WHEN kind IS NULL THEN 'no_content'
            WHEN kind != 'VARCHAR' THEN 'not_text'
            ELSE 'blank' END AS cause,
       CASE WHEN cause = 'transport' THEN transport
            WHEN cause = 'service_error' THEN json_extract_string(json, '$.error.message')
            WHEN cause IN ('invalid_json', 'no_content', 'not_text') THEN body END AS detail
FROM ({EXPLAIN_BATCH}) LEFT JOIN latest USING (invoice_id) WHERE status != 'ok'
"""


def _extract_numbers(text: str) -> str:
    """Build a SQL expression that extracts all numbers from `text`.

    DuckDB has no regex lookahead, so a space before four or more digits is first replaced with `|`.
    """
    return rf"regexp_extract_all(regexp_replace({text}, ' (\d{{4}})', '|\1', 'g'), '\d+( \d{{3}})*([.,]\d+)?')"


def _parse_number(number: str) -> str:
    return f"try_cast(replace(replace({number}, ' ', ''), ',', '.') AS DECIMAL(38, 18))"


_ROUNDING_TOLERANCE = r"try_cast('0.' || repeat('0', length(regexp_extract(n, '[.,](\d+)', 1))) || '5' AS DECIMAL(38, 18))"
_DIFFERENCE = f"{_parse_number('p')} - {_parse_number('n')}"
_ROUNDS_TO_N = f"p = n OR ({_DIFFERENCE} >= -{_ROUNDING_TOLERANCE} AND {_DIFFERENCE} < {_ROUNDING_TOLERANCE})"

EXPLANATION_GROUNDING_CHECK = rf"""
WITH texts AS (
    SELECT run_date, invoice_id, explanation, {_extract_numbers("explanation")} AS stated,
           {_extract_numbers("user_message || chr(10) || context")} AS known
    FROM ({EXPLAIN_BATCH}) JOIN ({EXPLANATION_PROMPT}) USING (run_date, invoice_id)
    JOIN ({VENDOR_CONTEXT_TEXT}) USING (run_date, invoice_id)
    WHERE status = 'ok'),
counted AS (
    SELECT run_date, invoice_id, explanation, len(stated)::INT AS n_numbers,
           [n FOR n IN stated IF len([p FOR p IN known IF {_ROUNDS_TO_N}]) = 0] AS unsupported,
           (1 + len(regexp_extract_all(explanation, '[.!?][\pZ\t-\r\x85]+\p{{Lu}}')))::INT AS n_sentences
    FROM texts)
SELECT * EXCLUDE (explanation),
       len(unsupported) = 0 AND n_sentences <= 3 AND NOT contains(explanation, chr(10)) AS passes
FROM counted
"""
