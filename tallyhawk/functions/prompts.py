"""Czech prompts that ask a chat model to explain an invoice in the review queue."""

from collections.abc import Collection
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    size,
    struct,
    to_json,
    when,
)

from tallyhawk.functions.reasons import split_reasons
from tallyhawk.functions.text import (
    format_fixed_decimals,
    format_grouped_integer,
    format_plain_decimal,
)

SYSTEM_MESSAGE = (
    "Pomáháš účtárně s kontrolou přijatých faktur. Napiš česky nejvýše tři věty souvislého textu o tom, "
    "čím je uvedená faktura neobvyklá. Vycházej jen z údajů ve zprávě, tedy z polí faktury, důvodových kódů "
    "a případné historie dodavatele, a uveď z nich konkrétní čísla. Nic nedoplňuj a nenavrhuj další postup. "
    "Čím vyšší je anomaly score, tím je faktura neobvyklejší; kladná hodnota znamená, že překročila práh modelu."
)

# The invoice fields included in the prompt, in order, and the prompt templates.
PROMPT_FIELDS = (
    "invoice_id",
    "vendor",
    "amount_czk",
    "category",
    "issued_on",
    "due_on",
    "po_number",
    "approver",
)
BULLET = "\n  - "
INVOICE_MESSAGE = "Faktura:{fields}\nAnomaly score: {score}\nDůvodové kódy (deterministické):{reasons}"
NO_REASONS = "(žádné)"
NEW_VENDOR_CONTEXT = (
    "Historie dodavatele {vendor}: žádná předchozí faktura, dodavatel je nový."
)
KNOWN_VENDOR_CONTEXT = """\
Historie dodavatele {vendor} (z {n_invoices} předchozích faktur):
- typická částka: {amount_median} Kč (rozpětí {amount_p10}–{amount_p90} Kč, max {amount_max} Kč)
- typická kategorie: {typical_category} ({typical_category_count}/{n_invoices})
- bez PO: {missing_po_count}/{n_invoices}
- o víkendu: {weekend_count}/{n_invoices}
- kulaté částky (≥ 10 000): {round_sum_count}/{n_invoices}
- poslední faktura: {last_seen}"""
UNUSUAL_AMOUNT_CONTEXT = (
    "- aktuální faktura je **{multiple_of_median}× nad/pod mediánem** jeho historie"
)
UNKNOWN_VALUE = "?"

# Fallback summary templates, used when the model returns no explanation.
SUMMARY_OPENING = "Faktura {invoice_id} od dodavatele {vendor} na {amount_czk} Kč má anomaly score {anomaly_score}."
SUMMARY_REASONS = "Důvody ke kontrole: {reasons}."
SUMMARY_NEW_VENDOR = "Dodavatel nemá v historii žádnou jinou fakturu."
SUMMARY_KNOWN_VENDOR = "Obvyklá částka dodavatele je {amount_median} Kč (počet jeho faktur v historii: {n_invoices})."


@dataclass(frozen=True)
class ChatSettings:
    """The model name and sampling parameters sent with each request."""

    model: str = "invoice-explainer"
    temperature: float = 0.2
    top_p: float = 0.9
    max_tokens: int = 220


def build_invoice_message(columns: Collection[str]) -> Column:
    """Format a queue row's non-empty prompt fields in `columns`, its score and its reasons as bulleted text."""
    values = {
        name: col(name).cast("string") for name in PROMPT_FIELDS if name in columns
    }
    if "amount_czk" in values:
        values["amount_czk"] = format_plain_decimal("amount_czk")
    fields = (
        concat(lit(f"{BULLET}{name}: "), nullif(value, lit("")))
        for name, value in values.items()
    )
    reasons = coalesce(
        nullif(array_join(split_reasons(), BULLET), lit("")), lit(NO_REASONS)
    )
    return _render(
        INVOICE_MESSAGE,
        fields=concat_ws("", *fields),
        score=format_fixed_decimals("coalesce(anomaly_score, 0D)", 3),
        reasons=concat(lit(BULLET), reasons),
    )


def build_vendor_context() -> Column:
    """Format the columns added by `vendor_history.attach_vendor_history` as grounding context for the prompt.

    Values are first rounded to six decimal places so that floating-point error does not affect rounding ties.
    """
    amount_cols = ("amount_median", "amount_p10", "amount_p90", "amount_max")
    vendor_stats = _render(
        KNOWN_VENDOR_CONTEXT,
        **{name: format_grouped_integer(f"round({name}, 6)") for name in amount_cols},
    )
    outlier_note = _render(
        UNUSUAL_AMOUNT_CONTEXT,
        multiple_of_median=format_fixed_decimals("round(multiple_of_median, 6)", 1),
    )
    known_vendor_text = concat_ws(
        "\n",
        vendor_stats,
        when(
            expr("multiple_of_median >= 2 OR multiple_of_median <= 0.5"), outlier_note
        ),
    )
    return when(col("is_new_vendor"), _render(NEW_VENDOR_CONTEXT)).otherwise(
        known_vendor_text
    )


def build_template_summary() -> Column:
    """Summarize a queue row and its vendor history columns in at most three templated sentences."""
    opening = _render(
        SUMMARY_OPENING,
        amount_czk=format_grouped_integer("amount_czk"),
        anomaly_score=format_fixed_decimals("anomaly_score", 3),
    )
    reasons = array_distinct(split_reasons())
    known_vendor_text = _render(
        SUMMARY_KNOWN_VENDOR,
        amount_median=format_grouped_integer("round(amount_median, 6)"),
    )
    return concat_ws(
        " ",
        opening,
        when(
            size(reasons) > 0,
            _render(SUMMARY_REASONS, reasons=array_join(reasons, ", ")),
        ),
        when(col("is_new_vendor"), SUMMARY_NEW_VENDOR).otherwise(known_vendor_text),
    )


def request_body(
    user_message: Column, settings: ChatSettings = ChatSettings()
) -> Column:
    """Build the JSON body of a chat-completions request."""
    messages = array(
        struct(lit("system").alias("role"), lit(SYSTEM_MESSAGE).alias("content")),
        struct(lit("user").alias("role"), user_message.alias("content")),
    )
    parameters = (lit(value).alias(name) for name, value in vars(settings).items())
    return to_json(struct(*parameters, messages.alias("messages")))


def _render(template: str, **overrides: Column) -> Column:
    """Fill each `{name}` placeholder from `overrides`, falling back to the column of that name."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            value = (
                overrides[name]
                if name in overrides
                else expr(f"cast({name} AS string)")
            )
            parts.append(coalesce(value, lit(UNKNOWN_VALUE)))
    return concat(*parts)
