"""Review queues that prioritize invoices for a financial controller and give a reason for each."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, count_if, desc, expr, lit

from tallyhawk.functions.reasons import CZECH_PHRASES, reason_text
from tallyhawk.functions.signals import has_red_flag
from tallyhawk.operators.ordering import number_rows, get_top_n_rows
from tallyhawk.schemas import QUEUE_FIELDS

QUEUE_LENGTH = 25


def build_queue(
    scored: DataFrame,
    length: int = QUEUE_LENGTH,
    *,
    per: Sequence[str] = (),
    score: str = "anomaly_score",
    by_magnitude: bool = False,
    phrases: Mapping[str, str] = CZECH_PHRASES,
) -> DataFrame:
    """Return the top-scoring invoices, flagged or not, with `rank` and `reason`, either overall or `per` group.

    The input must have features and a `score` column, which is ranked by absolute value if `by_magnitude` is set.
    """
    batch_cols = (
        ["batch_date"]
        if "batch_date" in scored.columns and "batch_date" not in per
        else []
    )
    order = [*_review_order(f"abs({score})" if by_magnitude else score), *batch_cols]
    top_rows = get_top_n_rows(scored, per, order, length)
    return top_rows.select(
        *per,
        "rank",
        *batch_cols,
        *QUEUE_FIELDS,
        score,
        reason_text(phrases).alias("reason"),
    )


def get_queue_head(
    queue: DataFrame, per: Sequence[str] = (), length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top `length` rows of each unsorted queue, with their `rank`."""
    return get_top_n_rows(queue, per, _review_order("anomaly_score"), length)


def update_queue_head(
    previous_head: DataFrame, changed: DataFrame, length: int
) -> DataFrame:
    """Incrementally update a `get_queue_head` result with the current rows of all `changed` invoices.

    All other rows ranked below the previous head, so the new ranking is only guaranteed down to that head's last
    unchanged row. The result is truncated there and may be shorter than `length`.
    """
    unchanged = (
        previous_head.drop("rank")
        .join(changed, "invoice_id", "left_anti")
        .withColumn("_is_left", lit(True))
    )
    ranked = get_queue_head(
        unchanged.unionByName(changed, allowMissingColumns=True), length=length
    )
    is_certain = bool_or("_is_left").over(Window.orderBy(desc("rank")))
    return (
        ranked.withColumn("_is_certain", is_certain)
        .filter("_is_certain")
        .select(previous_head.columns)
    )


def rank_queue(
    queue: DataFrame, per: Sequence[str] = (), score: str = "anomaly_score"
) -> DataFrame:
    """Add a `rank` to every row of each unsorted queue."""
    return number_rows(queue, per, _review_order(score), "rank")


def compute_review_load(
    scored: DataFrame, per: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Count the scored invoices per batch that the red-flag rules and the model would each send to review."""
    counts = scored.groupBy(*per).agg(
        count("*").alias("n_rows"),
        count_if(has_red_flag()).alias("rule_hits"),
        expr("count_if(is_flagged = 1) AS model_hits"),
    )
    return counts.selectExpr(
        *per,
        "n_rows",
        "rule_hits",
        "try_divide(rule_hits, n_rows) AS rule_share",
        "model_hits",
        "try_divide(model_hits, n_rows) AS model_share",
    )


def compare_rules_with_model(scored: DataFrame) -> DataFrame:
    """For each label type, count the invoices flagged by the red-flag rules only, the model only, both or neither."""
    kind = "CASE is_anomaly WHEN 0 THEN 'normal' WHEN 1 THEN coalesce(anomaly_type, 'untyped') ELSE 'unlabelled' END"
    detections = scored.select(
        expr(kind).alias("kind"),
        has_red_flag().alias("by_rules"),
        expr("is_flagged = 1 AS by_model"),
    )
    return detections.groupBy("kind").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(by_rules AND by_model) AS n_both"),
        expr("count_if(by_rules AND NOT by_model) AS n_rules_only"),
        expr("count_if(NOT by_rules AND by_model) AS n_model_only"),
        expr("count_if(NOT by_rules AND NOT by_model) AS n_neither"),
    )


def _review_order(score_expr: str) -> list[Column]:
    """Return sort keys for descending score with nulls last, breaking ties by invoice id."""
    return [expr(f"coalesce(-{score_expr}, double('infinity'))"), col("invoice_id")]
