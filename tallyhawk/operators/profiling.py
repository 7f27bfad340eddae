"""Ledger profiling: row counts, spend, amount distribution, labels and red flags."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
)

from tallyhawk.functions import signals
from tallyhawk.functions.draws import SeededRandom
from tallyhawk.operators.ordering import number_summary_rows, get_top_n_rows

HISTOGRAM_BINS = 60


def profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and exact distinct vendor count of each named invoice table."""
    profiles = (
        invoices.agg(
            lit(name).alias("source"),
            count("*").alias("n_rows"),
            count_distinct("vendor"),
        )
        for name, invoices in sources.items()
    )
    return reduce(DataFrame.union, profiles).toDF("source", "n_rows", "n_vendors")


def summarize_categories(
    invoices: DataFrame, *, count_red_flags: bool = False
) -> DataFrame:
    """Return the invoice count and spend of each non-null category, ranked by descending total."""
    measures = {
        "n_invoices": count("*"),
        "total_czk": expr("coalesce(sum(amount_czk), 0D)"),
        "mean_czk": avg("amount_czk"),
    }
    if count_red_flags:
        measures["n_red_flags"] = count_if(signals.has_red_flag())
    by_category = invoices.filter("category IS NOT NULL").groupBy("category")
    totals = by_category.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    ranked = number_summary_rows(totals, [expr("-total_czk"), "category"], "rank")
    return ranked.selectExpr("category", "int(rank) AS rank", *measures)


def bin_amounts(invoices: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of positive amounts with equal-width log10 bins, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If there is only one distinct amount,
    the log10 range is padded by 0.5 on each side.
    """
    log_amounts = invoices.filter("amount_czk > 0").selectExpr("log10(amount_czk) AS x")
    low, high = log_amounts.selectExpr("min(x)", "max(x)").first()
    if low is None:
        return invoices.sparkSession.createDataFrame(
            [], "bin_no int, log10_low double, log10_high double, n_invoices bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins

    def edge_sql(bin_index: str) -> str:
        return f"if({bin_index} = {n_bins}, {high!r}D, {low!r}D + ({bin_index}) * {width!r}D)"

    # Floating-point division can put a value on an edge one bin off, so correct the estimate against the bin edges.
    estimated = log_amounts.withColumn(
        "guess", expr(f"least(int((x - {low!r}D) / {width!r}D), {n_bins - 1})")
    )
    bin_index = f"least(guess - int(x < {edge_sql('guess')}) + int(x >= {edge_sql('guess + 1')}), {n_bins - 1})"
    all_bins = invoices.sparkSession.range(0, n_bins, numPartitions=1).selectExpr(
        "int(id) AS i", "0 AS n"
    )
    counts = (
        estimated.selectExpr(f"{bin_index} AS i", "1 AS n")
        .union(all_bins)
        .groupBy("i")
        .agg(F.sum("n").alias("n"))
    )
    return counts.selectExpr(
        "i + 1 AS bin_no",
        f"{edge_sql('i')} AS log10_low",
        f"{edge_sql('i + 1')} AS log10_high",
        "n AS n_invoices",
    )


def count_labels(invoices: DataFrame) -> DataFrame:
    """Return the anomaly count and rate among labelled invoices, overall (scope "all") and by type (scope "type")."""
    labelled = invoices.filter("is_anomaly IN (0, 1)")
    overall = labelled.selectExpr(
        "'all' AS scope",
        "'' AS anomaly_type",
        "count_if(is_anomaly = 1) AS n_anomalies",
        "count(*) AS n_labelled",
    )
    by_type = (
        labelled.filter("is_anomaly = 1 AND anomaly_type IS NOT NULL")
        .groupBy(lit("type").alias("scope"), "anomaly_type")
        .agg(count("*").alias("n_anomalies"))
        .withColumn("n_labelled", overall.select("n_labelled").scalar())
    )
    return overall.unionByName(by_type).withColumn(
        "anomaly_rate", try_divide("n_anomalies", "n_labelled")
    )


def shortlist_red_flags(invoices: DataFrame) -> DataFrame:
    """Return the invoices that match any red-flag rule, with one boolean column per rule."""
    return invoices.filter(signals.has_red_flag()).select(
        "invoice_id",
        "vendor",
        "amount_czk",
        "issued_on",
        "po_number",
        signals.issue_day_name().alias("issued_dow"),
        *(rule.alias(name) for name, rule in signals.red_flags().items()),
    )


def sample_invoices(invoices: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample that depends only on the ids and seed. A smaller sample is a prefix of a larger one."""
    return get_top_n_rows(
        invoices,
        [],
        [SeededRandom(seed).bits("spot check"), "invoice_id"],
        size,
        "sample_no",
    )
