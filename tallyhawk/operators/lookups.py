"""Three lookup tables, fitted on a ledger and then frozen so that training and scoring encode features consistently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit, struct

from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.ordering import number_summary_rows
from tallyhawk.operators.sizing import fits_broadcast, materialize_if_large
from tallyhawk.schemas import CATEGORIES, CATEGORY_INDEX, CATEGORY_STATS
from tallyhawk.session import run_concurrently
from tallyhawk.sources.scratch import checkpoint


@dataclass(frozen=True)
class Lookups:
    """Vendor counts, category statistics and category indices, kept as DataFrames because they grow with the ledger.

    Using the same DataFrame for both category lookups saves a join.
    """

    vendor_counts: DataFrame | None = None
    category_stats: DataFrame | None = None
    category_index: DataFrame | None = None

    @property
    def categories(self) -> DataFrame:
        """The category statistics and indices as a single DataFrame."""
        if self.category_stats is self.category_index:
            return self.category_stats.select(*CATEGORIES)
        return self.category_stats.select(*CATEGORY_STATS).join(
            self.category_index.select(*CATEGORY_INDEX), "category", "full"
        )


def fit_lookups(invoices: DataFrame, prefitted: Lookups = Lookups()) -> Lookups:
    """Return all three lookups, reusing those in `prefitted` and fitting the rest on the invoices."""

    def get_or_fit_vendors() -> DataFrame:
        return (
            materialize_if_large(count_vendors(invoices))
            if prefitted.vendor_counts is None
            else prefitted.vendor_counts
        )

    def get_or_fit_categories() -> list[DataFrame]:
        tables = [prefitted.category_stats, prefitted.category_index]
        if all(table is not None for table in tables):
            return tables
        fitted = materialize_if_large(_number_categories(fit_category_stats(invoices)))
        return [fitted if table is None else table for table in tables]

    vendor_counts, (category_stats, category_index) = run_concurrently(
        invoices.sparkSession, get_or_fit_vendors, get_or_fit_categories
    )
    return Lookups(vendor_counts, category_stats, category_index)


def count_vendors(invoices: DataFrame) -> DataFrame:
    """Count the invoices for each non-null vendor."""
    return (
        invoices.filter("vendor IS NOT NULL")
        .groupBy("vendor")
        .agg(count("*").alias("n_invoices"))
    )


def fit_category_stats(invoices: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of amounts per category. Each defaults to 1 if undefined."""
    moments = (
        invoices.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*amount_moments())
    )
    return moments.selectExpr(
        "category",
        "n_amounts",
        "coalesce(mean, 1D) AS amount_mean",
        "coalesce(std, 1D) AS amount_std",
    )


def index_categories(invoices: DataFrame) -> DataFrame:
    """Assign each distinct category a zero-based index in code-point order."""
    return _number_categories(
        invoices.filter("category IS NOT NULL").select("category").distinct()
    )


def fit_trimmed_category_stats(
    invoices: DataFrame, *, max_deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Fit category statistics with iterative sigma clipping, so that a few huge invoices do not mask other outliers.

    Each pass drops amounts more than `max_deviations` standard deviations from the current mean. The retained amounts
    always form an interval, so a pass needs only one state row per category and one aggregating scan. `n_rounds`
    counts the passes that dropped rows. A zero or undefined standard deviation is treated as 1.
    """
    if max_deviations < 1:
        raise ValueError(
            "max_deviations must be at least 1, or a pass could remove a whole category"
        )
    amounts = invoices.filter("category IS NOT NULL AND amount_czk IS NOT NULL")
    amounts = amounts.select("invoice_id", "category", "amount_czk")
    inlier_stats = struct(*amount_moments()).alias("kept")
    std_expr = "coalesce(nullif(kept.std, 0D), 1D)"
    is_inlier = (
        "amount_czk BETWEEN kept.lowest AND kept.highest "
        f"AND abs(amount_czk - kept.mean) <= {float(max_deviations)}D * {std_expr}"
    )
    next_state_exprs = [
        inlier_stats,
        expr("first(n_amounts) AS n_amounts"),
        expr("first(n_rounds) + int(count(*) < first(kept.n_amounts)) AS n_rounds"),
    ]

    untrimmed = amounts.groupBy("category").agg(
        inlier_stats, count("*").alias("n_amounts"), lit(0).alias("n_rounds")
    )
    state = materialize_if_large(untrimmed)
    # The state size is constant across passes, so it only needs checking once.
    can_broadcast = fits_broadcast(state)
    for pass_no in range(1, max_passes + 1):
        joined = (
            amounts.join(broadcast(state), "category")
            if can_broadcast
            else join_lookup(amounts, state, ["category"])
        )
        state = checkpoint(
            joined.filter(is_inlier).groupBy("category").agg(*next_state_exprs)
        )
        if state.filter(f"n_rounds = {pass_no}").isEmpty():
            break
    return state.selectExpr(
        "category",
        "n_amounts",
        "kept.n_amounts AS n_kept",
        "n_rounds",
        "kept.mean AS amount_mean",
        f"{std_expr} AS amount_std",
    )


def amount_moments() -> list[Column]:
    """Return the amount aggregates `n_amounts`, `lowest`, `highest`, `mean` and `std` (sample standard deviation).

    Groups of identical amounts get an exact mean and a `std` of exactly 0, which floating-point sums do not guarantee.
    """
    all_equal = "min(amount_czk) = max(amount_czk)"
    return [
        expr("count(amount_czk) AS n_amounts"),
        expr("min(amount_czk) AS lowest"),
        expr("max(amount_czk) AS highest"),
        expr(f"if({all_equal}, min(amount_czk), avg(amount_czk)) AS mean"),
        expr(
            f"if({all_equal} AND count(amount_czk) > 1, 0D, stddev_samp(amount_czk)) AS std"
        ),
    ]


def _number_categories(categories: DataFrame) -> DataFrame:
    numbered = number_summary_rows(categories, ["category"], "position")
    return numbered.selectExpr(*categories.columns, "int(position - 1) AS category_idx")
