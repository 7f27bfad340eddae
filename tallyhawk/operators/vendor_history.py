"""Vendor statistics from the ledger: overall, leave-one-out (excluding the current invoice) and point-in-time.

Invoices are never self-joined on vendor. The history is aggregated to one compact digest row per vendor, with just
enough runner-up values to exclude any single invoice afterwards. Histories must have one row per `invoice_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    last,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhawk.functions import signals
from tallyhawk.operators.joins import join_lookup, join_skewed, prefilter_by_keys
from tallyhawk.operators.ordering import (
    add_running_aggregates,
    running_max,
    running_sum,
    get_top_n_rows,
)
from tallyhawk.operators.quantiles import RankedValues, leave_one_out_quantile
from tallyhawk.operators.running_median import running_middle_values
from tallyhawk.operators.selection import coarsen_between_quantiles
from tallyhawk.operators.sizing import materialize_if_large
from tallyhawk.operators.slicing import plan_slices
from tallyhawk.sources.scratch import materialize

AMOUNT_QUANTILES = {
    "amount_median": 0.5,
    "amount_p10": 0.1,
    "amount_p90": 0.9,
    "amount_max": 1.0,
}
_FLAG_COUNTS = ("missing_po_count", "weekend_count", "round_sum_count")
PROFILE_COLUMNS = (
    *AMOUNT_QUANTILES,
    "typical_category",
    "typical_category_count",
    *_FLAG_COUNTS,
    "last_seen",
)
SUMMARY_COLUMNS = (
    "n_invoices",
    "is_new_vendor",
    *PROFILE_COLUMNS,
    "multiple_of_median",
)

_AMOUNTS = RankedValues("amount_czk", position="amount_no - n", size="amount_no_total")


def profile_vendors(history: DataFrame) -> DataFrame:
    """Profile each vendor: exact amount quantiles, most frequent category, red-flag counts and last invoice date."""
    mode_cols = {
        "typical_category": col("usual.category"),
        "typical_category_count": F.expr("coalesce(usual.n, 0L)"),
    }
    inputs = _select_profile_inputs(history)
    return (
        _aggregate_digests(inputs, inputs)
        .withColumns(mode_cols)
        .select("vendor", "n_invoices", *PROFILE_COLUMNS)
    )


def sketch_vendors(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate each vendor's amount quantiles in one aggregation, with relative rank error up to `1 / accuracy`."""
    sketches = (
        history.filter("vendor IS NOT NULL")
        .groupBy("vendor")
        .agg(
            count("*").alias("n_invoices"),
            count("amount_czk").alias("n_amounts"),
            percentile_approx("amount_czk", [0.1, 0.5, 0.9], accuracy).alias(
                "quantiles"
            ),
            F.max("amount_czk").alias("amount_max"),
        )
    )
    return sketches.selectExpr(
        "vendor",
        "n_invoices",
        "n_amounts",
        "quantiles[0] AS amount_p10",
        "quantiles[1] AS amount_median",
        "quantiles[2] AS amount_p90",
        "amount_max",
    )


def filter_history_by_vendors(history: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the history rows whose vendor appears in `invoices`."""
    matched = join_lookup(
        history, invoices.select("vendor").distinct(), ["vendor"], "left_semi"
    )
    return matched.select(
        "invoice_id", "vendor", "category", "amount_czk", "issued_on", "po_number"
    )


def compute_vendor_checksums(history: DataFrame) -> DataFrame:
    """Compute each vendor's `n_invoices` and a `checksum` that detects any change to the inputs of its digest."""
    by_vendor = _select_profile_inputs(history).groupBy("vendor")
    return by_vendor.agg(
        count("*").alias("n_invoices"), bit_xor("checksum").alias("checksum")
    )


def build_vendor_digests(history: DataFrame) -> DataFrame:
    """Build one digest per vendor for `attach_vendor_history`, including the `compute_vendor_checksums` columns.

    The history is read once. A large vendor's amounts are counted in narrow bins instead of ranked, and only the bins
    containing a quantile are sorted; each range in between is pre-aggregated to one row per day before the shuffle.
    """
    inputs = materialize(_select_profile_inputs(history))
    probabilities = list(AMOUNT_QUANTILES.values())
    coarsened = coarsen_between_quantiles(inputs, "vendor", "amount_czk", probabilities)
    sums = (F.sum(col(name).cast("long")).alias(name) for name in ("n", *_FLAG_COUNTS))
    counts = coarsened.groupBy("vendor", "amount_czk", "issued_on").agg(
        *sums, bit_xor("checksum").alias("checksum")
    )
    return _aggregate_digests(
        inputs, inputs if coarsened is inputs else materialize(counts)
    )


def attach_vendor_history(
    invoices: DataFrame, history: DataFrame, digests: DataFrame | None = None
) -> DataFrame:
    """Add `SUMMARY_COLUMNS`: the vendor's profile over the history, excluding any row with the invoice's own id.

    For a vendor with no other history, `n_invoices` is 0, `is_new_vendor` is true and the other columns are null. Both
    inputs are read more than once, so materialize them first. If `digests` are precomputed for these vendors from this
    history, the history is only used to look up the invoices' own ids.
    """
    inputs = _select_profile_inputs(history)
    own_cols = (
        f"{name} AS own_{name}"
        for name in inputs.columns
        if name not in ("invoice_id", "n", "checksum")
    )
    own_rows = prefilter_by_keys(inputs, invoices, ["invoice_id"]).selectExpr(
        "invoice_id", "vendor", *own_cols
    )
    with_own_row = join_skewed(invoices, own_rows, ["invoice_id", "vendor"])
    digests = _aggregate_digests(inputs, inputs) if digests is None else digests
    joined = join_skewed(
        with_own_row,
        materialize_if_large(digests.drop("checksum")),
        ["vendor"],
        same_keys=invoices,
    )

    n_other_invoices = F.expr("coalesce(n_invoices, 0L) - int(own_vendor IS NOT NULL)")
    has_history = n_other_invoices > 0
    summary = joined.withColumn("typical", _typical_category_without_own_row()).select(
        *invoices.columns,
        n_other_invoices.alias("n_invoices"),
        (~has_history).alias("is_new_vendor"),
        *(
            when(has_history, expr).alias(name)
            for name, expr in _profile_without_own_row().items()
        ),
    )
    return summary.withColumn("multiple_of_median", _multiple_of_median())


def compare_with_peers(ledger: DataFrame) -> DataFrame:
    """Compare each invoice with the exact median of its vendor's other invoices in the same ledger."""
    vendor_medians = (
        _rank_amounts(_select_profile_inputs(ledger))
        .groupBy("vendor")
        .agg(
            count("*").alias("n"),
            _AMOUNTS.quantile(0.5).alias("median"),
            *_AMOUNTS.neighbours(0.5, "median"),
        )
    )
    peer_median = leave_one_out_quantile("median", "amount_czk")
    peer_stats = join_lookup(ledger, vendor_medians, ["vendor"]).withColumns(
        {
            "n_peers": F.expr("coalesce(n - 1, 0L)"),
            "amount_median": when(isnull("amount_czk"), col("median")).otherwise(
                peer_median
            ),
        }
    )
    return peer_stats.select(
        "invoice_id",
        "n_peers",
        "amount_median",
        _multiple_of_median().alias("multiple_of_median"),
    )


def summarize_history_as_of_issue(ledger: DataFrame) -> DataFrame:
    """For each invoice with a vendor and a date, summarize that vendor's strictly earlier invoices.

    The windows run over daily aggregates rather than invoices, so partition size is bounded by the number of days.
    """
    dated = ledger.filter("vendor IS NOT NULL AND issued_on IS NOT NULL")
    median_inputs = running_middle_values(
        dated, key="vendor", day="issued_on", value="amount_czk", row_id="invoice_id"
    )
    inputs = dated.select(
        "vendor", "issued_on", "amount_czk", signals.lacks_order().alias("lacks_order")
    )
    daily_stats = (
        inputs.unionByName(median_inputs, allowMissingColumns=True)
        .groupBy("vendor", "issued_on")
        .agg(
            count("lacks_order").alias("n_invoices"),
            count_if("lacks_order").alias("missing_po_count"),
            avg("middle").alias("amount_median"),
            F.max("amount_czk").alias("amount_max"),
        )
    )
    prior_days = (
        Window.partitionBy("vendor")
        .orderBy("issued_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    as_of_stats = daily_stats.select(
        "vendor",
        "issued_on",
        coalesce(F.sum("n_invoices").over(prior_days), lit(0)).alias("n_invoices"),
        coalesce(F.sum("missing_po_count").over(prior_days), lit(0)).alias(
            "missing_po_count"
        ),
        last("amount_median", ignorenulls=True).over(prior_days).alias("amount_median"),
        F.max("amount_max").over(prior_days).alias("amount_max"),
        F.max("issued_on").over(prior_days).alias("last_seen"),
    )
    return join_skewed(dated, as_of_stats, ["vendor", "issued_on"]).select(
        "invoice_id",
        *as_of_stats.columns[2:],
        _multiple_of_median().alias("multiple_of_median"),
    )


def find_new_vendor_invoices(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Return invoices whose vendor has no history row with a different id, including those with a null vendor."""
    by_vendor = history.filter("vendor IS NOT NULL").groupBy("vendor")
    counts = by_vendor.agg(
        count("*").alias("_n"),
        F.expr("if(count(*) = 1, min(invoice_id), NULL) AS _only_id"),
    )
    new_vendor_invoices = join_lookup(invoices, counts, ["vendor"]).filter(
        "_n IS NULL OR _only_id = invoice_id"
    )
    return new_vendor_invoices.select(invoices.columns)


def find_high_first_invoices(
    ledger: DataFrame, threshold: float = signals.HIGH_AMOUNT_CZK
) -> DataFrame:
    """Return vendors whose earliest invoice exceeds the threshold, with the number of later invoices."""
    by_vendor = (
        ledger.filter("vendor IS NOT NULL AND issued_on IS NOT NULL")
        .groupBy("vendor")
        .agg(
            F.expr("min(struct(issued_on, invoice_id, amount_czk)) AS first"),
            F.expr("count(*) - 1 AS n_later"),
        )
    )
    first_invoices = by_vendor.select(
        "vendor", "first.invoice_id", "first.issued_on", "first.amount_czk", "n_later"
    )
    return first_invoices.filter(signals.is_high_amount(threshold))


def _select_profile_inputs(history: DataFrame) -> DataFrame:
    """Select the profile inputs for invoices with a vendor. Each flag is named after the count it is summed into."""
    return history.filter("vendor IS NOT NULL").select(
        "invoice_id",
        "vendor",
        "category",
        "amount_czk",
        "issued_on",
        signals.lacks_order().alias("missing_po_count"),
        signals.issued_on_weekend().alias("weekend_count"),
        signals.is_round_sum(to_the_cent=False).alias("round_sum_count"),
        lit(1).alias("n"),
        # xxhash64 skips nulls, so constant separators prevent collisions when a value moves to an adjacent null column.
        F.expr(
            "xxhash64(invoice_id, category, 0, amount_czk, 1, issued_on, 2, po_number) AS checksum"
        ),
    )


def _aggregate_digests(inputs: DataFrame, weighted_inputs: DataFrame) -> DataFrame:
    """Aggregate to one row per vendor: its profile, plus the runner-up values needed for leave-one-out statistics.

    `weighted_inputs` is either `inputs` itself or a pre-aggregation in which each row represents `n` input rows.
    """
    # If several invoices share the latest date, excluding one of them does not change it.
    last_seen_but_one = """
        if(sum(if(issued_on = last_day_total, n, 0)) > 1,
           max(issued_on),
           max(if(issued_on < last_day_total, issued_on, NULL)))"""
    profiles = (
        _rank_amounts(weighted_inputs)
        .groupBy("vendor")
        .agg(
            F.sum("n").alias("n_invoices"),
            bit_xor("checksum").alias("checksum"),
            *(_AMOUNTS.quantile(q).alias(name) for name, q in AMOUNT_QUANTILES.items()),
            *(
                expr
                for name, q in AMOUNT_QUANTILES.items()
                for expr in _AMOUNTS.neighbours(q, name)
            ),
            *(F.sum(col(name).cast("long")).alias(name) for name in _FLAG_COUNTS),
            F.max("issued_on").alias("last_seen"),
            F.expr(last_seen_but_one).alias("last_seen_but_one"),
        )
    )
    return profiles.join(_top_categories(inputs), "vendor", "left")


def _rank_amounts(df: DataFrame) -> DataFrame:
    """Add `amount_no`, the running count of the vendor's sorted amounts, and `last_day_total`, its latest date."""
    tiebreaker = xxhash64("invoice_id" if "invoice_id" in df.columns else "issued_on")
    aggregates = {
        "amount_no": running_sum(F.expr("nvl2(amount_czk, n, 0)")),
        "last_day": running_max("issued_on"),
    }
    return add_running_aggregates(
        df, plan_slices(df, ["vendor"], ["amount_czk", tiebreaker]), aggregates
    )


def _top_categories(inputs: DataFrame) -> DataFrame:
    """Return each vendor's two most frequent categories, `usual` and `runner_up`, as `(category, n)` structs."""
    counts = (
        inputs.filter("category IS NOT NULL")
        .groupBy("vendor", "category")
        .agg(count("*").alias("n"))
    )
    return (
        get_top_n_rows(counts, ["vendor"], [F.expr("-n"), "category"], 2)
        .groupBy("vendor")
        .agg(
            F.expr("max(if(rank = 1, struct(category, n), NULL)) AS usual"),
            F.expr("max(if(rank = 2, struct(category, n), NULL)) AS runner_up"),
        )
    )


def _typical_category_without_own_row() -> Column:
    """Return the most frequent category, excluding the invoice's own row. Its count is negated for sorting."""

    def build_candidate(struct_col: str) -> Column:
        n = f"({struct_col}.n - int({struct_col}.category <=> own_category))"
        return F.expr(
            f"if({n} > 0, struct(-{n} AS negated_n, {struct_col}.category AS category), NULL)"
        )

    return least(build_candidate("usual"), build_candidate("runner_up"))


def _profile_without_own_row() -> dict[str, Column]:
    """Derive `PROFILE_COLUMNS` from a digest and the `typical` category, excluding the invoice's own row, if any."""

    def quantile(name: str) -> Column:
        return when(isnull("own_amount_czk"), col(name)).otherwise(
            leave_one_out_quantile(name, "own_amount_czk")
        )

    return {
        **{name: quantile(name) for name in AMOUNT_QUANTILES},
        "typical_category": col("typical.category"),
        "typical_category_count": F.expr("coalesce(-typical.negated_n, 0L)"),
        **{
            name: F.expr(f"{name} - coalesce(int(own_{name}), 0)")
            for name in _FLAG_COUNTS
        },
        "last_seen": F.expr(
            "if(own_issued_on = last_seen, last_seen_but_one, last_seen)"
        ),
    }


def _multiple_of_median() -> Column:
    """Divide the amount by the median, treating a null amount as 0. Returns null unless the median is positive."""
    return F.expr(
        "if(amount_median > 0, try_divide(coalesce(amount_czk, 0D), amount_median), NULL)"
    )
