"""Detect possible duplicate payments: invoices with the same vendor and amount, issued within a few days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallyhawk.operators.joins import join_lookup, join_skewed
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.schemas import INVOICE_FIELDS
from tallyhawk.sources.scratch import materialize

WINDOW_DAYS = 7
# Skewed join keys are salted into blocks of about this many invoices per side.
BILLS_PER_BLOCK = 1_000

PRICE = ("vendor", "amount_czk")
_PRICE_AND_DAY = (*PRICE, "issued_on")
_PRICE_AND_PERIOD = (*PRICE, "period")


def select_matchable_invoices(invoices: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ID, vendor, amount, date and `extra_cols`, dropping invoices with a null in any match key."""
    complete_df = invoices.filter(
        "vendor IS NOT NULL AND amount_czk IS NOT NULL AND issued_on IS NOT NULL"
    )
    return complete_df.select("invoice_id", *_PRICE_AND_DAY, *extra_cols)


def group_duplicates(invoices: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return one row per group of duplicate invoices, with the potential overpayment.

    Invoices in a group share a vendor and amount, and each is within `window_days` of the next. No pairs are
    generated: invoices are pre-aggregated by day, so a group of any size needs only one row per day.
    """
    daily_df = (
        _filter_repeated_vendor_amounts(select_matchable_invoices(invoices))
        .groupBy(*_PRICE_AND_DAY)
        .agg(count("*").alias("n"), F.min("invoice_id").alias("first_id"))
    )
    date_window = Window.partitionBy(*PRICE).orderBy("issued_on")
    is_group_start = (
        datediff("issued_on", lag("issued_on").over(date_window)) > window_days
    )
    groups_df = (
        daily_df.withColumn("chain_no", count_if(is_group_start).over(date_window))
        .groupBy(*PRICE, "chain_no")
        .agg(
            min_by("first_id", "issued_on").alias("first_id"),
            F.sum("n").alias("n_invoices"),
            F.min("issued_on").alias("first_issued"),
            F.max("issued_on").alias("last_issued"),
        )
    )
    return groups_df.filter("n_invoices > 1").selectExpr(
        "first_id",
        *PRICE,
        "n_invoices",
        "first_issued",
        "last_issued",
        "amount_czk * (n_invoices - 1) AS excess_czk",
    )


def find_duplicate_pairs(
    invoices: DataFrame,
    previous_df: DataFrame | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return one row per pair of duplicate invoices with different IDs, with the earlier one as `first_id`.

    `previous_df` holds already processed invoices, which are paired with `invoices` but not with each other.
    Each new invoice is joined to the two date buckets around it, and skewed buckets are salted by the row count on
    each side, so the cost scales with the number of pairs returned. For an invoice with thousands of duplicates,
    `group_duplicates` summarises them in a single row.
    """
    matchable_df = select_matchable_invoices(invoices).withColumn("is_new", lit(True))
    if previous_df is not None:
        related_df = materialize(
            _filter_matching_vendor_amounts(
                select_matchable_invoices(previous_df), matchable_df
            )
        )
        matchable_df = matchable_df.union(related_df.withColumn("is_new", lit(False)))
    invoice_struct = struct("issued_on", "invoice_id", "is_new").alias("bill")
    candidates_df = materialize(
        _filter_repeated_vendor_amounts(matchable_df).select(*PRICE, invoice_struct)
    ).select("*", "bill.issued_on")
    search_buckets = explode(_date_buckets(-window_days, window_days, 2 * window_days))
    left_df = (
        candidates_df.filter("bill.is_new")
        .withColumn("period", search_buckets)
        .withColumnRenamed("bill", "seeker")
    )
    right_df = candidates_df.withColumn(
        "period", _date_buckets(0, 0, 2 * window_days)[0]
    ).withColumnRenamed("bill", "partner")

    n_blocks = (
        ceil(count(side) / BILLS_PER_BLOCK).alias(f"{side}_blocks")
        for side in ("seeker", "partner")
    )
    block_counts_df = (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .groupBy(*_PRICE_AND_PERIOD)
        .agg(*n_blocks)
    )
    skewed_keys_df = materialize(
        block_counts_df.filter("seeker_blocks > 1 OR partner_blocks > 1")
    )

    def salt_join_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return join_skewed(
            df, skewed_keys_df, _PRICE_AND_PERIOD, row_id=side
        ).selectExpr(
            *_PRICE_AND_PERIOD,
            side,
            f"int(pmod(xxhash64({side}.invoice_id), coalesce({side}_blocks, 1))) AS {side}_block",
            f"posexplode(array_repeat(0, int(coalesce({other_side}_blocks, 1)))) AS ({other_side}_block, {side}_copy)",
        )

    # Force a sort-merge join: Spark's size estimate ignores the exploded rows and could trigger a broadcast.
    joined_df = salt_join_keys(left_df, "seeker", "partner").join(
        salt_join_keys(right_df, "partner", "seeker").hint("merge"),
        [*_PRICE_AND_PERIOD, "seeker_block", "partner_block"],
    )
    pairs_df = joined_df.filter(
        "seeker.invoice_id != partner.invoice_id AND (seeker < partner OR NOT partner.is_new)"
    )
    return pairs_df.selectExpr(
        "least(seeker, partner).invoice_id AS first_id",
        "greatest(seeker, partner).invoice_id AS second_id",
        *PRICE,
        "abs(datediff(seeker.issued_on, partner.issued_on)) AS gap_days",
    ).filter(f"gap_days <= {window_days}")


def match_against_history(
    batches: DataFrame, history: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return batch rows that match a historical invoice with a different ID, with the match count and nearest match.

    `history` has one row per ID and is pre-aggregated by day, so a batch row joins to one row per nearby day
    regardless of how many duplicates it has.
    """
    batch_df = select_matchable_invoices(batches, "batch_date")
    candidates_df = materialize(
        _filter_matching_vendor_amounts(select_matchable_invoices(history), batch_df)
    )
    first_ids_df = (
        get_top_n_rows(candidates_df, _PRICE_AND_DAY, ["invoice_id"], 2)
        .groupBy(*_PRICE_AND_DAY)
        .agg(
            F.min("invoice_id").alias("first_id"),
            F.max("invoice_id").alias("second_id"),
        )
    )
    daily_df = (
        candidates_df.groupBy(*_PRICE_AND_DAY)
        .count()
        .join(first_ids_df, list(_PRICE_AND_DAY))
    )
    daily_df = daily_df.withColumn(
        "period", _date_buckets(0, 0, 2 * window_days)[0]
    ).withColumnRenamed("issued_on", "day")

    self_matches_df = candidates_df.withColumnRenamed("issued_on", "own_day")
    probes_df = batch_df.withColumn(
        "period", explode(_date_buckets(-window_days, window_days, 2 * window_days))
    )
    in_window_df = (
        join_lookup(probes_df, daily_df, [*PRICE, "period"], "inner")
        .join(self_matches_df, ["invoice_id", *PRICE], "left")
        .selectExpr(
            "batch_date",
            "invoice_id",
            "count - int(own_day <=> day) AS n_others",
            "if(first_id = invoice_id, second_id, first_id) AS history_id",
            "datediff(issued_on, day) AS gap_days",
        )
        .filter(f"n_others > 0 AND abs(gap_days) <= {window_days}")
    )
    matches_df = in_window_df.groupBy("batch_date", "invoice_id").agg(
        F.sum("n_others").alias("n_matches"),
        expr("min(struct(abs(gap_days), history_id, gap_days)) AS nearest"),
    )
    return matches_df.select(
        "batch_date",
        "invoice_id",
        "n_matches",
        "nearest.history_id",
        "nearest.gap_days",
    )


def find_id_collisions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return invoice IDs that occur more than once, with the number of distinct versions. Labels are not compared.

    `history` has one row per ID, so only its rows whose ID also appears in a batch are considered.
    """
    matched_history_df = history.join(
        batches.select("invoice_id"), "invoice_id", "left_semi"
    ).select(*INVOICE_FIELDS)
    combined_df = batches.select(*INVOICE_FIELDS, "batch_date").unionByName(
        matched_history_df, allowMissingColumns=True
    )
    id_stats_df = combined_df.groupBy("invoice_id").agg(
        count("*").alias("n_rows"),
        expr("bool_or(batch_date IS NULL) AS in_history"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        count_distinct(
            struct(*(name for name in INVOICE_FIELDS if name != "invoice_id"))
        ).alias("n_variants"),
    )
    return id_stats_df.filter("n_rows > 1")


def _filter_repeated_vendor_amounts(df: DataFrame) -> DataFrame:
    """Keep invoices whose (vendor, amount) hash repeats, with its count as `n_alike`. Hashes may collide."""
    hashed_df = df.withColumn("price_hash", xxhash64(*PRICE))
    repeated_hashes_df = (
        hashed_df.groupBy("price_hash")
        .agg(count("*").alias("n_alike"))
        .filter("n_alike > 1")
    )
    return join_lookup(hashed_df, repeated_hashes_df, ["price_hash"], "inner")


def _filter_matching_vendor_amounts(
    df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Keep invoices whose 8-byte (vendor, amount) hash also occurs in `reference_df`. Hashes may collide."""
    price_hash = xxhash64(*PRICE).alias("price_hash")
    hashes_df = reference_df.select(price_hash).distinct()
    return join_lookup(
        df.select("*", price_hash), hashes_df, ["price_hash"], "left_semi"
    ).select(df.columns)


def _date_buckets(from_days: int, to_days: int, span_days: int) -> Column:
    """Return the date buckets that overlap a day range around the issue date. A `span_days` range covers up to two."""
    first, last = (
        f"floor((unix_date(issued_on) + {offset}) / {span_days + 1})"
        for offset in (from_days, to_days)
    )
    return expr(f"sequence({first}, {last})")
