"""Inject synthetic anomalies into a real ledger to evaluate a detector when labels are scarce.

Every random value is a hash of the seed and the invoice id, so results are deterministic regardless of row order.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhawk.functions.draws import SeededRandom
from tallyhawk.functions.text import format_id
from tallyhawk.operators.ordering import number_rows
from tallyhawk.operators.quantiles import as_fraction
from tallyhawk.schemas import LABELS

MUTATIONS = (
    "round_sum",
    "off_hours",
    "new_vendor_high",
    "amount_outlier",
    "missing_po",
)
YEAR_2025 = (date(2025, 1, 1), date(2025, 12, 31))
SATURDAY = 5
ID_DIGITS = 6

# Values and (low, high) ranges that synthetic anomalies are sampled from.
ROUND_SUMS_CZK = (50_000.0, 100_000.0, 150_000.0, 200_000.0, 250_000.0)
NEW_VENDOR_CATEGORY = "consulting"
NEW_VENDOR_AMOUNT_CZK = (180_000, 400_000)
OUTLIER_FACTOR = (6, 12)
MISSING_PO_AMOUNT_CZK = (120_000, 300_000)
PAYMENT_TERM_DAYS = (14, 44)
DUPLICATE_DELAY_DAYS = (1, 5)


def plant_anomalies(
    ledger: DataFrame,
    rate: float = 0.03,
    seed: int = 42,
    period: tuple[date, date] = YEAR_2025,
) -> DataFrame:
    """Apply one of `MUTATIONS` to each row of a random sample, label it, and mark it as `planted`.

    Samples exactly `floor(rate * row count)` rows from those that have an amount and a date and are not
    known anomalies. Off-hours rows move to a Saturday within `period`. The ledger itself is never shuffled.
    """
    ledger, rng = _ensure_label_columns(ledger), SeededRandom(seed)
    is_eligible = F.expr(
        "amount_czk IS NOT NULL AND issued_on IS NOT NULL AND NOT is_anomaly <=> 1"
    )
    # Synthetic vendor names include a checksum of the ledger's vendors to avoid collisions with existing names.
    checksum = F.expr("bit_xor(xxhash64(invoice_id, vendor))")
    n_rows, n_eligible, checksum_hex = ledger.agg(
        count("*"), count_if(is_eligible), F.hex(checksum)
    ).first()
    random_key = rng.uniform("anomaly")
    sampled = _sample_exact_rows(
        ledger.filter(is_eligible).select("invoice_id"),
        random_key,
        _row_count_for_rate(n_rows, rate),
        n_eligible,
    )
    sort_key = struct(random_key.alias("lot"), "invoice_id")
    cutoff = sampled.agg(F.max(sort_key)).scalar()
    marked = ledger.withColumn(
        "kind", when(is_eligible & (sort_key <= cutoff), rng.choice("kind", MUTATIONS))
    )

    first_saturday = period[0] + timedelta((SATURDAY - period[0].weekday()) % 7)
    if first_saturday > period[1]:
        raise ValueError("the period has no Saturday")
    saturday = date_add(
        lit(first_saturday),
        7 * rng.integer("week", 0, (period[1] - first_saturday).days // 7),
    )
    updates_by_kind = {
        "round_sum": {"amount_czk": rng.choice("amount", ROUND_SUMS_CZK)},
        "off_hours": {"issued_on": saturday, "due_on": _due_date(saturday, rng)},
        "new_vendor_high": {
            "vendor": concat(lit(f"One-off supplier {checksum_hex} "), "invoice_id"),
            "category": lit(NEW_VENDOR_CATEGORY),
            "amount_czk": F.round(rng.uniform("amount", *NEW_VENDOR_AMOUNT_CZK), 2),
        },
        "amount_outlier": {
            "amount_czk": F.round(
                col("amount_czk") * rng.uniform("amount", *OUTLIER_FACTOR), 2
            )
        },
        "missing_po": {
            "po_number": lit(None),
            "amount_czk": greatest(
                "amount_czk", F.round(rng.uniform("amount", *MISSING_PO_AMOUNT_CZK), 2)
            ),
        },
    }
    column_exprs = {name: col(name) for name in ledger.columns}
    for kind, updates in updates_by_kind.items():
        for name, expr in updates.items():
            column_exprs[name] = when(col("kind") == kind, expr).otherwise(
                column_exprs[name]
            )
    column_exprs["is_anomaly"] = F.expr("nvl2(kind, 1, is_anomaly)")
    column_exprs["anomaly_type"] = coalesce("kind", "anomaly_type")
    column_exprs["planted"] = isnotnull("kind")
    return marked.select(*(expr.alias(name) for name, expr in column_exprs.items()))


def plant_duplicates(
    ledger: DataFrame, rate: float = 0.005, seed: int = 42
) -> DataFrame:
    """Append labelled duplicates, dated a few days later, of exactly `floor(rate * row count)` ledger rows.

    Duplicates are marked `planted`, have ids from DUP-000001 and carry a `source_id`. Source rows keep their labels.
    """
    ledger = _ensure_label_columns(ledger)
    rng = SeededRandom(seed, ["source_id"])
    is_eligible = F.expr(
        "vendor IS NOT NULL AND amount_czk IS NOT NULL AND issued_on IS NOT NULL"
    )
    n_rows, n_eligible = ledger.agg(count("*"), count_if(is_eligible)).first()
    candidates = ledger.filter(is_eligible).withColumn("source_id", col("invoice_id"))
    issued_on = date_add("issued_on", rng.integer("delay", *DUPLICATE_DELAY_DAYS))
    duplicates = _sample_exact_rows(
        candidates,
        rng.uniform("duplicate"),
        _row_count_for_rate(n_rows, rate),
        n_eligible,
    ).withColumns(
        {
            "invoice_id": format_id("DUP-", "draw_no", ID_DIGITS),
            "issued_on": issued_on,
            "due_on": _due_date(issued_on, rng),
            "is_anomaly": lit(1),
            "anomaly_type": lit("duplicate"),
            "planted": lit(True),
        }
    )
    originals = ledger.withColumns(
        {"planted": lit(False), "source_id": lit(None).cast("string")}
    )
    return originals.unionByName(duplicates.drop("draw_no"))


def rekey_at_random(ledger: DataFrame, seed: int = 42) -> DataFrame:
    """Assign new consecutive ids in random order, so that ids do not leak a row's origin or label."""
    shuffled = number_rows(
        ledger, [], [SeededRandom(seed).bits("rekey"), "invoice_id"], "position"
    )
    other_cols = (name for name in ledger.columns if name != "invoice_id")
    new_id = format_id("INV-", "position", ID_DIGITS).alias("invoice_id")
    return shuffled.select(
        col("invoice_id").alias("old_invoice_id"), new_id, *other_cols
    )


def _sample_exact_rows(
    df: DataFrame, random_key: Column, sample_size: int, n_rows: int
) -> DataFrame:
    """Return up to `sample_size` rows with the lowest uniform `random_key`, numbered in `draw_no`.

    Keys more than ten standard deviations above the expected cutoff are filtered out before ranking, since the
    probability of selecting one is below 1e-20.
    """
    key_upper_bound = (sample_size + 10 * sample_size**0.5 + 100) / max(n_rows, 1)
    candidates = df.filter(random_key < key_upper_bound)
    return number_rows(candidates, [], [random_key, "invoice_id"], "draw_no").filter(
        f"draw_no <= {sample_size}"
    )


def _row_count_for_rate(n_rows: int, rate: float) -> int:
    return int(n_rows * as_fraction(rate))


def _due_date(issued_on: Column, rng: SeededRandom) -> Column:
    return date_add(issued_on, rng.integer("payment term", *PAYMENT_TERM_DAYS))


def _ensure_label_columns(ledger: DataFrame) -> DataFrame:
    missing = (
        f"cast(NULL AS {sql_type}) AS {name}"
        for name, sql_type in LABELS.items()
        if name not in ledger.columns
    )
    return ledger.selectExpr("*", *missing)
