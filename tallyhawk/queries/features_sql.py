"""DuckDB reference SQL for the queries in `features`."""

from tallyhawk.queries.profiling_sql import WEEKEND
from tallyhawk.schemas import FEATURES

LATEST_MODEL_VERSION = "(SELECT max(model_version) FROM model_versions)"
FEATURE_LIST = ", ".join(FEATURES)

_LOG_AMOUNT = "CASE WHEN amount_czk > -1 THEN ln(1 + amount_czk) END"
_MISSING_PO = "(coalesce(po_number, '') = '')"
_ROUND_SUM = "coalesce(amount_czk >= 10000 AND printf('%.2f', amount_czk) LIKE '%0000.00', false)"
_HOLIDAY = """coalesce(year(issued_on) = 2025 AND strftime(issued_on, '%m-%d') IN (
    '01-01', '04-18', '04-21', '05-01', '05-08', '07-05', '07-06', '09-28', '10-28', '11-17', '12-24', '12-25', '12-26'
), false)"""

LOG_AMOUNT = f"SELECT invoice_id, amount_czk, {_LOG_AMOUNT} AS log_amount FROM invoices"

MISSING_PO_FLAG = (
    f"SELECT invoice_id, po_number, {_MISSING_PO}::INT AS missing_po FROM invoices"
)

ROUND_SUM_FLAG = (
    f"SELECT invoice_id, amount_czk, {_ROUND_SUM}::INT AS round_sum_flag FROM invoices"
)

WEEKEND_FLAG = f"""
SELECT invoice_id, issued_on, dayname(issued_on) AS issued_dow, {WEEKEND}::INT AS is_weekend FROM invoices
"""

HOLIDAY_FLAG = (
    f"SELECT invoice_id, issued_on, {_HOLIDAY}::INT AS is_holiday FROM invoices"
)

DAYS_TO_DUE = "SELECT invoice_id, issued_on, due_on, (due_on - issued_on)::INT AS days_to_due FROM invoices"

AMOUNT_FEATURES = f"""
SELECT invoice_id, {_LOG_AMOUNT} AS log_amount, {_MISSING_PO}::INT AS missing_po, {_ROUND_SUM}::INT AS round_sum_flag
FROM invoices
"""

CALENDAR_FEATURES = f"""
SELECT invoice_id, dayname(issued_on) AS issued_dow, {WEEKEND}::INT AS is_weekend, {_HOLIDAY}::INT AS is_holiday,
       (due_on - issued_on)::INT AS days_to_due
FROM invoices
"""

VENDOR_COUNTS = "SELECT vendor, count(*) AS n_invoices FROM invoices WHERE vendor IS NOT NULL GROUP BY vendor"

CATEGORY_STATS = """
SELECT category, count(amount_czk) AS n_amounts, coalesce(favg(amount_czk), 1) AS amount_mean,
       coalesce(stddev_samp(amount_czk) * (count(DISTINCT amount_czk) > 1)::INT, 1) AS amount_std
FROM invoices WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_INDEX = """
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_idx
FROM invoices WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_STATS_TRIMMED = """
WITH RECURSIVE kept AS (
    SELECT category, amount_czk, 0 AS pass FROM invoices WHERE category IS NOT NULL AND amount_czk IS NOT NULL
    UNION ALL
    SELECT category, amount_czk, pass + 1 FROM kept WHERE pass < 10
    WINDOW w AS (PARTITION BY category)
    QUALIFY abs(amount_czk - avg(amount_czk) OVER w) <= 3 * if(
        min(amount_czk) OVER w = max(amount_czk) OVER w, 1, stddev_samp(amount_czk) OVER w)),
passes AS (
    SELECT category, pass, count(*) AS n, avg(amount_czk) AS mean,
           if(min(amount_czk) = max(amount_czk), 1, stddev_samp(amount_czk)) AS std
    FROM kept GROUP BY category, pass)
SELECT category, max(n) AS n_amounts, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
       arg_max(mean, pass) AS amount_mean, arg_max(std, pass) AS amount_std
FROM passes GROUP BY category
"""


def build_features_sql(
    invoices_sql: str, vendors_sql: str, categories_sql: str, extra_join_key: str = ""
) -> str:
    """Build SQL that adds feature columns to invoices, using the vendor and category lookup queries.

    If given, `extra_join_key` must include a trailing comma.
    """
    return f"""
    SELECT i.*, {_LOG_AMOUNT} AS log_amount,
           (amount_czk - amount_mean) / if(amount_std = 0, 1, amount_std) AS amount_zscore_in_category,
           {WEEKEND}::DOUBLE AS is_weekend, {_HOLIDAY}::DOUBLE AS is_holiday, {_MISSING_PO}::DOUBLE AS missing_po,
           coalesce(n_invoices, 0)::DOUBLE AS vendor_frequency, {_ROUND_SUM}::DOUBLE AS round_sum_flag,
           (due_on - issued_on)::DOUBLE AS days_to_due, coalesce(c.category_idx, -1)::DOUBLE AS category_idx
    FROM ({invoices_sql}) i
    LEFT JOIN ({vendors_sql}) v USING ({extra_join_key} vendor)
    LEFT JOIN ({categories_sql}) c USING ({extra_join_key} category)
    """


_FITTED_CATEGORIES = f"FROM ({CATEGORY_STATS}) JOIN ({CATEGORY_INDEX}) USING (category)"
LEDGER_WITH_FEATURES = build_features_sql(
    "FROM invoices", VENDOR_COUNTS, _FITTED_CATEGORIES
)
BATCHES_WITH_FITTED_FEATURES = build_features_sql(
    "FROM new_invoices", VENDOR_COUNTS, _FITTED_CATEGORIES
)
BATCHES_WITH_FROZEN_FEATURES = build_features_sql(
    "FROM new_invoices",
    f"FROM model_vendor_counts WHERE model_version = {LATEST_MODEL_VERSION}",
    f"FROM model_categories WHERE model_version = {LATEST_MODEL_VERSION}",
)

HISTORY_LOOKUP_ENCODE = f"""
SELECT batch_date, invoice_id, amount_zscore_in_category, vendor_frequency::BIGINT AS vendor_frequency,
       category_idx::INT AS category_idx
FROM ({BATCHES_WITH_FITTED_FEATURES})
"""

CATEGORY_ZSCORE = f"""
SELECT batch_date, invoice_id, category, amount_czk, amount_zscore_in_category FROM ({BATCHES_WITH_FITTED_FEATURES})
"""

VENDOR_FREQUENCY_ENCODE = f"""
SELECT batch_date, invoice_id, vendor, vendor_frequency::BIGINT AS vendor_frequency
FROM ({BATCHES_WITH_FITTED_FEATURES})
"""

CATEGORY_ENCODE = f"""
SELECT batch_date, invoice_id, category, category_idx::INT AS category_idx FROM ({BATCHES_WITH_FITTED_FEATURES})
"""

FEATURES_FIT = f"SELECT invoice_id, {FEATURE_LIST} FROM ({LEDGER_WITH_FEATURES})"

FEATURES_COMPACT = f"""
SELECT invoice_id, log_amount, amount_zscore_in_category, is_weekend, missing_po, vendor_frequency,
       coalesce(amount_czk >= 10000 AND amount_czk % 10000 = 0, false)::DOUBLE AS round_sum_flag,
       days_to_due, category_idx
FROM ({LEDGER_WITH_FEATURES})
"""

FEATURES_APPLY = f"SELECT batch_date, invoice_id, {FEATURE_LIST} FROM ({BATCHES_WITH_FROZEN_FEATURES})"

LOOKUP_SKEW_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_rows,
           count(*) FILTER ((a.{name} IS NULL) != (b.{name} IS NULL)) AS n_one_null,
           count(*) FILTER (abs(a.{name} - b.{name}) > 0.0001) AS n_different,
           avg(abs(a.{name} - b.{name})) AS mean_abs_diff, max(abs(a.{name} - b.{name})) AS max_abs_diff
    FROM ({FEATURES_APPLY}) a JOIN ({HISTORY_LOOKUP_ENCODE}) b USING (batch_date, invoice_id)
    """ for name in ("amount_zscore_in_category", "vendor_frequency", "category_idx"))

_SCALED_FEATURES = ", ".join(
    f"""coalesce(CASE WHEN min({name}) OVER () < max({name}) OVER ()
                      THEN ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END, 0) AS {name}"""
    for name in FEATURES
)
STANDARD_SCALE = f"SELECT invoice_id, pushed_at, {_SCALED_FEATURES} FROM (SELECT DISTINCT * FROM feature_log)"
