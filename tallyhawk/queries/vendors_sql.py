"""DuckDB reference SQL for the `vendors` queries, joining each invoice directly to its vendor's history."""

_PROFILE_AGGREGATES = """
    median(h.amount_czk) AS amount_median, quantile_cont(h.amount_czk, 0.1) AS amount_p10,
    quantile_cont(h.amount_czk, 0.9) AS amount_p90, max(h.amount_czk) AS amount_max,
    list_min([(-e.value::BIGINT, e.key) FOR e IN map_entries(histogram(h.category))])[2] AS typical_category,
    coalesce(list_max(map_values(histogram(h.category))), any_value(0 * length(h.invoice_id)))::BIGINT
        AS typical_category_count,
    sum((coalesce(h.po_number, '') = '')::INT) FILTER (h.invoice_id IS NOT NULL)::BIGINT AS missing_po_count,
    sum(if(isodow(h.issued_on) >= 6, 1, 0)) FILTER (h.invoice_id IS NOT NULL)::BIGINT AS weekend_count,
    sum(if(h.amount_czk >= 10000 AND h.amount_czk % 10000 = 0, 1, 0)) FILTER (h.invoice_id IS NOT NULL)::BIGINT
        AS round_sum_count,
    max(h.issued_on) AS last_seen
"""
_MULTIPLE_OF_MEDIAN_EXPR = "CASE WHEN amount_median > 0 THEN coalesce(i.amount_czk, 0) / amount_median END AS multiple_of_median"


def build_vendor_summaries_sql(table: str, date_col: str) -> str:
    """Build SQL that summarises vendor history for each row of a table keyed by `date_col` and `invoice_id`."""
    return f"""
    SELECT i.{date_col}, i.invoice_id, count(h.invoice_id) AS n_invoices, n_invoices = 0 AS is_new_vendor,
           {_PROFILE_AGGREGATES}, {_MULTIPLE_OF_MEDIAN_EXPR}
    FROM {table} i LEFT JOIN invoices h ON h.vendor = i.vendor AND h.invoice_id != i.invoice_id
    GROUP BY i.{date_col}, i.invoice_id, i.amount_czk
    """


VENDOR_PROFILE = f"""
SELECT vendor, count(*) AS n_invoices, {_PROFILE_AGGREGATES} FROM invoices h WHERE vendor IS NOT NULL GROUP BY vendor
"""

VENDOR_HISTORY_PER_INVOICE = build_vendor_summaries_sql("new_invoices", "batch_date")

MULTIPLE_OF_MEDIAN = f"""
SELECT i.invoice_id, count(h.invoice_id) AS n_peers, median(h.amount_czk) AS amount_median, {_MULTIPLE_OF_MEDIAN_EXPR}
FROM invoices i LEFT JOIN invoices h ON h.vendor = i.vendor AND h.invoice_id != i.invoice_id
GROUP BY i.invoice_id, i.amount_czk
"""

VENDOR_HISTORY_AS_OF = f"""
SELECT i.invoice_id, count(h.invoice_id) AS n_invoices,
       count(h.invoice_id) FILTER (coalesce(h.po_number, '') = '') AS missing_po_count,
       median(h.amount_czk) AS amount_median, max(h.amount_czk) AS amount_max, max(h.issued_on) AS last_seen,
       {_MULTIPLE_OF_MEDIAN_EXPR}
FROM invoices i LEFT JOIN invoices h ON h.vendor = i.vendor AND h.issued_on < i.issued_on
WHERE i.vendor IS NOT NULL AND i.issued_on IS NOT NULL
GROUP BY i.invoice_id, i.amount_czk
"""

NEW_VENDOR_INVOICES = """
SELECT batch_date, invoice_id, vendor, amount_czk, issued_on FROM new_invoices i
WHERE NOT EXISTS (FROM invoices h WHERE h.vendor = i.vendor AND h.invoice_id != i.invoice_id)
"""

HIGH_FIRST_INVOICES = """
SELECT vendor, invoice_id, issued_on, amount_czk, count(*) OVER (PARTITION BY vendor) - 1 AS n_later
FROM invoices WHERE vendor IS NOT NULL AND issued_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY issued_on, invoice_id) = 1 AND amount_czk > 100000
"""
