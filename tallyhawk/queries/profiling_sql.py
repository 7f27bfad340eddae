"""DuckDB reference SQL for the queries in `profiling`."""

HIGH_NO_PO = "coalesce(coalesce(po_number, '') = '' AND amount_czk > 100000, false)"
ROUND_MULTIPLE = "coalesce(amount_czk % 10000 = 0, false)"
WEEKEND = "coalesce(isodow(issued_on) >= 6, false)"
RED_FLAG = f"({HIGH_NO_PO} OR {ROUND_MULTIPLE} OR {WEEKEND})"

CORPUS_PROFILE = """
SELECT 'invoices' AS source, count(*) AS n_rows, count(DISTINCT vendor) AS n_vendors FROM invoices
UNION ALL
SELECT 'new_invoices', count(*), count(DISTINCT vendor) FROM new_invoices
"""

CATEGORY_SUMMARY = """
SELECT category, (row_number() OVER (ORDER BY coalesce(sum(amount_czk), 0) DESC, category))::INT AS rank,
       count(*) AS n_invoices, coalesce(sum(amount_czk), 0) AS total_czk, avg(amount_czk) AS mean_czk
FROM invoices WHERE category IS NOT NULL GROUP BY category
"""

AMOUNT_HISTOGRAM = """
WITH logs AS (SELECT log10(amount_czk) AS x FROM invoices WHERE amount_czk > 0),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM logs HAVING count(*) > 0),
bins AS (
    SELECT i::INT AS bin_no, low + (i - 1) * ((high - low) / 60) AS log10_low,
           if(i = 60, high, low + i * ((high - low) / 60)) AS log10_high
    FROM (SELECT *, unnest(range(1, 61)) AS i FROM span))
SELECT bin_no, log10_low, log10_high, count(x) AS n_invoices
FROM bins LEFT JOIN logs ON x >= log10_low AND (x < log10_high OR bin_no = 60)
GROUP BY ALL
"""

LABEL_MIX = """
WITH counted AS (
    SELECT 'all' AS scope, '' AS anomaly_type, count(*) AS n_anomalies FROM invoices WHERE is_anomaly = 1
    UNION ALL
    SELECT 'type', anomaly_type, count(*) FROM invoices WHERE is_anomaly = 1 AND anomaly_type IS NOT NULL GROUP BY 2)
SELECT *, n_anomalies / nullif(n_labelled, 0) AS anomaly_rate
FROM (SELECT *, (SELECT count(*) FROM invoices WHERE is_anomaly IN (0, 1)) AS n_labelled FROM counted)
"""

RED_FLAG_FILTER = f"""
SELECT invoice_id, vendor, amount_czk, issued_on, po_number, dayname(issued_on) AS issued_dow,
       {HIGH_NO_PO} AS high_no_po, {ROUND_MULTIPLE} AS round_sum, {WEEKEND} AS weekend
FROM invoices WHERE {RED_FLAG}
"""
