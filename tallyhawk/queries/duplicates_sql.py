"""DuckDB reference queries for `duplicates`."""

DUPLICATE_CONDITION = "a.vendor = b.vendor AND a.amount_czk = b.amount_czk AND abs(a.issued_on - b.issued_on) <= 7"

DUPLICATE_INVOICE_PAIRS = f"""
SELECT a.invoice_id AS first_id, b.invoice_id AS second_id, a.vendor, a.amount_czk,
       (b.issued_on - a.issued_on)::INT AS gap_days
FROM invoices a JOIN invoices b ON {DUPLICATE_CONDITION} AND (a.issued_on, a.invoice_id) < (b.issued_on, b.invoice_id)
"""

DUPLICATE_INVOICE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED ({DUPLICATE_INVOICE_PAIRS}),
members AS (
    SELECT first_id, first_id AS invoice_id FROM links WHERE first_id NOT IN (SELECT second_id FROM links)
    UNION
    SELECT m.first_id, l.second_id FROM members m JOIN links l ON l.first_id = m.invoice_id)
SELECT first_id, vendor, amount_czk, count(*) AS n_invoices, min(issued_on) AS first_issued,
       max(issued_on) AS last_issued, amount_czk * (count(*) - 1) AS excess_czk
FROM members JOIN invoices USING (invoice_id) GROUP BY first_id, vendor, amount_czk
"""

BATCH_DUPLICATES_IN_HISTORY = f"""
SELECT a.batch_date, a.invoice_id, count(*) OVER same_row AS n_matches, b.invoice_id AS history_id,
       (a.issued_on - b.issued_on)::INT AS gap_days
FROM new_invoices a JOIN invoices b ON {DUPLICATE_CONDITION} AND a.invoice_id != b.invoice_id
WINDOW same_row AS (PARTITION BY a.batch_date, a.invoice_id)
QUALIFY row_number() OVER (same_row ORDER BY abs(gap_days), history_id) = 1
"""

INVOICE_ID_COLLISIONS = """
SELECT invoice_id, count(*) AS n_rows, count(batch_date) < count(*) AS in_history, min(batch_date) AS first_batch,
       max(batch_date) AS last_batch,
       count(DISTINCT (vendor, category, amount_czk, issued_on, due_on, po_number, cost_center, approver)) AS n_variants
FROM (FROM invoices UNION ALL BY NAME FROM new_invoices)
GROUP BY invoice_id HAVING count(*) > 1
"""
