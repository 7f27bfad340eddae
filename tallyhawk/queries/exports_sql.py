"""DuckDB reference SQL for the queries in `exports`."""

from tallyhawk.queries.profiling_sql import RED_FLAG

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

PARSED_RECORDS = rf"""
WITH split AS (
    SELECT file_name, line_no, line, regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AS well_quoted,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)]
               AS raw
    FROM invoice_csv_lines WHERE line_no != 1 AND line != ''),
fields AS (SELECT *, [if(t IN ('', 'NA', 'N/A', 'NaN', 'null', 'None'), NULL, t) FOR t IN raw] AS f FROM split)
SELECT file_name, line_no, line, f[1] AS invoice_id, f[2] AS vendor, f[3] AS category,
       try_cast(f[4] AS DOUBLE) AS amount_czk, try_cast(f[5] AS DATE) AS issued_on, try_cast(f[6] AS DATE) AS due_on,
       f[7] AS po_number, f[8] AS cost_center, f[9] AS approver, try_cast(f[10] AS INT) AS is_anomaly,
       f[11] AS anomaly_type,
       CASE WHEN NOT well_quoted OR len(f) NOT IN (9, 11) THEN 'shape'
            WHEN f[1] IS NULL THEN 'id'
            WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN 'amount'
            WHEN f[5] IS DISTINCT FROM issued_on::VARCHAR OR length(f[5]) != 10
              OR f[6] IS DISTINCT FROM due_on::VARCHAR OR length(f[6]) != 10 THEN 'date'
            WHEN f[10] NOT IN ('0', '1') THEN 'label' END AS problem
FROM fields
"""

INVOICE_CSV_SCAN = f"SELECT * EXCLUDE (line_no, line, problem) FROM ({PARSED_RECORDS}) WHERE problem IS NULL"

INVOICE_CSV_REJECTS = f"SELECT file_name, line_no, line, problem FROM ({PARSED_RECORDS}) WHERE problem IS NOT NULL"

INGEST_STAGE = f"""
SELECT file_name, count(line) AS n_records, count(line) - count(problem) AS n_staged, count(problem) AS n_rejected,
       count(is_anomaly) FILTER (problem IS NULL) AS n_labelled
FROM (SELECT DISTINCT file_name FROM invoice_csv_lines) LEFT JOIN ({PARSED_RECORDS}) USING (file_name)
GROUP BY file_name
"""

EXPLORE_INVOICES = f"""
SELECT category, (row_number() OVER (ORDER BY coalesce(sum(amount_czk), 0) DESC, category))::INT AS rank,
       count(*) AS n_invoices, coalesce(sum(amount_czk), 0) AS total_czk, avg(amount_czk) AS mean_czk,
       count(*) FILTER ({RED_FLAG}) AS n_red_flags
FROM ({INVOICE_CSV_SCAN}) WHERE category IS NOT NULL GROUP BY category
"""

CSV_EXPORT = """
SELECT * REPLACE (nullif(invoice_id, '') AS invoice_id, nullif(vendor, '') AS vendor, nullif(category, '') AS category,
                  nullif(po_number, '') AS po_number, nullif(cost_center, '') AS cost_center,
                  nullif(approver, '') AS approver, nullif(anomaly_type, '') AS anomaly_type)
FROM invoices
"""

RANKED_QUEUES = """
SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY anomaly_score DESC NULLS LAST, invoice_id) AS rank
FROM scored_queue
"""

REVIEW_QUEUE_EXPORT = f"""
SELECT run_date, rank::INT AS rank, nullif(invoice_id, '') AS invoice_id, nullif(vendor, '') AS vendor, amount_czk,
       issued_on, nullif(po_number, '') AS po_number, nullif(approver, '') AS approver, anomaly_score,
       nullif(reason, '') AS reason
FROM ({RANKED_QUEUES}) WHERE rank <= 25
"""

HISTORY_MERGE = """
SELECT * FROM (SELECT *, NULL::DATE AS batch_date FROM invoices UNION ALL SELECT * FROM new_invoices)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY batch_date DESC NULLS LAST) = 1
"""
