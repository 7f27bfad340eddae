"""DuckDB reference SQL for the `streams` queries, computed in batch over the full tables."""

from tallyhawk.queries.duplicates_sql import DUPLICATE_CONDITION
from tallyhawk.queries.feature_store_sql import LATEST_FEATURE_ROWS, SERVED_LIST
from tallyhawk.queries.features_sql import LATEST_MODEL_VERSION
from tallyhawk.queries.scoring_sql import REASON, SCORED_BATCHES, build_scores_sql

SCORE_NEW_BATCHES = f"""
SELECT batch_date, invoice_id, vendor, amount_czk, issued_on, anomaly_score, is_flagged, {REASON}
FROM ({SCORED_BATCHES})
"""

STREAM_REVIEW_QUEUE = """
SELECT (row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, invoice_id))::INT AS rank, run_date,
       * EXCLUDE (run_date, is_anomaly)
FROM (FROM scored_queue QUALIFY run_date = max(run_date) OVER (PARTITION BY invoice_id))
QUALIFY rank <= 25
"""

STREAM_DUPLICATE_ALERTS = f"""
SELECT DISTINCT a.invoice_id AS id_a, b.invoice_id AS id_b
FROM new_invoices a JOIN new_invoices b ON {DUPLICATE_CONDITION} AND a.invoice_id < b.invoice_id
"""

STREAM_FEATURE_SNAPSHOT = f"SELECT invoice_id, event_timestamp, {SERVED_LIST}, pushed_at FROM ({LATEST_FEATURE_ROWS})"

STREAM_LOOKUP_REFRESH = """
WITH counted AS (
    FROM (FROM invoices UNION ALL BY NAME FROM new_invoices)
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY batch_date NULLS FIRST) = 1)
SELECT 'vendor' AS lookup, vendor AS name, count(*) AS n_invoices, NULL::DOUBLE AS amount_mean,
       NULL::DOUBLE AS amount_std
FROM counted WHERE vendor IS NOT NULL GROUP BY vendor
UNION ALL
SELECT 'category', category, count(*), coalesce(avg(amount_czk), 1),
       coalesce(stddev_samp(amount_czk) * (count(DISTINCT amount_czk) > 1)::INT, 1)
FROM counted WHERE category IS NOT NULL GROUP BY category
"""

_SERVED_TO_NEWEST_MODEL = f"""
SELECT invoice_id, event_timestamp, pushed_at, {LATEST_MODEL_VERSION} AS model_version,
       COLUMNS(* EXCLUDE (invoice_id, event_timestamp, pushed_at))::DOUBLE
FROM (SELECT invoice_id, event_timestamp, pushed_at, {SERVED_LIST} {LATEST_FEATURE_ROWS})
"""

PREDICT_BY_INVOICE_ID = f"""
SELECT request_id, invoice_id, pushed_at IS NOT NULL AS found, {LATEST_MODEL_VERSION} AS model_version,
       event_timestamp, pushed_at, anomaly_score, 1 - 2 * is_flagged AS prediction
FROM (SELECT DISTINCT request_id, invoice_id FROM feature_requests)
LEFT JOIN ({build_scores_sql(_SERVED_TO_NEWEST_MODEL)}) USING (invoice_id)
"""
