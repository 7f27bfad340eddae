"""DuckDB reference SQL for the queries in `metrics`."""


def build_ranking_metrics_sql(scored_sql: str, group_key: str) -> str:
    """Build SQL that computes label counts, `roc_auc` and `pr_auc` per group from a query of scores and labels."""
    return f"""
    WITH scored_rows AS MATERIALIZED ({scored_sql}),
    placed AS (
        SELECT {group_key}, is_anomaly,
               avg(is_anomaly) OVER (PARTITION BY {group_key} ORDER BY anomaly_score DESC) AS precision_here,
               (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
        FROM scored_rows WHERE anomaly_score IS NOT NULL AND is_anomaly IN (0, 1)
        WINDOW upward AS (PARTITION BY {group_key} ORDER BY anomaly_score))
    SELECT {group_key}, count(is_anomaly) AS n_labelled, count(*) FILTER (is_anomaly = 1) AS n_positive,
           count(*) FILTER (is_anomaly = 0) AS n_negative,
           (avg(mid_rank) FILTER (is_anomaly = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc,
           avg(precision_here) FILTER (is_anomaly = 1) AS pr_auc, coalesce(roc_auc >= 0.85, false) AS passes_gate
    FROM (SELECT DISTINCT {group_key} FROM scored_rows) LEFT JOIN placed USING ({group_key})
    GROUP BY {group_key}
    """


_RUN_METRICS = build_ranking_metrics_sql("FROM scored_queue", "run_date")
_LABELLED_SCORES = (
    "FROM scored_queue WHERE anomaly_score IS NOT NULL AND is_anomaly IN (0, 1)"
)

CONTAMINATION_THRESHOLD = """
WITH runs AS (
    SELECT run_date, count(anomaly_score) AS n_scores, quantile_cont(anomaly_score, 0.97) AS threshold,
           list(anomaly_score ORDER BY anomaly_score NULLS LAST)[1 + 97 * (n_scores - 1) // 100] AS just_below
    FROM scored_queue GROUP BY run_date)
SELECT run_date, n_scores, threshold, count(*) FILTER (anomaly_score > just_below) AS n_above
FROM runs JOIN scored_queue USING (run_date) GROUP BY ALL
"""

ROC_AUC = f"SELECT run_date, n_positive, n_negative, roc_auc, passes_gate FROM ({_RUN_METRICS})"

AVERAGE_PRECISION = (
    f"SELECT run_date, n_labelled, n_positive, pr_auc FROM ({_RUN_METRICS})"
)

PRECISION_RECALL_AT_K = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY anomaly_score DESC, invoice_id) AS place {_LABELLED_SCORES}),
depths AS (SELECT run_date, unnest([50, 100, 200, 500]) AS k FROM (SELECT DISTINCT run_date FROM scored_queue))
SELECT run_date, k, count(*) FILTER (is_anomaly = 1 AND place <= k) AS true_positives,
       true_positives / k AS precision, true_positives / nullif(count(*) FILTER (is_anomaly = 1), 0) AS recall
FROM depths LEFT JOIN ranked USING (run_date) GROUP BY run_date, k
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT run_date, dense_rank() OVER downward AS point_no, anomaly_score AS threshold,
       count(*) OVER downward AS n_selected, (sum(is_anomaly) OVER downward)::BIGINT AS true_positives,
       true_positives / n_selected AS precision,
       true_positives / nullif(sum(is_anomaly) OVER (PARTITION BY run_date), 0) AS recall
{_LABELLED_SCORES}
WINDOW downward AS (PARTITION BY run_date ORDER BY anomaly_score DESC)
"""
