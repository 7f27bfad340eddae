"""DuckDB reference SQL for the `scoring` queries. Scores are computed by recursive tree traversal."""

from tallyhawk.queries.explanations_sql import (
    EXPLANATION_OR_NO_REPLY,
    EXPLANATIONS_BY_INVOICE,
    HISTORY_COUNT,
)
from tallyhawk.queries.feature_store_sql import build_point_in_time_join_sql
from tallyhawk.queries.features_sql import (
    BATCHES_WITH_FITTED_FEATURES,
    BATCHES_WITH_FROZEN_FEATURES,
    LATEST_MODEL_VERSION,
    build_features_sql,
)
from tallyhawk.queries.metrics_sql import build_ranking_metrics_sql
from tallyhawk.queries.profiling_sql import RED_FLAG
from tallyhawk.schemas import FEATURES

_FEATURE_BY_NAME = " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
_NAMED_FEATURES = f"[CASE name {_FEATURE_BY_NAME} END FOR name IN feature_columns]"
_QUEUE_FIELDS = "invoice_id, vendor, amount_czk, issued_on, po_number, approver"
_ALL_MODEL_VERSIONS = "unnest((SELECT list(model_version) FROM model_versions))"


def _build_expected_path_length_sql(n: str) -> str:
    return f"CASE WHEN {n} <= 2 THEN {n} - 1 ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"


def build_scores_sql(source_sql: str, vector_expr: str = _NAMED_FEATURES) -> str:
    """Build SQL that scores each row of `source_sql` with the model identified by its `model_version`."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT r.*, row_number() OVER () AS row_no, threshold, max_samples,
               [coalesce((x - scaler_mean[i]) / scaler_scale[i], 0) FOR x, i IN {vector_expr}] AS scaled
        FROM ({source_sql}) r JOIN model_versions USING (model_version)),
    walk AS (
        SELECT row_no, n.*, 0 AS steps FROM inputs JOIN model_nodes n USING (model_version) WHERE node_no = 1
        UNION ALL
        SELECT w.row_no, n.*, steps + 1
        FROM (SELECT walk.*, 2 * node_no + (scaled[feature_pos + 1] > cut)::INT AS child
              FROM walk JOIN inputs USING (row_no) WHERE feature_pos >= 0) w
        JOIN model_nodes n ON n.model_version = w.model_version AND n.tree_no = w.tree_no AND n.node_no = w.child),
    paths AS (
        SELECT row_no, favg(steps + {_build_expected_path_length_sql("n_samples")}) AS mean_length
        FROM walk WHERE feature_pos = -1 GROUP BY row_no)
    SELECT inputs.*, round(pow(2, -mean_length / {_build_expected_path_length_sql("max_samples")}), 13) AS raw_score,
           raw_score - threshold AS anomaly_score, (anomaly_score > 0)::INT AS is_flagged
    FROM inputs JOIN paths USING (row_no)
    """


def build_scored_invoices_sql(table: str, version_expr: str) -> str:
    source_sql = f"SELECT *, {version_expr} AS model_version FROM {table}"
    return build_scores_sql(
        build_features_sql(
            source_sql,
            "FROM model_vendor_counts",
            "FROM model_categories",
            "model_version,",
        )
    )


SCORED_BATCHES = build_scored_invoices_sql("new_invoices", LATEST_MODEL_VERSION)

_MATCHED_RULES = """[rule FOR rule IN [
    (missing_po = 1 AND amount_czk > 100000, 'high_no_po', 'vysoká částka bez PO'),
    (round_sum_flag = 1, 'round_sum', 'podezřele kulatá částka'),
    (is_weekend + is_holiday > 0, 'off_day', 'zaúčtováno o víkendu / svátku'),
    (abs(amount_zscore_in_category) > 3, 'category_outlier', 'částka mimo obvyklý rozsah kategorie'),
    (vendor_frequency <= 1 AND amount_czk > 100000, 'new_vendor_high', 'nový dodavatel s vysokou částkou')
] IF rule[1]]"""
REASON = f"""coalesce(nullif(array_to_string([met[3] FOR met IN {_MATCHED_RULES}], '; '), ''),
                      'kombinace signálů (viz feature attribution)') AS reason"""

ANOMALY_SCORE = f"SELECT batch_date, invoice_id, raw_score, anomaly_score, is_flagged FROM ({SCORED_BATCHES})"

ANOMALY_FLAG = f"SELECT batch_date, invoice_id, vendor, amount_czk, is_flagged FROM ({SCORED_BATCHES})"

REASON_CODES = f"""
SELECT batch_date, invoice_id, coalesce(nullif([met[2] FOR met IN {_MATCHED_RULES}], []), ['combined']) AS codes, {REASON}
FROM ({BATCHES_WITH_FROZEN_FEATURES})
"""

_FEATURE_ABLATION_ROWS = f"""
SELECT batch_date, invoice_id, model_version, raw_score AS actual_score, feature_columns[pos] AS feature,
       actual[pos] AS value, scaler_mean[pos] AS typical_value,
       [if(i = pos, NULL, x) FOR x, i IN actual] AS variant
FROM (SELECT *, {_NAMED_FEATURES} AS actual, generate_subscripts(feature_columns, 1) AS pos
      FROM ({SCORED_BATCHES}) JOIN model_versions USING (model_version) WHERE is_flagged = 1)
"""

SCORE_ATTRIBUTION = f"""
SELECT batch_date, invoice_id, feature, value, typical_value, actual_score - raw_score AS contribution
FROM ({build_scores_sql(_FEATURE_ABLATION_ROWS, "variant")})
"""

REVIEW_QUEUE = f"""
SELECT (row_number() OVER (ORDER BY anomaly_score DESC, invoice_id, batch_date))::INT AS rank, batch_date,
       {_QUEUE_FIELDS}, anomaly_score, {REASON}
FROM ({SCORED_BATCHES}) QUALIFY rank <= 25
"""

ZSCORE_REVIEW_QUEUE = f"""
SELECT (row_number() OVER (ORDER BY abs(amount_zscore_in_category) DESC, invoice_id, batch_date))::INT AS rank,
       batch_date, {_QUEUE_FIELDS}, amount_zscore_in_category, {REASON}
FROM ({BATCHES_WITH_FITTED_FEATURES}) WHERE amount_zscore_in_category IS NOT NULL QUALIFY rank <= 25
"""

SCORE_REVIEW_EXPORT = f"""
WITH queues AS (
    SELECT batch_date, (row_number() OVER (PARTITION BY batch_date ORDER BY anomaly_score DESC, invoice_id))::INT
               AS rank, {_QUEUE_FIELDS}, anomaly_score, {REASON}
    FROM ({SCORED_BATCHES}) QUALIFY rank <= 25)
SELECT q.*, {HISTORY_COUNT} AS history_count, {EXPLANATION_OR_NO_REPLY} AS explanation
FROM queues q LEFT JOIN ({EXPLANATIONS_BY_INVOICE}) USING (invoice_id)
"""

FLAG_RATE = f"""
SELECT batch_date, count(*) AS n_rows, count(*) FILTER ({RED_FLAG}) AS rule_hits, rule_hits / n_rows AS rule_share,
       count(*) FILTER (is_flagged = 1) AS model_hits, model_hits / n_rows AS model_share
FROM ({SCORED_BATCHES}) GROUP BY batch_date
"""

RULES_VS_MODEL = f"""
SELECT CASE WHEN is_anomaly = 0 THEN 'normal' WHEN is_anomaly = 1 THEN coalesce(anomaly_type, 'untyped')
            ELSE 'unlabelled' END AS kind,
       count(*) AS n_rows,
       count(*) FILTER ({RED_FLAG} AND is_flagged = 1) AS n_both,
       count(*) FILTER ({RED_FLAG} AND is_flagged = 0) AS n_rules_only,
       count(*) FILTER (NOT {RED_FLAG} AND is_flagged = 1) AS n_model_only,
       count(*) FILTER (NOT {RED_FLAG} AND is_flagged = 0) AS n_neither
FROM ({SCORED_BATCHES}) GROUP BY kind
"""

PREDICT_FEATURE_VECTORS = f"""
WITH checked AS (
    SELECT DISTINCT r.*, CASE WHEN feature_columns IS NULL THEN 'unknown_model'
                              WHEN len(feature_values) = len(feature_columns) THEN 'ok' ELSE 'bad_width' END AS status
    FROM inference_requests r LEFT JOIN model_versions USING (model_version))
SELECT request_id, checked.status, anomaly_score, CASE is_flagged WHEN 1 THEN -1 WHEN 0 THEN 1 END AS prediction
FROM checked LEFT JOIN ({build_scores_sql("FROM checked WHERE status = 'ok'", "feature_values")}) USING (request_id)
"""

DECISION_AUDIT_REPLAY = f"""
WITH seen AS (
    SELECT *, (SELECT max(model_version) FROM model_versions WHERE published_at <= requested_at) AS model_version
    FROM ({build_point_in_time_join_sql("pushed_at <= requested_at")}))
SELECT request_id, seen.model_version, seen.event_timestamp, seen.pushed_at, anomaly_score, is_flagged
FROM seen LEFT JOIN ({build_scores_sql("FROM seen WHERE pushed_at IS NOT NULL")}) USING (request_id)
"""

CONTAMINATION_SWEEP = f"""
WITH tried AS (
    SELECT raw_score, is_anomaly, unnest([1, 2, 3, 5, 10]) AS contamination_pct
    FROM ({build_scored_invoices_sql("invoices", LATEST_MODEL_VERSION)})),
cutoffs AS (
    SELECT unnest([1, 2, 3, 5, 10]) AS contamination_pct,
           unnest(quantile_cont(raw_score, [0.99, 0.98, 0.97, 0.95, 0.9])) AS threshold
    FROM tried WHERE contamination_pct = 1)
SELECT contamination_pct, threshold, count(*) FILTER (raw_score > threshold + 1e-15) AS n_flagged,
       count(*) FILTER (raw_score > threshold + 1e-15 AND is_anomaly = 1) AS true_positives,
       count(*) FILTER (raw_score > threshold + 1e-15 AND is_anomaly = 0) AS false_positives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(count(*) FILTER (is_anomaly = 1), 0) AS recall
FROM cutoffs LEFT JOIN tried USING (contamination_pct) GROUP BY contamination_pct, threshold
"""

MODEL_VERSIONS_BACKTEST = f"""
WITH verdicts AS MATERIALIZED (
    SELECT model_version, anomaly_score, is_anomaly, is_flagged,
           arg_max(is_flagged, model_version) OVER (PARTITION BY invoice_id) AS newest_flag
    FROM ({build_scored_invoices_sql("invoices", _ALL_MODEL_VERSIONS)}))
SELECT model_version, count(is_flagged) AS n_rows, count(*) FILTER (is_flagged = 1) AS n_flagged,
       count(*) FILTER (is_flagged != newest_flag) AS n_disagree, roc_auc, pr_auc,
       coalesce(passes_gate, false) AS passes_gate
FROM model_versions LEFT JOIN verdicts USING (model_version)
LEFT JOIN ({build_ranking_metrics_sql("FROM verdicts", "model_version")}) USING (model_version)
GROUP BY ALL
"""

MODEL_BUNDLE_ROUNDTRIP = f"""
SELECT model_version, feature_columns, threshold, n_trees, n_nodes,
       (SELECT count(*) FROM model_categories c WHERE c.model_version = m.model_version) AS n_categories,
       (SELECT count(*) FROM model_vendor_counts v WHERE v.model_version = m.model_version) AS n_vendors,
       mean_raw_score, coalesce(n_flagged, 0) AS n_flagged
FROM model_versions m
JOIN (SELECT model_version, count(DISTINCT tree_no)::INT AS n_trees, count(*) AS n_nodes FROM model_nodes GROUP BY 1)
    USING (model_version)
LEFT JOIN (SELECT model_version, avg(raw_score) AS mean_raw_score, count(*) FILTER (is_flagged = 1) AS n_flagged
           FROM ({build_scored_invoices_sql("new_invoices", _ALL_MODEL_VERSIONS)}) GROUP BY 1) USING (model_version)
"""

FEEDBACK_REVIEW_QUEUE = """
WITH verdicts AS (
    SELECT vendor, run_date, is_anomaly, count(*) AS n FROM scored_queue WHERE anomaly_score > 0 GROUP BY ALL),
counted AS (
    SELECT q.run_date, invoice_id, anomaly_score, coalesce(sum(n) FILTER (v.is_anomaly = 0), 0)::BIGINT AS n_cleared,
           coalesce(sum(n) FILTER (v.is_anomaly = 1), 0)::BIGINT AS n_confirmed
    FROM scored_queue q LEFT JOIN verdicts v ON v.vendor = q.vendor AND v.run_date < q.run_date GROUP BY ALL),
weighed AS (
    SELECT *, (1 + n_confirmed) / (1 + n_confirmed + n_cleared) AS weight,
           if(anomaly_score > 0, anomaly_score * weight, anomaly_score) AS adjusted_score
    FROM counted)
SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY adjusted_score DESC NULLS LAST, invoice_id) AS rank
FROM weighed
"""

_SIGNALS = ", ".join(
    f"{{signal: '{name}', x: {name}::DOUBLE}}" for name in (*FEATURES, "raw_score")
)
_BIN = (
    "if(x IS NULL, -1, coalesce(len([edge FOR edge IN edges IF edge < x]), 0)) AS bin"
)

BATCH_DRIFT_REPORT = f"""
WITH history AS MATERIALIZED (
    SELECT unnest([{_SIGNALS}], recursive := true) FROM ({build_scored_invoices_sql("invoices", LATEST_MODEL_VERSION)})),
nights AS (SELECT batch_date, unnest([{_SIGNALS}], recursive := true) FROM ({SCORED_BATCHES})),
deciles AS (
    SELECT signal, [xs[ceil(i * len(xs) / 10)::BIGINT] FOR i IN range(1, 10)] AS edges
    FROM (SELECT signal, list(x ORDER BY x) AS xs FROM history WHERE x IS NOT NULL GROUP BY signal)),
baseline AS (SELECT signal, {_BIN}, count(*) AS n_old FROM history LEFT JOIN deciles USING (signal) GROUP BY ALL),
batch AS MATERIALIZED (
    SELECT batch_date, signal, {_BIN}, count(*) AS n_new FROM nights LEFT JOIN deciles USING (signal) GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(n_new, 0) + 0.5) / (sum(n_new) OVER bins + 0.5 * count(*) OVER bins) AS q,
           (coalesce(n_old, 0) + 0.5) / (sum(n_old) OVER bins + 0.5 * count(*) OVER bins) AS p
    FROM batch FULL JOIN (FROM baseline JOIN (SELECT DISTINCT batch_date, signal FROM batch) USING (signal))
        USING (batch_date, signal, bin)
    WINDOW bins AS (PARTITION BY batch_date, signal))
SELECT batch_date, signal, sum(n_new)::BIGINT AS n_rows, coalesce(sum(n_new) FILTER (bin = -1), 0)::BIGINT AS n_null,
       sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY ALL
"""
