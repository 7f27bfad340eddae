"""DuckDB reference SQL for the queries in `feature_store`."""

from tallyhawk.queries.features_sql import (
    BATCHES_WITH_FITTED_FEATURES,
    BATCHES_WITH_FROZEN_FEATURES,
    FEATURE_LIST,
    LEDGER_WITH_FEATURES,
)
from tallyhawk.schemas import FEATURES, SERVED_FEATURES


def _cast_to_serving_type(name: str, table_prefix: str = "") -> str:
    return (
        f"{table_prefix}{name}::FLOAT"
        if SERVED_FEATURES[name] == "float"
        else f"try_cast(trunc({table_prefix}{name}) AS INT)"
    )


SERVED_LIST = ", ".join(f"{_cast_to_serving_type(name)} AS {name}" for name in FEATURES)
_EVENT_TIME = "timezone('UTC', issued_on::TIMESTAMP) AS event_timestamp"
_IS_LATEST_ROW = "row_number() OVER (PARTITION BY invoice_id ORDER BY event_timestamp DESC, pushed_at DESC) = 1"
LATEST_FEATURE_ROWS = (
    f"FROM feature_log WHERE event_timestamp IS NOT NULL QUALIFY {_IS_LATEST_ROW}"
)


def build_point_in_time_join_sql(condition: str = "true") -> str:
    """Build SQL joining each request to the latest feature row that is valid at request time and meets `condition`."""
    return f"""
    SELECT r.*, f.* EXCLUDE (invoice_id)
    FROM feature_requests r LEFT JOIN feature_log f
      ON f.invoice_id = r.invoice_id AND {condition}
     AND epoch_us(requested_at) - epoch_us(event_timestamp) BETWEEN 0 AND 365 * 86400000000
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_timestamp DESC, pushed_at DESC) = 1
    """


FEATURE_TABLE_WRITE = (
    f"SELECT invoice_id, {_EVENT_TIME}, {FEATURE_LIST} FROM ({LEDGER_WITH_FEATURES})"
)

FEATURE_TABLE_SCAN = (
    f"SELECT invoice_id, event_timestamp, {SERVED_LIST} FROM feature_log"
)

FEATURE_STORE_PUBLISH = f"""
SELECT invoice_id, {_EVENT_TIME}, {SERVED_LIST}, batch_date
FROM (({LEDGER_WITH_FEATURES}) UNION ALL BY NAME ({BATCHES_WITH_FITTED_FEATURES}))
WHERE issued_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY issued_on DESC, batch_date DESC NULLS LAST) = 1
"""

FEATURE_SNAPSHOT_UPSERT = f"""
SELECT *, CASE WHEN pushed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'kept'
               WHEN min(pushed_at) OVER (PARTITION BY invoice_id) < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'updated'
               ELSE 'inserted' END AS outcome
{LATEST_FEATURE_ROWS}
"""

FEATURE_MATERIALIZE_INCREMENTAL = f"""
WITH ends AS (
    SELECT timezone('UTC', unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01'])::TIMESTAMP) AS loaded_by),
runs AS (SELECT loaded_by, lag(loaded_by) OVER (ORDER BY loaded_by) AS mark FROM ends)
SELECT feature_log.*, loaded_by
FROM feature_log JOIN runs
  ON pushed_at <= loaded_by AND event_timestamp <= loaded_by AND (mark IS NULL OR event_timestamp > mark)
QUALIFY {_IS_LATEST_ROW}
"""

FEATURE_LOOKUP = f"""
SELECT request_id, invoice_id, pushed_at IS NOT NULL AS found, {SERVED_LIST}
FROM (SELECT DISTINCT * FROM feature_requests) LEFT JOIN ({LATEST_FEATURE_ROWS}) USING (invoice_id)
"""

POINT_IN_TIME_FEATURES = (
    f"SELECT * EXCLUDE (pushed_at) FROM ({build_point_in_time_join_sql()})"
)

_MISMATCHED_FEATURE_NAMES = ", ".join(
    f"""CASE WHEN printf('%.4f', {_cast_to_serving_type(name, "c.")}::DOUBLE)::DOUBLE
             IS DISTINCT FROM printf('%.4f', {_cast_to_serving_type(name, "s.")}::DOUBLE)::DOUBLE THEN '{name}' END"""
    for name in FEATURES
)
FEATURE_PARITY = f"""
WITH computed AS ({BATCHES_WITH_FROZEN_FEATURES}),
stored AS (
    FROM computed WHERE issued_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY issued_on DESC, batch_date DESC) = 1),
compared AS (
    SELECT c.batch_date, invoice_id, s.issued_on IS NOT NULL AS found,
           [name FOR name IN [{_MISMATCHED_FEATURE_NAMES}] IF name IS NOT NULL] AS differing
    FROM computed c LEFT JOIN stored s USING (invoice_id))
SELECT batch_date, invoice_id, found, found AND len(differing) = 0 AS is_match, if(found, differing, NULL) AS mismatched
FROM compared
"""
