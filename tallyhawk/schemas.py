"""Schema definitions, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

INVOICE_FIELDS: Schema = {
    "invoice_id": "string",
    "vendor": "string",
    "category": "string",
    "amount_czk": "double",
    "issued_on": "date",
    "due_on": "date",
    "po_number": "string",
    "cost_center": "string",
    "approver": "string",
}
LABELS: Schema = {"is_anomaly": "int", "anomaly_type": "string"}
INVOICE: Schema = {**INVOICE_FIELDS, **LABELS}
BATCH: Schema = {**INVOICE, "batch_date": "date"}

# Model features in input order, with their serving types. They are stored as doubles.
SERVED_FEATURES: Schema = {
    "log_amount": "float",
    "amount_zscore_in_category": "float",
    "is_weekend": "int",
    "is_holiday": "int",
    "missing_po": "int",
    "vendor_frequency": "int",
    "round_sum_flag": "int",
    "days_to_due": "int",
    "category_idx": "int",
}
FEATURES = tuple(SERVED_FEATURES)
FEATURE_TABLE: Schema = {
    "invoice_id": "string",
    "event_timestamp": "timestamp",
    **dict.fromkeys(FEATURES, "double"),
}
FEATURE_LOG: Schema = {**FEATURE_TABLE, "pushed_at": "timestamp"}

# Invoice columns shown to financial controllers in a review queue.
QUEUE_FIELDS = (
    "invoice_id",
    "vendor",
    "amount_czk",
    "issued_on",
    "po_number",
    "approver",
)
QUEUE: Schema = {
    **{name: INVOICE[name] for name in QUEUE_FIELDS},
    "anomaly_score": "double",
    "reason": "string",
}
SCORED_QUEUE: Schema = {**QUEUE, "is_anomaly": "int", "run_date": "date"}

TREE_NODES: Schema = {
    "tree_no": "bigint",
    "node_no": "bigint",
    "feature_pos": "int",
    "cut": "double",
    "n_samples": "int",
}
VENDOR_COUNTS: Schema = {"vendor": "string", "n_invoices": "bigint"}
CATEGORY_STATS: Schema = {
    "category": "string",
    "amount_mean": "double",
    "amount_std": "double",
}
CATEGORY_INDEX: Schema = {"category": "string", "category_idx": "int"}
CATEGORIES: Schema = {**CATEGORY_STATS, **CATEGORY_INDEX}

TABLES: Mapping[str, Schema] = {
    "invoices": INVOICE,
    "new_invoices": BATCH,
    "invoice_csv_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "model_versions": {
        "model_version": "string",
        "published_at": "timestamp",
        "feature_columns": "array<string>",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "max_samples": "int",
        "contamination": "double",
        "threshold": "double",
    },
    "model_nodes": {"model_version": "string", **TREE_NODES},
    "model_categories": {"model_version": "string", **CATEGORIES},
    "model_vendor_counts": {"model_version": "string", **VENDOR_COUNTS},
    "feature_log": FEATURE_LOG,
    "feature_requests": {
        "request_id": "bigint",
        "invoice_id": "string",
        "requested_at": "timestamp",
    },
    "inference_requests": {
        "request_id": "bigint",
        "model_version": "string",
        "feature_values": "array<double>",
    },
    "scored_queue": SCORED_QUEUE,
    "chat_replies": {
        "reply_id": "bigint",
        "invoice_id": "string",
        "transport": "string",
        "body": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
