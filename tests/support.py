"""Helpers for building small test DataFrames and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date
from unittest import mock

import duckdb
import numpy as np
import pytest

from tallyhawk.schemas import BATCH, INVOICE, SCORED_QUEUE, TABLES, to_ddl
from tallyhawk.session import ROWS_PER_TASK_SETTING
from tallyhawk.sources.files import Folder
from tallyhawk.sources.tables import table_path

# Force a few hundred rows through the large-scale code paths: slicing, salting and no automatic broadcast joins.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_SETTING: "23",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A synthetic invoice that triggers no rules.
DEFAULT_INVOICE = {
    "vendor": "Acme",
    "category": "tools",
    "amount_czk": 1234.5,
    "issued_on": date(2025, 3, 4),
    "due_on": date(2025, 4, 3),
    "po_number": "PO-1",
    "cost_center": "CC-100",
    "approver": "clerk",
    "batch_date": date(2026, 1, 5),
    "run_date": date(2026, 1, 12),
}


def table(spark, schema, rows, defaults=None):
    """Create a DataFrame from dicts, filling missing columns with their default value or null."""
    filled_rows = ({**(defaults or {}), **row} for row in rows)
    return spark.createDataFrame(
        [tuple(row.get(name) for name in schema) for row in filled_rows], to_ddl(schema)
    )


def invoices(spark, overrides, schema=INVOICE):
    """Create a DataFrame of default invoices with per-row overrides. IDs default to I000, I001 and so on."""
    return table(
        spark,
        schema,
        [{"invoice_id": f"I{i:03d}", **row} for i, row in enumerate(overrides)],
        DEFAULT_INVOICE,
    )


def batches(spark, overrides):
    return invoices(spark, overrides, BATCH)


def queue(spark, overrides):
    return invoices(spark, overrides, SCORED_QUEUE)


def collect_records(df):
    """Collect a DataFrame's rows as dicts, with time-zone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_column(df, expression, order="invoice_id"):
    """Collect the values of an expression, sorted by the `order` column."""
    return [row[0] for row in df.orderBy(order).select(expression).collect()]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def stopped_before_commit():
    """Inject a failure between the data write and the manifest commit, and assert that the block raises it."""
    with mock.patch.object(
        Folder, "create_json", side_effect=OSError("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def pairwise_roc_auc(scores, labels):
    """Compute ROC-AUC by comparing every positive-negative pair."""
    positives, negatives = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    return np.mean(
        [
            np.mean(score > negatives) + np.mean(score == negatives) / 2
            for score in positives
        ]
    )


def run_sql(data_dir, sql, tables=TABLES):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and allowing a float tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_key = [
        "float" if isinstance(value, float) else f"{type(value).__name__} {value}"
        for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]
