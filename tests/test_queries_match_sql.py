"""Tests that queries match their DuckDB reference SQL, where defined, on sample, edge-case and empty datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallyhawk.queries import catalog
from tallyhawk.schemas import TABLES
from tallyhawk.sources.tables import table_path
from tests.event_log import recorded_work
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

# Physical operators for Cartesian products, nested loop joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
CONF_BY_DATASET = {"sample": {}, "hostile_as_if_huge": LARGE_SCALE_CONF, "empty": {}}
MAX_CONCURRENT_QUERIES = 4


def get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory, tiny_dir, hostile_dir):
    """Map each dataset name to its directory. In the empty dataset, only the model tables have rows."""
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table = pq.read_table(table_path(tiny_dir, name))
        pq.write_table(
            table if name.startswith("model_") else table.slice(0, 0),
            table_path(empty_dir, name),
        )
    return {"sample": tiny_dir, "hostile_as_if_huge": hostile_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently, as one small query leaves most cores idle.

    A job's returned plan only covers its final read, so teardown also checks every executed plan for slow operators.
    """

    def run_query(query, data):
        session = spark.newSession()
        for key, value in CONF_BY_DATASET[data].items():
            session.conf.set(key, value)
        df = query(session, folders[data])
        return df, df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with recorded_work(spark) as stats, ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
    assert stats.plans and not [
        plan
        for plan in stats.plans
        if any(operator in plan for operator in SLOW_OPERATORS)
    ]


@pytest.mark.parametrize("data", CONF_BY_DATASET)
@pytest.mark.parametrize(
    "query", [query for query in catalog().values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(results, folders, query, data):
    df, actual = results[query, data].result()
    plan = get_physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_same_table(actual, run_sql(folders[data], get_reference_sql(query)))
