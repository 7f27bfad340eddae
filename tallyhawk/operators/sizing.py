"""Size checks for choosing between small-table and large-table query plans."""

import math
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tallyhawk.sources.files import count_parquet_rows
from tallyhawk.sources.scratch import materialize

# Below this many on-disk bytes per task, task startup overhead outweighs the gain from parallelism.
MIN_BYTES_PER_TASK = 512 * 1024
# Maximum in-memory size of a broadcast table, as a multiple of the threshold that applies to its file size.
MAX_EXPANSION = 4
MAX_FOOTERS = 32

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate from `explain("cost")`, which is based on file sizes and ignores filter selectivity."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`, and not far above it in memory.

    Spark's estimate goes by compressed files, in which a row may take a single byte. So the rows are counted, unless
    that size or the footers of the files read already show that they are few enough.
    """
    n_bytes = estimate_size_bytes(df)
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    if n_bytes > threshold:
        return False
    max_rows = MAX_EXPANSION * threshold // _estimate_row_bytes(df)
    if n_bytes <= max_rows or _count_source_rows(df) <= max_rows:
        return True
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df] <= max_rows


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame if that is needed to get a reliable size estimate.

    Spark estimates an aggregate to be about as large as its input. Unless even that estimate is small, the DataFrame
    is written out so that later planning uses its actual file size.
    """
    return df if fits_broadcast(df) or _is_plain_scan(df) else materialize(df)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Return a DataFrame that can be read repeatedly without recomputing joins or aggregations."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.nodeName() == "LogicalRelation" else materialize(df)


def repartition_if_small(df: DataFrame, id_col: str = "invoice_id") -> DataFrame:
    """Repartition a DataFrame whose files are too small to use every core, ahead of expensive per-row work.

    Larger and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_bytes // MIN_BYTES_PER_TASK, n_cores)
    n_scan_tasks = n_bytes // max(_get_sql_conf(df).filesOpenCostInBytes(), 1) + 1
    return df.repartition(n_tasks, id_col) if n_tasks >= 2 * n_scan_tasks else df


def _count_source_rows(df: DataFrame) -> float:
    """Return the row count of the input files, or infinity unless they are 1 to `MAX_FOOTERS` Parquet files."""
    files = df.inputFiles()
    if 0 < len(files) <= MAX_FOOTERS and all(
        file.endswith(".parquet") for file in files
    ):
        return count_parquet_rows(df.sparkSession, files)
    return math.inf


def _estimate_row_bytes(df: DataFrame) -> int:
    """Estimate in-memory row size: a null bitmap word, a word per column, and default sizes for strings and arrays."""
    sizes = (field.dataType().defaultSize() for field in df._jdf.schema().fields())
    return 8 + sum(8 if size <= 8 else 8 + size for size in sizes)


def _is_plain_scan(df: DataFrame) -> bool:
    plan = _get_optimized_plan(df)
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
