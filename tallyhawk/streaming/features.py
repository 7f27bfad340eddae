"""Incremental updates to the feature snapshot and to the lookup tables for the next training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhawk.operators.lookups import Lookups, amount_moments, count_vendors
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.plans.feature_publishing import merge_into_snapshot
from tallyhawk.session import run_concurrently
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert
from tallyhawk.streaming.csv_landing import BatchSource, ingest_batches
from tallyhawk.streaming.landing import update_store


def refresh_snapshot(pushes: DataFrame, store_dir: str) -> None:
    """Merge pending feature pushes into the stored snapshot. Late and duplicate pushes are handled safely."""
    update_store(pushes, store_dir, merge_into_snapshot)


def refresh_lookups(batches: BatchSource, store_dir: str, history: DataFrame) -> None:
    """Merge pending batches into the stored vendor counts and category moments, bootstrapping them from `history`.

    Only the first occurrence of an id counts. Earlier invoices are never re-aggregated; only their ids are read. For
    vendor counts, only the key ranges of the incoming vendors are read and written.
    """
    initial_store = TableStore(history.sparkSession, store_dir)
    if "counted_ids" not in initial_store:
        _update_lookups(initial_store, history)
        initial_store.commit()

    def update(store: TableStore, batch_df: DataFrame) -> None:
        counted_ids = KeyedTable(store, "counted_ids").rows_for(batch_df)
        new_invoices = get_top_n_rows(batch_df, ["invoice_id"], ["batch_date"], 1).join(
            counted_ids, "invoice_id", "left_anti"
        )
        _update_lookups(
            store,
            materialize(
                new_invoices.select("invoice_id", "vendor", "category", "amount_czk")
            ),
        )

    ingest_batches(batches, store_dir, update)


def read_refreshed_lookups(spark: SparkSession, store_dir: str) -> Lookups:
    """Read the vendor counts and category statistics stored by `refresh_lookups`, ready for `fit_features`."""
    store = TableStore(spark, store_dir)
    category_stats = store.read("category_moments").selectExpr(
        "category",
        "n_invoices",
        "coalesce(mean, 1D) AS amount_mean",
        "coalesce(std, 1D) AS amount_std",
    )
    return Lookups(store.read("vendor_counts"), category_stats)


def _update_lookups(store: TableStore, invoices: DataFrame) -> None:
    vendor_counts = count_vendors(invoices)
    by_category = invoices.filter("category IS NOT NULL").groupBy("category")
    category_moments = by_category.agg(
        count("*").alias("n_invoices"), *amount_moments()
    )
    if "counted_ids" in store:
        by_vendor = vendor_counts.union(
            KeyedTable(store, "vendor_counts", "vendor").rows_for(invoices)
        ).groupBy("vendor")
        vendor_counts = by_vendor.agg(F.sum("n_invoices").alias("n_invoices"))
        category_moments = _merge_moments(
            category_moments.unionByName(store.read("category_moments"))
        )
    run_concurrently(
        invoices.sparkSession,
        lambda: upsert(
            store, "counted_ids", invoices.select("invoice_id"), ["invoice_id"]
        ),
        lambda: upsert(
            store, "vendor_counts", vendor_counts, ["n_invoices"], key="vendor"
        ),
        lambda: store.replace("category_moments", category_moments),
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge up to two rows of moments per category using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = "sum(n_amounts)"
    sum_sq_within = "coalesce(sum(std * std * (n_amounts - 1)), 0D)"
    sum_sq_between = (
        f"pow(max(mean) - min(mean), 2) * min(n_amounts) * max(n_amounts) / {n}"
    )
    return partial_moments.groupBy("category").agg(
        expr("sum(n_invoices) AS n_invoices"),
        expr(f"{n} AS n_amounts"),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
        expr(
            f"if(min(mean) = max(mean), min(mean), try_divide(sum(mean * n_amounts), {n})) AS mean"
        ),
        expr(
            f"if({n} > 1, sqrt(({sum_sq_within} + {sum_sq_between}) / ({n} - 1)), NULL) AS std"
        ),
    )
