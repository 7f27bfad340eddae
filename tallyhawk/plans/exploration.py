"""Exploratory profiling of raw exports for a financial controller, before any model is trained."""

import logging

from pyspark.sql.functions import count, count_if

from tallyhawk.functions.signals import has_red_flag
from tallyhawk.operators.profiling import (
    bin_amounts,
    shortlist_red_flags,
    summarize_categories,
)
from tallyhawk.plans.ingestion import stage_exports
from tallyhawk.session import run_concurrently
from tallyhawk.sources.export_files import Exports
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)


def explore_exports(exports: Exports, output_dir: str) -> TableStore:
    """Stage the exports under `staging`, write a report under `report`, and return the report's store.

    The report has the tables `category_summary`, `amount_histogram` and `red_flags`, and the commit metadata `n_rows`,
    `n_red_flags` and `red_flag_share`.
    """
    spark = exports.spark
    invoices = stage_exports(exports, f"{output_dir}/staging").invoices
    report = TableStore(spark, f"{output_dir}/report")
    (n_rows, n_red_flags), *_ = run_concurrently(
        spark,
        lambda: invoices.agg(count("*"), count_if(has_red_flag())).first(),
        lambda: report.replace(
            "category_summary", summarize_categories(invoices, count_red_flags=True)
        ),
        lambda: report.replace("amount_histogram", bin_amounts(invoices)),
        lambda: report.replace("red_flags", shortlist_red_flags(invoices)),
    )
    report.commit(
        n_rows=n_rows,
        n_red_flags=n_red_flags,
        red_flag_share=n_red_flags / n_rows if n_rows else None,
    )
    log.info("%d of %d invoices have a red flag", n_red_flags, n_rows)
    return report
