"""Copy-on-write deletes for append tables: only files that contain matching rows are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhawk.operators.joins import join_lookup
from tallyhawk.sources.store import TableStore


def remove_rows(store: TableStore, name: str, unwanted: DataFrame) -> None:
    """Delete rows whose key is in `unwanted`, a single column of distinct values. Takes effect on commit.

    Each affected file is rewritten with its remaining rows; other files are untouched. This works best when the data
    is clustered by the key column, such as the source file that the rows were read from.
    """
    (key_col,) = unwanted.columns
    min_key, max_key = unwanted.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None or not store.paths(name):
        return
    # The range predicate is pushed down to the scan, which uses min/max statistics to skip data.
    candidates = store.read(name).filter(col(key_col).between(min_key, max_key))
    file_keys = candidates.select(
        key_col, col("_metadata.file_name").alias("_holder")
    ).distinct()
    affected_files = (
        file_keys.join(unwanted, key_col, "left_semi")
        .select("_holder")
        .distinct()
        .collect()
    )
    if affected_files:
        df = store.take_out_files(name, {file_name for (file_name,) in affected_files})
        flagged_df = join_lookup(
            df,
            unwanted.withColumn("_is_unwanted", lit(True)),
            [key_col],
            row_id=key_col,
        )
        store.append(name, flagged_df.filter("_is_unwanted IS NULL").select(df.columns))
