"""Upsert helpers for tables with one row per invoice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when


def join_old_and_new(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, returning the keys, the target row as struct `old` and the update row as struct `new`.

    Either struct may be null. Columns missing from one side are filled with nulls.
    """
    column_types = {
        field.name: field.dataType for field in (*target.schema, *updates.schema)
    }

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        fields = (
            col(c) if c in df.columns else lit(None).cast(dtype).alias(c)
            for c, dtype in column_types.items()
        )
        return df.select(*keys, struct(*fields).alias(name))

    return pack_as_struct(target, "old").join(
        pack_as_struct(updates, "new"), list(keys), how
    )


def should_upsert(recency_cols: Sequence[str]) -> Column:
    """Return whether `new` exists and `old` is absent or no more recent by `recency_cols`. Nulls sort first."""
    old_version, new_version = (
        struct(*(f"{side}.{column}" for column in recency_cols))
        for side in ("old", "new")
    )
    return isnotnull("new") & (old_version <= new_version)


def label_merge_outcomes(
    before: DataFrame, after: DataFrame, recency_cols: Sequence[str]
) -> DataFrame:
    """Return the merged table with an `outcome` for each invoice: "inserted", "updated" or "kept"."""
    previous_versions = before.select(
        "invoice_id", struct(*recency_cols).alias("former")
    )
    outcome = (
        when(isnull("former"), "inserted")
        .when(col("former") != struct(*recency_cols), "updated")
        .otherwise("kept")
    )
    return after.join(previous_versions, "invoice_id", "left").select(
        *after.columns, outcome.alias("outcome")
    )
