"""Column expressions shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    octet_length,
)

from tallyhawk.llm.arrays import bounded_slices, flatten_bytes

# Intermediate arrays use about 20 times as much memory as the input text.
MAX_BATCH_BYTES = 2 * 2**20
# Language code used when the language is unknown.
UNDETERMINED = "und"


def clean_text(text_col: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def is_finite_vector(vector_col: str) -> Column:
    """Check that an array is non-null and has no null, infinite or NaN elements. The result is never null."""
    return coalesce(
        forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_slices(texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Split a column into consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    return bounded_slices(flatten_bytes(texts)[1], max_bytes)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply a vectorised function to `clean_text` in batches of bounded size."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])

    return arrow_udf(apply_in_batches, result_type)(clean_text())
