"""Schema evolution that keeps column types consistent across writes, so one schema can read all of a table's files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NullType, StructType

# Lossless widening conversions for each numeric type.
_TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def evolve_schema(
    df: DataFrame, table_schema: StructType
) -> tuple[DataFrame, StructType]:
    """Cast incoming rows to the table's column types and return them with the merged schema.

    Narrower numeric types are widened and new columns are appended. Columns missing from `df` stay in the schema and
    are read as null from the new files. Any other mismatch raises `ValueError` before anything is written.
    """
    table_types = {field.name: field.dataType for field in table_schema}
    casts = {}
    for field in df.schema:
        target_type = table_types.get(field.name, field.dataType)
        if target_type.simpleString() == field.dataType.simpleString():
            continue
        if not _is_wider_type(target_type, field.dataType):
            raise ValueError(
                f"{field.name} is stored as {target_type.simpleString()}, not as {field.dataType.simpleString()}"
            )
        casts[field.name] = df[field.name].cast(target_type)
    new_fields = (field for field in df.schema if field.name not in table_types)
    return df.withColumns(casts) if casts else df, StructType(
        [*table_schema, *new_fields]
    ).toNullable()


def _is_wider_type(target: DataType, source: DataType) -> bool:
    return isinstance(
        source, NullType
    ) or target.simpleString() in _TYPE_PROMOTIONS.get(source.simpleString(), ())
