"""Schema-driven retyping: table field types (INTEGER, FLOAT, BOOLEAN, STRING, ...) to Spark casts.

An entity store keeps 32-bit integers and floats: INTEGER becomes ``int`` (a value that does not fit
fails the job, through an ANSI cast), FLOAT becomes ``float`` (nearest), BOOLEAN stays boolean, and every
other type (TIMESTAMP included) becomes its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type -> warehouse table field type.
_TABLE_TYPES = [
    ((T.ByteType, T.ShortType, T.IntegerType, T.LongType), "INTEGER"),
    ((T.FloatType, T.DoubleType), "FLOAT"),
    ((T.BooleanType,), "BOOLEAN"),
    ((T.StringType,), "STRING"),
    ((T.BinaryType,), "BYTES"),
    ((T.TimestampType,), "TIMESTAMP"),
    ((T.TimestampNTZType,), "DATETIME"),
    ((T.DateType,), "DATE"),
    ((T.StructType,), "RECORD"),
]


def table_field_types(schema: T.StructType) -> dict[str, str]:
    """Field name to table field type, read from a DataFrame schema."""
    out = {}
    for f in schema.fields:
        for classes, name in _TABLE_TYPES:
            if isinstance(f.dataType, classes):
                out[f.name] = name
                break
        else:
            out[f.name] = "STRING"
    return out


def coerce_value(c: Column, field_type: str, source_type: T.DataType | None = None) -> Column:
    """Retype one value by its declared field type (see the module docstring)."""
    ft = field_type.upper()
    if ft == "INTEGER":
        return c.cast("int")
    if ft == "FLOAT":
        return c.cast("float")
    if ft == "BOOLEAN":
        if isinstance(source_type, T.BooleanType):
            return c
        return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(c.cast("string")) == F.lit("true"))
    return c.cast("string")


def coerce_by_schema(df: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Retype every column of ``df`` by ``field_types`` (columns keep their names and order)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[coerce_value(F.col(c), field_types.get(c, "STRING"), types[c]).alias(c) for c in df.columns])


def all_text(df: DataFrame) -> DataFrame:
    """Every column as text (integers in plain decimal), nulls kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
