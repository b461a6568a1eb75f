"""Schema discovery: the leaf fields of landed tables as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def leaf_fields(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, type) for every leaf; '.' joins struct fields, '[]' marks arrays."""
    out: list[tuple[str, str]] = []
    if isinstance(schema, T.StructType):
        for field in schema.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            out += leaf_fields(field.dataType, path)
    elif isinstance(schema, T.ArrayType):
        out += leaf_fields(schema.elementType, f"{prefix}[]")
    elif isinstance(schema, T.MapType):
        out += leaf_fields(schema.keyType, f"{prefix}{{key}}")
        out += leaf_fields(schema.valueType, f"{prefix}{{value}}")
    else:
        name = schema.simpleString().lower()
        if name == "timestamp_ntz":
            name = "timestamp_ntz"
        out.append((prefix, name))
    return out


def discover_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per leaf field of each table: table, path, type.

    Only schemas are read (file footers), never the rows.
    """
    rows = [(name, path, dtype) for name, df in tables.items()
            for path, dtype in leaf_fields(df.schema)]
    return spark.createDataFrame(rows, "table string, path string, type string")
