"""File sources: the warehouse tables stored as Parquet.

Every table is read with its declared schema, so a stored file whose column types
drifted fails loudly at read time instead of being silently coerced into the report.
"""

from __future__ import annotations

import os
import urllib.parse
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.schema import (
    DETAIL_SCHEMA,
    MASTER_SCHEMA,
    REPORT_INPUT_COLUMNS,
    RUNS_SCHEMA,
)


class SchemaMismatchError(ValueError):
    """A stored table does not carry the declared column types."""


class MissingColumnError(ValueError):
    """A column the job needs is not in the input."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a warehouse table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_stored_types(stored: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise when a declared column is stored with another type.

    Columns are matched by name, case-insensitively. Extra stored columns are allowed;
    a declared column that is absent is an error too.
    """
    by_name = {f.name.lower(): f for f in stored.fields}
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise SchemaMismatchError(f"{path}: column {field.name} is missing")
        if found.dataType != field.dataType:
            raise SchemaMismatchError(
                f"{path}: column {field.name} is stored as "
                f"{found.dataType.simpleString()}, declared {field.dataType.simpleString()}"
            )


# Stored Parquet (Arrow) types accepted for each declared Spark type.
_ARROW_TYPES = {
    T.StringType(): lambda t: pa.types.is_string(t) or pa.types.is_large_string(t),
    T.LongType(): pa.types.is_int64,
    T.IntegerType(): pa.types.is_int32,
    T.DateType(): pa.types.is_date32,
    T.TimestampNTZType(): lambda t: pa.types.is_timestamp(t) and t.tz is None and t.unit in ("ms", "us"),
}


def _local_footer_schema(path: str) -> pa.Schema | None:
    """The Arrow schema in the footer of the one data file at a local ``path``, else None."""
    parsed = urllib.parse.urlsplit(path)
    if parsed.scheme not in ("", "file"):
        return None
    local = parsed.path if parsed.scheme else path
    if os.path.isdir(local):
        names = sorted(n for n in os.listdir(local) if not n.startswith(("_", ".")))
        files = [os.path.join(local, n) for n in names if os.path.isfile(os.path.join(local, n))]
        if len(files) != 1:
            return None
        local = files[0]
    elif not os.path.isfile(local):
        return None
    return pq.read_schema(local)


def check_footer_types(stored: pa.Schema, declared: T.StructType, path: str) -> bool:
    """Like :func:`check_stored_types` on an Arrow footer schema.

    Returns False when a declared type has no known Parquet counterpart, so the caller
    falls back to Spark's own schema reading.
    """
    by_name = {f.name.lower(): f for f in stored}
    for field in declared.fields:
        accepts = _ARROW_TYPES.get(field.dataType)
        if accepts is None:
            return False
        found = by_name.get(field.name.lower())
        if found is None:
            raise SchemaMismatchError(f"{path}: column {field.name} is missing")
        if not accepts(found.type):
            raise SchemaMismatchError(
                f"{path}: column {field.name} is stored as {found.type}, "
                f"declared {field.dataType.simpleString()}"
            )
    return True


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` as the declared columns, after checking the stored types.

    The stored types come from a file footer; a column stored with another type fails
    here instead of being widened or coerced by the reader (Spark would silently read
    an int column as bigint). On a local file system the footer is read directly
    (metadata only); elsewhere Spark's schema reading is used. The declared columns are
    selected by name, in declared order, so column pruning and filter pushdown reach
    the scan.
    """
    footer = _local_footer_schema(path)
    if footer is not None and check_footer_types(footer, schema, path):
        names = [f.name for f in footer]
        if [n.lower() for n in names] == [f.name.lower() for f in schema.fields]:
            return spark.read.schema(schema).parquet(path)
    # Merging reads the footer of every file in a Spark job and fails where two disagree.
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as e:
        if "MERGE" not in str(e).upper():
            raise
        raise SchemaMismatchError(f"{path}: its files store a column with different types") from e
    df = spark.read.schema(stored).parquet(path)
    check_stored_types(stored, schema, path)
    if stored.fieldNames() == schema.fieldNames():
        return df
    by_name = {c.lower(): c for c in stored.fieldNames()}
    return df.select(*[F.col(f"`{by_name[f.name.lower()]}`").alias(f.name) for f in schema.fields])


def read_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly connection detail table."""
    return read_declared(spark, table_path(tables_dir, "app_conn_detail"), DETAIL_SCHEMA)


def read_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application master table."""
    return read_declared(spark, table_path(tables_dir, "app_master"), MASTER_SCHEMA)


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled export runs."""
    return read_declared(spark, table_path(tables_dir, "export_runs"), RUNS_SCHEMA)


def bind_columns(df: DataFrame, required: Iterable[str] = REPORT_INPUT_COLUMNS) -> DataFrame:
    """Select ``required`` columns by name, case-insensitively, in the given order.

    Whatever the stored position of a column, it is found by name; other columns are
    dropped. A missing column raises :class:`MissingColumnError` before any row is read.
    """
    by_name = {c.lower(): c for c in df.columns}
    required = list(required)
    missing = [c for c in required if c.lower() not in by_name]
    if missing:
        raise MissingColumnError(f"required columns missing: {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c) for c in required])
