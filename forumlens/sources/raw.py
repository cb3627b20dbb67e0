"""Readers for the raw exports, always with a declared schema.

A file whose own schema differs from the declared one is rejected up front,
instead of silently yielding NULL columns.
"""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from forumlens.schemas import RAW_SCHEMAS

# CSV exports carry multi-line HTML bodies with doubled quotes; padding is
# part of the raw value and is kept.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Only a field with nothing in it is NULL, not even quotes; this stands for it
    # inside the reader and is no text that posts hold.
    "nullValue": "\x01missing",
    "emptyValue": "",
}

# What a column holds while its file is checked, if the file lacks it.
_LACKING = {"string": "'\x01lacking'", "bigint": "-9223372036854775807", "int": "-2147483647"}


class SchemaMismatch(ValueError):
    """The stored file does not carry the declared columns and types."""


def _shape(schema: StructType) -> dict:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types agree exactly."""
    got, want = _shape(found), _shape(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(
            f"{what}: missing {missing}, unexpected {extra}, retyped {retyped}"
        )


def check_parquet(spark: SparkSession, path: str, schema: StructType, **options) -> None:
    """Raise :class:`SchemaMismatch` unless the files at ``path`` have the declared columns."""
    try:
        merged = spark.read.options(**options).option("mergeSchema", "true").parquet(path)
        found = merged.schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: a column has different types in different files") from error
    check_schema(found, schema, path)
    if len(merged.inputFiles()) > 1:
        check_every_file(spark, path, schema, **options)


def check_every_file(spark: SparkSession, path: str, schema: StructType, **options) -> None:
    """Raise :class:`SchemaMismatch` if one of several files lacks a declared column.

    Columns that a file lacks are read as a value that no post holds. The files'
    own statistics rule this value out for all others, so their rows aren't read.
    """
    marked = StructType([
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _LACKING[f.dataType.simpleString()]})
        for f in schema
    ])
    rows = spark.read.schema(marked).options(**options).parquet(path)
    lacks = {f.name: f"`{f.name}` = {_LACKING[f.dataType.simpleString()]}" for f in schema}
    found = rows.where(" OR ".join(lacks.values())).selectExpr(*(f"{test} AS `{name}`" for name, test in lacks.items()))
    if row := found.first():
        raise SchemaMismatch(f"{path}: a file lacks {[name for name, missing in row.asDict().items() if missing]}")


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Read ``path`` with a declared schema, rejecting a mismatched file.

    The footers of all Parquet files are merged and compared with the declared
    schema before every scan, so a renamed, added, missing or retyped column in any
    file is found; CSV headers are checked by the reader itself
    (``enforceSchema=false``) and any malformed record fails the read.
    """
    if fmt == "parquet":
        check_parquet(spark, path, schema, **options)
        return spark.read.schema(schema).options(**options).parquet(path)
    if fmt == "csv":
        opts = {**CSV_EXPORT_OPTIONS, **options}
        return spark.read.schema(schema).options(**opts).csv(path)
    if fmt == "json":
        opts = {"mode": "FAILFAST", **options}
        return spark.read.schema(schema).options(**opts).json(path)
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.<fmt>``)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the raw tables (``raw_questions``, ``raw_answers``,
    ``language_terms``, ``report_periods``) from a data folder."""
    return read_with_schema(spark, table_path(data_dir, name, fmt), RAW_SCHEMAS[name], fmt)


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export with a header row; multi-line bodies stay whole.

    A field with nothing in it is NULL, and one with empty quotes is an empty text.
    """
    return read_with_schema(spark, path, RAW_SCHEMAS[name], "csv")
