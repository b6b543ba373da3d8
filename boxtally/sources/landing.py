"""Readers for landing files. Value types are never inferred, so ids keep their leading zeros."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxtally.functions.conversions import cast_to_schema

# CSV files have a header and escape quotes by doubling them. A header that does not match the
# schema fails the read, as does a malformed record, which would otherwise silently become nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
    },
}


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    return spark.range(0).selectExpr(*cast_to_schema(schema, {})).filter("false")


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, JSON Lines or CSV files with an explicit schema."""
    return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])


def read_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read files without an explicit schema. JSON and CSV values are read as strings."""
    options = FORMAT_OPTIONS[file_format] | {"primitivesAsString": "true"}
    return spark.read.load(path, file_format, **options)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder as a stream, oldest files first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])


def run_sql(
    logs: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL in which ``{logs}`` is the given DataFrame and ``:name`` is a named parameter."""
    return logs.sparkSession.sql(statement, dict(parameters or {}), logs=logs)
