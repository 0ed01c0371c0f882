"""Write rows as strict JSON: UTF-8, one object per line, with every key present."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import DoubleType, StructType

from tickloom.functions.numbers import finite_or_null
from tickloom.sources.reuse import materialize
from tickloom.sources.table import Table

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


def json_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return the table of JSON records at ``path``."""
    return Table(spark, path, schema, file_format="json", options=JSON_OPTIONS)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which JSON cannot represent, with nulls."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})


def write_json_records(df: DataFrame, path: str) -> Table:
    """Overwrite the JSON table at ``path`` with ``df``, preserving row order."""
    table = json_table(df.sparkSession, path, df.schema)
    table.replace(nullify_non_finite(df))
    return table


def publish_report(df: DataFrame, path: str) -> DataFrame:
    """Materialize a report, write it as JSON records, and return it with its original values."""
    report_df = materialize(df)
    write_json_records(report_df, path)
    return report_df


def write_json_record(
    spark: SparkSession, path: str, schema: StructType, record: dict
) -> None:
    """Overwrite the JSON table at ``path`` with one small record, such as a model."""
    record_col = from_json(lit(json.dumps(record)), schema).alias("record")
    record_df = spark.range(1, numPartitions=1).select(record_col).select("record.*")
    json_table(spark, path, schema).replace(record_df)


def read_json_record(spark: SparkSession, path: str, schema: StructType) -> dict | None:
    """Return the record that ``write_json_record`` last wrote to ``path``, if any."""
    rows = json_table(spark, path, schema).read().take(1)
    return rows[0].asDict(recursive=True) if rows else None
