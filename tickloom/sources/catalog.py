"""Manage tables in the Spark catalog and run SQL against the market tables.

Tables are external: each has its own location, and dropping it does not delete its files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources import files
from tickloom.sources.inputs import read_input

MAX_RECORDS_PER_FILE = 100_000


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {_quote_string_literal(location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table if it does not exist."""
    columns_ddl = ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    files.make_dirs(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_qualified_name(name)} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION {_quote_string_literal(location)}"
    )


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the table's column names mapped to their data types."""
    return dict(spark.table(_quote_qualified_name(name)).dtypes)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_qualified_name(name)}")


def append_rows(
    df: DataFrame, name: str, rows_per_chunk: int = MAX_RECORDS_PER_FILE
) -> None:
    """Append to an existing table by column name, in files of at most ``rows_per_chunk`` rows.

    Columns missing from ``df`` are filled with nulls. Extra columns raise ``ValueError``.
    """
    spark = df.sparkSession
    table = _quote_qualified_name(name)
    table_schema = spark.table(table).schema
    if extra_columns := sorted(set(df.columns) - set(table_schema.names)):
        raise ValueError(f"table {name} has no column {', '.join(extra_columns)}")
    aligned_df = df.select(
        [
            (
                col(_quote_identifier(f.name))
                if f.name in df.columns
                else lit(None).cast(f.dataType)
            )
            for f in table_schema
        ]
    )
    # Spark honours writer options only when writing to a path, not to a named table.
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    location = {row.col_name: row.data_type for row in metadata_rows}["Location"]
    partition_columns = [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]
    writer = aligned_df.toDF(*table_schema.names).write.option(
        "maxRecordsPerFile", rows_per_chunk
    )
    writer.parquet(location, "append", partition_columns or None)
    if partition_columns:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the market tables in ``data_dir`` as temp views, dropping any stale views."""
    for name in schemas.INPUT_SCHEMAS:
        try:
            read_input(spark, data_dir, name).createOrReplaceTempView(name)
        except FileNotFoundError:
            spark.catalog.dropTempView(name)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run Spark SQL with ``:name`` parameters, which are bound as values and never as SQL."""
    register_views(spark, data_dir)
    return spark.sql(statement, args=dict(parameters))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(qualified_name: str) -> str:
    return ".".join(map(_quote_identifier, qualified_name.split(".")))


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
