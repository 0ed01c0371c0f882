"""JSON reports that are regenerated after every batch from small running summaries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickloom.operators import books
from tickloom.operators.trades import latest_per_symbol
from tickloom.sources.json_records import nullify_non_finite, write_json_records
from tickloom.sources.table import Table
from tickloom.streaming.runner import LiveTable, for_each_batch

Transform = Callable[[DataFrame], DataFrame]


def start_trade_report_stream(
    trades: DataFrame, path: str, limit: int, follow: bool = False
) -> LiveTable:
    """Report the latest trades per symbol, with the symbol's row count in ``symbol_rows``."""

    def get_latest(df: DataFrame) -> DataFrame:
        return latest_per_symbol(df.select(trades.columns), limit)

    def count_by_symbol(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol").agg(count("*").alias("symbol_rows"))

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("symbol").agg(
            F.sum("symbol_rows").alias("symbol_rows")
        )

    def build_report(latest_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        joined_df = latest_df.join(counts_df, "symbol").select(
            *latest_df.columns, "symbol_rows"
        )
        return joined_df.sortWithinPartitions("symbol", "position")

    return _start_report_stream(
        trades,
        (get_latest, get_latest),
        (count_by_symbol, merge_counts),
        build_report,
        build_report,
        path,
        follow,
    )


def start_book_report_stream(
    snapshots: DataFrame,
    stock_names: DataFrame,
    path: str,
    limit: int,
    follow: bool = False,
) -> LiveTable:
    """Report the latest snapshots, with stock names and the total row count in ``table_rows``."""

    def get_latest(df: DataFrame) -> DataFrame:
        return books.latest_books(df.select(snapshots.columns), limit)

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.agg(F.sum("count").alias("count"))

    def build_report(latest_df: DataFrame, total_df: DataFrame) -> DataFrame:
        enriched_df = books.with_stock_names(latest_df, stock_names).withColumn(
            "table_rows", total_df.scalar()
        )
        return enriched_df.orderBy("position").limit(limit)

    totals_transforms = (lambda df: df.groupBy().count(), merge_counts)
    return _start_report_stream(
        snapshots,
        (get_latest, get_latest),
        totals_transforms,
        build_report,
        build_report,
        path,
        follow,
    )


def start_book_page_stream(
    snapshots: DataFrame,
    stock_names: DataFrame,
    path: str,
    limit: int,
    follow: bool = False,
) -> LiveTable:
    """Publish the book page's ``{book, stat}`` document. The live table has the ``book`` rows."""

    def get_latest(df: DataFrame) -> DataFrame:
        return books.latest_books(df.select(snapshots.columns), limit)

    def enrich_books(latest_df: DataFrame, _: DataFrame) -> DataFrame:
        return books.with_stock_names(books.with_server_labels(latest_df), stock_names)

    def build_document(latest_df: DataFrame, server_stats_df: DataFrame) -> DataFrame:
        return books.build_report_document(
            nullify_non_finite(enrich_books(latest_df, server_stats_df)),
            server_stats_df,
        )

    totals_transforms = (books.server_statistics, books.merge_server_statistics)
    return _start_report_stream(
        snapshots,
        (get_latest, get_latest),
        totals_transforms,
        enrich_books,
        build_document,
        path,
        follow,
    )


def _start_report_stream(
    stream_df: DataFrame,
    latest_transforms: tuple[Transform, Transform],
    totals_transforms: tuple[Transform, Transform],
    build_result: Callable[[DataFrame, DataFrame], DataFrame],
    build_json_output: Callable[[DataFrame, DataFrame], DataFrame],
    path: str,
    follow: bool,
) -> LiveTable:
    """Start a report query. Each transform pair summarises a batch and then merges summaries."""
    summaries = [
        (
            Table(
                stream_df.sparkSession, f"{path}/{name}", summarise(stream_df).schema
            ),
            summarise,
            merge,
        )
        for name, (summarise, merge) in {
            "_latest": latest_transforms,
            "_totals": totals_transforms,
        }.items()
    ]

    def read_summaries() -> list[DataFrame]:
        return [table.read() for table, *_ in summaries]

    def process_batch(batch_df: DataFrame, load: str) -> None:
        for table, summarise, merge in summaries:
            table.replace(merge(table.read().union(summarise(batch_df))), load)
        write_json_records(build_json_output(*read_summaries()), path)

    handle = for_each_batch(stream_df, process_batch, f"{path}/_checkpoint", follow)
    return LiveTable(lambda: build_result(*read_summaries()), handle)
