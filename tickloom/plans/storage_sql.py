"""DuckDB reference queries for the storage jobs."""


def _format_bytes(size: str) -> str:
    def format_in_unit(power: int, unit: str) -> str:
        hundredths = f"(({size}::HUGEINT * 200 + {1024**power}) // {2 * 1024**power})"
        decimals = f"lpad(({hundredths} % 100)::VARCHAR, 2, '0')"
        return f"{hundredths} // 100 || '.' || {decimals} || ' {unit}'"

    units_desc = reversed(
        list(enumerate(("KiB", "MiB", "GiB", "TiB", "PiB", "EiB"), 1))
    )
    cases = " ".join(
        f"WHEN {size} >= {1024**n} THEN {format_in_unit(n, unit)}"
        for n, unit in units_desc
    )
    return f"CASE {cases} ELSE {format_in_unit(0, 'B')} END"


SQL_QUERY_SQL = """
SELECT symbol, trade_time::DATE AS trade_date, count(*) AS row_count,
       count(DISTINCT agg_trade_id) AS distinct_trades, min(trade_time) AS first_time,
       max(trade_time) AS last_time
FROM agg_trades
WHERE ends_with(symbol, 'USDT') AND trade_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY 1, 2"""

TABLE_LIFECYCLE_SQL = """
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM book_snapshots) AS row_count, false AS exists_after_drop
FROM (DESCRIBE book_snapshots) WHERE column_name <> 'read_from'"""

TABLE_SIZES_SQL = f"""
SELECT database_name, table_name, {_format_bytes("sum(byte_count)")} AS readable_size,
       sum(byte_count)::BIGINT AS total_bytes, sum(row_count)::BIGINT AS total_rows,
       min(modified_at) AS min_mod_time, max(modified_at) AS max_mod_time
FROM storage_files GROUP BY 1, 2"""

RECENT_FILES_SQL = f"""
SELECT database_name,
       (row_number() OVER (PARTITION BY database_name
                           ORDER BY modified_at DESC, file_name, table_name, server_name))::INT
           AS position,
       table_name, partition_id, file_name, server_name, {_format_bytes("byte_count")} AS readable_size,
       row_count, modified_at
FROM storage_files QUALIFY position <= 5"""

# Row counts only: file counts, sizes and times depend on the writer, and shard IDs on Spark's hash.
PARTITION_ROW_COUNTS_SQL = """
SELECT 'book' AS table_name, book_date AS partition_id, count(*) AS row_count
FROM book_snapshots GROUP BY 2
UNION ALL SELECT 'agg_trades', trade_time::DATE::VARCHAR, count(*) FROM agg_trades GROUP BY 2"""

SHARD_KEY_COUNTS_SQL = """
SELECT symbol, long_timestamp, count(*) AS row_count FROM book_snapshots GROUP BY 1, 2"""
