"""DuckDB reference queries for the log jobs."""

from tickloom.plans.fragments_sql import STOCK_ENTRIES, from_epoch_ms, to_epoch_ms

_PENDING = (
    "(SELECT * FROM stream_log ANTI JOIN log_acks USING (stream_name, id_ms, id_seq))"
)

LOG_SUMMARY_SQL = """
SELECT stream_name, count(id_ms) AS length,
       first(id_ms || '-' || id_seq ORDER BY id_ms, id_seq) AS first_id,
       last(id_ms || '-' || id_seq ORDER BY id_ms, id_seq) AS last_id, 2000 AS max_size
FROM (VALUES ('trades'), ('cn_stock')) expected(stream_name)
FULL JOIN stream_log USING (stream_name)
GROUP BY stream_name"""

LOG_TAIL_SQL = f"""
SELECT (row_number() OVER (ORDER BY id_ms DESC, id_seq DESC))::INT AS position, *
FROM {STOCK_ENTRIES} QUALIFY position <= 100"""

LOG_PENDING_SQL = f"""
SELECT stream_name, id_ms, id_seq,
       coalesce(reached > [id_ms, id_seq], false) AS passed_over, payload
FROM {_PENDING}
LEFT JOIN (SELECT stream_name, max([id_ms, id_seq]) AS reached FROM log_acks GROUP BY 1)
    USING (stream_name)"""

LOG_RETAIN_LATEST_SQL = """
SELECT * FROM stream_log
QUALIFY count(*) OVER (PARTITION BY stream_name) <= 3000
     OR row_number() OVER (PARTITION BY stream_name ORDER BY id_ms DESC, id_seq DESC) <= 2000"""

LOG_RETAIN_PENDING_SQL = f"""
SELECT stream_log.* FROM stream_log
LEFT JOIN (SELECT stream_name, min([id_ms, id_seq]) AS cutoff FROM {_PENDING} GROUP BY 1)
    USING (stream_name)
WHERE cutoff IS NULL OR [id_ms, id_seq] >= cutoff"""

LOG_DELETE_STREAM_SQL = "SELECT * FROM stream_log WHERE stream_name <> 'cn_stock'"

CONSUMER_BACKLOG_SQL = f"""
WITH settled AS (
    SELECT stream_name, id_ms, greatest(min({to_epoch_ms("acked_at")}), id_ms) AS settled_ms
    FROM stream_log JOIN log_acks USING (stream_name, id_ms, id_seq)
    WHERE acked_at IS NOT NULL GROUP BY stream_name, id_ms, id_seq),
moves AS (
    SELECT stream_name, id_ms AS ms, 1 AS step, NULL AS lag FROM stream_log
    UNION ALL SELECT stream_name, settled_ms, -1, settled_ms - id_ms FROM settled)
SELECT stream_name, {from_epoch_ms("ms // 60000 * 60000")} AS minute_start,
       count(*) FILTER (step = 1) AS appended, count(*) FILTER (step = -1) AS settled,
       (sum(sum(step)) OVER (PARTITION BY stream_name ORDER BY min(ms)))::BIGINT AS backlog,
       max(lag) AS max_lag_ms
FROM moves GROUP BY 1, 2"""

STREAM_LOG_READ_SQL = """
SELECT 'archive' AS group_name, * FROM stream_log
UNION ALL SELECT 'live', * FROM stream_log WHERE id_ms >= 1709596800000"""

STREAM_ACK_TIMEOUTS_SQL = """
SELECT stream_name, id_ms, id_seq, id_ms + 60000 AS deadline_ms FROM stream_log
ANTI JOIN (SELECT * FROM log_acks WHERE epoch_us(acked_at) <= (id_ms + 60000) * 1000)
    USING (stream_name, id_ms, id_seq)
WHERE id_ms + 60000 < (SELECT max(id_ms) FROM stream_log)"""
