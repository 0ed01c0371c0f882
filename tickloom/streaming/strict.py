"""All-or-nothing trade consumer: a batch's trades are written only if every entry is valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators import logs
from tickloom.operators.payloads import clear_accepted_payloads
from tickloom.operators.trades import decode_trades
from tickloom.schemas import DATE, LOG, LONG, STRING, TRADES, schema
from tickloom.sources import warehouse
from tickloom.sources.reuse import cached
from tickloom.sources.table import Table

CONSUMER_NAME = "strict_trade_consumer"
BATCHED_ENTRIES_SCHEMA = schema(
    LOG,
    TRADES,
    trade_date=DATE,
    reason=STRING,
    batch_no=LONG,
    first_bad_id=schema(id_ms=LONG, id_seq=LONG),
)


def consume_strict_batches(
    entries: DataFrame, folder: str, batch_size: int = logs.BATCH_SIZE
) -> DataFrame:
    """Process new entries in batches and return the summaries of all batches to date.

    Batch assignments are staged before any output is written, which finalizes the last batch even
    if it is not full. Each run first replays the staged batches, in case the previous run only
    partially wrote them.
    """
    spark = entries.sparkSession
    staging_table = Table(
        spark, f"{folder}/strict_batches/_cut", BATCHED_ENTRIES_SCHEMA
    )
    summary_table = Table(
        spark,
        f"{folder}/strict_batches",
        logs.summarize_batches(staging_table.read()).schema,
    )

    def write_staged_batches() -> None:
        staged_df, load_id = (
            staging_table.read(),
            f"{CONSUMER_NAME}#{staging_table.head().version}",
        )
        accepted_df = staged_df.filter(col("first_bad_id").isNull())
        first_invalid_df = staged_df.filter(col("first_bad_id") == logs.entry_id())
        warehouse.trade_table(spark, folder).append(accepted_df, load_id)
        warehouse.entry_quarantine_table(spark, folder, CONSUMER_NAME).append(
            first_invalid_df, load_id
        )
        warehouse.ack_table(spark, folder).append(
            logs.build_acks(accepted_df, CONSUMER_NAME), load_id
        )
        summary_table.append(logs.summarize_batches(staged_df), load_id)

    last_batch_no = 0
    if last_staged_id := logs.last_id(staging_table.read()):
        write_staged_batches()
        last_batch_no = staging_table.read().agg(F.max("batch_no")).first()[0]
        entries = entries.filter(logs.is_after(last_staged_id))
    if not entries.isEmpty():
        with cached(clear_accepted_payloads(decode_trades(entries))) as decoded_df:
            staging_table.replace(
                logs.assign_strict_batches(decoded_df, batch_size, last_batch_no + 1)
            )
        write_staged_batches()
    return summary_table.read()
