"""Compact summaries of large outputs, for comparing results across runs or systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tickloom.llm.chat import (
    DEFAULT_CHAT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    unescape_control_strings,
)
from tickloom.llm.corpus import resolve_tokenizer_path
from tickloom.llm.packing import (
    MAX_SEQUENCE_TOKENS,
    pack_pieces,
    estimate_shard_count,
    tokenize_into_pieces,
)

PACKING_TOKENIZER = "word_bpe_49k.json"


def packing_report(
    docs: DataFrame,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning each piece's position and a checksum of its ids."""
    tokenizer_file = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_tokens, id_bytes=4)
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed_df, estimate_shard_count(docs, max_tokens), max_tokens
    )


def chat_report(
    turns: DataFrame, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """Format conversations, then summarise the re-parsed turns and the text used for the loss."""
    newline = lit("\n")
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = format_conversations(turns, template).withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "trained": unescape_control_strings(array_join(loss_texts, ""), template),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "is_valid",
        "is_complete",
    )
