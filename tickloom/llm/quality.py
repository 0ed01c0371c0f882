"""Quality filters: reject short or repetitive documents and remove per-host boilerplate lines.

Lines are normalised and hashed, then counted by the number of distinct documents per host that
contain them. Lines above the thresholds are boilerplate, such as menus and footers, and are
removed. A document that loses too many words as a result is rejected. Only built-in expressions
are used, and no text is shuffled unless the boilerplate of all hosts is too large to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.corpus import (
    WORD_PATTERN,
    let,
    text_or_empty,
    word_count,
    split_words,
)
from tickloom.llm.joins import can_broadcast
from tickloom.sources.reuse import materialize_to_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document length, repetition and boilerplate removal.

    A line is boilerplate if it appears in more than ``max_line_documents`` of its host's documents
    and in more than ``max_line_share`` of them. A document must retain at least ``min_share_left``
    of its words after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_share_left: float = 0.5


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns and boilerplate removed."""
    kept_df = _with_quality_metrics(docs, thresholds, host_col).filter("kept")
    return kept_df.select(
        col("row").withField("text", col("clean")).alias("row")
    ).select("row.*")


def assess_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the quality metrics and filter decision for every row.

    These metrics are computed on the full original text: ``n_words``; ``word_chars``, the number
    of code points in words; ``n_symbols``; ``n_dup_lines``, lines that contain a word and duplicate
    an earlier line; and ``n_repeat_words``, words covered by a repeated trigram. ``base_failed``
    flags texts that are too short or repetitive. ``n_removed_lines`` and ``n_removed_words`` count
    the removed boilerplate. ``kept`` is true unless the text failed or lost too many words.

    A null or empty text has no words and fails. Null is treated as a separate host. Ids may be null
    or duplicated: every input row produces one output row. Identical texts count as one document,
    so duplicates do not turn each other's lines into boilerplate. A count equal to a threshold is
    within it. Other columns are ignored regardless of name. Empty input produces an empty result.
    """
    metrics_df = _with_quality_metrics(docs, thresholds, host_col)
    return metrics_df.select("row.doc_id", *metrics_df.drop("row", "clean").columns)


def find_boilerplate_lines(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return each ``line`` hash above the thresholds, with its ``host`` and ``documents`` count."""
    hashed_docs = docs.select(
        _host_key(host_col),
        xxhash64(text_or_empty()).alias("content"),
        array_distinct(array_compact(_line_hashes(text_or_empty()))).alias("lines"),
    )
    hashed_docs = materialize_to_parquet(hashed_docs.distinct().drop("content"))
    host_counts = hashed_docs.groupBy("host").agg(count("*").alias("host_documents"))
    return (
        hashed_docs.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > thresholds.max_line_documents)
        .join(materialize_to_parquet(host_counts), "host")
        .filter(col("documents") > col("host_documents") * thresholds.max_line_share)
        .drop("host_documents")
    )


def _with_quality_metrics(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    # A host of any size has at most (lines per document / max_line_share) boilerplate lines.
    boilerplate_df = materialize_to_parquet(
        find_boilerplate_lines(docs, thresholds, host_col)
    )
    lines_by_host = boilerplate_df.groupBy("host").agg(
        collect_list("line").alias("boilerplate")
    )
    lines_by_host = (
        broadcast(lines_by_host)
        if can_broadcast(boilerplate_df)
        else materialize_to_parquet(lines_by_host).hint("merge")
    )

    text, n_words = col("text"), col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_much_removed = (
        n_words - col("n_removed_words") < thresholds.min_share_left * n_words
    )
    # Use generator expressions so the metrics are computed once, regardless of downstream filters.
    return (
        docs.select(struct("*").alias("row"), _host_key(host_col))
        .join(lines_by_host, "host", "left")
        .withColumn("text", coalesce("row.text", lit("")))
        .select("*", inline(array(_text_metrics(text))))
        .withColumn("base_failed", (n_words < thresholds.min_words) | too_repetitive)
        .select(
            "*",
            inline(array(_strip_boilerplate(text, coalesce("boilerplate", array())))),
        )
        .withColumn("kept", ~col("base_failed") & ~too_much_removed)
        .drop("host", "boilerplate", "text")
    )


def _host_key(host_col: str) -> Column:
    """Wrap the host in a struct to make a null-safe join key."""
    return struct(col(host_col).alias("name")).alias("host")


def _line_hashes(text: Column) -> Column:
    """Hash each line, ignoring case, whitespace and numeric values. Blank lines map to null."""
    normalized = regexp_replace(lower(text), r"[\x20\x09\x0B-\x0D]+", "")
    lines = split(regexp_replace(normalized, r"[0-9]+", "0"), "\n")
    return transform(lines, lambda line: when(line != "", xxhash64(line)))


def _strip_boilerplate(text: Column, boilerplate: Column) -> Column:
    """Return a struct of the text without boilerplate and the removed line and word counts."""

    def flag_lines(hashes: Column) -> Column:
        def build_mask(matched_hashes: Column) -> Column:
            return transform(
                hashes, lambda h: array_contains(matched_hashes, h).eqNullSafe(True)
            )

        is_removed = let(array_intersect(boilerplate, hashes), build_mask)
        return zip_with(
            split(text, "\n"),
            is_removed,
            lambda line, flag: struct(line.alias("line"), flag.alias("is_removed")),
        )

    def build_result(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda line: line["is_removed"])["line"]
        kept_lines = F.filter(lines, lambda line: ~line["is_removed"])["line"]
        return struct(
            size(removed_lines).cast("long").alias("n_removed_lines"),
            word_count(array_join(removed_lines, " ")).alias("n_removed_words"),
            array_join(kept_lines, "\n").alias("clean"),
        )

    return let(let(_line_hashes(text), flag_lines), build_result)


def _text_metrics(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return let(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with the hash in the high bits and the position in
    the low bits. Only the few with a duplicate hash are then compared word for word.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    codes = transform(
        starts, lambda pos: shiftleft(xxhash64(*ngram_at(pos)), 32).bitwiseOR(pos)
    )
    candidates = _filter_duplicate_items(codes, lambda code: shiftright(code, 32))
    duplicates = _filter_duplicate_items(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = transform(
        duplicates["start"], lambda pos: sequence(pos, pos + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must also sort them by key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
