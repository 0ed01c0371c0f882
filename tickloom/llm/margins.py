"""Extend duplicate excerpts to the exact boundaries of the repeated passage.

Excerpts cover a repeated passage except for a *margin* at each end, which is shorter than an
excerpt. Only the outermost excerpts of a contiguous span therefore need to look up the context
words around their first occurrence (the origin). The span is extended while its context matches.
"""

from collections.abc import Iterator, Sequence
from itertools import takewhile
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_set,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from tickloom.llm.arrays import map_partition_rows
from tickloom.llm.corpus import let
from tickloom.llm.joins import lookup_join, apply_bloom_filter


def excerpt_boundaries(excerpts: Column) -> Column:
    """Return both boundaries of each contiguous span of sorted excerpts.

    Each boundary has its word offset ``at`` and the corresponding position in its ``origin``.
    """

    def make_boundary(excerpt: Column, field: str) -> Column:
        origin = struct(
            excerpt["origin"]["document"].alias("document"),
            excerpt["origin"][field].alias("at"),
            lit(field == "end_word").alias("is_end"),
        )
        return struct(excerpt[field].alias("at"), origin.alias("origin"))

    def collect_boundaries(sorted_excerpts: Column) -> Column:
        def get_outer_boundaries(excerpt: Column, index: Column) -> Column:
            is_inner = {
                "first_word": get(sorted_excerpts, index - 1)["end_word"]
                >= excerpt["first_word"],
                "end_word": get(sorted_excerpts, index + 1)["first_word"]
                <= excerpt["end_word"],
            }
            boundaries = [
                when(is_inner[f], None).otherwise(make_boundary(excerpt, f))
                for f in is_inner
            ]
            return array(*boundaries)

        return array_compact(flatten(transform(sorted_excerpts, get_outer_boundaries)))

    return let(excerpts, collect_boundaries)


def with_origin_context(
    boundaries_df: DataFrame, texts_df: DataFrame, max_words: int
) -> DataFrame:
    """Add ``words``: up to ``max_words`` words beyond each boundary's origin, nearest first."""

    def extract_context(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, origins in rows:
            words = text.split()
            for origin in origins:
                yield origin, b" ".join(
                    _context_words(words, origin["at"], origin["is_end"], max_words)
                )

    origins_df = boundaries_df.select("origin.document", "origin")
    doc_origins_df = origins_df.groupBy("document").agg(
        collect_set("origin").alias("origins")
    )
    candidates_df = apply_bloom_filter(texts_df, origins_df, "document").dropDuplicates(
        ["document"]
    )
    schema = "origin struct<document: long, at: int, is_end: boolean>, words binary"
    context_df = map_partition_rows(
        candidates_df.join(doc_origins_df, "document").select("text", "origins"),
        extract_context,
        schema,
    )
    return lookup_join(boundaries_df, context_df, "origin")


def find_matching_span(
    doc_words: Sequence[bytes], at: int, is_end: bool, words: bytes
) -> tuple[int, int]:
    """Return the span beyond a boundary where ``doc_words`` match the origin's context ``words``."""
    origin_words = words.split()
    match_length = sum(
        takewhile(
            bool,
            map(
                eq,
                _context_words(doc_words, at, is_end, len(origin_words)),
                origin_words,
            ),
        )
    )
    return (at, at + match_length) if is_end else (at - match_length, at)


def _context_words(
    words: Sequence[bytes], at: int, is_end: bool, max_words: int
) -> Sequence[bytes]:
    return (
        words[at : at + max_words]
        if is_end
        else words[max(at - max_words, 0) : at][::-1]
    )
