"""Shared column expressions for documents and words, and tokenizer path resolution."""

import os
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word separators. These are the same characters that bytes.split() splits on.
WHITESPACE = b" \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, keeping its name and treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Hash id and text into a key that identifies documents without skew from null or repeated ids."""
    return xxhash64(document_id(), text_or_empty()).alias("document")


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
