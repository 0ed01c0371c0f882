"""Remove exact and near-duplicate paragraphs, keeping the first occurrence in each cluster.

Each line is a paragraph. Candidate pairs are found by joining on MinHash bands, verified by exact
Jaccard similarity, and clustered by connected components.

Paragraph matching misses a passage pasted into the middle of an otherwise unique paragraph. Texts
are therefore also split into overlapping *excerpts* of ``min_words`` words at content-defined
positions (minimizers). Any two copies of ``2 * min_words - 1`` words share an excerpt. One changed
word puts such a short text below the similarity threshold, so excerpts are matched exactly, without
banding. A removed excerpt is then extended word by word while it matches its first occurrence.
"""

from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import (
    map_partition_rows,
    merge_spans,
    minimizers,
    remove_spans,
)
from tickloom.llm.corpus import WHITESPACE, document_id, document_key, text_bytes
from tickloom.llm.joins import HOT_KEY_SAMPLE, lookup_join, filter_duplicate_keys
from tickloom.llm.margins import (
    find_matching_span,
    excerpt_boundaries,
    with_origin_context,
)
from tickloom.llm.minhash import hash_ngrams, hash_words
from tickloom.llm.similarity import find_similarity_components
from tickloom.llm.tiles import SimilarityConfig
from tickloom.sources.reuse import materialize_to_parquet

MIN_WORDS = 26
PARAGRAPH_SIMILARITY = SimilarityConfig(recall=0.99, band_hashes=40, pruning_hashes=0)
IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))

CLEANED_SCHEMA = """
    doc_id long, n_words long, n_repeated_words long, n_removed_words long,
    removed array<struct<start: long, end: long>>, text string
"""


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each row's ``text`` without the paragraphs and passages that also occur earlier.

    The result also has ``doc_id``; ``n_words``; ``n_repeated_words``, which includes retained first
    occurrences; ``n_removed_words``; and the ``removed`` spans in code points, including trailing
    whitespace. Occurrences are ordered by id (nulls last) and then by position, so duplicates
    within one text are removed too. Duplicates shorter than ``min_words`` words are kept.

    Null and empty texts are returned unchanged. Texts are never truncated. Rows with the same id
    and text count as one document, and each receives that document's result; rows that share only
    the id are ordered by hash. Other columns are ignored regardless of name. Empty input returns an
    empty result.
    """

    def is_removed_excerpt(occurrence: Column) -> Column:
        num_words = (
            occurrence["origin"]["end_word"] - occurrence["origin"]["first_word"]
        )
        return occurrence["is_removed"] & (num_words == min_words)

    occurrences = sort_array(
        collect_set(struct("first_word", "end_word", "is_removed", "origin"))
    )
    duplicates_df = materialize_to_parquet(
        find_repeated_paragraphs(docs, similarity, min_words)
        .groupBy(struct("document", "doc_id").alias("identity"))
        .agg(occurrences.alias("places"))
        .select(
            "identity",
            struct("places.first_word", "places.end_word", "places.is_removed").alias(
                "spans"
            ),
            excerpt_boundaries(F.filter("places", is_removed_excerpt)).alias("edges"),
        )
    )
    boundaries_df = duplicates_df.select("identity", inline("edges"))
    margins_df = (
        with_origin_context(
            boundaries_df, docs.select(document_key(), text_bytes()), min_words - 1
        )
        .groupBy("identity")
        .agg(collect_list(struct("at", "origin.is_end", "words")).alias("margins"))
    )
    spans_df = duplicates_df.join(margins_df, "identity", "left")
    join_key = struct(document_key(), document_id()).alias("identity")
    annotated_df = docs.select(join_key, col("text").cast("binary")).join(
        spans_df, "identity", "left"
    )
    annotated_df = annotated_df.select("identity.doc_id", "text", "spans", "margins")
    return map_partition_rows(annotated_df, _remove_duplicate_spans, CLEANED_SCHEMA)


def find_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return every occurrence of a duplicate paragraph or excerpt, with its ``cluster``.

    ``origin`` is the cluster's first occurrence, and ``is_removed`` is true for all the others.
    """
    texts_df = docs.select(document_key(), document_id(), text_bytes())

    def extract_paragraphs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            for line in text.split(b"\n"):
                if len(line.split(maxsplit=min_words - 1)) == min_words:
                    yield _paragraph_hash(line), line

    def extract_document_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, doc_id, text in rows:
            yield document, doc_id, *_extract_hashed_spans(text, min_words)

    def extract_occurrences(df: DataFrame) -> DataFrame:
        array_fields = "node array<long>, first_word array<int>, end_word array<int>"
        spans_df = map_partition_rows(
            df, extract_document_spans, f"document long, doc_id long, {array_fields}"
        )
        exploded_spans = inline(arrays_zip("node", "first_word", "end_word"))
        return spans_df.select("document", "doc_id", exploded_spans)

    components_df = materialize_to_parquet(
        find_similarity_components(
            texts_df.select("text"), similarity, extract_paragraphs
        )
    )

    # A near-duplicate may occur only once; its row in ``components_df`` makes it a duplicate key.
    candidates_df = extract_occurrences(texts_df).unionByName(
        components_df.select("node"), allowMissingColumns=True
    )
    clustered_df = materialize_to_parquet(
        filter_duplicate_keys(
            candidates_df,
            extract_occurrences(texts_df.sample(HOT_KEY_SAMPLE, seed=0)),
            "node",
        )
        .filter(col("document").isNotNull())
        .join(components_df, "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .drop("node", "component")
    )

    has_null_id = col("doc_id").isNull().alias("is_unnamed")
    sort_key = struct(has_null_id, "doc_id", "document", "first_word", "end_word")
    cluster_bounds_df = clustered_df.groupBy("cluster").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    origins_df = cluster_bounds_df.filter(col("first") != col("last")).drop("last")
    flagged_df = lookup_join(clustered_df, origins_df, "cluster").withColumn(
        "is_removed", sort_key != col("first")
    )
    origin = struct("first.document", "first.first_word", "first.end_word")
    return flagged_df.withColumn("origin", origin).drop("first")


def _paragraph_hash(line: bytes) -> int:
    return xxh3_64_intdigest(line) - 2**63


def _extract_hashed_spans(
    text: bytes, min_words: int
) -> tuple[list[int], list[int], list[int]]:
    """Return the hashes and the start and end word offsets of a text's excerpts and paragraphs."""
    words, paragraphs = [], []
    for line in text.split(b"\n"):
        start = len(words)
        words += line.split()
        if len(words) - start >= min_words:
            paragraphs.append((_paragraph_hash(line), start, len(words)))

    ngram_hashes = hash_ngrams(hash_words(words), min_words)
    excerpt_starts, _ = minimizers(ngram_hashes, min_words)
    excerpt_hashes = ngram_hashes[excerpt_starts].view(np.int64).tolist()
    excerpts = list(
        zip(
            excerpt_hashes,
            excerpt_starts.tolist(),
            (excerpt_starts + min_words).tolist(),
        )
    )
    if len(set(excerpt_hashes)) < len(excerpt_hashes):
        excerpts = list(_merge_periodic_repeats(excerpts))
    return tuple(map(list, zip(*excerpts, *paragraphs))) or ([], [], [])


def _merge_periodic_repeats(
    excerpts: list[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge the spans of each excerpt's later occurrences, leaving the first one separate.

    Periodic text repeats an excerpt every few words, and all but the first are removed anyway.
    """
    for excerpt_hash, occurrences in groupby(sorted(excerpts), itemgetter(0)):
        first, *rest = (occurrence[1:] for occurrence in occurrences)
        yield from ((excerpt_hash, *span) for span in [first, *merge_spans(rest)])


def _word_starts(text: str) -> np.ndarray:
    """Return the code point offset of each word, followed by the length of the text."""
    char_codes = np.frombuffer(f" {text}".encode("ascii", errors="replace"), np.uint8)
    is_space = IS_SPACE.take(char_codes)
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _remove_duplicate_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, raw_text, spans, margins in rows:
        text = None if raw_text is None else raw_text.decode(errors="replace")
        words = (raw_text or b"").split()
        starts, ends, is_removed = spans.values() if spans else ((), (), ())
        margin_spans = [find_matching_span(words, **margin) for margin in margins or ()]
        repeated_spans = merge_spans([*zip(starts, ends), *margin_spans])
        removed_spans = merge_spans(
            [*compress(zip(starts, ends), is_removed), *margin_spans]
        )
        removed_char_spans = []
        if removed_spans:
            removed_char_spans = list(
                map(tuple, _word_starts(text)[np.array(removed_spans)].tolist())
            )
            text = remove_spans(text, removed_char_spans)
        word_counts = [
            sum(end - start for start, end in group)
            for group in (repeated_spans, removed_spans)
        ]
        yield doc_id, len(words), *word_counts, removed_char_spans, text
