"""Identify languages with unigram models that share one fixed subword vocabulary.

Each language has its own piece probabilities, learned by expectation maximisation (EM). A text's
likelihood is the sum over all its segmentations, computed with the forward algorithm. No piece
spans two words, so a task scores each distinct word once and sums the scores per document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from tickloom.llm.arrays import slices_by_size
from tickloom.llm.corpus import document_id, split_words
from tickloom.llm.lattice import Lattice, Vocabulary
from tickloom.sources.reuse import materialize_to_parquet

UNDETERMINED_LANGUAGE = "und"

DOCUMENTS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 512
EM_ITERATIONS = 3

# Probability mass that each language distributes uniformly over all pieces.
SMOOTHING = 0.01

# Chunk size limits, in bytes times languages, for texts and for distinct words respectively.
MAX_TEXT_CELLS = 2**26
MAX_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities per piece (rows) and language (columns)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents, ignoring all other columns.

    A language with more than ``documents_per_language`` rows is fitted on about that many whole
    texts, chosen by their hash. The priors count all rows. Rows with a null label, or without a
    letter, teach nothing; if all are such, the model knows no language.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prior_counts = np.array(list(doc_counts.values()), float)
    vocab_size = len(vocabulary.pieces)

    log_probs = np.full((vocab_size, len(doc_counts)), -np.log(vocab_size))
    if doc_counts:
        word_counts_df = materialize_to_parquet(
            _word_counts(labelled_df, doc_counts, documents_per_language)
        )
        for _ in range(iterations):
            counts = _expected_counts(word_counts_df, vocabulary, log_probs)
            probs = counts / np.maximum(counts.sum(axis=0), 1)
            log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING / vocab_size)
    return LanguageModel(
        vocabulary,
        list(doc_counts),
        np.log(prior_counts / prior_counts.sum()),
        log_probs,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and probability ``score``.

    The full text is scored, lowercased and using letters only. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Ties go to
    the language that sorts first. Ids may be null or duplicated: each input row yields one output
    row. Other columns are ignored regardless of name. Empty input returns an empty result.
    """
    if not model.languages:
        undetermined = lit(UNDETERMINED_LANGUAGE).alias("lang_pred")
        return docs.select(document_id(), undetermined, lit(0.0).alias("score"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_lengths = pc.binary_length(batch["letters"]).to_numpy()
            for chunk in slices_by_size(
                byte_lengths, MAX_TEXT_CELLS // max(4, len(model.languages))
            ):
                scores = (
                    _log_likelihoods(batch["letters"][chunk], model) + model.log_priors
                )
                top_languages = np.array(model.languages)[scores.argmax(axis=1)]
                confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                    axis=1
                )
                has_letters = byte_lengths[chunk] > 0
                predictions = np.where(
                    has_letters, top_languages, UNDETERMINED_LANGUAGE
                )
                columns = [
                    batch["doc_id"][chunk],
                    predictions,
                    confidence * has_letters,
                ]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts_df = docs.select(document_id(), _normalized_letters().alias("letters"))
    return texts_df.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalized_letters() -> Column:
    letters_only = regexp_replace("text", r"[^ \p{L}\p{M}]+", " ")
    return when(_has_letter(), lower(letters_only)).otherwise("")


def _word_counts(
    labelled_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Count word occurrences in the sampled texts, grouped by language index and word."""
    language_index = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    hash_bucket = pmod(
        xxhash64("text"), lit(list(doc_counts.values()))[col("language")]
    )
    return (
        labelled_df.withColumn("language", language_index)
        .filter(hash_bucket < sample_size)
        .select("language", explode(split_words(_normalized_letters())).alias("word"))
        .groupBy("language", "word")
        .count()
    )


def _expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step. The result has the shape of ``log_probs``, regardless of the input size."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                for chunk in slices_by_size(
                    pc.binary_length(lang_batch["word"]).to_numpy(), MAX_LATTICE_CELLS
                ):
                    counts[:, language] += Lattice(
                        vocabulary, lang_batch["word"][chunk]
                    ).expected_counts(
                        log_probs[:, language].copy(),
                        lang_batch["count"][chunk].to_numpy(),
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts.flat[nonzero_indices]], ["cell", "uses"]
        )

    totals = (
        word_counts_df.mapInArrow(count_partition, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log likelihood of each text (rows) in each language (columns)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    byte_lengths = pc.binary_length(encoded.dictionary).to_numpy() + 1
    word_scores = np.concatenate(
        [
            Lattice(model.vocabulary, encoded.dictionary[chunk]).log_likelihoods(
                model.log_probs
            )
            for chunk in slices_by_size(
                byte_lengths, MAX_LATTICE_CELLS // len(model.languages)
            )
        ]
    )
    word_ids = encoded.indices.to_numpy()
    text_offsets = word_lists.offsets.to_numpy()[:-1]
    return np.stack(
        [np.add.reduceat(scores[word_ids], text_offsets) for scores in word_scores.T],
        axis=1,
    )
