"""Tests for the lattice forward algorithm and language identification on held-out texts."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns
from tests.samples import collect_records, values
from tickloom.llm import jobs
from tickloom.llm.language import fit_languages, identify_languages
from tickloom.llm.lattice import Lattice, Vocabulary

VOCABULARY = Vocabulary(
    [b" a", b" ab", b"ab", b"ba", b"aba", b"bb", "é".encode(), b"aaaab"]
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for index, piece in enumerate(VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [index, *rest] for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = random.Random(7)
    words = ["".join(rng.choices("aabbéc", k=rng.randrange(8))) for _ in range(40)]
    weights = np.arange(1, len(words) + 1)
    log_probs = np.log(
        np.random.default_rng(7).dirichlet([1] * len(VOCABULARY.pieces), 2).T
    )

    log_likelihoods = []
    counts = np.zeros(len(log_probs))
    for word, weight in zip(words, weights):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.exp(
            [log_probs[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        log_likelihoods.append(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(counts, segmentation, weight * posterior)

    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.array(log_likelihoods)
    )
    assert lattice.expected_counts(log_probs[:, 0], weights) == pytest.approx(counts)


def test_very_long_word_does_not_underflow():
    log_probs = np.full((len(VOCABULARY.pieces), 1), -6.0)
    [[score]] = Lattice(VOCABULARY, pa.array(["ab" * 5_000])).log_likelihoods(log_probs)
    assert -6 * 5_001 < score < -6 * 3_000 and math.isfinite(score)


def test_scores_full_text_and_classifies_edge_case_rows(spark):
    train_rows = [
        (0, "ab aba abab", "s", "xa"),
        (0, "cd dcd cdcd", "s", "xc"),
        (0, "cd", "s", None),
    ]
    model = fit_languages(
        with_conflicting_columns(documents(spark, [*train_rows, (0, None)])), VOCABULARY
    )
    assert model.languages == ["xa", "xc"]

    rows = [
        *make_edge_case_rows(),
        (7, "123 ?! ́"),
        (8, "ab " * 5_000 + "CD " * 50_000),
        (9, "zzz"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    predictions = values(predictions_df, "doc_id", "lang_pred", "score")
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined = [row for row in predictions if row[1] == "und"]
    assert undetermined == [(n, "und", 0) for n in (None, 1, 2, 3, 7)]
    assert predictions[-2] == (8, "xc", 1.0)


def test_ties_resolve_to_first_language(spark):
    docs = documents(spark, [(1, "ab", "s", "xb"), (2, "ab", "s", "xa")])
    predictions_df = identify_languages(
        docs, fit_languages(docs, VOCABULARY, iterations=1)
    )
    assert values(predictions_df, "lang_pred", "score") == [("xa", 0.5)] * 2


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(documents(spark, []), VOCABULARY)
    assert identify_languages(documents(spark, []), model).count() == 0
    assert values(
        identify_languages(documents(spark, [(1, "ab")]), model), "lang_pred"
    ) == ["und"]


def test_predicts_held_out_labels_without_leakage(spark, medium_market, tmp_path):
    rows = pq.read_table(f"{medium_market}/documents.parquet").to_pylist()
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")

    predictions = collect_records(
        jobs.predicted_languages(spark, str(tmp_path), documents_per_language=100)
    )
    held_out = {
        row["doc_id"]: row["lang_pred"] for row in predictions if row["held_out"]
    }
    assert len(predictions) == len(rows) and held_out.keys() == true_labels.keys()
    assert (
        np.mean([held_out[doc_id] == lang for doc_id, lang in true_labels.items()])
        >= 0.97
    )
