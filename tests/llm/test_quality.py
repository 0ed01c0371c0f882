"""Tests for quality metrics, checked against a reference, and per-host boilerplate removal."""

import random
from collections import Counter

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words_in,
)
from tests.samples import collect_records, values
from tests.settings import LARGE_INPUT_SETTINGS, settings
from tickloom.llm import jobs
from tickloom.llm.jobs_sql import QUALITY_REPORT_SQL
from tickloom.llm.quality import QualityThresholds, assess_quality, filter_by_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = words_in(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a", "é#", "<|", "\n", "\n", "\r", "\t", "\U0001f600 "]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(250)
    ] + make_edge_case_rows()
    result = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert values(result, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (r[0], *reference_quality_metrics(r[1])) for r in rows
    )


def test_keeps_texts_exactly_at_thresholds(spark):
    at_limit = f"{make_text(1, 15)} {make_text(2, 30)} {make_text(1, 15)}"
    over_limit = f"{make_text(1, 15)} {make_text(2, 29)} {make_text(1, 15)}"
    docs = documents(
        spark, enumerate([make_text(3, 50), make_text(4, 49), at_limit, over_limit])
    )
    assert values(filter_by_quality(docs), "doc_id") == [0, 2]


@pytest.mark.parametrize("size_settings", [{}, LARGE_INPUT_SETTINGS])
def test_removes_boilerplate_only_from_hosts_that_repeat_it(spark, size_settings):
    def make_page(doc_id, host, words=60):
        footer = f"{make_text('footer', 55)}{' ' * doc_id} Page {doc_id}"
        return (
            doc_id,
            f"{make_text(doc_id, words)}\n\n{footer.upper() if doc_id % 2 else footer}",
            host,
        )

    rows = [make_page(n, None) for n in range(1, 6)] + [make_page(6, None, words=56)]
    rows += [make_page(n, "five pages") for n in range(11, 16)]
    rows += [(n, make_page(20, "copies")[1], "copies") for n in range(20, 30)]
    with settings(spark, size_settings):
        docs = documents(spark, rows)
        assessments = values(assess_quality(docs), "doc_id", "n_removed_words", "kept")
        filtered_rows = values(filter_by_quality(docs), "doc_id", "text")
    assert assessments[:6] == [(n, 57, n < 6) for n in range(1, 7)]
    assert filtered_rows == [(n, f"{make_text(n, 60)}\n") for n in range(1, 6)] + [
        row[:2] for row in rows[6:]
    ]


def test_boilerplate_must_exceed_max_line_share_on_large_host(spark):
    rows = [
        (n, make_text(n, 50) + "\nrare" * (n < 10) + "\ncommon" * (n < 11))
        for n in range(100)
    ]
    filtered_df = filter_by_quality(
        documents(spark, rows), QualityThresholds(max_line_share=0.1)
    )
    assert values(filtered_df, "doc_id", "text")[0] == (0, make_text(0, 50) + "\nrare")


def test_filter_preserves_columns_of_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = [
        row for row in collect_records(docs) if len(words_in(row["text"])) >= 50
    ]
    assert sorted(collect_records(filter_by_quality(docs)), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium_market):
    assert_matches_sql(
        jobs.quality_report(spark, medium_market), medium_market, QUALITY_REPORT_SQL
    )
