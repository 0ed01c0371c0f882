"""Tests that paragraph and passage deduplication preserves first occurrences and unique text."""

import random
from collections import Counter

from tests.llm.texts import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words_in,
)
from tests.samples import collect_records, values
from tickloom.llm import jobs
from tickloom.llm.arrays import remove_spans
from tickloom.llm.paragraph_dedup import remove_repeated_paragraphs


def count_long_ngrams(texts):
    """Count the occurrences of each 51-word n-gram."""
    word_lists = map(words_in, texts)
    return Counter(
        " ".join(w[i : i + 51]) for w in word_lists for i in range(len(w) - 50)
    )


def test_clusters_near_duplicates_transitively(spark):
    # Each paragraph is similar to the previous one, but the last is not similar to the first.
    chain = [make_text("chain", 200)]
    for step in range(4):
        chain.append(replace_random_words(chain[-1], step, 2))
    order = [2, 4, 0, 3, 1]
    rows = [
        (n, f"Short line.\n{make_text(n, 30)}\n{chain[step]}\n{n}")
        for n, step in enumerate(order)
    ]

    result = remove_repeated_paragraphs(documents(spark, rows))
    expected = [rows[0]] + [
        (n, f"Short line.\n{make_text(n, 30)}\n{n}") for n in range(1, 5)
    ]
    assert values(result, "doc_id", "text") == expected
    assert (
        values(result, "n_repeated_words", "n_removed_words")
        == [(200, 0)] + [(200, 200)] * 4
    )


def test_keeps_paragraphs_below_similarity_threshold(spark):
    words = make_text("base", 200).split()
    variants = [
        [f"v{n}" if i % 20 == 0 else w for i, w in enumerate(words)] for n in range(20)
    ]
    rows = [(n, " ".join(variant)) for n, variant in enumerate(variants)]
    assert (
        values(remove_repeated_paragraphs(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_removes_duplicate_51_word_passages_and_nothing_else(spark):
    rng = random.Random(10)
    rows = [
        (
            n,
            f"{make_text(f'a{n}', rng.randrange(1, 99))} {make_text(n % 40, 51, 30)} {make_text(f'z{n}', 60)}",
        )
        for n in range(120)
    ]
    rows += [(n, make_text(n, 300, 50)) for n in range(200, 220)]
    deduped_df = remove_repeated_paragraphs(documents(spark, rows))
    rows_by_id = {row["doc_id"]: row for row in collect_records(deduped_df)}

    assert {n for n, row in rows_by_id.items() if row["n_repeated_words"]} == set(
        range(120)
    )
    assert {n for n, row in rows_by_id.items() if row["removed"]} == set(range(40, 120))
    for n, text in rows:
        spans = [tuple(span.values()) for span in rows_by_id[n]["removed"]]
        assert all(
            text[start:end].strip() == make_text(n % 40, 51, 30) for start, end in spans
        )
        assert rows_by_id[n]["text"] == remove_spans(text, spans)


def test_passage_match_extends_up_to_either_document_boundary(spark):
    prefix = make_text("opening", 60, 7)
    suffix = make_text("closing", 60, 7)
    original = f"{prefix} {make_text('middle', 40, 7)} {suffix}"
    rows = [
        (1, original),
        (2, f"{suffix} own {prefix}"),
        (3, f"a\t{prefix}  b"),
        (4, original),
    ]
    result = remove_repeated_paragraphs(documents(spark, [*rows, rows[0]]))
    assert values(result, "doc_id", "text", "n_removed_words") == [
        (1, original, 0),
        (1, original, 0),
        (2, "own ", 120),
        (3, "a\tb", 60),
        (4, "", 160),
    ]


def test_returns_one_result_per_edge_case_row(spark):
    repeated_text = f"{make_text('own', 40)}\nbetween\n{make_text('own', 40)}"
    rows = [
        *make_edge_case_rows(),
        (7, repeated_text),
        (8, make_text("no id", 90)),
        (9, make_edge_case_rows()[3][1]),
    ]
    result = remove_repeated_paragraphs(
        with_conflicting_columns(documents(spark, rows))
    )
    changed_texts = {
        (7, repeated_text): f"{make_text('own', 40)}\nbetween\n",
        (None, rows[-2][1]): "",
        rows[-1]: "",
    }
    expected = [(row[0], changed_texts.get(row[:2], row[1])) for row in rows]
    assert values(result, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).count() == 0


def test_job_deduplicates_long_passages_in_sample_data(spark, medium_market):
    before = count_long_ngrams(
        values(spark.read.parquet(f"{medium_market}/documents.parquet"), "text")
    )
    after = count_long_ngrams(
        values(jobs.deduplicated_paragraphs(spark, medium_market), "text")
    )
    assert max(before.values()) > 1
    assert max(after[ngram] for ngram in before) == 1
