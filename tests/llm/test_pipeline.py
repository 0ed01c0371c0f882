"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.samples import values


def run(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_bad_rows_are_dropped_at_expected_stage(spark, tmp_path):
    clean_rows = [
        (n, f"{make_text(n, 200)}\nAll rights reserved.", "abc"[n % 3])
        for n in range(100, 130)
    ]
    bad_rows = [
        (200, "buy now " * 40),
        (201, make_text(100, 200).replace(" ", "\t")),
        (202, replace_random_words(make_text(101, 200), 1, 2)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *clean_rows, *bad_rows])
    )
    quality_df, exact_df, near_df, mixed_df, packed_df = run(spark, docs, tmp_path)

    clean_ids = list(range(100, 130))
    assert all(
        df.dtypes == docs.dtypes for df in (quality_df, exact_df, near_df, mixed_df)
    )
    assert values(quality_df, "doc_id") == [None, 4, 5, 5, 5, *clean_ids, 201, 202]
    assert values(exact_df, "doc_id") == [None, 4, 5, 5, *clean_ids, 202]
    assert values(near_df, "doc_id", "text", "n_chars")[4:] == [
        (n, make_text(n, 200), len(make_text(n, 200))) for n in clean_ids
    ]
    copy_counts = Counter(values(mixed_df, "doc_id"))
    assert {copy_counts[n] for n in clean_ids} == {2}
    assert Counter(values(packed_df.filter("piece = 0"), "doc_id")) == copy_counts


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert [df.count() for df in run(spark, documents(spark, []), tmp_path)] == [0] * 5
