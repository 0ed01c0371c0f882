"""Tests that exact deduplication is correct regardless of bucket size or hash collisions."""

import random
from collections import defaultdict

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
from tickloom.llm import exact_dedup, jobs
from tickloom.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tickloom.llm.jobs_sql import EXACT_COPIES_SQL

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words_in(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (member[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, member in enumerate(sorted(group))
    )


def make_whitespace_variants():
    rng = random.Random(4)
    seeds = [0 if n % 3 == 0 else rng.randrange(150) for n in range(600)]
    separators = [rng.choice(["", " ", "\t\n"]) for _ in seeds]
    return [
        (n, make_text(seed, 20).replace(" ", separators[n]))
        for n, seed in enumerate(seeds)
    ]


def test_hash_table_resolves_collisions_by_content():
    table = ContentHashTable(5)
    first_indices = [
        table.first_with(c, 10, n) for n, c in enumerate([b"a", b"b", b"a", b"", b"b"])
    ]
    assert first_indices == [0, 1, 0, 3, 1]


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (None, "a\tb"), (4, "a b"), (5, "Ab")]
    assert values(drop_exact_duplicates(documents(spark, rows)), "doc_id") == [2, 4, 5]


def test_repartitions_oversized_buckets(spark, monkeypatch):
    rows, depths = make_whitespace_variants(), []
    original_partition = exact_dedup._partition

    def partition_spy(records, depth, bucket_bytes):
        depths.append(depth)
        return original_partition(records, depth, bucket_bytes)

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    docs = documents(spark, rows)
    expected = reference_duplicate_groups(rows)
    assert (
        values(group_exact_duplicates(docs, bucket_bytes=2_500), *RESULT_COLUMNS)
        == expected
    )
    assert 1 <= max(depths) < exact_dedup.MAX_DEPTH
    expected_ids = [doc_id for doc_id, *_, is_kept in expected if is_kept]
    assert (
        values(drop_exact_duplicates(docs, bucket_bytes=2_500), "doc_id")
        == expected_ids
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: bytes([len(content) % 2] * 32)
    )
    rows = make_whitespace_variants()
    groups_df = group_exact_duplicates(documents(spark, rows).repartition(4))
    assert values(groups_df, *RESULT_COLUMNS) == reference_duplicate_groups(rows)
    assert len(set(values(groups_df, "digest"))) == 2


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert values(
        group_exact_duplicates(docs), *RESULT_COLUMNS
    ) == reference_duplicate_groups(make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    input_rows = collect_records(docs)
    assert values(deduped_df, "doc_id") == [None, 3, 4, 5, 5, 6]
    assert all(row in input_rows for row in collect_records(deduped_df))


def test_empty_input_returns_no_groups(spark):
    empty_df = documents(spark, [])
    assert (
        group_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_job_matches_reference_sql(spark, medium_market):
    assert_matches_sql(
        jobs.exact_copies(spark, medium_market), medium_market, EXACT_COPIES_SQL
    )
