"""Tests that batch and incremental suffix-array deduplication match a brute-force reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.faults import crash_at
from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.samples import collect_records, values
from tests.settings import settings
from tickloom.llm import jobs, suffix_dedup, suffix_index
from tickloom.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_strings
from tickloom.llm.suffix_index import SuffixSamplingConfig, SuffixIndex

SHORT_MATCH_SAMPLING = SuffixSamplingConfig(min_bytes=20, key_bytes=8)


def reference_substring_dedup(rows, width):
    """Remove repeated ``width``-byte windows; return (id, removed span count, kept bytes) rows."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    results = []
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (row[0], span_count, np.frombuffer(text, np.uint8)[~removed_mask].tobytes())
        )
    return sort_rows(results)


def summarize_result(df):
    return sort_rows(
        (row["doc_id"], len(row["removed"]), row["kept"]) for row in collect_records(df)
    )


def make_repetitive_texts(seed, count):
    """Generate texts from a tiny alphabet to get many repeats and near matches of all lengths."""
    rng = random.Random(seed)
    parts = [*"ababab\x00é", "a" * 9, "a frequent passage of some length"]
    weights = [20] * 8 + [2, 2]
    return [
        (n, "".join(rng.choices(parts, weights, k=rng.randrange(150))))
        for n in range(count)
    ]


def test_repeats_must_reach_min_length_and_cannot_span_documents(spark):
    shared, near_miss, split = (
        make_text(seed, 80).replace("é", "e") for seed in range(3)
    )
    rows = [
        (1, f"<{shared[:200]}>"),
        (2, f"[{shared[:200]}]"),
        (3, "z" * 201),
        (4, "y" * 200),
    ]
    rows += [(5, f"<{near_miss[:199]}>"), (6, f"[{near_miss[:199]}]")]
    rows += [(7, split[:150]), (8, split[150:300]), (9, split[:300])]
    actual = values(remove_repeated_strings(documents(spark, rows)), "doc_id", "kept")
    assert actual == [(1, b"<>"), (2, b"[]"), (3, b"")] + [
        (n, t.encode()) for n, t in rows[3:]
    ]


@pytest.mark.parametrize("crowd_sample", [0.0, 1.0])
def test_repetitive_texts_match_reference(spark, monkeypatch, crowd_sample):
    monkeypatch.setattr(suffix_dedup, "CROWD_SAMPLE", crowd_sample)
    monkeypatch.setattr(suffix_dedup, "CROWD_HITS", 3)
    monkeypatch.setattr(suffix_index, "WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(suffix_index, "SUFFIXES_AT_ONCE", 100)
    rows = make_repetitive_texts(11, 400)
    result = remove_repeated_strings(
        documents(spark, rows).repartition(5), SHORT_MATCH_SAMPLING
    )
    assert summarize_result(result) == reference_substring_dedup(rows, 20)


def test_incremental_loads_compact_levels_and_match_earlier_documents(spark, out):
    index = SuffixIndex(spark, out, SHORT_MATCH_SAMPLING, shards=3)
    rows = make_repetitive_texts(12, 120)
    for load, (batches, levels) in enumerate(
        [(1, [0]), (1, [1]), (3, [0, 2]), (2, [0, 1, 2])]
    ):
        index.add(documents(spark, rows[30 * load : 30 * load + 30]), batches)
        assert sorted(set(values(index.levels(), "level"))) == levels

    key_arrays = [
        np.frombuffer(keys, "S8").tolist() for keys in values(index.levels(), "keys")
    ]
    assert all(keys == sorted(keys) for keys in key_arrays)
    assert max(Counter(key for keys in key_arrays for key in keys).values()) == 1
    assert summarize_result(
        remove_indexed_repeats(documents(spark, rows), index)
    ) == reference_substring_dedup(rows, 20)


def test_failed_load_leaves_index_unchanged_and_config_mismatch_raises(spark, out):
    index = SuffixIndex(spark, out, SHORT_MATCH_SAMPLING)
    docs_df = documents(spark, [(1, make_text(1, 50))])
    index.add(docs_df)
    with crash_at(out):
        index.add(docs_df)
    assert index.ties().count() == 0
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, out).add(docs_df)


def test_edge_cases_match_reference_and_text_shuffle_is_reused(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (7, make_edge_case_rows()[3][1][60_000:70_000]),
        (8, "ab" * 5_000),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(f"{tmp_path}/docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_repeated_strings(spark.read.parquet(f"{tmp_path}/docs"))
        assert summarize_result(result) == reference_substring_dedup(rows, 200)
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def test_deduplicated_bytes_job_matches_reference_on_sample_data(spark, small_market):
    table = pq.read_table(f"{small_market}/documents.parquet").to_pydict()
    rows = sorted(zip(table["doc_id"], table["text"]))
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, span_count, kept_bytes) in zip(
            sizes, reference_substring_dedup(rows, 200)
        )
    ]
    result = jobs.deduplicated_bytes(spark, small_market)
    assert values(result, *result.columns) == expected
