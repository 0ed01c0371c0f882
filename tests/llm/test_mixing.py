"""Tests that mixing meets its targets, rounds expected copies up or down, and is deterministic."""

import math
import random
from collections import Counter

import pandas as pd
import pytest

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
    words_in,
)
from tests.samples import collect_records, values
from tickloom.llm import jobs
from tickloom.llm.mixing import MixConfig, mix_sources, plan_mix


def make_document(doc_id, n_words, source):
    return doc_id, "w " * n_words, source


def assert_systematic_sampling(plan, source_columns):
    for _, group in pd.DataFrame(collect_records(plan)).groupby(
        source_columns, dropna=False
    ):
        target = group.target.iloc[0]
        total = group["size"].sum()
        rate = target / total if total else 0
        assert set(group.source_size) == {total}
        assert set(group.copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(group.copies.sum() - rate * len(group)) < 1
        assert (
            abs((group.copies * group["size"]).sum() - target)
            <= 1.1 * group["size"].max()
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # 1,500 words split 5:2:1:5. "B" is capped at once, the null source after one redistribution.
    rows = [
        make_document(1, 100, "B"),
        make_document(2, 300, "a"),
        make_document(3, 300, "é"),
        make_document(4, 300, None),
    ]
    targets = [
        target
        for _, target in values(plan_mix(documents(spark, rows)), "doc_id", "target")
    ]
    assert targets == pytest.approx([200, 700 * 2 / 3, 700 / 3, 600])


def test_skewed_source_is_sampled_systematically_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        make_document(
            n, 30 if n % 3 else int(rng.lognormvariate(3, 1.2)), rng.choice("aaaabcde")
        )
        for n in range(4_000)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs)
    assert_systematic_sampling(plan, "source")
    copy_counts = values(plan, "doc_id", "copies")
    assert values(plan_mix(docs.repartition(5)), "doc_id", "copies") == copy_counts
    assert values(plan_mix(docs, MixConfig(seed=1)), "doc_id", "copies") != copy_counts


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        make_document(n, 10, source) for n, source in enumerate(["a", "b", None] * 4)
    ]
    config = MixConfig({"a": 3, None: 1}, total=2 / 3, max_epochs=4)
    mixed_df = mix_sources(documents(spark, rows), config)
    assert Counter(values(mixed_df, "source")) == {"a": 6, None: 2}


def test_edge_case_rows_are_planned_and_emitted_unchanged(spark):
    rows = [*make_edge_case_rows(), (7, None, "wordless")]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs)
    assert values(plan, "doc_id", "size") == sort_rows(
        (r[0], len(words_in(r[1]))) for r in rows
    )
    assert_systematic_sampling(plan, "source")

    mixed_rows = collect_records(mix_sources(docs))
    input_rows = collect_records(docs)
    assert len(mixed_rows) == sum(values(plan, "copies"))
    assert all(row in input_rows for row in mixed_rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).count() == 0


def test_job_samples_one_and_a_half_times_input_word_count(spark, medium_market):
    plan = jobs.source_mix(spark, medium_market)
    assert_systematic_sampling(plan, ["source_size", "target"])
    assert sum(values(plan, "taken")) == pytest.approx(
        1.5 * sum(values(plan, "size")), rel=0.02
    )
