"""Tests that the Jaccard join finds the same links and clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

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
from tickloom.llm import similarity
from tickloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tickloom.llm.minhash import (
    BandHasher,
    Banding,
    min_required_matches,
    make_hash_family,
    hash_shingles,
    minhash_signature,
)
from tickloom.llm.tiles import SimilarityConfig, TileComparer

RESULT_COLUMNS = ["doc_id", "class_id", "n_links", "class_size"]


def five_grams(text):
    words = words_in(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_jaccard_join(rows):
    shingles = [five_grams(row[1]) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    member_ids = [
        [rows[index][0] for index in cluster if rows[index][0] is not None]
        for cluster in clusters
    ]
    return sort_rows(
        (row[0], min(doc_ids, default=None), count, len(cluster))
        for row, doc_ids, count, cluster in zip(rows, member_ids, link_counts, clusters)
    )


def make_near_duplicates():
    """Build a large group near the threshold, a chain, exact duplicates and partial overlaps."""
    rng = random.Random(9)
    texts = [
        replace_random_words(make_text("hot", 150), n, rng.randrange(5))
        for n in range(150)
    ]
    texts.append(make_text("chain", 200))
    for step in range(25):
        texts.append(replace_random_words(texts[-1], step, 3))
    texts += [
        f"{make_text('passage', 70)} {make_text(n, rng.randrange(1, 60))}"
        for n in range(80)
    ]
    texts += [make_text(-n, 40) for n in range(100, 130)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [make_text(1, 400), replace_random_words(make_text(1, 400), 1, 20)]
    shingles_a, shingles_b = map(five_grams, texts)
    sig_a, sig_b = (
        minhash_signature(hash_shingles(text.encode(), 5), make_hash_family(4_000, 0))
        for text in texts
    )
    jaccard = len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
    assert (sig_a == sig_b).mean() == pytest.approx(jaccard, abs=0.03)


@pytest.mark.parametrize("width", [1, 5])
def test_batched_bucketing_matches_per_text_bucketing(width):
    hasher = BandHasher(SimilarityConfig().banding)
    texts = [(row[1] or "").encode() for row in make_edge_case_rows()]
    expected = [hasher.buckets(hash_shingles(text, width)).tolist() for text in texts]
    assert hasher.buckets_of_texts(texts, width).tolist() == expected
    assert [
        hasher.buckets_of_texts([text], width)[0].tolist() for text in texts
    ] == expected


def test_tuned_banding_meets_target_recall_within_budget():
    banding = Banding.tuned(0.8, 0.99, 40)
    assert banding == Banding(bands=9, rows=4)
    assert Banding(8, 4).recall(0.8) < 0.99 <= banding.recall(0.8)
    assert Banding.tuned(0.1, 0.99, 8).recall(0.1) >= 0.99


@pytest.mark.parametrize("compared", [32, 128])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    bound = min_required_matches(compared, 0.8, 1e-4)
    assert posterior(bound - 1) < 1e-4 <= posterior(bound)


def test_pruning_drops_unlikely_pairs_and_keeps_pairs_at_threshold():
    match_rates = np.repeat([1, 0.8, 0.4], [1, 1_000, 1_000])[:, None]
    minhashes = np.random.default_rng(9).random((len(match_rates), 128)) >= match_rates
    candidates = TileComparer(SimilarityConfig()).prune(
        minhashes, 0, np.arange(1, len(match_rates))
    )
    assert candidates.tolist() == list(range(1, 1_001))


@pytest.mark.parametrize("block_texts", [similarity.SMALL_BLOCK_TEXTS, 7])
def test_join_matches_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(similarity, "SMALL_BLOCK_TEXTS", block_texts)
    docs = documents(spark, make_near_duplicates())
    expected = reference_jaccard_join(make_near_duplicates())
    assert values(jaccard_join(docs), *RESULT_COLUMNS) == expected
    assert values(drop_near_duplicates(docs), "doc_id") == sorted(
        {row[1] for row in expected}
    )


def test_large_near_duplicate_cluster_needs_only_linear_work(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LARGE_BLOCK_TEXTS", 10)
    original_compare = similarity._compare
    partner_counts = []

    def compare_spy(texts, tiles, comparer):
        partner_counts.extend(map(len, values(tiles, "partners")))
        return original_compare(texts, tiles, comparer)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    rows = [(n, f"{make_text('template', 150)} visitor {n}") for n in range(1_000)]
    assert values(drop_near_duplicates(documents(spark, rows)), "doc_id") == [0]
    assert sum(partner_counts) < 5 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_text(1, 104)),
        (2, make_text(1, 84)),
        (3, make_text(2, 104)),
        (4, make_text(2, 83)),
    ]
    assert values(jaccard_join(documents(spark, rows)), "class_id") == [1, 1, 3, 4]


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        (7, replace_random_words(make_edge_case_rows()[3][1], 1, 100)),
        (8, "a b"),
        (9, "a\nb"),
        (10, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert values(jaccard_join(docs), *RESULT_COLUMNS) == reference_jaccard_join(rows)
    deduped_df = drop_near_duplicates(docs)
    input_rows = collect_records(docs)
    assert values(deduped_df, "doc_id") == [None, 1, 4, 5, 5, 6, 8, 10]
    assert all(row in input_rows for row in collect_records(deduped_df))


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
