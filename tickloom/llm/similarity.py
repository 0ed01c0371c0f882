"""Link texts with similar shingle sets, without materialising the candidate pairs.

1. MinHash LSH banding assigns each text to a few buckets. Only the bucket ids are shuffled.
2. Texts that share a bucket with another text are partitioned into small blocks, with neighbours
   co-located.
3. A *tile* is one block, or two blocks that share a bucket. A text is sent only to the tiles in
   which it has a candidate, usually just one. Each pair is compared in only one tile.
4. A task compares the candidates in a tile and returns one row per text: its link count in that
   tile, and one edge that connects it to its component.

A text is identified by its ``node``, a 64-bit hash, so exact duplicates count as one weighted node.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import map_partition_rows, slices_by_size
from tickloom.llm.joins import (
    HOT_KEY_SAMPLE,
    lookup_join,
    apply_bloom_filter,
    filter_duplicate_keys,
)
from tickloom.llm.minhash import BandHasher
from tickloom.llm.tiles import SimilarityConfig, TileComparer
from tickloom.operators.components import connected_components
from tickloom.sources.reuse import materialize_to_parquet

# Split each leader's nodes into up to WIDE_LANES blocks for speed, and further to bound block size.
SMALL_BLOCK_TEXTS = 128
WIDE_LANES = 16
LARGE_BLOCK_TEXTS = 2_048
LARGE_BLOCK_KIB = 4_096

# Batch size limits for MinHash banding.
HASHED_TEXTS = 256
HASHED_BYTES = 2**18

TextSplitter = Callable[[Iterator[tuple]], Iterator[tuple[int, bytes]]]


def find_similarity_links(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find all similarity links between rows with a ``node`` id and binary ``text``.

    Returns one row per node that is linked to another, with ``component``, the smallest node in its
    connected component, and ``links``, the number of rows of other nodes that it is linked to.
    Counting links takes one comparison per colliding pair of distinct texts, in bounded-size tiles.
    """
    members = _assign_blocks(_find_bucket_collisions(texts, config, iter))
    matches = _compare(texts, _assign_tiles(members, members), TileComparer(config))
    return _with_components(
        matches.groupBy("node").agg(F.sum("links").alias("links")), matches
    )


def find_similarity_components(
    rows: DataFrame, config: SimilarityConfig, splitter: TextSplitter | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` as in ``find_similarity_links``, without counting links.

    The texts are ``rows``, or the output of ``splitter`` applied to them within each task. Each
    block is first compared with only one other block per bucket, which connects a large cluster of
    near-duplicates in linear time. Only texts still outside their bucket's largest component are
    then compared with all of its blocks.
    """
    texts = (
        map_partition_rows(rows, splitter, "node long, text binary", batch_rows=2048)
        if splitter
        else rows
    )
    comparer = TileComparer(config, counts_links=False)

    members = _assign_blocks(_find_bucket_collisions(rows, config, splitter or iter))
    blocks_by_bucket = members.select("bucket", "block").distinct().groupBy("bucket")
    pivot_blocks = materialize_to_parquet(
        blocks_by_bucket.agg(F.min("block").alias("block"), count("*").alias("blocks"))
    )
    matches = _compare(texts, _assign_tiles(members, pivot_blocks), comparer)
    components = _with_components(matches.select("node").distinct(), matches)

    # In buckets with one or two blocks, every pair has already been compared.
    large_bucket_members = members.join(
        pivot_blocks.filter(col("blocks") > 2), "bucket", "left_semi"
    )
    unresolved_members = materialize_to_parquet(
        _flag_minority_components(large_bucket_members, components)
    )
    if unresolved_members.isEmpty():
        return components
    members = _assign_blocks(unresolved_members)
    matches = matches.union(
        _compare(texts, _assign_tiles(members, members.filter("is_outside")), comparer)
    )
    return _with_components(matches.select("node").distinct(), matches)


def _find_bucket_collisions(
    rows: DataFrame, config: SimilarityConfig, splitter: TextSplitter
) -> DataFrame:
    """Return each ``node`` and its size in ``kib`` for every ``bucket`` shared with another node.

    A node's ``leader`` is found in two hops: take the smallest node in its buckets, then the
    smallest node in that node's buckets. The choice of leader does not affect the links, but this
    one co-locates groups of near-duplicates.
    """
    hasher = BandHasher(config.banding)

    def hash_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(splitter(partition_rows), HASHED_TEXTS):
            nodes, texts = zip(*batch)
            sizes = np.array([len(text) for text in texts])
            for chunk in slices_by_size(sizes, HASHED_BYTES):
                buckets = hasher.buckets_of_texts(texts[chunk], config.shingle_words)
                yield from zip(
                    nodes[chunk], (sizes[chunk] // 1024).tolist(), buckets.tolist()
                )

    def assign_buckets(df: DataFrame) -> DataFrame:
        banded_df = map_partition_rows(
            df, hash_partition, "node long, kib int, buckets array<long>"
        )
        return banded_df.select(explode("buckets").alias("bucket"), "node", "kib")

    sample = rows.sample(HOT_KEY_SAMPLE, seed=0)
    members = materialize_to_parquet(
        filter_duplicate_keys(
            assign_buckets(rows), assign_buckets(sample), "bucket"
        ).distinct()
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("n")
    )
    members = materialize_to_parquet(
        lookup_join(members, bucket_stats.filter(col("n") > 1).drop("n"), "bucket")
    )
    min_neighbors = materialize_to_parquet(
        members.groupBy("node").agg(F.min("least").alias("least"))
    )
    leaders = min_neighbors.join(min_neighbors.toDF("least", "leader"), "least").drop(
        "least"
    )
    return materialize_to_parquet(members.drop("least").join(leaders, "node"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` id by hash-partitioning each leader's nodes into as many blocks as needed."""
    num_blocks = greatest(
        least(count("*") / SMALL_BLOCK_TEXTS, lit(WIDE_LANES)),
        count("*") / LARGE_BLOCK_TEXTS,
        F.sum("kib") / LARGE_BLOCK_KIB,
    )
    nodes = members.select("leader", "node", "kib").distinct()
    with_block_counts = lookup_join(
        members, nodes.groupBy("leader").agg(ceil(num_blocks).alias("lanes")), "leader"
    )
    block_id = xxhash64("leader", pmod("node", "lanes"))
    return materialize_to_parquet(
        with_block_counts.withColumn("block", block_id).drop("lanes")
    )


def _assign_tiles(members: DataFrame, pivot_blocks: DataFrame) -> DataFrame:
    """Return each node with its ``block`` and ``partners``, the blocks to compare it with.

    Within a bucket, every block is paired with itself and with that bucket's ``pivot_blocks``.
    """
    pivot_blocks = pivot_blocks.select("bucket", col("block").alias("host")).distinct()
    block_pairs = lookup_join(
        materialize_to_parquet(members.select("bucket", "block").distinct()),
        pivot_blocks,
        "bucket",
    )

    def make_pair(block_col: str, partner_col: str) -> Column:
        return struct(col(block_col).alias("block"), col(partner_col).alias("partner"))

    pair_structs = [
        make_pair("block", "block"),
        make_pair("block", "host"),
        make_pair("host", "block"),
    ]
    partners_by_bucket = (
        block_pairs.select("bucket", inline(array_distinct(array(*pair_structs))))
        .groupBy("bucket", "block")
        .agg(collect_set("partner").alias("some"))
    )
    member_partners = members.join(partners_by_bucket, ["bucket", "block"])
    partners = array_distinct(flatten(collect_set("some")))
    return materialize_to_parquet(
        member_partners.groupBy("node", "block").agg(partners.alias("partners"))
    )


def _compare(texts: DataFrame, tiles: DataFrame, comparer: TileComparer) -> DataFrame:
    candidates_by_node = apply_bloom_filter(texts, tiles, "node").groupBy("node")
    distinct_texts = candidates_by_node.agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    tile_key = array(least("block", "partner"), greatest("block", "partner"))
    partitioned_df = (
        distinct_texts.join(tiles, "node")
        .withColumn("partner", explode("partners"))
        .select(tile_key.alias("tile"), "block", "node", "copies", "text")
        .repartitionByRange(xxhash64("tile"))
        .sortWithinPartitions("tile", "block")
    )
    return materialize_to_parquet(
        map_partition_rows(partitioned_df, comparer, "node long, root long, links long")
    )


def _with_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    edges = (
        matches.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("high", "low")
    )
    labeled_df = nodes.join(
        connected_components(edges).toDF("node", "component"), "node", "left"
    )
    return labeled_df.withColumn("component", coalesce("component", "node"))


def _flag_minority_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, flagging those outside the largest component.

    Nodes flagged in any bucket get separate leaders, so they are concentrated in few blocks.
    """
    labeled_df = members.join(components, "node", "left")
    labeled_df = materialize_to_parquet(
        labeled_df.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = (
        labeled_df.groupBy("bucket", "component").count().groupBy("bucket")
    )
    bucket_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"), count("*").alias("n")
    )
    multi_component_df = lookup_join(
        labeled_df, bucket_stats.filter(col("n") > 1), "bucket"
    )

    is_outside = col("component") != col("largest")
    leader = xxhash64("leader", bool_or(is_outside).over(Window.partitionBy("node")))
    derived_cols = [leader.alias("leader"), is_outside.alias("is_outside")]
    return multi_component_df.select("bucket", "node", "kib", *derived_cols)
