"""Join documents on the Jaccard similarity of their word n-grams.

Candidate pairs come from MinHash bands. They are pruned as in BayesLSH-Lite (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012), and the rest
are verified against their full n-gram sets, so there are no false positives. See the ``similarity``
module for how the work is distributed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from tickloom.llm.corpus import document_id, text_bytes, text_or_empty
from tickloom.llm.joins import lookup_join
from tickloom.llm.similarity import find_similarity_components, find_similarity_links
from tickloom.llm.tiles import SimilarityConfig
from tickloom.sources.reuse import materialize_to_parquet


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``n_copies`` and ``class_size`` for each row.

    ``n_links`` counts the other rows similar to this one, of which ``n_copies`` have identical
    text. A class is a connected component of the similarity graph, identified by its smallest id.

    Texts are compared in full. A text with fewer words than an n-gram is treated as a single
    n-gram, so it links only to texts with the same words; null, empty and blank texts link to each
    other. The threshold is inclusive. Duplicate rows count as copies. ``class_id`` is null only if
    every id in the class is null. Other columns are ignored regardless of their names. Empty input
    produces an empty result.
    """
    doc_nodes = materialize_to_parquet(docs.select(document_id(), _node_id()))
    texts = _distinct_texts(
        doc_nodes, find_similarity_links(docs.select(_node_id(), text_bytes()), config)
    )
    classes = texts.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        doc_nodes, lookup_join(texts, classes, "component"), "node"
    ).select(
        "doc_id",
        "class_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        (col("copies") - 1).alias("n_copies"),
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per ``jaccard_join`` class: the one with the smallest id."""
    components = find_similarity_components(
        docs.select(_node_id(), text_bytes()), config
    )
    texts = _distinct_texts(docs.select(document_id(), _node_id()), components)
    representative = F.min(struct(col("first_id").isNull(), "first_id", "node")).alias(
        "first"
    )
    kept_nodes = texts.groupBy("component").agg(representative).select("first.node")

    # With partial aggregation, each task shuffles only the row with the smallest id for each text.
    min_id_row = min_by("row", struct(col("row.doc_id").isNull(), "row.doc_id")).alias(
        "row"
    )
    distinct_docs = (
        docs.select(_node_id(), struct("*").alias("row"))
        .groupBy("node")
        .agg(min_id_row)
    )
    return distinct_docs.join(kept_nodes.hint("merge"), "node", "left_semi").select(
        "row.*"
    )


def _node_id() -> Column:
    return xxhash64(text_or_empty()).alias("node")


def _distinct_texts(doc_nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row per distinct text with its ``copies``, ``first_id`` and ``component``."""
    return materialize_to_parquet(
        doc_nodes.groupBy("node")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
