"""Build packed training sequences from raw documents: filter, exact and near dedup, mix and pack.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor never requires recomputing more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.corpus import resolve_tokenizer_path
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_pieces, estimate_shard_count, tokenize_into_pieces
from tickloom.llm.quality import filter_by_quality
from tickloom.llm.reports import PACKING_TOKENIZER
from tickloom.sources.files import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate-heavy documents; strip boilerplate from the rest."""
    return filter_by_quality(docs).withColumn("n_chars", length("text").cast("long"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on word 5-gram Jaccard similarity."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces of 16-bit token IDs and assign each a sequence and offset."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces, estimate_shard_count(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Stage outputs are written to ``output_dir``, which must not already contain them. It defaults
    to a new directory under ``spark.checkpoint.dir``.

    The first stage drops null and empty texts, and the second drops duplicate rows. Texts are never
    truncated. IDs and sources may be null, and each operator documents its own tie-breaking. Extra
    columns reach the last stage unchanged, regardless of name. Empty input produces empty output.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
