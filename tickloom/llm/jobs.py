"""Jobs that each apply one operator to a directory's ``documents`` or ``conversations`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from tickloom.llm.chat import format_conversations
from tickloom.llm.corpus import resolve_tokenizer_path
from tickloom.llm.exact_dedup import group_exact_duplicates
from tickloom.llm.jaccard_join import jaccard_join
from tickloom.llm.language import (
    DOCUMENTS_PER_LANGUAGE,
    fit_languages,
    identify_languages,
)
from tickloom.llm.lattice import Vocabulary
from tickloom.llm.mixing import MixConfig, plan_mix
from tickloom.llm.packing import MAX_SEQUENCE_TOKENS
from tickloom.llm.paragraph_dedup import remove_repeated_paragraphs
from tickloom.llm.quality import assess_quality
from tickloom.llm.reports import packing_report
from tickloom.llm.secret_scan import BASE_RULES, open_scan_ledger, scan_versions
from tickloom.llm.suffix_dedup import remove_repeated_strings
from tickloom.llm.suffix_index import SuffixSamplingConfig
from tickloom.llm.tiles import SimilarityConfig
from tickloom.sources.files import resolve_output_dir

LANGUAGE_VOCABULARY = "piece_bpe_32k.model"


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. When the output directory is reused, scan only new texts.

    ``spans`` lists all findings as ``kind:start:end``; the counts and the digest cover only the
    kinds defined by the base rules.
    """
    ledger = open_scan_ledger(
        spark, f"{resolve_output_dir(spark, output_dir)}/secret_ledger"
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_versions(_read_documents(spark, data_dir), ledger).select(
        "path.doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Compute how many times the mix samples each document, and the resulting words ``taken``."""
    plan = plan_mix(_read_documents(spark, data_dir), MixConfig(seed=seed))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, threshold: float = SimilarityConfig.threshold
) -> DataFrame:
    """Assign each document to a near-duplicate class and count the documents similar to it."""
    return jaccard_join(_read_documents(spark, data_dir), SimilarityConfig(threshold))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after host boilerplate removal."""
    report = assess_quality(_read_documents(spark, data_dir))
    removal_cols = ["n_removed_lines", "n_removed_words"]
    return report.select(*report.drop(*removal_cols).columns, *removal_cols)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    groups = group_exact_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the tokens of every document into training sequences using best-fit bin packing."""
    return packing_report(_read_documents(spark, data_dir), max_tokens, tokenizer_dir)


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that also appear in an earlier document."""
    return remove_repeated_paragraphs(_read_documents(spark, data_dir))


def predicted_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = fit_languages(docs.filter(~is_held_out), vocabulary, documents_per_language)
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training text with a loss mask, and validate its turn order."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def deduplicated_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = SuffixSamplingConfig.min_bytes,
) -> DataFrame:
    """Remove long repeated substrings, and report counts and a hash of each remaining text."""
    sampling_config = SuffixSamplingConfig(
        min_bytes, min(min_bytes, SuffixSamplingConfig.key_bytes)
    )
    return remove_repeated_strings(
        _read_documents(spark, data_dir), sampling_config
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
