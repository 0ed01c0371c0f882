"""Incrementally scan all file versions for secrets, scanning each distinct text once per rule.

Versions are content-addressed: a *blob* is identified by the SHA-256 of its text. A ledger records
the rules each blob was scanned with and their findings. A run scans only the (blob, rule) pairs
missing from the ledger, then joins the findings back to all paths. Only built-in expressions are
used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tickloom.llm.corpus import text_or_empty
from tickloom.llm.joins import lookup_join, can_broadcast
from tickloom.sources.reuse import materialize_to_parquet
from tickloom.sources.table import Table

LEDGER_SCHEMA = """
    blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches contain one kind of secret.

    The secret is the capture ``group``, which must end where the match ends. Matches whose secret
    is shorter than ``min_length`` are dropped. Texts that do not contain ``hint`` are skipped.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule does, which triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Standard formats: PEM private keys, JSON web tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN ([A-Z ]{0,16}PRIVATE KEY)-----.{1,16384}?-----END \1-----",
        hint="-----BEGIN ",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]{1,128}+:([^\s/@]{1,256}+)(?=@)", 1, 6, hint="://"
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def open_scan_ledger(spark: SparkSession, ledger_dir: str) -> Table:
    """Open the ledger in ``ledger_dir``. It has one row per blob scan and stores no secret text."""
    return Table(spark, ledger_dir, StructType.fromDDL(LEDGER_SCHEMA))


def scan_versions(
    versions: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return the secret findings for every row of ``versions``.

    The result has a ``path`` struct of ``path_cols``, the ``blob`` hash, and ``findings``: an array
    of ``(kind, start, end)`` in code points, end exclusive, sorted by start and then rule order.

    A null text is treated as the empty blob and has no findings. Texts are never truncated. Paths
    may be null or duplicated: every input row produces one output row. Other columns are ignored
    regardless of name. Empty input produces an empty result and leaves the ledger unchanged.
    """
    hashed_df = versions.select(
        struct(*path_cols).alias("path"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    )
    paths = materialize_to_parquet(hashed_df.drop("text"))
    pending_scans = materialize_to_parquet(
        _find_pending_scans(paths, ledger.read(), rules)
    )
    if not pending_scans.isEmpty():
        blobs = hashed_df.drop("path")
        if ledger.head().version and can_broadcast(pending_scans):
            # For a small incremental run, filter out already scanned texts before the shuffle.
            blobs = blobs.join(
                broadcast(pending_scans.select("blob")), "blob", "left_semi"
            )
        ledger.append(
            _scan(blobs.dropDuplicates(["blob"]).join(pending_scans, "blob"), rules)
        )

    findings_df = lookup_join(
        paths, _findings_by_blob(ledger.read(), rules), "blob", "left"
    )
    return findings_df.select(
        "path", "blob", coalesce("findings", array()).alias("findings")
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_pending_scans(
    paths: DataFrame, scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob that still needs scanning, with the ``rules`` not yet applied to it."""
    applied_rules = scans.groupBy("blob").agg(
        flatten(collect_list("rules")).alias("seen")
    )
    missing_rules = array_except(_rule_versions(rules), coalesce("seen", array()))
    blobs = paths.select("blob").distinct().join(applied_rules, "blob", "left")
    return blobs.select("blob", missing_rules.alias("rules")).filter(size("rules") > 0)


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one ledger row per blob. Rows stay partitioned by blob, avoiding another shuffle."""
    matches = flatten(array_compact(array(*map(_rule_matches, rules))))
    cumulative_window = Window.partitionBy("blob", "rule").orderBy("pos")
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("blob", "rules", posexplode_outer(matches))
        .select("blob", "rules", "pos", "col.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("is_secret"), finding)).alias("findings"))
    )


def _rule_matches(rule: SecretRule) -> Column:
    """Return a rule's matches, each with the distance from the previous match's end to its own.

    Spark does not expose match offsets, so they are derived from the gap and match lengths.
    """
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("is_secret"),
        )

    may_match = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return when(
        array_contains("rules", rule.version) & may_match,
        transform(parts, to_match_struct),
    )


def _findings_by_blob(scans: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect the current rules' findings across all runs. Blobs without findings are omitted."""
    kinds = lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = sort_array(collect_set(struct("start", "rank", "end")))
    return (
        scans.select("blob", inline("findings"))
        .withColumn(
            "rank", array_position(_rule_versions(rules), col("rule")).cast("int")
        )
        .filter(col("rank") > 0)
        .groupBy("blob")
        .agg(transform(sorted_findings, resolve_kind).alias("findings"))
    )
