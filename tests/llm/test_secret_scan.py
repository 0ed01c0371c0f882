"""Tests that secret scans match Python's ``re`` and scan each (blob, rule) pair only once."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_dataframe, collect_records, values
from tickloom.llm import jobs
from tickloom.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    open_scan_ledger,
    scan_versions,
)

# All credentials in this file are fake test data.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_findings(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def findings(df):
    rows = collect_records(df)
    return sort_rows(
        (*r["path"].values(), [tuple(f.values()) for f in r["findings"]]) for r in rows
    )


@pytest.fixture
def ledger(spark, out):
    return open_scan_ledger(spark, out)


def test_random_texts_and_edge_cases_match_reference_scan(spark, ledger):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ":",
        " ",
        "'",
        "\n",
        "\U0001f600",
        "abc",
        "AKIA",
    ]
    parts += [
        ACCESS_KEY,
        ACCESS_KEY[:15],
        HEX,
        HEX[:31],
        "token=token: abcdefghij",
        "toKen=",
    ]
    rows = [(100 + n, "".join(rng.choices(parts, k=25))) for n in range(300)]
    rows += [*make_edge_case_rows(), (7, f"é secret={HEX} " * 20_000)]
    result = scan_versions(
        with_conflicting_columns(documents(spark, rows)), ledger, BASE_RULES
    )
    assert findings(result) == sort_rows(
        (row[0], reference_findings(row[1])) for row in rows
    )


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rows, rules):
        versions_df = make_dataframe(
            spark, "file string, revision int, text string", rows
        )
        return findings(scan_versions(versions_df, ledger, rules, ["file", "revision"]))

    def count_scanned_pairs():
        return sum(map(len, values(ledger.read(), "rules")))

    pin_rule = SecretRule("pin", r"pin=(\d+)", group=1, min_length=6)
    rules = [BASE_RULES[1], pin_rule]
    history = [("a", 1, ACCESS_KEY), ("a", 2, "pin=1234"), ("b", 1, ACCESS_KEY)]
    key_findings = [("access", 0, 20)]
    for _ in range(2):
        assert scan(history, rules) == [
            ("a", 1, key_findings),
            ("a", 2, []),
            ("b", 1, key_findings),
        ]
        assert count_scanned_pairs() == 4

    history += [("c", 1, ACCESS_KEY), ("c", 2, "clean")]
    assert scan(history, rules)[3:] == [("c", 1, key_findings), ("c", 2, [])]
    assert count_scanned_pairs() == 6

    assert scan(history, [rules[0], replace(pin_rule, min_length=4)])[1] == (
        "a",
        2,
        [("pin", 4, 8)],
    )
    assert count_scanned_pairs() == 9
    assert scan(history, rules)[1] == ("a", 2, [])


def test_default_rules_also_detect_known_secret_formats(spark, ledger, as_if_large):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    web_token = "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0x.c2lnbmF0dXJl"
    texts = [
        key,
        web_token,
        f"db://app:{HEX}@example.com",
        "see https://example.com:8080/a@b",
    ]
    assert findings(scan_versions(documents(spark, enumerate(texts)), ledger)) == [
        (0, [("private_key", 0, len(key))]),
        (1, [("web_token", 0, len(web_token))]),
        (2, [("hex", 9, 41), ("url_password", 9, 41)]),
        (3, []),
    ]


def test_empty_input_leaves_ledger_empty(spark, ledger):
    assert (
        scan_versions(documents(spark, []), ledger).count()
        == ledger.read().count()
        == 0
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    cases = [
        ("password=abcdefgh", (1, 0, 0), "assign:0:17"),
        ("password=abcdefg", (0, 0, 0), ""),
        ('\U0001f600 {"Api_Key" : "abcdefgh"}', (1, 0, 0), "assign:4:24"),
        ("token=token: abcdefghij", (0, 0, 0), ""),
        ("token=short passwd='abcdefgh'", (1, 0, 0), "assign:12:28"),
        (f"token={ACCESS_KEY}", (1, 1, 0), "assign:0:26,access:6:26"),
        (f"secret: {HEX}", (1, 0, 1), "assign:0:40,hex:8:40"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.secret_findings(spark, str(tmp_path))
    assert values(result, *result.columns) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_rescans_when_ledger_has_value_only_spans(spark, ledger):
    docs_df = documents(spark, [(1, "token=abcdefgh")])
    value_only_rule = SecretRule("assign", BASE_RULES[0].pattern, group=2, min_length=8)
    assert findings(scan_versions(docs_df, ledger, [value_only_rule])) == [
        (1, [("assign", 6, 14)])
    ]
    assert findings(scan_versions(docs_df, ledger)) == [(1, [("assign", 0, 14)])]


def test_secret_findings_job_matches_reference_on_sample_data(spark, medium_market):
    expected = []
    for row in pq.read_table(f"{medium_market}/documents.parquet").to_pylist():
        spans = reference_findings(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    result = jobs.secret_findings(spark, medium_market)
    assert values(result, *result.columns) == sorted(expected)
    assert any(row[-1] for row in expected)
