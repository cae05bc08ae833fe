"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from namepoll.llm.queries import document_secrets
from namepoll.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, create_dataframe

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FILES_SCHEMA = "doc_id long, user string, project string, text string"
MANUAL_TOKEN = "Zk3Xq9Lw2Rt7Yp4Mn8Vs1Hg6Jd5Bc0Tu"
OWN_TOKEN = "Qm7Wz2Kx9Np4Rv8Ty3Ls6Gh1Jd5Fc0Bu"


def reference_base_scan(key, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return key, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_scan(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "😀é",
        "\n",
        "ab",
    ]
    fragments += ["token=", "AKIA", "ABCDEFGH12345678", "0123456789ab", "0123456789ab"]
    texts = (
        ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["a1" * 90_000]
    )
    rows = document_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [reference_base_scan(*doc) for doc in enumerate(texts)],
    )
    assert all(
        sum(row[column_index] for row in rows) > 20 for column_index in (1, 2, 3)
    )
    for row in rows:
        base_spans = re.findall("(?:assign|access|hex)[0-9:]+", row.spans)
        assert sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256


def test_assignment_span_includes_keyword_and_value(spark, tmp_path):
    docs = [(0, f"😀 Token = '{'0a' * 12}' secret=short")]
    row = document_secrets(spark, write_corpus(tmp_path, documents=docs)).first()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()


def test_owner_count_distinguishes_examples_from_live_credentials(strained_spark):
    files = [
        (f"user{n % 5}", f"p{n % 2}", f"{MANUAL_TOKEN} token=k4x9q2m7")
        for n in range(30)
    ]
    files += [("ann", f"p{n}", f"use {OWN_TOKEN}") for n in range(4)]
    files += [(user, None, "db://root:p8w3z6r1@host") for user in ("ann", None, None)]
    files += [("bob", "p0", "password: changeme1")]
    docs_df = create_dataframe(
        strained_spark,
        [(doc_id, *file) for doc_id, file in enumerate(files)],
        FILES_SCHEMA,
    )
    findings_df = scan_secrets(docs_df, F.col("user"), F.col("project"))
    summary_df = findings_df.groupBy(
        "kind", "n_owners", "n_repositories", "verdict", "reported"
    ).count()
    assert_same_rows(
        summary_df.collect(),
        [
            ("random", 5, 10, "example", False, 30),
            ("assign", 5, 10, "example", True, 30),
            ("random", 1, 4, "live", True, 4),
            ("url", 2, 2, "shared", True, 3),
            ("assign", 1, 1, "weak", True, 1),
        ],
    )


def test_credential_shared_by_two_owners_is_still_reported(spark, tmp_path):
    texts = [f"Bearer {OWN_TOKEN}"] * 2 + [f"Bearer {MANUAL_TOKEN}"] * 3
    docs = [
        (doc_id, text, "en", f"source{doc_id}") for doc_id, text in enumerate(texts)
    ]
    rows = sorted(
        document_secrets(spark, write_corpus(tmp_path, documents=docs)).collect()
    )
    assert [(row.spans, row.n_shared) for row in rows] == [("bearer:7:39", 1)] * 2 + [
        ("", 0)
    ] * 3


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f"😀 token={'0a1b2c' * 5} and {OWN_TOKEN}",
        f"{OWN_TOKEN}.",
        "clean",
        "",
        None,
    ]
    docs_df = create_dataframe(
        spark,
        [(doc_id, "ann", "p", text) for doc_id, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    docs_df = docs_df.withColumn("spans", F.lit(1))
    redacted_df = redact_secrets(
        docs_df, scan_secrets(docs_df, F.col("user"), F.col("project"))
    )
    assert redacted_df.columns == docs_df.columns
    redacted_texts = [row.text for row in sorted(redacted_df.collect())]
    assert redacted_texts == [
        "😀 token=[secret] and [secret]",
        "[secret].",
        "clean",
        "",
        None,
    ]
