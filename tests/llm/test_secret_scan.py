"""Tests for secret span detection, ownership-based classification and redaction. All test credentials are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from riskgrove.llm.queries import secret_findings
from riskgrove.llm.secret_scan import OwnershipConfig, find_secrets, redact_secrets
from tests.llm.corpora import edge_case_rows, documents, sort_rows, collect_sorted

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
HEX = "0123456789abcdef"
OTHER_HEX = "fedcba9876543210"
ACCESS = "AKIA0123456789ABCD"
HIGH_ENTROPY_TOKEN = "zq_Xw3Rt9Yu1Io5Pl7Kj2Hg4Ns8"


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT_PATTERN.finditer(text or "")
        if len(m[2]) >= 12
    ]
    for priority, kind, pattern, min_length in [
        (1, "access", "AKIA[A-Z0-9]+", 18),
        (2, "hex", "[0-9a-f]+", 16),
    ]:
        spans += [
            (m.start(), priority, kind, m.end())
            for m in re.finditer(pattern, text or "")
            if len(m[0]) >= min_length
        ]
    return [(kind, start, stop) for start, _, kind, stop in sorted(spans)]


def test_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "apikey",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "short",
        "AKIA",
        HEX,
        ACCESS,
    ]
    rows = [
        (doc_id, "".join(rng.choices([*parts, HEX[1:], ACCESS[:-1]], k=40)))
        for doc_id in range(200)
    ]
    rows += [*edge_case_rows(), (None, HEX), (None, HEX), (7, f"{HEX} é " * 5000)]
    rows += [
        (8, "token=a.token= 0123456789xyz"),
        (9, "token=0123456789x token=0123456789xy"),
    ]
    findings = find_secrets(
        documents(spark, [(*row, None) for row in rows], "source string")
    ).collect()
    spans = [
        (
            row.doc_id,
            [(s.kind, s.start, s.stop) for s in row.secrets if s.kind != "opaque"],
        )
        for row in findings
    ]
    assert sort_rows(spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def owned(spark):
    rows = [(i, f"see {HEX}", f"owner{i}/docs", 20) for i in range(3)]
    rows += [
        (
            10 + i,
            f'token = "{OTHER_HEX}" é {HIGH_ENTROPY_TOKEN}.',
            f"solo/repo{i % 3}",
            0,
        )
        for i in range(5)
    ]
    rows += [
        (20, ACCESS, "one", 18),
        (21, ACCESS, None, 18),
        (22, "secret=your_secret_here", "one", 23),
    ]
    rows += [(30 + i, HIGH_ENTROPY_TOKEN[::-1], f"owner{i}", 27) for i in range(3)]
    return documents(
        spark,
        [*rows, (40, None, None, None), (None, "clean", "one", 99)],
        "source string, n_chars long",
    )


def test_verdicts_depend_on_distinct_owners_not_occurrences(spark, as_if_large):
    findings = {
        row.doc_id: [
            (s.kind, s.n_repositories, s.n_owners, s.verdict) for s in row.secrets
        ]
        for row in find_secrets(owned(spark)).collect()
    }
    assert findings[0] == [("hex", 3, 3, "example")]
    assert findings[10] == [
        ("assign", 3, 1, "live"),
        ("hex", 3, 1, "live"),
        ("opaque", 3, 1, "live"),
    ]
    assert findings[20] == [("access", 2, 2, "uncertain")]
    assert findings[22] == [("assign", 1, 1, "uncertain")]
    assert findings[30] == findings[40] == []


def test_ownership_columns_are_configurable(spark):
    row = (
        find_secrets(owned(spark), OwnershipConfig(repository="doc_id", owner="source"))
        .filter("doc_id = 10")
        .first()
    )
    assert [(s.n_repositories, s.n_owners, s.verdict) for s in row.secrets] == [
        (5, 3, "example")
    ] * 2


def test_redaction_masks_only_secret_values(spark):
    docs = owned(spark)
    redacted_df = redact_secrets(docs)
    texts = {row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()}
    assert redacted_df.dtypes == docs.dtypes and len(texts) == docs.count()
    assert texts[10] == ('token = "<SECRET>" é <SECRET>.', 30)
    assert texts[21] == ("<SECRET>", 8)
    assert [texts[0], texts[40], texts[None]] == [
        (f"see {HEX}", 20),
        (None, None),
        ("clean", 99),
    ]


def test_empty_table(spark):
    docs = documents(spark, [], "source string")
    assert find_secrets(docs).count() == redact_secrets(docs).count() == 0


def test_query_matches_regex_reference(spark, medium_dir):
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = reference_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    actual = collect_sorted(
        secret_findings(spark, medium_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == sort_rows(expected)


def test_redacts_large_credential_dump_with_multibyte_characters(spark):
    # These credentials are fake.
    dump = "".join(f"语言 🙂 token={i:016x} é\n" for i in range(50_000))
    [row] = redact_secrets(
        documents(spark, [(1, dump)]), OwnershipConfig("'repository'", "'owner'")
    ).collect()
    assert row.text.splitlines() == ["语言 🙂 token=<SECRET> é"] * 50_000
