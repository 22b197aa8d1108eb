"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random

from metersift.llm import queries
from metersift.llm.secret_scan import scan_secrets
from metersift.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS
from tests.support import assert_same_rows, collect_by_key

TEXT_FRAGMENTS = [
    *(
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ),
    *("abc", "AKIA", "Q7W8E9R0", "0a1b2c3d4e5f", "f" * 23),
]


def test_base_spans_match_brute_force(spark, sample_docs, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(500)] + [
        "token:token:abcdefg",
        None,
    ]
    texts += [text for _, text in sample_docs]
    rows = [(doc_id, text, None, "web") for doc_id, text in enumerate(texts)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    rows_by_id = collect_by_key(queries.secret_scan(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        spans, row = brute_force.find_base_secret_spans(text), rows_by_id[doc_id]
        assert (row.spans, row.base_sha256) == (
            ",".join(spans),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        for kind in brute_force.BASE_SECRET_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert all(
        any(row[f"n_{kind}"] for row in rows_by_id.values())
        for kind in brute_force.BASE_SECRET_PATTERNS
    )


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    example_token = "npm_madeUp0ForTheManual9x8y7z"
    leaked_token = "npm_madeUp1ThatLeakedQ4w5e6r"
    rows = [
        (n, f"{example_token} token=k3Jd8sLq2", f"owner {n}", "main") for n in range(3)
    ]
    rows += [(n, f"see {leaked_token}", None, f"fork {n % 5}") for n in range(10, 30)]
    rows += [(40, "password: changeme1 ftp://me:q8Zr5tWx@host", "owner 1", None)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, `the.owner` string, repository string"
    )
    secrets = {
        doc_id: [(s.kind, s.n_owners, s.n_repositories, s.verdict) for s in row.secrets]
        for doc_id, row in collect_by_key(
            scan_secrets(docs_df, "the.owner", "repository"), "doc_id"
        ).items()
    }
    assert secrets[0] == [("assign", 3, 3, "example")]
    assert secrets[10] == secrets[29] == [("vendor", 1, 5, "live")]
    assert secrets[40] == [("assign", 1, 1, "placeholder"), ("url", 1, 1, "live")]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    with_secret_df = odd_docs.replace("", "x" * 200_000 + " " + "a1" * 12)
    actual = (
        scan_secrets(with_secret_df.union(with_secret_df), "source", "lang")
        .selectExpr("doc_id", "secrets.start")
        .collect()
    )
    assert_same_rows(
        actual,
        2 * [(doc_id, [200_001] * (text == "")) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert scan_secrets(no_docs, "source", "lang").collect() == []
