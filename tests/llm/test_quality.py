"""Tests for the document quality rules."""

import random

from metersift.llm import queries
from metersift.llm.quality import assess_quality, filter_quality, text_counts
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, generate_text
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_counts_match_brute_force(spark, sample_docs):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        " ",
        "\x1c",
    ]
    docs = (
        [(1000 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
        + sample_docs
        + EDGE_CASE_DOCS
    )
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs]
    assessed_df = assess_quality(make_corpus(spark, docs))
    assert_same_rows(assessed_df.select(BASE_COLUMNS).collect(), expected)
    for row in assessed_df.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_predictions_agree_with_held_out_labels(spark, learnable_dir):
    labels_df = spark.read.parquet(f"{learnable_dir}/labels.parquet")
    result = (
        queries.quality_votes(spark, learnable_dir)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert result.kept[result.quality == 1].mean() > 0.99
    assert result.kept[result.quality == 0].mean() < 0.05


def test_keeps_document_with_one_negative_vote_in_clean_corpus(spark):
    docs = [(n, generate_text(n, 200)) for n in range(60)] + [
        (60, generate_text(60, 200).rstrip("."))
    ]
    rows_by_id = collect_by_key(assess_quality(make_corpus(spark, docs)), "doc_id")
    assert rows_by_id[60].objections == ["closed_lines"] and all(
        row.kept for row in rows_by_id.values()
    )


def test_filter_returns_passing_edge_case_rows_unchanged(odd_docs, no_docs):
    filtered_df = filter_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        filtered_df.collect(),
        [
            row
            for row in odd_docs.collect()
            if len(brute_force.tokenize(row.text)) >= 50
        ],
    )
    assert filter_quality(no_docs).collect() == []


def test_text_counts_plan_has_no_python_udfs_or_shuffle(odd_docs):
    plan = get_physical_plan(text_counts(odd_docs))
    assert not [
        keyword for keyword in ("Python", "Arrow", "Exchange") if keyword in plan
    ]
