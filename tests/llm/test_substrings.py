"""Tests for substring deduplication."""

import math
import random

import pytest

from metersift.llm import queries
from metersift.llm.batches import hash_words
from metersift.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
)


def assert_equals_brute_force(deduped_df, docs, window):
    docs_nulls_last = [
        (math.inf if doc_id is None else doc_id, text) for doc_id, text in docs
    ]
    remaining_words = brute_force.remove_duplicate_windows(docs_nulls_last, window)
    expected = [
        (doc_id, len(words), words)
        for (doc_id, _), words in zip(docs, remaining_words, strict=True)
    ]
    actual = [
        (row.doc_id, row.n_words - row.n_removed, brute_force.tokenize(row.text))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_hashes_match_iff_words_are_equal():
    words = [
        stem * n + suffix
        for n in range(45)
        for stem in (b"a", b"\0")
        for suffix in (b"b", b"c")
    ][2:]
    hashes, offsets = hash_words([b" ".join(words), b"", b"\n\t".join(words) + b"\r"])
    assert list(offsets) == [0, len(words), len(words), 2 * len(words)]
    assert list(hashes[: len(words)]) == list(hashes[len(words) :]) and len(
        set(hashes)
    ) == len(words)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_across_repeat_lengths_and_alignments(spark, window):
    rng = random.Random(window)
    docs = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(5 * window))))
        for n in rng.sample(range(999), 150)
    ]
    assert_equals_brute_force(
        remove_repeated_passages(make_corpus(spark, docs), window, shard_bytes=900),
        docs,
        window,
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = generate_text("passage", 60)
    docs = [
        (n, f"{generate_text(n, n)} own{n}\n\n{passage}  end{n}\tof it")
        for n in range(1, 40)
    ]
    deduped_df = remove_repeated_passages(make_corpus(spark, docs))
    rows_by_id = collect_by_key(deduped_df, "doc_id")
    assert rows_by_id.pop(1).text == docs[0][1]
    for n, row in rows_by_id.items():
        assert (row.repeats, row.text) == (
            [(n + 1, n + 61)],
            f"{generate_text(n, n)} own{n}\n\nend{n}\tof it",
        )
    assert get_physical_plan(deduped_df).count("ReusedExchange") == 2


def test_query_matches_reference_sql(spark, sample_dir):
    sql = queries.SUBSTRING_DEDUP_SQL
    assert_matches_sql(queries.substring_dedup(spark, sample_dir), sql, sample_dir)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_equals_brute_force(
        remove_repeated_passages(odd_docs, 13), EDGE_CASE_DOCS, 13
    )
    assert remove_repeated_passages(no_docs).collect() == []
