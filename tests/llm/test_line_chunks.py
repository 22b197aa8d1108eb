"""Tests for line deduplication using content-defined chunking."""

from collections import defaultdict

from metersift.llm import queries
from metersift.llm.line_chunks import dedup_lines, line_chunks, remove_repeated_lines
from metersift.runtime import configured
from tests.llm import brute_force
from tests.llm.corpora import ARTICLE, make_corpus, generate_lines
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


def get_chunks(docs_df):
    chunks = defaultdict(list)
    for doc_id, _, content in sorted(line_chunks(docs_df).collect()):
        chunks[doc_id].append(content)
    return chunks


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    passage = generate_lines("passage", 60)
    docs = [
        (shift, "\n".join(generate_lines(shift, shift) + passage)) for shift in range(6)
    ]
    chunks = get_chunks(make_corpus(spark, docs))
    for shift, text in docs:
        assert "\n".join(chunks[shift]) == text and all(
            "\n" in chunk for chunk in chunks[shift]
        )
        assert set(chunks[0][2:]) <= set(chunks[shift])
    assert 15 <= len(chunks[0]) <= 25


def test_query_matches_sequential_dedup(spark, sample_dir, sample_docs):
    seen, expected = set(), []
    for doc_id, chunks in get_chunks(make_corpus(spark, sample_docs)).items():
        kept_lines, removed_lines = [], []
        for chunk in chunks:
            n_nonblank_lines = sum(
                bool(brute_force.tokenize(line)) for line in chunk.split("\n")
            )
            (
                removed_lines if chunk in seen and n_nonblank_lines >= 2 else kept_lines
            ).extend(chunk.split("\n"))
            seen.add(chunk)
        expected.append(
            (
                doc_id,
                len(kept_lines) + len(removed_lines),
                len(removed_lines),
                "\n".join(kept_lines),
            )
        )
    assert_same_rows(queries.line_dedup(spark, sample_dir).collect(), expected)
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_deduplicates_shared_passages_but_keeps_single_shared_lines(spark):
    passage = generate_lines("passage", 40)
    docs = [
        (
            n,
            "\n".join(
                [
                    "Heading",
                    *generate_lines(n, n + 1),
                    *passage,
                    *generate_lines(-n - 1, 2),
                ]
            ),
        )
        for n in range(30)
    ]
    docs += [(50, "Heading"), (51, "Heading"), (52, "Heading\n\n"), (53, "Heading\n\n")]
    docs += [(60, "\n".join(2 * generate_lines("twice", 30)))]
    docs_df = make_corpus(spark, docs).selectExpr("*", "length(text) AS n_chars")
    rows_by_id = collect_by_key(remove_repeated_lines(docs_df), "doc_id")
    for doc_id, text in docs:
        kept_lines = rows_by_id[doc_id].text.split("\n")
        assert rows_by_id[doc_id].n_chars == len(rows_by_id[doc_id].text)
        assert set(text.split("\n")) - set(passage) <= set(kept_lines)
        assert (
            len(set(passage) & set(kept_lines)) == 40
            if doc_id == 0
            else len(set(passage) & set(kept_lines)) < 12
        )
    assert rows_by_id[60].text.count("\n") < 42


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped_df = remove_repeated_lines(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduped_df.collect(),
        [row for row in odd_docs.collect() if row.text != ARTICLE or row.doc_id == 1],
    )
    assert dedup_lines(no_docs).collect() == []


def test_plan_reuses_exchange_and_has_no_python_udfs(spark, odd_docs):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = remove_repeated_lines(odd_docs)
        deduped_df.collect()
    assert "ReusedExchange" in get_physical_plan(
        deduped_df
    ) and "Python" not in get_physical_plan(deduped_df)
