"""Tests for near-duplicate detection and the underlying sketches and connected components."""

import random
from itertools import pairwise

import numpy as np
import pytest

from metersift.llm import odd_sketch, queries
from metersift.llm.components import connected_components
from metersift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from metersift.runtime import create_small_dataframe, temporary_tables
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, replace_random_words, generate_text
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities(similarity):
    rng = np.random.default_rng(0)
    n_exclusive = round(500 * (1 - similarity))
    unions = rng.integers(2**64, size=(300, 1000), dtype=np.uint64)
    left, right = (
        odd_sketch.odd_sketches(odd_sketch.minhash(sets))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = odd_sketch.estimate_similarity(left, right)
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() < 1.3 * np.sqrt(
        similarity * (1 - similarity) / odd_sketch.NUM_PERMUTATIONS
    )
    assert (
        estimates.min()
        >= odd_sketch.compute_estimate_cutoff(similarity, 1e-6)
        > similarity - 0.2
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_lsh_bands_meet_false_negative_rate_bound(threshold):
    n_bands, rows_per_band = odd_sketch.choose_bands(threshold, 1e-6)
    assert (
        n_bands * rows_per_band <= odd_sketch.NUM_PERMUTATIONS
        and (1 - threshold**rows_per_band) ** n_bands <= 1e-6
    )


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(20)),
        *pairwise(rng.sample(range(100, 120), 20)),
        *((299, n) for n in range(200, 300)),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    with temporary_tables(spark, "test") as store:
        actual = connected_components(
            create_small_dataframe(spark, [*edges, (1, None)], "a long, b long"), store
        ).collect()
    assert_same_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_clusters_spanning_many_blocks_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_text("crowd", 150)
    edit_chain = [generate_text("chain", 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 1000 + step, 3))
    distant_variants = [replace_random_words(original, n, 5) for n in range(20)]
    texts = [
        replace_random_words(original, 100 + n, rng.randrange(6)) for n in range(80)
    ] + edit_chain
    texts += [
        *distant_variants,
        *(
            replace_random_words(text, 2000 + n, 3)
            for n, text in enumerate(distant_variants)
        ),
    ]
    at_threshold = [f"w{n}" for n in range(22)]
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:19]),
        " ".join(at_threshold[4:]),
    ]
    texts += [
        "One TWO",
        "one\ttwo",
        "two one",
        "É",
        "é",
        "",
        None,
        "",
        *(generate_text(n, 40) for n in range(20)),
    ]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))

    groups = brute_force.near_duplicate_components(docs, 3, 0.85)
    expected = [
        (n, len(brute_force.shingles(text, 3)), groups[n], groups[n] == n)
        for n, text in docs
    ]
    assert_same_rows(
        find_near_duplicates(
            make_corpus(spark, docs), SimilarityConfig(3, 0.85, block_size=6)
        ).collect(),
        expected,
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_dedup(spark, sample_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduped_df.collect(), {row for row in odd_docs.collect() if row.doc_id != 2}
    )
    assert find_near_duplicates(no_docs).collect() == []
