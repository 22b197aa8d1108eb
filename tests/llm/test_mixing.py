"""Tests for data mixing based on soft domain membership."""

import numpy as np
import pytest

from metersift.llm import queries
from metersift.llm.mixing import (
    fit_domain_classifier,
    fit_mixture,
    resample_documents,
    plan_mixture,
)
from metersift.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_text
from tests.support import assert_same_rows, collect_by_key

DOMAINS = ["a", "b", "c"]


def fit_sampling_rates(spark, token_counts, posteriors, targets, **options):
    rows = zip(
        range(len(token_counts)),
        token_counts.tolist(),
        posteriors.tolist(),
        strict=True,
    )
    classified_df = create_small_dataframe(
        spark, rows, "n int, n_tokens long, posterior array<double>"
    ).coalesce(2)
    mixture = fit_mixture(classified_df, DOMAINS, targets, **options)
    return np.array(sorted(classified_df.select("n", mixture.rate()).collect()))[:, 1]


def test_expected_token_counts_match_targets_with_rates_at_both_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 2000)
    posteriors = rng.dirichlet([0.3, 0.1, 0.05], 2000)
    rates = fit_sampling_rates(
        spark,
        token_counts,
        posteriors,
        {"a": 1, "b": 2, "c": 2},
        total_tokens=400_000,
        max_rate=1.5,
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [80_000, 160_000, 160_000], rel=0.01
    )
    assert (rates.min(), rates.max()) == (0, 1.5)


def test_infeasible_targets_are_approximated_with_warning(spark):
    token_counts = np.array([900, 100, 50])
    posteriors = np.eye(3)
    with pytest.warns(UserWarning, match="out of reach"):
        rates = fit_sampling_rates(
            spark,
            token_counts,
            posteriors,
            {"a": 1, "b": 1, "absent": 5},
            total_tokens=900,
        )
    assert rates == pytest.approx([0.5, 4, 0])


def test_bilingual_text_splits_posterior_across_both_domains(spark):
    syllables = {"north": ["ka", "ki", "ko"], "south": ["lu", "le", "la"]}
    training_rows = [
        (generate_text(n, 40, syllables[region]), region)
        for n in range(30)
        for region in syllables
    ]
    classifier = fit_domain_classifier(
        create_small_dataframe(spark, training_rows, "text string, region string"),
        "region",
    )
    north_text, south_text = (
        generate_text("unseen", 40, region_syllables)
        for region_syllables in syllables.values()
    )
    docs_df = make_corpus(
        spark, [(1, north_text), (2, south_text), (3, f"{north_text} {south_text}")]
    )
    rows_by_id = collect_by_key(classifier.classify(docs_df), "doc_id")
    assert (
        rows_by_id[1].posterior[0] > 0.9
        and rows_by_id[2].posterior[1] > 0.9
        and 0.2 < rows_by_id[3].posterior[0] < 0.8
    )


def test_query_matches_target_language_weights(spark, learnable_dir):
    docs_df = spark.read.parquet(f"{learnable_dir}/documents.parquet")
    plan = (
        queries.soft_mixing(spark, learnable_dir)
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    weights = [weight for _, weight in sorted(queries.LANGUAGE_WEIGHTS.items())]
    expected_shares = (
        (plan.rate * plan.n_tokens).to_numpy()
        @ np.stack(plan.posterior)
        / plan.n_tokens.sum()
    )
    sampled_shares = (plan.n_copies * plan.n_tokens).groupby(
        plan.lang
    ).sum() / plan.n_tokens.sum()
    assert len(plan) == docs_df.count() and (plan.domain == plan.lang).mean() > 0.95
    assert expected_shares == pytest.approx(weights, abs=0.002) and list(
        sampled_shares
    ) == pytest.approx(weights, abs=0.05)
    assert ((plan.n_copies - plan.rate).abs() < 1).all()


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    en_classifier, nonblank_rows = fit_domain_classifier(odd_docs, "lang"), []
    for row in odd_docs.collect():
        nonblank_rows += [row] * bool(brute_force.tokenize(row.text))
    n_tokens = sum(len(brute_force.tokenize(row.text)) for row in nonblank_rows)
    assert_same_rows(
        resample_documents(
            odd_docs, en_classifier, {"en": 1}, total_tokens=2 * n_tokens
        ).collect(),
        2 * nonblank_rows,
    )

    empty_classifier = fit_domain_classifier(no_docs, "lang")
    assert_same_rows(
        resample_documents(odd_docs, empty_classifier, {"en": 1}).collect(),
        nonblank_rows,
    )
    assert {
        row.domain
        for row in plan_mixture(odd_docs, empty_classifier, {"en": 1}).collect()
    } == {None}
    assert plan_mixture(no_docs, en_classifier, {"en": 1}).collect() == []
