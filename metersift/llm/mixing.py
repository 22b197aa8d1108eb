"""Resamples a corpus to target domain proportions, where a document may belong to several domains.

A classifier trained on a labelled table gives document ``i`` a posterior ``p[i, d]`` for each domain. Sampled at
rate ``r[i]``, it contributes ``r[i] * tokens[i] * p[i, d]`` expected tokens to domain ``d``. Projected gradient descent
minimises the squared distance between these totals and the targets, with rates bounded by 0 and a maximum. Nesterov
momentum speeds up convergence when domains overlap or many rates are at a bound.

A document's gradient is the dot product of its posterior and the domain residuals, so its rate can be recomputed from
its posterior and the residual history. Rates are therefore never stored or collected: each step is one distributed
sum, and task retries produce the same rates.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metersift.functions.draws import uniform
from metersift.functions.sql import array_literal, quote
from metersift.llm.corpus import (
    KEY,
    bounded_sample,
    with_document_key,
    with_chained_columns,
    split_words,
)
from metersift.runtime import materialize, temporary_tables

NUM_HASH_FEATURES = 1 << 14


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``features`` (L2-normalised hashed term frequencies)."""
    words_df = with_chained_columns(df, {"_words": split_words("text")})
    term_freq_df = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="_words", outputCol="_counts"
    ).transform(words_df)
    normalized_df = Normalizer(inputCol="_counts", outputCol="features").transform(
        term_freq_df
    )
    return normalized_df.selectExpr(
        *df.columns, "bigint(size(_words)) AS n_tokens", "features"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression over ``domains``. ``model`` is None if there are fewer than two domains."""

    domains: list[str]
    model: LogisticRegressionModel | None

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and the per-domain ``posterior``. The ``text`` column must not contain nulls."""
        features_df = _with_features(df)
        if self.model is None:
            posterior = array_literal([1.0] * len(self.domains), "array<double>")
        else:
            features_df = self.model.transform(features_df)
            posterior = vector_to_array("probability")
        return features_df.select(*df.columns, "n_tokens", posterior.alias("posterior"))


def fit_domain_classifier(
    labelled_df: DataFrame, label_col: str, max_rows: int = 10_000
) -> DomainClassifier:
    """Train a classifier to predict ``label_col`` from ``text`` on about ``max_rows`` distinct rows that have both."""
    valid_df = labelled_df.selectExpr(
        "text", f"string({quote(label_col)}) AS domain"
    ).filter("domain IS NOT NULL")
    with temporary_tables(labelled_df.sparkSession, "domain_sample") as store:
        sample_df = bounded_sample(
            valid_df, ["text", "domain"], max_rows, "domains"
        ).filter("text != ''")
        train_df = store(_with_features(sample_df).select("domain", "features"))
        domains = sorted(
            row.domain for row in train_df.select("domain").distinct().collect()
        )
        if len(domains) < 2:
            return DomainClassifier(domains, None)
        label_idx = (
            F.array_position(array_literal(domains, "array<string>"), F.col("domain"))
            - 1
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=25
        )
        return DomainClassifier(
            domains, estimator.fit(train_df.withColumn("label", label_idx))
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates.

    Attributes:
        target_tokens, expected_tokens: Token counts per classifier domain, as requested and under the fitted rates.
        start_rate, max_rate, steps: The initial rate, its upper bound, and each gradient step's momentum and residuals.
    """

    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    start_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rate(self) -> Column:
        """Return the sampling rate of each classified row. Documents with no tokens get rate 0."""
        start_rate = self.start_rate
        max_rate = self.max_rate
        steps = self.steps

        @F.arrow_udf("double")
        def compute_rates(posteriors: pa.Array) -> pa.Array:
            posterior_matrix = (
                posteriors.flatten().to_numpy().reshape(len(posteriors), -1)
            )
            prev_rates = rates = np.full(len(posteriors), start_rate)
            for momentum, residuals in steps:
                lookahead = rates + momentum * (rates - prev_rates)
                prev_rates = rates
                rates = np.clip(lookahead - posterior_matrix @ residuals, 0, max_rate)
            return pa.array(rates)

        return F.when(
            F.col("n_tokens") > 0,
            compute_rates("posterior") if steps else F.lit(start_rate),
        ).otherwise(0.0)

    def draw(self, classified_df: DataFrame) -> DataFrame:
        """Add ``rate`` and ``n_copies``, an unbiased stochastic rounding of the rate seeded by the document key."""
        n_copies_expr = f"int(floor(rate + {uniform(KEY, 'mixing')})) AS n_copies"
        return classified_df.withColumn("rate", self.rate()).selectExpr(
            "*", n_copies_expr
        )


def _expected_domain_tokens(
    classified_df: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted_df = classified_df.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    return np.array(
        weighted_df.selectExpr(
            *(f"coalesce(sum(tokens * posterior[{d}]), 0)" for d in range(n_domains))
        ).first()
    )


def fit_mixture(
    classified_df: DataFrame,
    domains: list[str],
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates from each row's ``n_tokens`` and ``posterior`` over ``domains``.

    If the targets are infeasible, warn and return the closest achievable mixture.

    Args:
        targets: Weight per domain. Missing domains default to 0 and unknown domains are ignored. If no domain
            has a positive weight, every document is sampled exactly once.
        total_tokens: Target size of the mixture. Defaults to the size of the corpus.
        max_rate: Maximum number of copies per document. Set to 1 to disable upsampling.
        tolerance: Stop once two consecutive steps change no domain total by more than this fraction of the mixture.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("Target weights cannot be negative")
    weights = np.array([targets.get(domain, 0.0) for domain in domains], float)
    corpus_tokens = (
        _expected_domain_tokens(classified_df, F.lit(1.0), len(domains))
        if domains
        else weights
    )
    if not weights.any() or not corpus_tokens.any():
        return Mixture(corpus_tokens, corpus_tokens, 1.0, max_rate)
    target_tokens = (
        (corpus_tokens.sum() if total_tokens is None else total_tokens)
        * weights
        / weights.sum()
    )
    start_rate = float(min(target_tokens.sum() / corpus_tokens.sum(), max_rate))
    mixture = Mixture(target_tokens, start_rate * corpus_tokens, start_rate, max_rate)
    prev_tokens = start_rate * corpus_tokens
    steps_since_restart = 0
    for _ in range(max_steps):
        current_tokens = mixture.expected_tokens
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        # Scaling residuals by each domain's token count bounds the curvature by 1, so a step size of 1 is safe.
        residuals = (
            current_tokens + momentum * (current_tokens - prev_tokens) - target_tokens
        ) / np.maximum(corpus_tokens, 1)
        mixture = replace(mixture, steps=(*mixture.steps, (momentum, residuals)))
        mixture = replace(
            mixture,
            expected_tokens=_expected_domain_tokens(
                classified_df, mixture.rate(), len(domains)
            ),
        )
        delta = mixture.expected_tokens - current_tokens
        if (
            np.abs([delta, current_tokens - prev_tokens]).max()
            <= tolerance * target_tokens.sum()
        ):
            break
        prev_tokens = current_tokens
        steps_since_restart = steps_since_restart + 1 if residuals @ delta < 0 else 0
    if (
        np.abs(mixture.expected_tokens - target_tokens).max()
        > 0.01 * target_tokens.sum()
    ):
        achieved_tokens = dict(
            zip(domains, mixture.expected_tokens.round().tolist(), strict=True)
        )
        warnings.warn(
            f"The targets are out of reach; the closest mixture has these tokens: {achieved_tokens}",
            stacklevel=2,
        )
    return mixture


def _classify_documents(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    return classifier.classify(with_document_key(docs)).select(
        "doc_id", *KEY, "n_tokens", "posterior"
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    **options,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, predicted ``domain``, ``posterior``, ``rate`` and ``n_copies`` for every row.

    ``options`` are passed to :func:`fit_mixture`. Null and empty texts get rate 0. Duplicate rows each count towards
    the totals and receive the same number of copies.
    """
    classified_df = materialize(_classify_documents(docs, classifier), "posteriors")
    plan_df = fit_mixture(classified_df, classifier.domains, targets, **options).draw(
        classified_df
    )
    domain_idx = F.expr("int(array_position(posterior, array_max(posterior))) - 1")
    domain = F.get(
        array_literal(classifier.domains, "array<string>"), domain_idx
    ).alias("domain")
    return plan_df.select("doc_id", "n_tokens", domain, "posterior", "rate", "n_copies")


def resample_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    **options,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``n_copies`` times as computed by :func:`plan_mixture`.

    Documents are classified a second time when producing the output, to avoid shuffling their text.
    """
    with temporary_tables(docs.sparkSession, "posteriors") as store:
        mixture = fit_mixture(
            store(_classify_documents(docs, classifier)),
            classifier.domains,
            targets,
            **options,
        )
    plan_df = mixture.draw(classifier.classify(with_document_key(docs)))
    return plan_df.selectExpr("_row", "explode(array_repeat(0, n_copies))").select(
        "_row.*"
    )
