"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every text. A generative label model estimates their
accuracies and correlations, and combines their votes into a probability. A logistic regression trained on these soft
labels then weights individual terms, which the voters do not distinguish. A score depends only on the text.

Manual labels are optional. They anchor the label model and are used to learn abusive terms missing from the seed
lexicons.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate, array_literal
from metersift.llm.batches import lengths_to_offsets
from metersift.llm.corpus import (
    KEY,
    bounded_sample,
    with_document_key,
    with_chained_columns,
)
from metersift.llm.label_model import DependencyModel, fit_dependencies
from metersift.llm.lexicons import (
    SEED_LEXICONS,
    learn_terms,
    find_term_matches,
    with_vocabulary,
)
from metersift.runtime import materialize, create_small_dataframe, temporary_tables

Lexicons = Mapping[str, Sequence[str]]

# Voters that match a regular expression.
PATTERNS = {
    "name_calling": r"[Yy]ou(?:'re| are) (?:such an?|nothing but|a waste of|a piece of|too (?:dumb|stupid) to)\b",
    "exclusion": r"[Yy]ou(?:r kind| people| don't belong here|r own country)\b",
    "masked_profanity": r"[*#@$](?<=\p{L}.)[*#@$]{0,3}(?:c?k|t|tch|hole)\b",
    "shouting": r"!(?<=[A-Z]{3} [A-Z]{3,20}!)",
}

# Voters based on the number of distinct positions where any lexicon matches.
INTENSITY_RULES = {
    "any_term": "n_hits > 0",
    "several_terms": "n_hits >= 2",
    "many_terms": "n_hits >= 4",
    "frequent_terms": "n_hits >= 2 AND 1500L * n_hits > length(text)",
    "dense_terms": "n_hits >= 2 AND 600L * n_hits > length(text)",
}

# Weight of the label model's estimate for a vote pattern, as a pseudo-count of manual labels.
_PRIOR_LABELS = 2


def _flatten_terms(lexicons: Lexicons) -> list[str]:
    return [term for terms in lexicons.values() for term in terms]


def _voter_names(lexicons: Lexicons) -> list[str]:
    return [*lexicons, *PATTERNS, *INTENSITY_RULES]


def _with_votes(df: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Add ``votes`` (a bitmask with one bit per voter) and ``features`` (indices of fired voters and matched terms)."""
    bounds = lengths_to_offsets([len(terms) for terms in lexicons.values()])
    conditions = [
        *(
            f"exists(hits, hit -> hit.term >= {start} AND hit.term < {end})"
            for start, end in pairwise(bounds)
        ),
        *(f'text RLIKE r"{pattern}"' for pattern in PATTERNS.values()),
        *INTENSITY_RULES.values(),
    ]
    column_exprs = {
        "n_hits": "size(array_distinct(hits.start))",
        "fired": f"array_compact(array({', '.join(f'IF({cond}, {n}, NULL)' for n, cond in enumerate(conditions))}))",
    }
    return with_chained_columns(
        df.withColumn("hits", find_term_matches("text", _flatten_terms(lexicons))),
        column_exprs,
    ).selectExpr(
        *df.columns,
        "aggregate(fired, 0, (bits, voter) -> bits + shiftleft(1, voter)) AS votes",
        f"concat(fired, transform(sort_array(array_distinct(hits.term)), term -> term + {len(conditions)})) AS features",
    )


def _with_posterior(
    votes_df: DataFrame, n_voters: int
) -> tuple[DependencyModel, DataFrame]:
    """Fit the label model on all rows and fill each null ``label`` with its posterior.

    The collected and broadcast data has one row per vote pattern and label: at most ``3 * 2 ** n_voters``.
    """
    counts_df = votes_df.groupBy("votes", F.coalesce("label", F.lit(-1.0))).count()
    bitmasks, labels, counts = (
        np.array(sorted(counts_df.collect()), np.int64).reshape(-1, 3).T
    )
    votes = bitmasks[:, None] >> np.arange(n_voters) & 1
    model = fit_dependencies(votes, counts, np.where(labels < 0, np.nan, labels))
    # Refine each vote pattern's probability with its manual labels, using the model's posterior as the prior.
    _, pattern_idx = np.unique(bitmasks, return_inverse=True)
    n_toxic, n_labelled = (
        np.bincount(pattern_idx, counts * mask)[pattern_idx]
        for mask in (labels == 1, labels >= 0)
    )
    refined = (n_toxic + _PRIOR_LABELS * model.posterior(votes)) / (
        n_labelled + _PRIOR_LABELS
    )
    by_pattern = dict(zip(bitmasks.tolist(), refined.tolist(), strict=True))
    posteriors_df = F.broadcast(
        create_small_dataframe(
            votes_df.sparkSession, by_pattern.items(), "votes int, posterior double"
        )
    )
    return model, votes_df.join(posteriors_df, "votes").withColumn(
        "label", F.coalesce("label", "posterior")
    )


def _learn_lexicons(
    texts: DataFrame, labels: DataFrame, sample_size: int, max_terms: int
) -> Lexicons:
    """Return the seed lexicons plus two learned ones.

    A second pass, using posterior labels, adds more terms and removes spurious ones.
    """

    def build_lexicons(sample_df: DataFrame) -> Lexicons:
        words, stems = learn_terms(sample_df, max_terms)
        seeds = {name: terms.split(", ") for name, terms in SEED_LEXICONS.items()}
        return {**seeds, "learned_words": words, "learned_stems": stems}

    with temporary_tables(texts.sparkSession, "lexicon_sample") as store:
        labels = F.broadcast(
            store(bounded_sample(labels, ["doc_id"], sample_size, "labels"))
        )
        unlabelled_df = bounded_sample(texts, KEY, sample_size, "texts").join(
            labels, "doc_id", "left_anti"
        )
        combined_df = (
            texts.join(labels, "doc_id")
            .dropDuplicates(KEY)
            .unionByName(unlabelled_df, allowMissingColumns=True)
        )
        sample_df = store(with_vocabulary(combined_df))
        initial = build_lexicons(sample_df.filter("label IS NOT NULL"))
        return build_lexicons(
            _with_posterior(
                store(_with_votes(sample_df, initial).drop("text")),
                len(_voter_names(initial)),
            )[1]
        )


def _fit_classifier(
    labelled_df: DataFrame, n_features: int
) -> tuple[float, list[float]]:
    """Fit a logistic regression on the soft labels of all rows, first aggregating rows with identical features."""
    label_weights_df = aggregate(
        labelled_df, ["features"], {"toxic": "sum(label)", "clean": "sum(1 - label)"}
    )
    # A small smoothing weight on each label keeps the optimum finite when all rows have the same label.
    train_df = label_weights_df.selectExpr(
        "CAST(features AS array<string>) AS names",
        "stack(2, 1d, toxic + 1e-3, 0d, clean + 1e-3) AS (label, weight)",
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(n) for n in range(n_features)], "names", "features"
    )
    with temporary_tables(labelled_df.sparkSession, "soft_labels") as store:
        train_df = store(
            train_df.repartition(
                labelled_df.sparkSession.sparkContext.defaultParallelism
            )
        )
        if train_df.isEmpty():
            return 0.0, [0.0] * n_features
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        model = estimator.fit(vectorizer.transform(train_df))
    return model.intercept, model.coefficients.toArray().tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the ``lexicons``, the ``label_model`` over the :attr:`voters`, and the linear classifier."""

    lexicons: Lexicons
    label_model: DependencyModel
    intercept: float
    weights: list[float]

    @property
    def voters(self) -> list[str]:
        """The voter names, in the order of the label model's accuracies and correlations."""
        return _voter_names(self.lexicons)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row of any corpus, without a shuffle."""
        return _compute_scores(
            _with_votes(
                with_document_key(docs).select("doc_id", "text"), self.lexicons
            ),
            self,
        )


def _compute_scores(votes_df: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = array_literal(model.weights, "array<double>")
    log_odds = F.aggregate(
        "features", F.lit(model.intercept), lambda acc, idx: acc + F.get(weights, idx)
    )
    return votes_df.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    sample_size: int = 6000,
    max_terms: int = 2000,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``docs`` and return it along with each row's ``doc_id`` and ``score`` from 0 to 1.

    The label model and the classifier are trained on all documents. A null or empty text gets the same score as
    any text on which no voter fires. Rows are not deduplicated.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Other values, null ids and conflicting labels are ignored.
        sample_size: Approximate size of each of the labelled and unlabelled samples used to learn lexicons.
        max_terms: Maximum number of terms to learn.
    """
    texts = with_document_key(docs).select(*KEY, "doc_id", "text")
    labels = (
        docs.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    doc_labels = aggregate(valid_labels, ["doc_id"], {"label": "avg(toxic)"}).filter(
        "label IN (0, 1) AND doc_id IS NOT NULL"
    )

    lexicons = _learn_lexicons(texts, doc_labels, sample_size, max_terms)
    votes_df = materialize(
        _with_votes(texts, lexicons).select("doc_id", "votes", "features"),
        "toxicity_votes",
    )
    label_model, labelled_df = _with_posterior(
        votes_df.join(doc_labels, "doc_id", "left"), len(_voter_names(lexicons))
    )
    classifier = _fit_classifier(
        labelled_df, len(_voter_names(lexicons)) + len(_flatten_terms(lexicons))
    )
    model = ToxicityModel(lexicons, label_model, *classifier)
    return model, _compute_scores(votes_df, model)
