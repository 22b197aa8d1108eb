"""Document quality scoring by weak supervision, using only DataFrame and SQL functions.

Each rule is a labelling function that votes positive, votes negative or abstains. Expectation-maximisation estimates
each rule's accuracy from the agreement between rules, and a document is kept if its posterior probability of being
good meets a threshold. Unlike a filter where all rules must pass, one unreliable negative vote does not drop it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from metersift.functions.sql import alias_expressions, double
from metersift.llm.corpus import (
    KEY,
    WHITESPACE_CHARS,
    with_document_key,
    with_chained_columns,
    split_words,
)
from metersift.llm.label_model import AccuracyModel, fit_accuracies
from metersift.runtime import materialize

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with is in it for on as was
    der die das und den von zu mit ist des sich auf nicht ein eine
    le la les de et un une du est que pour dans qui pas sur
    el los las y en del se por con para una su al es no
""".split()

# Counts over ``text``, ``_words``, ``_lines`` (non-blank lines) and ``_marks`` (text minus letters and whitespace).
COUNTS = {
    "n_words": "size(_words)",
    "word_chars": "length(concat_ws('', _words))",
    "n_symbols": "regexp_count(_marks, '[#*$%&|<>]')",
    "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
    "n_repeat_words": "size(array_distinct(flatten(transform(_repeats, start -> sequence(start, start + 2)))))",
    "n_lines": "size(_lines)",
    "n_closed_lines": r"""size(filter(_lines, line -> right(rtrim(' \t\r', line), 1) RLIKE '[.!?…"”»)。！？]'))""",
    "n_distinct_words": "size(_vocabulary)",
    "n_stop_words": f"size(array_intersect(_vocabulary, array({', '.join(map(repr, STOP_WORDS))})))",
    "n_letterless_words": r"regexp_count(concat(' ', text), r'\s[^\s\p{L}]++(?!\S)')",
    "n_marks": "length(_marks)",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_exclamations": "regexp_count(_marks, '!')",
}

# Documents that are too short to score or mostly repetition are rejected regardless of the votes.
FAILS_BASE_FILTER = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A SQL ``measure`` over ``COUNTS`` with conditions for a positive or negative vote. Abstains if neither holds."""

    name: str
    measure: str
    approves: str
    objects: str

    @property
    def vote(self) -> str:
        """SQL expression for the vote: 1 (positive), -1 (negative) or 0 (abstain). A null measure gives 0."""
        return f"CASE WHEN {self.measure} {self.objects} THEN -1 WHEN {self.measure} {self.approves} THEN 1 ELSE 0 END"


# Most thresholds for negative votes come from Rae et al. (2021) and Penedo et al. (2024).
RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "< 0.02", "> 0.1"),
    QualityRule("marks", "try_divide(n_marks, word_chars)", "< 0.06", "> 0.25"),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", "< 0.05", "> 0.2"
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 4 AND 7",
        "NOT BETWEEN 3 AND 10",
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", "< 0.1", "> 0.3"),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "< 0.02", "> 0.2"
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", "< 0.1", "> 0.5"
    ),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "= 0", "> 0.3"),
    QualityRule("variety", "try_divide(n_distinct_words, sqrt(n_words))", "> 6", "< 3"),
    QualityRule("stop_words", "n_stop_words", ">= 6", "< 2"),
    QualityRule(
        "closed_lines", "try_divide(n_closed_lines, n_lines)", "> 0.9", "< 0.12"
    ),
)


def _adjacent_duplicates_expr(array: str, key_template: str) -> str:
    """Build SQL that keeps the elements of a sorted array whose key, given by ``key_template``, equals a neighbour's."""
    key, prev_key, next_key = (
        key_template.format(x)
        for x in ("x", f"get({array}, i - 1)", f"get({array}, i + 1)")
    )
    return f"filter({array}, (x, i) -> {key} <=> {prev_key} OR {key} <=> {next_key})"


def text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``KEY`` and ``COUNTS`` for each full text, in O(n log n) per text and without a shuffle."""
    trigram = "_words[start], _words[start + 1], _words[start + 2]"
    starts = "slice(sequence(0, size(_words)), 1, greatest(size(_words) - 2, 0))"
    # Sort bigints packing each trigram's hash (high bits) and start (low bits), so few need a string comparison.
    candidate_starts = f"transform({_adjacent_duplicates_expr('_hashed', 'shiftright({}, 32)')}, x -> int(x & {2**32 - 1}))"
    steps = {
        "_words": split_words("text"),
        "_hashed": f"sort_array(transform({starts}, start -> shiftleft(bigint(hash({trigram})), 32) + start))",
        "_windows": f"sort_array(transform({candidate_starts}, start -> struct(concat_ws(' ', {trigram}) AS phrase, start)))",
        "_repeats": f"{_adjacent_duplicates_expr('_windows', '{}.phrase')}.start",
        "_vocabulary": "array_distinct(_words)",
        "_lines": rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
        "_marks": rf"concat_ws('', regexp_extract_all(text, r'[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]+', 0))",
    }
    count_exprs = alias_expressions(
        {name: f"bigint({expr})" for name, expr in COUNTS.items()}
    )
    return with_chained_columns(with_document_key(docs), steps).selectExpr(
        "doc_id", *KEY, *count_exprs
    )


def fit_rules(counts: DataFrame, rules: Sequence[QualityRule] = RULES) -> AccuracyModel:
    """Estimate the rules' accuracies from their votes on every row of :func:`text_counts`.

    Collects one count per vote pattern to the driver, so at most ``3 ** len(rules)`` rows.
    """
    votes = counts.selectExpr(
        f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    )
    patterns = sorted(votes.groupBy("votes").count().collect())
    return fit_accuracies(
        np.array([row.votes for row in patterns]).reshape(-1, len(rules)),
        np.array([row["count"] for row in patterns]),
    )


def _score_documents(
    docs: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    counts = materialize(text_counts(docs), "text_counts")
    intercept, positive_weights, negative_weights = fit_rules(counts, rules).weights()
    weighted_votes = " + ".join(
        f"CASE {rule.vote} WHEN 1 THEN {double(positive_weight)} WHEN -1 THEN {double(negative_weight)} ELSE 0 END"
        for rule, positive_weight, negative_weight in zip(
            rules, positive_weights, negative_weights, strict=True
        )
    )
    failed_rules = ", ".join(
        f"IF({rule.vote} < 0, {rule.name!r}, NULL)" for rule in rules
    )
    probability = f"1 / (1 + exp(-({double(intercept)} + {weighted_votes})))"
    return counts.selectExpr(
        "*",
        f"{FAILS_BASE_FILTER} AS base_failed",
        f"NOT ({FAILS_BASE_FILTER}) AND {probability} >= {double(min_probability)} AS kept",
        f"{probability} AS quality_probability",
        f"array_compact(array({failed_rules})) AS objections",
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``COUNTS``, ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` per row.

    ``base_failed`` is true for texts matching ``FAILS_BASE_FILTER``, including null and empty ones. Other texts are
    kept if their probability is at least ``min_probability``. ``doc_id`` does not affect the score, and duplicate
    rows each count when fitting the model.
    """
    return _score_documents(docs, rules, min_probability).drop(*KEY)


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`assess_quality` marks as ``kept``, unchanged."""
    rejected = _score_documents(docs, rules, min_probability).filter("NOT kept")
    return (
        with_document_key(docs)
        .join(rejected.select(KEY), KEY, "left_anti")
        .select("_row.*")
    )
