"""Abusive-language lexicons: curated seed lists, term learning from labelled data, and term matching.

A term is a lowercase word or phrase. A term ending in ``*`` is a stem and matches any word with that prefix.
"""

import math
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate, double
from metersift.llm.corpus import KEY, with_chained_columns
from metersift.runtime import temporary_tables

# Common abusive terms by category. The last list covers French, German and Spanish.
SEED_LEXICONS = {
    "insults": "idiot*, moron*, stupid*, imbecile*, cretin*, dumb, dumbass, loser, losers, clown, fool, jerk, halfwit",
    "contempt": "scum*, trash, garbage, filth, vermin, parasite, subhuman, worthless, pathetic, disgusting, vile",
    "profanity": "fuck*, motherfuck*, shit, shitty, bullshit, asshole*, bitch*, bastard*, dickhead*, wanker*, slut*",
    "threats": "kill you, kill yourself, hope you die, deserve to die, go to hell, rot in hell, drop dead, shut up",
    "foreign": "connard*, salope*, abruti*, crétin*, arschloch*, wichser*, vollidiot*, gilipollas, pendejo*, imbécil*",
}

STEM_LENGTHS = (4, 5, 6, 7)

# Caps the total word weight per document, so that one long text cannot make its whole language look toxic.
_WORDS_PER_DOCUMENT = 300

_SEED_PATTERN = (
    f"^(?:{', '.join(SEED_LEXICONS.values()).replace(', ', '|').replace('*', '.*')})$"
)


def find_term_matches(text_col: str, terms: Sequence[str]) -> Column:
    """Return the ``start`` offset and ``term`` index of every case-insensitive match in the full text."""

    @F.arrow_udf("array<struct<start: int, term: int>>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term_idx, term in enumerate(terms):
            keyword = term.removesuffix("*")
            automaton.add_word(
                keyword,
                [
                    *automaton.get(keyword, []),
                    (term_idx, len(keyword), term.endswith("*")),
                ],
            )
        automaton.make_automaton()

        def find_matches(text: str) -> list[tuple[int, int]]:
            padded = f" {text.lower()} "
            return [
                (end_idx - length, term_idx)
                for end_idx, entries in automaton.iter(padded)
                for term_idx, length, is_stem in entries
                if not padded[end_idx - length].isalpha()
                and (is_stem or not padded[end_idx + 1].isalpha())
            ]

        result_type = pa.list_(pa.struct({"start": pa.int32(), "term": pa.int32()}))
        for texts in batches:
            yield pa.array([find_matches(text.as_py()) for text in texts], result_type)

    return match_terms(text_col)


def with_vocabulary(sample_df: DataFrame) -> DataFrame:
    """Add ``vocabulary`` (the text's distinct words) and ``marks`` (four MinHash values to detect near duplicates)."""
    column_exprs = {
        "_words": r"regexp_extract_all(lower(text), r'\p{L}+', 0)",
        "_phrases": "transform(_words, (word, i) -> xxhash64(word, get(_words, i + 1), get(_words, i + 2)))",
    }
    permutations_expr = (
        "array(_phrases, transform(_phrases, phrase -> xxhash64(phrase)))"
    )
    minhash_expr = f"flatten(transform({permutations_expr}, hashes -> array(array_min(hashes), array_max(hashes)))) AS marks"
    return with_chained_columns(sample_df, column_exprs).selectExpr(
        *sample_df.columns, "array_distinct(_words) AS vocabulary", minhash_expr
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Keep one document per near-duplicate cluster, so rare words in heavily copied texts do not look significant."""
    minhashes_df = sample_df.selectExpr(*KEY, "posexplode(marks) AS (number, mark)")
    first_docs_df = aggregate(
        minhashes_df, ["number", "mark"], {"first": "min(struct(_id, _version))"}
    ).select("first.*")
    return sample_df.join(F.broadcast(first_docs_df.groupBy(KEY).count()), KEY).filter(
        "count = size(marks)"
    )


def learn_terms(
    sample_df: DataFrame, max_terms: int, min_precision: float = 0.6
) -> tuple[list[str], list[str]]:
    """Learn up to ``max_terms`` non-seed words and stems that predict toxicity, highest log-likelihood ratio first.

    At least ``min_precision`` of a term's occurrences must be toxic, and its lift over the base rate must be
    significant after correcting for multiple comparisons.

    Args:
        sample_df: A bounded sample from :func:`with_vocabulary`, with ``KEY`` and a ``label`` between 0 and 1.
    """
    weight_expr = f"{_WORDS_PER_DOCUMENT} / greatest(size(vocabulary), {_WORDS_PER_DOCUMENT}) AS weight"
    occurrences_df = (
        _deduplicate_sample(sample_df)
        .selectExpr("*", weight_expr)
        .selectExpr("explode(vocabulary) AS word", "label", "weight")
    )
    word_counts_df = aggregate(
        occurrences_df,
        ["word"],
        {"uses": "sum(weight)", "toxic": "sum(weight * label)"},
    )
    with temporary_tables(sample_df.sparkSession, "word_counts") as store:
        candidates_df = store(word_counts_df).filter(
            ~F.col("word").rlike(_SEED_PATTERN)
        )
        n_words, base_rate = candidates_df.selectExpr(
            "count(*)", "sum(toxic) / sum(uses)"
        ).first()
        if not base_rate or base_rate >= min_precision:
            return [], []
        stems = ", ".join(
            f"IF(length(word) >= {n}, concat(left(word, {n}), '*'), NULL)"
            for n in STEM_LENGTHS
        )
        terms_df = candidates_df.selectExpr(
            f"explode(array_compact(array(word, {stems}))) AS term", "uses", "toxic"
        )
        term_stats_df = aggregate(
            terms_df,
            ["term"],
            {"n": "sum(uses)", "p": "sum(toxic) / sum(uses)", "forms": "count(*)"},
        )
        llr_expr = f"n * (p * ln(p / {double(base_rate)}) + coalesce((1 - p) * ln((1 - p) / {double(1 - base_rate)}), 0))"
        significant_df = term_stats_df.selectExpr(
            "*", f"round({llr_expr}, 6) AS surprise"
        ).filter(
            f"p >= {min_precision} AND surprise >= {math.log(n_words)} AND (forms > 1 OR NOT endswith(term, '*'))"
        )
        top_terms = [
            row.term
            for row in significant_df.orderBy(F.desc("surprise"), F.desc("term"))
            .limit(max_terms)
            .collect()
        ]

    stems = []
    for stem in (term[:-1] for term in top_terms if term.endswith("*")):
        if not any(
            stem.startswith(selected) or selected.startswith(stem) for selected in stems
        ):
            stems.append(stem)
    return [term for term in top_terms if not term.endswith("*")], [
        f"{stem}*" for stem in stems
    ]
