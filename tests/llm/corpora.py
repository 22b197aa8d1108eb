"""Small test corpora. All text is synthetic."""

import random

from metersift.runtime import create_small_dataframe

# Extra columns whose names collide with the operators' own columns or need quoting.
COLLIDING_COLUMNS = (
    "_id",
    "_row",
    "_words",
    "kept",
    "n_words",
    "features",
    "rate",
    "shard",
    "label",
    "a.b c",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that it for with".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate one line of sentence-like text. Texts from different seeds share no passages."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        word = (
            "".join(rng.choices(syllables, k=3))
            if position % 3
            else rng.choice(_FUNCTION_WORDS)
        )
        words.append(word + "." * (position % 11 == 0 or position == n_words))
    return " ".join(words)


def generate_lines(seed, n_lines):
    return [
        generate_text(f"{seed}/{line_number}", 12) for line_number in range(n_lines)
    ]


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_corpus(spark, docs):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(spark, docs, "doc_id long, text string").repartition(
        3
    )


ARTICLE = "\n".join(generate_lines("article", 9))
LONG_TEXT = "\n".join(generate_lines("long", 5000))

# Covers a duplicate row, duplicate text, one id with two texts, null ids, and empty and very long texts.
EDGE_CASE_DOCS = [
    (1, ARTICLE),
    (1, ARTICLE),
    (2, ARTICLE),
    (3, generate_text("three", 80)),
    (3, generate_text("also three", 80)),
    (None, ARTICLE),
    (None, generate_text("nameless", 80)),
    (4, None),
    (5, ""),
    (6, " \t\n\x0b\x0c\r\n"),
    (7, LONG_TEXT),
    (8, "z" * 100_000),
    (-9, "Ünïcödé 😀 İ ſ\x00 <|endoftext|>"),
    (None, None),
]


def odd_corpus(spark):
    """Create a DataFrame of ``EDGE_CASE_DOCS`` with all document columns, each containing nulls, plus ``COLLIDING_COLUMNS``."""
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id else None,
            "web" if text else None,
            text and len(text) or None,
            *COLLIDING_COLUMNS,
        )
        for doc_id, text in EDGE_CASE_DOCS
    ]
    extra_ddl = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    return create_small_dataframe(
        spark,
        rows,
        f"doc_id long, text string, lang string, source string, n_chars long, {extra_ddl}",
    )
