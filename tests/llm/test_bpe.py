"""Tests that transducer-based byte-level BPE produces the same token ids as the ``tokenizers`` library."""

import hashlib
import random
import string
from os.path import commonprefix

import numpy as np
import pytest
from tokenizers import Tokenizer

from metersift.llm import queries
from metersift.llm.bpe_codec import build_lexicon, decode, encode
from metersift.llm.byte_bpe import ByteBpe, flatten_words
from metersift.llm.transducer import Transducer, compile_transducer
from metersift.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "B",
        "é",
        "é",
        "漢",
        "😀",
        "٣",
        "7",
        "00",
        "!",
        "...",
        "=",
        "\0",
        "౜",
        "\U00011f04",
    ),
    *(
        "'",
        "'s",
        "'ll",
        "'S",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "　",
        "\x1c",
        "\x85",
    ),
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(queries.tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_minimal_states(entries):
    """Count the states of a minimal transducer: one per distinct mapping from suffixes to ids not yet emitted."""
    residuals = set()
    for prefix in {
        word[:length] for word in entries for length in range(len(word) + 1)
    }:
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(ids_by_suffix.values())))
        residuals.add(
            frozenset(
                (suffix, tuple(ids[n_emitted:]))
                for suffix, ids in ids_by_suffix.items()
            )
        )
    return len(residuals) + 1


def test_transducer_is_exact_and_minimal(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\xff", k=rng.randrange(1, 8))) for _ in range(600)}
    )
    entries = {
        word: rng.choices(range(3), k=rng.randrange(1, 4))
        for word in rng.sample(words, 200)
    }
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    transducer = Transducer(str(tmp_path / "lexicon"))
    is_known, ids, word_indices = transducer.transduce(*flatten_words(words))
    assert {
        words[n]: list(ids[word_indices == n]) for n in np.flatnonzero(is_known)
    } == entries
    assert transducer.n_states == count_minimal_states(entries)


@pytest.mark.parametrize("max_words", [0, 300])
def test_edge_case_texts_match_reference_encoding_and_round_trip(
    spark, bpe, library, max_words
):
    rng = random.Random(max_words)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(1500)]
    texts += [f"{text}<|endoftext|>{text}" for text in texts[:100]]
    texts += [
        "a" * 30_001,
        "".join(rng.choices(string.ascii_lowercase, k=5000)),
        " " * 1000,
    ]
    texts += [
        f"a{chr(code)}1 {chr(code)}!"
        for code in range(0, 0x32000, 29)
        if not 0xD800 <= code < 0xE000
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    actual = (
        encode(docs_df, build_lexicon(docs_df, bpe, max_words))
        .select("*", decode("ids", bpe))
        .collect()
    )
    assert sorted(actual) == [
        (n, encode_with_reference(library, text), text) for n, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, bpe, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 60000], k=n % 9) for n in range(500)
    ]
    decoded_df = create_small_dataframe(
        spark, zip([*id_lists, None, [None, -1, 64]]), "ids array<int>"
    ).select(decode("ids", bpe))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row[0] for row in decoded_df.collect()] == [*expected, None, "a"]


def test_query_digests_match_reference(spark, sample_dir, sample_docs, library):
    expected = []
    for doc_id, text in sample_docs:
        ids = np.array(encode_with_reference(library, text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, bpe, library):
    lexicon = build_lexicon(no_docs, bpe)
    assert_same_rows(
        encode(odd_docs, lexicon).collect(),
        [(n, encode_with_reference(library, text)) for n, text in EDGE_CASE_DOCS],
    )
    assert encode(no_docs, lexicon).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.from_file(queries.tokenizer_file("word_bpe_49k.json"))
