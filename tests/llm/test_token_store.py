"""Tests that ids read from the token store match those produced by the ``tokenizers`` library."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from metersift.llm import queries
from metersift.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, generate_text
from tests.support import assert_same_rows

WORD_BPE = "word_bpe_49k.json"


def encode_with_reference(tokenizer_name, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]


def write(docs_df, store_dir, name=WORD_BPE, **options):
    return write_token_store(
        docs_df,
        str(store_dir),
        queries.tokenizer_file(name),
        1,
        by_word=name == WORD_BPE,
        **options,
    )


def test_query_reads_back_reference_ids_in_order(spark, sample_dir, sample_docs):
    id_arrays = [
        np.array(ids, "<u4") for ids in encode_with_reference(WORD_BPE, sample_docs)
    ]
    rows = zip(
        sample_docs, accumulate(map(len, id_arrays), initial=0), id_arrays, strict=False
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids)) for (doc_id, _), start, ids in rows
    ]
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected


def test_read_uses_one_python_worker_per_task(spark, tmp_path, capsys):
    docs = [(n, generate_text(n, 30 * n)) for n in range(6)]
    make_corpus(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    checksums_df = queries.token_files(spark, str(tmp_path))
    checksums_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    expected = [
        (len(ids), zlib.crc32(np.array(ids, "<u4")))
        for ids in encode_with_reference(WORD_BPE, docs)
    ]
    assert [row[2:] for row in sorted(checksums_df.collect())] == expected


def test_per_word_encoding_matches_reference(spark, tmp_path):
    fragments = [
        "Σ",
        "ΟΣ",
        "İ",
        "e",
        "́",
        "'s",
        "1",
        "!",
        " ",
        " ",
        "\n",
        " ",
        "\x1c",
        "<|endoftext|>",
        "가",
    ]
    docs = [
        (n, "".join(random.Random(n).choices(fragments, k=n % 20))) for n in range(1000)
    ]
    stored = sorted(write(make_corpus(spark, docs), tmp_path).read().collect())
    assert [row.ids for row in stored] == encode_with_reference(WORD_BPE, docs)


def test_latin_letters_and_punctuation_match_reference_encoding(spark, tmp_path):
    characters = [chr(code) for code in range(0x21, 0x100)]
    docs = [
        (ord(a), " ".join(f"{a}{b} Te{a}{b}?!" for b in characters)) for a in characters
    ]
    stored = sorted(write(make_corpus(spark, docs), tmp_path).read().collect())
    assert [row.ids for row in stored] == encode_with_reference(WORD_BPE, docs)


def test_reads_document_with_one_seek_and_dictionary_improves_compression(
    spark, tmp_path
):
    docs = [
        (n, f"{generate_text(n, 8)} {generate_text('footer', 20)}") for n in range(1500)
    ]
    store_dir = tmp_path / "a store"
    expected = encode_with_reference(WORD_BPE, docs)
    store = write(make_corpus(spark, docs), store_dir)
    (store_dir / "shards" / "000000-lost-attempt.zst").write_bytes(b"half a frame")
    assert sorted(
        store.read(store.index().filter("doc_id IN (7, 9)"))
        .select("doc_id", "ids")
        .collect()
    ) == [(n, expected[n]) for n in (7, 9)]

    index = sorted(store.index().collect())
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zdict").read_bytes()
    )
    with (store_dir / "shards" / index[700].file).open("rb") as file:
        file.seek(index[700].offset)
        ids = np.frombuffer(
            zstandard.ZstdDecompressor(dictionary).decompress(
                file.read(index[700].size)
            ),
            "<u2",
        )
    assert list(ids) == expected[700]
    assert [(row.file, row.offset) for row in index] == sorted(
        (row.file, row.offset) for row in index
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for ids in expected
    )
    assert sum(row.size for row in index) < 0.7 * size_without_dictionary

    (store_dir / "dictionary.zdict").write_bytes(b"another dictionary")
    (store_dir / ".dictionary.zdict.crc").unlink()
    with pytest.raises(ValueError, match="does not match"):
        TokenStore(spark, str(store_dir))
    with pytest.raises(FileExistsError):
        write(make_corpus(spark, docs), store_dir)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_handles_edge_cases(odd_docs, tmp_path, name):
    stored = sorted(
        write(odd_docs, tmp_path, name).read().collect(), key=lambda row: row.start
    )
    expected = zip(
        [doc_id for doc_id, _ in EDGE_CASE_DOCS],
        encode_with_reference(name, EDGE_CASE_DOCS),
        strict=True,
    )
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        -9,
        1,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
        None,
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )


def test_empty_corpus_produces_empty_store(no_docs, tmp_path):
    assert write(no_docs, tmp_path).read().collect() == []
