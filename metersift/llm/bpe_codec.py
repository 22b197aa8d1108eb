"""Byte-level BPE encoding and decoding of a corpus, with token IDs that match the ``tokenizers`` library.

Spark computes word frequencies. Frequent words are encoded once and compiled, with their token IDs, into a
transducer that every worker memory-maps. Encoding looks words up there and applies BPE merges only on a miss.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate
from metersift.llm.batches import as_bytes, to_list_array, list_offsets, split_batches
from metersift.llm.byte_bpe import WORD_PATTERN, ByteBpe, flatten_words, per_word
from metersift.llm.corpus import with_document_key
from metersift.llm.transducer import Transducer, compile_transducer
from metersift.runtime import scratch_folder, temporary_tables
from metersift.sources.documents import write_bytes

# Longer words rarely repeat. Like all words outside the lexicon, they are encoded on the fly.
_MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """A BPE vocabulary and the ``SparkFiles`` name of its transducer, valid within the current application."""

    bpe: ByteBpe
    file_name: str


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _select_top_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select words above the lowest frequency cutoff that keeps at most ``max_words``, without sorting the words."""
    histogram = (
        counts.groupBy("uses").count().orderBy(F.desc("uses")).limit(max_words + 1)
    )
    cumulative = histogram.selectExpr(
        "uses", "sum(count) OVER (ORDER BY uses DESC) AS words"
    )
    cutoff = (
        cumulative.filter(f"words > {max_words}")
        .selectExpr("coalesce(max(uses), 0)")
        .first()[0]
    )
    return counts.filter(f"uses > {cutoff}").select("word")


def _compile_lexicon(words: DataFrame, bpe: ByteBpe) -> bytes:
    """Compile a bounded word list into a transducer. Runs in a task because peak memory far exceeds the output size."""

    def compile_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_words = [word for batch in batches for word in as_bytes(batch["word"])]
        ids = to_list_array(
            *per_word(*bpe.merge(*flatten_words(top_words)), len(top_words))
        )
        entries = dict(zip(top_words, ids.to_pylist(), strict=True))
        entries |= {
            token.encode(): [token_id] for token, token_id in bpe.special_ids.items()
        }
        yield pa.record_batch({"file": [compile_transducer(entries)]})

    return bytes(
        words.coalesce(1).mapInArrow(compile_words, "file binary").collect()[0].file
    )


def build_lexicon(docs: DataFrame, bpe: ByteBpe, max_words: int = 100_000) -> Lexicon:
    """Build a lexicon from up to ``max_words`` of the most frequent words that occur at least twice across ``docs``.

    The lexicon size affects only encoding speed, never the output.
    """
    spark = docs.sparkSession
    words = with_document_key(docs).select(F.explode(_words()).alias("word"))
    counts = aggregate(
        words.filter(f"octet_length(word) <= {_MAX_LEXICON_WORD_BYTES}"),
        ["word"],
        {"uses": "count(*)"},
    )
    with temporary_tables(spark, "word_counts") as materialize:
        transducer = _compile_lexicon(
            _select_top_words(materialize(counts.filter("uses > 1")), max_words), bpe
        )
    path = write_bytes(spark, f"{scratch_folder(spark, 'lexicon')}.arrow", transducer)
    spark.sparkContext.addFile(path)
    return Lexicon(bpe, path.rpartition("/")[2])


def _encode_words(
    words: pa.ListArray, bpe: ByteBpe, transducer: Transducer
) -> pa.ListArray:
    """Encode each word list as token IDs. Each distinct word is looked up once, falling back to BPE merges."""
    indexed = words.flatten().dictionary_encode()
    data, lengths = flatten_words(as_bytes(indexed.dictionary))
    is_hit, hit_ids, hit_word_idx = transducer.transduce(data, lengths)
    miss_ids, miss_word_idx = bpe.merge(
        data[np.repeat(~is_hit, lengths)], lengths[~is_hit]
    )
    word_idx = np.concatenate([hit_word_idx, np.flatnonzero(~is_hit)[miss_word_idx]])
    encoded = to_list_array(
        *per_word(np.concatenate([hit_ids, miss_ids]), word_idx, len(lengths))
    ).take(indexed.indices)
    return to_list_array(encoded.flatten(), list_offsets(encoded)[list_offsets(words)])


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize the full text of every row without a shuffle, returning ``doc_id`` and ``ids``.

    No special tokens are added, but any that appear in the text map to their IDs. Null and empty texts have no IDs.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(vars(lexicon.bpe))
    file_name = lexicon.file_name

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(**bpe_broadcast.value)
        transducer = Transducer(SparkFiles.get(file_name))
        for batch in split_batches(batches):
            words = batch["words"]
            if words.null_count:
                fallback_words = [
                    None if text is None else bpe.split(text)
                    for text in batch["text"].to_pylist()
                ]
                words = pc.coalesce(words, pa.array(fallback_words, words.type))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": _encode_words(words, bpe, transducer),
                }
            )

    # Pre-tokenize in the JVM. Fall back to Python for special tokens or characters newer than the JVM's Unicode tables.
    needs_fallback = F.col("text").rlike(r"\p{Cn}")
    for token in lexicon.bpe.special_ids:
        needs_fallback |= F.col("text").contains(token)
    words_df = with_document_key(docs).select(
        "doc_id", F.when(~needs_fallback, _words()).alias("words"), "text"
    )
    words_df = words_df.selectExpr(
        "doc_id", "words", "IF(words IS NULL, text, NULL) AS text"
    )
    return words_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(ids: Column | str, bpe: ByteBpe) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    Null and unknown IDs are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array returns null.
    """
    tokens = pa.array([*bpe.tokens, b""], pa.binary())
    unknown_id = len(bpe.tokens)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for batch in split_batches([pa.record_batch({"ids": id_lists})]):
            flat_ids = np.minimum(
                batch["ids"].flatten().fill_null(-1).to_numpy().astype(np.uint32),
                unknown_id,
            )
            token_bytes = to_list_array(
                tokens.take(flat_ids), list_offsets(batch["ids"])
            )
            decoded = [
                text.decode(errors="replace")
                for text in as_bytes(pc.binary_join(token_bytes, b""))
            ]
            texts.append(
                pc.if_else(
                    batch["ids"].is_valid(), pa.array(decoded, pa.string()), None
                )
            )
        return pa.concat_arrays(texts)

    return decode_ids(ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack an array of token IDs as little-endian uint32 bytes, the format used by data loaders and checksums."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets = (4 * list_offsets(id_lists)).astype(np.int32)
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)],
        )

    return pack(ids)
