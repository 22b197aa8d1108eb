"""Binary storage for token ids, with single-seek random access to any document.

Each document is its own zstandard frame. Short documents compress poorly on their own, so all frames share a
dictionary that is trained on serialized id arrays. A store is a directory containing:

- ``shards/*.zst``: concatenated frames, in ascending ``doc_id`` order within and across shards;
- ``index/``: each document's ``shard``, ``file``, byte ``offset`` and ``size``, ``n_tokens`` and ``shard_start``;
- ``shard_index/``: each shard's ``first_token``;
- ``dictionary.zdict``, and ``manifest.json`` with its SHA-256. The manifest is written last.

Each task attempt writes to a unique file name, and only successful attempts are indexed. Losing an executor can
therefore leave an orphaned file, but cannot corrupt the store. Executors access the directory through PyArrow.
"""

import hashlib
import json
import math
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from metersift.functions.sql import aggregate
from metersift.llm.batches import (
    MAX_BATCH_BYTES,
    as_bytes,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    split_batches,
)
from metersift.llm.corpus import KEY, bounded_sample, with_document_key
from metersift.runtime import configured, resolve_hadoop_path, get_parallelism
from metersift.sources.documents import (
    count_entries,
    write_json_atomic,
    read_bytes,
    read_json,
    write_bytes,
)

_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 1000
_DICTIONARY_BYTES = 112 << 10

# The dictionary mainly benefits short documents, so it is trained on texts up to this size.
_SHORT_TEXT_BYTES = 8 << 10

# A plain word consists of Latin-1 letters, optionally followed by punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"

# CLIP's preprocessing steps. They map a plain word character by character and split it only before its punctuation.
_PLAIN_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def _build_plain_char_map(tokenizer_json: str, tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its preprocessed form; return an empty map for unsupported tokenizers."""
    config = json.loads(tokenizer_json)
    characters = set(_LETTERS + _PUNCTUATION)
    has_plain_token = any(
        set(token["content"]) <= characters for token in config.get("added_tokens", [])
    )
    if has_plain_token or any(
        config.get(name) != step for name, step in _PLAIN_TOKENIZER_CONFIG.items()
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(character): pre_tokenize(normalize(character))[0][0]
        for character in characters
    }


class _TokenSerializer:
    """Tokenizes texts and serializes their ids to bytes, appending an end id to each text."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16
            else "<u4"
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        self._by_word = by_word
        self._spelling = (
            _build_plain_char_map(tokenizer_json, self._tokenizer) if by_word else {}
        )
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, self.dtype).tobytes() + self._end
                for encoding in encodings
            ]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = to_list_array(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
            list_offsets(words),
        )
        return [ids + self._end for ids in as_bytes(pc.binary_join(ids_per_word, b""))]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct ``words``. Frequent words tend to appear early, before the cache fills up."""
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        uncached = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        is_plain = pc.and_(
            pc.match_substring_regex(uncached, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"),
            bool(self._spelling),
        )
        plain_words = uncached.filter(is_plain)
        other_words = uncached.filter(pc.invert(is_plain))
        ids = pa.array(
            chain(self._encode_plain(plain_words), self._encode_each(other_words)),
            pa.binary(),
        )
        new_entries = pa.table(
            {"word": pa.concat_arrays([plain_words, other_words]), "ids": ids}
        )
        if len(self._known) < _CACHED_WORDS:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cached, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_plain(self, words: pa.Array) -> Iterator[bytes]:
        """Encode plain words directly with the model, skipping the preprocessing that dominates tokenizer runtime."""
        tokenize = self._tokenizer.model.tokenize
        format_char = "H" if self.dtype.itemsize == 2 else "I"
        for start in range(0, len(words), _WORDS_PER_CALL):
            for word in words.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            ):
                normalized = word.translate(self._spelling)
                letters = normalized.rstrip(_PUNCTUATION)
                tokens = tokenize(letters)
                if punctuation := normalized[len(letters) :]:
                    tokens += tokenize(punctuation)
                yield struct.pack(
                    f"<{len(tokens)}{format_char}", *[token.id for token in tokens]
                )

    def _encode_each(self, words: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype).tobytes()
            bounds = self.dtype.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (ids[a:b] for a, b in pairwise(bounds.tolist()))


def _train_dictionary(samples: list[bytes], level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw-content dictionary, which zstandard also accepts.
        return b"".join(samples)[-_DICTIONARY_BYTES:]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    dictionary_sample: int = 1000,
    shard_bytes: int = 256 << 20,
    level: int = 3,
) -> "TokenStore":
    """Tokenize every text into a new store, without truncation or special tokens, appending ``end_id`` to each.

    Every row is stored, including duplicates. A null or empty text is stored as just the end id. Rows with a null
    ``doc_id`` sort last, and ties on ``doc_id`` are broken by a hash of the text.

    Args:
        tokenizer_file: A JSON file in the ``tokenizers`` library's format. Only needed on the driver.
        by_word: Encode each distinct word of a shard once, which is several times faster. It produces the same ids
            if and only if the tokenizer drops whitespace.
        dictionary_sample: Approximate number of documents sampled to train the dictionary.
        shard_bytes: Upper bound on the average number of text bytes per shard.
    """
    spark = docs.sparkSession
    if count_entries(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    keyed_df = with_document_key(docs).select(*KEY, "doc_id", "text")

    serialize = _TokenSerializer(tokenizer_json.value, end_id, by_word)
    sample_df = bounded_sample(keyed_df, KEY, dictionary_sample, "dictionary").select(
        "text"
    )
    short_texts = sample_df.filter(
        f"octet_length(text) <= {_SHORT_TEXT_BYTES}"
    ).toArrow()["text"]
    dictionary = _train_dictionary(
        sorted(serialize(short_texts.combine_chunks())), level
    )
    write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)
    hadoop_fs, shards_path = resolve_hadoop_path(spark, f"{folder}/shards")
    hadoop_fs.mkdirs(shards_path)
    shards_uri = shards_path.toUri().toASCIIString()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize = _TokenSerializer(tokenizer_json.value, end_id, by_word)
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file_system, path = FileSystem.from_uri(shards_uri)
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:06d}-{uuid.uuid4().hex}.zst"
        tokens_written = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as file:
            for batch in split_batches(batches):
                arrays = serialize(batch["text"])
                frames = [compressor.compress(array) for array in arrays]
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_offsets = (
                    tokens_written
                    + lengths_to_offsets([len(array) for array in arrays])
                    // serialize.dtype.itemsize
                )
                file.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": [shard] * len(frames),
                        "file": [file_name] * len(frames),
                        "offset": byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                        "shard_start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
        # Python workers are reused across tasks, so release the word cache's memory from the Arrow pool.
        del serialize
        pa.default_memory_pool().release_unused()

    text_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_shards = max(
        math.ceil(text_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    schema = "doc_id long, shard long, file string, offset long, size long, shard_start long, n_tokens long"
    sorted_df = keyed_df.repartitionByRange(n_shards, *KEY).sortWithinPartitions(KEY)
    # Cap the batch size here: the JVM and Python each buffer a whole batch before the task can slice it.
    with configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": MAX_BATCH_BYTES * 7 // 8}
    ):
        sorted_df.mapInArrow(write_shard, schema).write.parquet(f"{folder}/index")

    shard_totals_df = aggregate(
        spark.read.parquet(f"{folder}/index"), ["shard"], {"tokens": "sum(n_tokens)"}
    )
    shard_index_df = shard_totals_df.selectExpr(
        "shard", "sum(tokens) OVER (ORDER BY shard) - tokens AS first_token"
    )
    shard_index_df.write.parquet(f"{folder}/shard_index")
    manifest = {
        "dtype": serialize.dtype.str,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.value.encode()).hexdigest(),
    }
    write_json_atomic(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(spark, folder)


def _read_frames(
    shards_uri: str, entries: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of ``entries`` with their frames, coalescing contiguous frames into a single read."""
    file_system, path = FileSystem.from_uri(shards_uri)
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    # Within a run of contiguous frames, the offset minus the cumulative size is constant.
    run_keys = list(
        zip(
            offsets - lengths_to_offsets(sizes)[:-1],
            offsets // MAX_BATCH_BYTES,
            strict=True,
        )
    )
    for file_name, file_rows in groupby(
        range(len(entries)), entries["file"].to_pylist().__getitem__
    ):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for _, run in groupby(file_rows, run_keys.__getitem__):
                rows = list(run)
                bounds = lengths_to_offsets(sizes[rows]).tolist()
                data = file.read_at(bounds[-1], offsets[rows[0]])
                yield entries.slice(rows[0], len(rows)), [
                    data[a:b] for a, b in pairwise(bounds)
                ]


class TokenStore:
    """Reader for a completed store. Opening it fails if the dictionary's checksum does not match the manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.manifest = read_json(spark, f"{folder}/manifest.json")
        self._dictionary = read_bytes(spark, f"{folder}/dictionary.zdict")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(f"The dictionary in {folder} does not match the manifest")

    def index(self) -> DataFrame:
        """Return the document index.

        Columns: ``doc_id``, ``start`` (global token offset), ``n_tokens``, and the frame's ``file``, ``offset``
        and ``size``.
        """
        entries, shards = (
            self._spark.read.parquet(f"{self._folder}/{name}")
            for name in ("index", "shard_index")
        )
        columns = [
            "doc_id",
            "first_token + shard_start AS start",
            "n_tokens",
            "file",
            "offset",
            "size",
        ]
        return entries.join(shards, "shard").selectExpr(*columns)

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for the given rows of :meth:`index`, or for all rows by default.

        Only the requested frames are read. With ``packed``, ``ids`` is a binary column of little-endian unsigned
        32-bit integers instead of an array. Packing them afterwards would need a second Python worker per task.
        """
        dictionary = self._dictionary
        dtype = np.dtype(self.manifest["dtype"])
        shards_uri = (
            resolve_hadoop_path(self._spark, f"{self._folder}/shards")[1]
            .toUri()
            .toASCIIString()
        )

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for rows, frames in chain.from_iterable(
                _read_frames(shards_uri, batch) for batch in batches
            ):
                arrays = [decompressor.decompress(frame) for frame in frames]
                ids = np.frombuffer(b"".join(arrays), dtype).astype("<i4")
                bounds = (
                    lengths_to_offsets([len(array) for array in arrays])
                    // dtype.itemsize
                )
                column = (
                    [ids[a:b].tobytes() for a, b in pairwise(bounds)]
                    if packed
                    else to_list_array(ids, bounds)
                )
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "start": rows["start"], "ids": column}
                )

        entries = self.index() if entries is None else entries
        # An index row is much smaller than its frame, so partition by file byte range to balance the tasks.
        byte_ranges_df = entries.selectExpr("*", f"offset DIV {256 << 10} AS _stretch")
        partitioned_df = byte_ranges_df.repartition(
            get_parallelism(self._spark), "file", "_stretch"
        )
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_batches, schema
        )
