"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so any repeated window contains a whole block
of its source document. Documents are partitioned into *shards* and hashes into *buckets*, both of bounded size:

1. Shards emit their blocks' fingerprints to the index, along with every rolling window of that length as a probe.
2. Buckets return the blocks that matched.
3. Shards extend each match to every full window that contains it.
4. Buckets compare the extended windows and return those that also occur in an earlier document.
5. Shards merge these windows into maximal spans and remove them.

Occurrences are never joined pairwise. A shard emits each hash once, so even a passage in a third of all documents
adds only one entry per shard to its bucket. Entries are packed into a few bytes each for the shuffle. The texts are
shuffled once and read three times.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metersift.llm.batches import (
    HASH_MULTIPLIERS,
    as_bytes,
    to_list_array,
    hash_windows,
    hash_words,
    run_start_mask,
    bind_arrow_args,
    word_spans,
)
from metersift.llm.corpus import KEY, with_document_key

_MESSAGE_SCHEMA = "recipient int, sender int, payload binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"

# An index entry packs a short fingerprint and two low flag bits. False positives add work but do not affect results.
_FINGERPRINT_BITS = 30
_IS_BLOCK, _SEEN_TWICE = 1, 2

# Extended windows are treated as equal if they share a 64-bit fingerprint and a bucket, chosen by an independent hash.
_EXTENSION_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("holder", "<i8"), ("position", "<u4")]
)


@dataclass
class _Shard:
    """Documents in corpus order, with their words concatenated. Positions are word offsets from the shard's start."""

    number: int
    rows: pa.Table
    texts: list[bytes]
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Shard":
        rows = rows.sort_by([(name, "ascending") for name in KEY])
        texts = as_bytes(rows["text"])
        return cls(rows["shard"][0].as_py(), rows, texts, *hash_words(texts))

    def per_word(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, np.diff(self.bounds))

    def starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that fit within a single document."""
        return np.flatnonzero(
            np.arange(len(self.hashes)) + width <= self.per_word(self.bounds[1:])
        )

    def probes(self, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling ``block``-word window's position and its packed bucket (high bits) and fingerprint."""
        positions = self.starts(block)
        return positions, hash_windows(self.hashes, block)[positions] % np.uint64(
            buckets << _FINGERPRINT_BITS
        )


def _pack_messages(
    records: np.ndarray, recipients: np.ndarray, sender: int
) -> pa.Table:
    """Pack records into one message per recipient. Payloads are byte-transposed to improve shuffle compression."""
    order = np.argsort(recipients, kind="stable")
    recipients = recipients[order]
    run_starts = np.flatnonzero(run_start_mask(recipients))
    record_bytes = records[order].view(np.uint8).reshape(-1, records.itemsize)
    return pa.table(
        {
            "recipient": recipients[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "payload": pa.array(
                [chunk.T.tobytes() for chunk in np.split(record_bytes, run_starts)[1:]],
                pa.binary(),
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the message payloads and return the records with the sender of each."""
    record_size = np.dtype(dtype).itemsize
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(record_size, -1).T
        for payload in as_bytes(parcels["payload"])
    ]
    records = np.frombuffer(b"".join(chunk.tobytes() for chunk in chunks), dtype)
    return records, np.repeat(
        parcels["sender"].to_numpy(), [len(chunk) for chunk in chunks]
    )


def _merge_entries(sorted_entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate entries by fingerprint, combining their flags. Return the merged entries and their counts."""
    run_starts = np.flatnonzero(run_start_mask(sorted_entries >> 2))
    counts = np.diff(run_starts, append=len(sorted_entries))
    return (
        np.bitwise_or.reduceat(sorted_entries, run_starts)
        | (counts > 1) * np.uint64(_SEEN_TWICE),
        counts,
    )


def _seen_in_earlier_document(extensions: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur in an earlier document within ``extensions``."""
    encoded = pc.dictionary_encode(pa.array(extensions["fingerprint"].copy()))
    codes = encoded.indices.to_numpy()
    doc_ids = extensions["holder"].copy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _emit_fingerprints(block: int, buckets: int, rows: pa.Table) -> pa.Table:
    shard = _Shard.of(rows)
    positions, probes = shard.probes(block, buckets)
    is_block = (positions - shard.per_word(shard.bounds[:-1])[positions]) % block == 0
    entries, _ = _merge_entries(np.sort(probes << 2 | is_block * np.uint64(_IS_BLOCK)))
    return _pack_messages(entries.astype(np.uint32), entries >> 32, shard.number)


def _probe_fingerprints(parcels: pa.Table) -> pa.Table:
    bucket = parcels["recipient"][0].as_py()
    entries, senders = _unpack_messages(parcels, np.uint32)
    sorted_entries = np.sort(
        entries.astype(np.uint64) << 32 | senders.astype(np.uint64)
    )
    merged, counts = _merge_entries(sorted_entries >> 32)
    hits = sorted_entries[np.repeat(merged & 3 == _IS_BLOCK | _SEEN_TWICE, counts)]
    return _pack_messages(
        hits >> 34 | np.uint64(bucket << _FINGERPRINT_BITS),
        hits.astype(np.uint32),
        bucket,
    )


def _extend_matches(
    window: int, block: int, buckets: int, rows: pa.Table, parcels: pa.Table
) -> pa.Table:
    shard = _Shard.of(rows)
    positions, probes = shard.probes(block, buckets)
    is_hit = np.zeros(len(shard.hashes) + 1, np.int32)
    is_hit[positions + 1] = pc.is_in(
        probes, pa.array(_unpack_messages(parcels, np.uint64)[0])
    ).to_numpy(zero_copy_only=False)
    cumulative_hits = np.cumsum(is_hit)
    starts = shard.starts(window)
    starts = starts[
        cumulative_hits[starts + window - block + 1] > cumulative_hits[starts]
    ]

    extensions = np.empty(len(starts), _EXTENSION_DTYPE)
    extensions["fingerprint"] = hash_windows(shard.hashes, window, HASH_MULTIPLIERS[1])[
        starts
    ]
    extensions["holder"] = shard.per_word(shard.rows["_id"].to_numpy())[starts]
    extensions["position"] = starts
    recipients = (
        hash_windows(shard.hashes, window, HASH_MULTIPLIERS[2])[starts] >> 32
    ).astype(np.int64) % buckets
    # Duplicates found within this shard need no bucket lookup. A negative recipient passes them back unchanged.
    is_local_dup = _seen_in_earlier_document(extensions)
    return pa.concat_tables(
        [
            _pack_messages(
                extensions[~is_local_dup], recipients[~is_local_dup], shard.number
            ),
            _pack_messages(
                extensions["position"][is_local_dup],
                np.full(is_local_dup.sum(), ~shard.number),
                shard.number,
            ),
        ]
    )


def _find_repeated_windows(parcels: pa.Table) -> pa.Table:
    bucket = parcels["recipient"][0].as_py()
    if bucket < 0:
        return _pack_messages(*_unpack_messages(parcels, np.uint32), bucket)
    extensions, senders = _unpack_messages(parcels, _EXTENSION_DTYPE)
    is_duplicate = _seen_in_earlier_document(extensions)
    return _pack_messages(
        extensions["position"][is_duplicate], senders[is_duplicate], bucket
    )


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove each ``[start, end)`` word span and its trailing whitespace from ``text``."""
    offsets = np.append(word_spans(text)[0], len(text))
    return b"".join(
        text[start:stop]
        for start, stop in zip(
            [0, *offsets[ends]], [*offsets[starts], len(text)], strict=True
        )
    )


def _remove_shard_repeats(window: int, rows: pa.Table, parcels: pa.Table) -> pa.Table:
    shard = _Shard.of(rows)
    positions = np.sort(_unpack_messages(parcels, np.uint32)[0]).astype(np.int64)
    doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
    is_start = run_start_mask(doc_indices) | (np.diff(positions, prepend=0) > window)
    word_offsets = positions - shard.bounds[doc_indices]
    starts = word_offsets[is_start]
    ends = word_offsets[np.roll(is_start, -1)] + window
    doc_indices = doc_indices[is_start]

    texts = shard.texts
    bounds = np.searchsorted(doc_indices, np.arange(len(shard.bounds)))
    for row in np.flatnonzero(np.diff(bounds)):
        doc_slice = slice(bounds[row], bounds[row + 1])
        texts[row] = _remove_word_spans(texts[row], starts[doc_slice], ends[doc_slice])
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_words": np.diff(shard.bounds),
            "n_removed": np.bincount(doc_indices, ends - starts, len(texts)).astype(
                np.int64
            ),
            "repeats": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
            ),
            "text": pa.array(texts, pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, not the deduplicated text. Repeats within one text, or between
    rows with the same ``doc_id``, do not count. Null ``doc_id`` values sort last, and a null text becomes empty.

    Args:
        shard_bytes: The average number of text bytes a task holds in memory at a time. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as 0-based,
        end-exclusive word spans, and the remaining ``text`` with its original whitespace.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    block = (window + 1) // 2
    total_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 100)").first()[0] or 0
    )
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    shard_expr = f"int(pmod(xxhash64(_id, _version), {n_shards})) AS shard"
    shards = (
        with_document_key(docs)
        .selectExpr(shard_expr, *KEY, "doc_id", "text")
        .groupBy("shard")
    )

    entries = shards.applyInArrow(
        bind_arrow_args(_emit_fingerprints, block, n_shards), _MESSAGE_SCHEMA
    ).groupBy("recipient")
    hits = entries.applyInArrow(_probe_fingerprints, _MESSAGE_SCHEMA).groupBy(
        "recipient"
    )
    extensions = shards.cogroup(hits).applyInArrow(
        partial(_extend_matches, window, block, n_shards), _MESSAGE_SCHEMA
    )
    repeats = (
        extensions.groupBy("recipient")
        .applyInArrow(_find_repeated_windows, _MESSAGE_SCHEMA)
        .groupBy("recipient")
    )
    return shards.cogroup(repeats).applyInArrow(
        partial(_remove_shard_repeats, window), _RESULT_SCHEMA
    )
