"""Array helpers for code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

MAX_BATCH_BYTES = 4 << 20

# Odd constants with evenly spread bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)

_LONG_WORD_BYTES = 32


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``SLICE_BYTES`` or one row, which bounds the memory that working takes."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            yield from split_batches(
                [batch.slice(0, batch.num_rows // 2), batch.slice(batch.num_rows // 2)]
            )
        elif batch.num_rows:
            yield batch


def bind_arrow_args(
    function: Callable[..., pa.Table], *settings
) -> Callable[[pa.Table], pa.Table]:
    """Like ``functools.partial``, but with the type hints by which ``applyInArrow`` recognises a function."""

    def apply(group: pa.Table) -> pa.Table:
        return function(*settings, group)

    return apply


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The :func:`offsets` of lists among their flattened values. A null list is empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into one list between each two neighbouring ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers in which every input bit reaches every output bit."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte positions at which the words of ``text`` start and end."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, end to end, and the :func:`offsets` of the texts among them."""
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = word_spans(joined)
    lengths = (ends - starts).astype(np.uint64)
    eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = lengths * HASH_MULTIPLIERS[0]
    for done in range(0, _LONG_WORD_BYTES, 8):
        going = np.flatnonzero(lengths > done) if done else slice(None)
        surplus_bits = 64 - 8 * np.minimum(lengths[going] - done, 8)
        hashes[going] = mix64(
            hashes[going] ^ (eight_bytes_at[starts[going] + done] << surplus_bits)
        )
    for word in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(joined[starts[word] : ends[word]])
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def hash_windows(
    hashes: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """The rolling hash of every ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled *= multiplier
        rolled += hashes[step : step + count]
    return rolled
