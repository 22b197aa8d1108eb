"""Lookup tables and an exact merge implementation for a byte-level BPE tokenizer."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from metersift.llm.batches import lengths_to_offsets, run_start_mask

# Pre-tokenization regex that byte-level tokenizers use to split text into words, in Java syntax.
WORD_PATTERN = (
    r"(?U) ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files map these bytes to their own code points, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}

_NO_MERGE = np.iinfo(np.int64).max


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model["type"] == "BPE" and is_byte_level and not any(unsupported_options)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: Token bytes, indexed by token ID.
        special_ids: The ID of each special token, which is encoded as a single token wherever it appears.
        byte_ids: The token ID of each single byte.
        pairs, merged: Merge rules by rank: two adjacent IDs packed into one integer, and the ID that replaces them.
        joinable: Whether two bytes are adjacent in any token.
    """

    tokens: list[bytes]
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a vocabulary from a ``tokenizers`` JSON file."""
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[_CHAR_TO_BYTE[left[-1]], _CHAR_TO_BYTE[right[0]]] = True
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            special_ids,
            np.array(
                [
                    vocabulary[char]
                    for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
                ]
            ),
            pd.Index(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocabulary[left + right] for left, right in merges], np.int64),
            joinable,
        )

    def split(self, text: str) -> list[str]:
        """Split text into words and special tokens, using the ``tokenizers`` library's character classes."""
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        words = []
        for i, segment in enumerate(re.split(f"({special_pattern})", text)):
            words += (
                [segment]
                if i % 2
                else [
                    segment[a:b]
                    for _, (a, b) in pre_tokenizer.pre_tokenize_str(segment)
                ]
            )
        return words

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to a batch of words, given as concatenated bytes and per-word lengths.

        Each pass merges every word's lowest-rank pair from left to right. Words are first split between bytes that
        are never adjacent in a token, which does not affect the result and reduces the passes over very long words.

        Returns:
            All token IDs in order, and the word index of each.
        """
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        is_segment_start = run_start_mask(word_idx)
        is_segment_start[1:] |= ~self.joinable[data[:-1], data[1:]]
        ids = self.byte_ids[data]
        positions = np.arange(len(data))
        result = np.full(len(data), -1, np.int32)
        while len(ids):
            ranks = np.append(self.pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[(ranks < 0) | np.roll(is_segment_start, -1)] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_segment_start))[
                np.cumsum(is_segment_start) - 1
            ]
            active = min_ranks != _NO_MERGE
            result[positions[~active]] = ids[~active]

            pair_starts = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical IDs, so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
            )
            pair_starts = pair_starts[(pair_starts - run_starts) % 2 == 0]
            ids[pair_starts] = self.merged[ranks[pair_starts]]
            active[pair_starts + 1] = False
            ids = ids[active]
            positions = positions[active]
            is_segment_start = is_segment_start[active]
        return result[result >= 0], word_idx[result >= 0]


def flatten_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and per-word lengths, the input format for BPE merging and the transducer."""
    return np.frombuffer(b"".join(words), np.uint8), np.fromiter(
        map(len, words), np.int64, len(words)
    )


def per_word(
    ids: np.ndarray, word_idx: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group token IDs by word, returning the reordered IDs and the per-word offsets."""
    return ids[np.argsort(word_idx, kind="stable")], lengths_to_offsets(
        np.bincount(word_idx, minlength=n_words)
    )
