"""A minimal acyclic finite-state transducer from words to token ids, stored as one memory-mapped file.

Each id is emitted on the earliest arc where all words passing through share it. Different words then often have the
same remainder, and equivalent states are deduplicated. Words therefore share suffixes as well as prefixes, and the
number of states is minimal (Mihov and Maurel, 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metersift.llm.batches import lengths_to_offsets

# An arc consumes a byte or the end-of-word label. State 0 is the accepting state and has no outgoing arcs.
_END_LABEL = 256
_NUM_LABELS = 257


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile ``entries`` into a transducer, serialized as an Arrow file: one row per arc, sorted by state and label."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        """Build or reuse the state that ``words`` reach after ``depth`` input bytes and ``n_emitted`` output ids."""
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            group = list(group)
            prefix_ids = (
                entries[group[0]]
                if len(group) == 1
                else commonprefix([entries[word] for word in group])
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(prefix_ids))
            )
            arcs.append((label, target, tuple(prefix_ids[n_emitted:])))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    # States are numbered in post-order, so the start state has the highest number.
    build_state(sorted(entries), 0, 0)
    rows = [
        (state * _NUM_LABELS + label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    arc_type = pa.struct(
        {"key": pa.int64(), "target": pa.int32(), "ids": pa.list_(pa.int32())}
    )
    batch = pa.RecordBatch.from_struct_array(pa.array(rows, arc_type))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer. The file is memory-mapped, so all workers on a machine share one copy."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]

    @property
    def n_states(self) -> int:
        """The number of states, including the accepting state."""
        return int(self._keys[-1]) // _NUM_LABELS + 1 if len(self._keys) else 1

    def transduce(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words, given their concatenated bytes and their lengths.

        Returns:
            A mask of accepted words, their token ids, and the word index of each id. Each word's ids are in order.
        """
        labels = np.insert(
            data.astype(np.int64), lengths_to_offsets(lengths)[1:], _END_LABEL
        )
        is_known = np.zeros(len(lengths), bool)
        word_idx = np.arange(len(lengths) if len(self._keys) else 0)
        cursors = lengths_to_offsets(lengths + 1)[word_idx]
        states = np.full(len(word_idx), self.n_states - 1)
        visited_arcs = [word_idx[:0]]
        arc_word_idx = [word_idx[:0]]
        while len(word_idx):
            lookup_keys = states * _NUM_LABELS + labels[cursors]
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            states = self._targets[arcs].astype(np.int64)
            visited_arcs.append(arcs)
            arc_word_idx.append(word_idx)
            is_known[word_idx[has_arc & (states == 0)]] = True
            is_active = has_arc & (states != 0)
            word_idx = word_idx[is_active]
            cursors = cursors[is_active] + 1
            states = states[is_active]
        visited_arcs = np.concatenate(visited_arcs)
        arc_word_idx = np.concatenate(arc_word_idx)
        is_accepted = is_known[arc_word_idx]
        ids = self._ids.take(visited_arcs[is_accepted])
        return (
            is_known,
            ids.flatten().to_numpy(),
            arc_word_idx[is_accepted][pc.list_parent_indices(ids).to_numpy()],
        )
