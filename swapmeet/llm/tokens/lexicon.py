"""A minimal acyclic finite-state transducer (FST) that maps word bytes to token ids.

Each arc emits, as early as possible, the ids common to all words that pass through it. States with
identical arcs are then merged, so words share both prefixes and suffixes. The arcs are stored in
an uncompressed Arrow file, which readers memory-map for zero-copy access.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from swapmeet.llm.tasks import get_offsets
from swapmeet.llm.tokens.encoding import IDS
from swapmeet.llm.tokens.words import concat_nested_lists, group_by_parent_index

# An arc's key is state * NUM_LABELS + label. Labels 0-255 are bytes; END marks the end of a word.
END = 256
NUM_LABELS = 257
ARC_SCHEMA = pa.schema({"key": pa.int64(), "target": pa.int32(), "output": IDS})

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a lexicon. Supports words of up to a few hundred bytes."""
    # States are numbered in post-order, so the final state, which has no arcs, is 0.
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state after the `depth` bytes and `n_emitted` ids shared by all `entries`."""
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix = (
                commonprefix([ids for _, ids in group]) if group[1:] else group[0][1]
            )
            target = build_state(group, depth + 1, len(prefix)) if byte else 0
            arcs.append((byte[0] if byte else END, target, prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in ids_by_word.items()), 0, 0
    )
    rows = [
        (state * NUM_LABELS + label, target, output)
        for arcs, state in states.items()
        for label, target, output in arcs
    ]
    # The sentinel row keeps binary searches in bounds and points to the start state.
    rows.append((2**63 - 1, root, ()))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.record_batch(list(map(list, zip(*rows))), schema=ARC_SCHEMA)
        )
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A memory-mapped lexicon file. Its pages are shared by all processes on the same host."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._targets[-1]) + 1

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a hit mask and each hit's token ids. Vectorized over words, one byte per step."""
        offsets = get_offsets(words)
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8)
        is_hit = np.zeros(len(words), bool)
        active = np.arange(len(words))
        states = np.full(len(words), self._targets[-1])
        steps = [(active[:0], active[:0])]
        while len(active):
            positions = offsets[active] + len(steps) - 1
            at_end = positions == offsets[active + 1]
            labels = np.where(
                at_end, np.int64(END), word_bytes.take(positions, mode="clip")
            )
            keys = states * np.int64(NUM_LABELS) + labels
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            steps.append((active[has_arc], arcs[has_arc]))
            is_hit[active[has_arc & at_end]] = True
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]

        word_indices, arcs = map(np.concatenate, zip(*steps))
        order = np.argsort(word_indices, kind="stable")
        paths = group_by_parent_index(
            word_indices[order], arcs[order], len(words)
        ).filter(is_hit)
        return is_hit, concat_nested_lists(paths, self._outputs.take(paths.values))
