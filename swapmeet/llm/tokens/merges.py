"""Exact byte-level BPE encoding and decoding from a tokenizer's vocabulary and merge rules."""

from __future__ import annotations

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swapmeet.llm.tasks import get_offsets
from swapmeet.llm.tokens.encoding import IDS
from swapmeet.llm.tokens.words import (
    WordSplitter,
    is_plain_byte_bpe,
    group_by_parent_index,
)

# Words up to this many bytes use the vectorized merge. Its cost is quadratic in word length, so
# longer words use a heap-based merge instead. Both produce the same token ids.
MAX_SHORT_WORD_BYTES = 64

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class MergeTable:
    """Applies BPE merges to adjacent token pairs, lowest rank first and leftmost on ties."""

    def __init__(self, tokenizer_file: Path):
        config = json.loads(tokenizer_file.read_bytes())
        model = config["model"]
        if model.get("ignore_merges") or not is_plain_byte_bpe(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocabulary = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.splitter = WordSplitter(list(self._added))

        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._ranks = {
            vocabulary[a] << 32 | vocabulary[b]: i for i, (a, b) in enumerate(pairs)
        }
        self._no_rank = len(pairs)
        table = np.array([*sorted(self._ranks.items()), (2**63 - 1, self._no_rank)])
        self._sorted_pairs, self._sorted_ranks = np.ascontiguousarray(table.T)

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word."""
        is_added = pc.is_in(words, pa.array(self._added, pa.string())).to_numpy(
            zero_copy_only=False
        )
        use_scalar = is_added | (np.diff(get_offsets(words)) > MAX_SHORT_WORD_BYTES)
        scalar_ids = pa.array(
            map(self._merge_one, words.filter(use_scalar).to_pylist()), IDS
        )
        return interleave_by_mask(
            use_scalar, scalar_ids, self._merge_together(words.filter(~use_scalar))
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list to text, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = get_offsets(ids)
        byte_offsets = pa.py_buffer(get_offsets(token_bytes)[offsets - offsets[0]])
        texts = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, byte_offsets, token_bytes.buffers()[2]]
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _merge_together(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in vectorized passes, applying one merge per unfinished word per pass."""
        if not len(words):
            return pa.array([], IDS)
        offsets = get_offsets(words)
        ids = self._byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        ]
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        ranks = self._ranks_at(np.arange(len(ids)), ids, word_indices)
        finished = []
        while len(ids):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), word_starts
            )
            is_finished = best_merges >> 32 == self._no_rank
            drop_mask = np.repeat(is_finished, np.diff(word_starts, append=len(ids)))
            finished.append((word_indices[drop_mask], ids[drop_mask]))

            merge_positions = best_merges[~is_finished] & 0xFFFFFFFF
            ids[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            drop_mask[merge_positions + 1] = True
            remaining = np.flatnonzero(~drop_mask)
            ids = ids[remaining]
            word_indices = word_indices[remaining]
            ranks = ranks[remaining]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, ids, word_indices)
        word_indices, ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_indices, kind="stable")
        return group_by_parent_index(
            word_indices[order], ids[order].astype(np.int32), len(words)
        )

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the token pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions] << 32 | ids[next_positions]
        table_indices = np.searchsorted(self._sorted_pairs, pairs)
        same_word = (next_positions > positions) & (
            word_indices[next_positions] == word_indices[positions]
        )
        is_mergeable = same_word & (self._sorted_pairs[table_indices] == pairs)
        return np.where(is_mergeable, self._sorted_ranks[table_indices], self._no_rank)

    def _merge_one(self, word: str) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        # Doubly linked list with a -1 sentinel at each end. Tokens removed by a merge also get -1.
        ids = [-1, *self._byte_ids[list(word.encode())].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(pos: int) -> int:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]], self._no_rank)

        heap = sorted((get_rank(pos), pos) for pos in range(len(ids) - 1))
        while heap[0][0] != self._no_rank:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token_id for token_id in ids if token_id >= 0]


def interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by `mask`, restoring the original element order."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)
