"""Vectorized pre-tokenization for byte-level BPE: splits batches of texts into words.

Merges never cross word boundaries, and words repeat throughout a corpus. A batch is therefore
encoded by encoding each distinct word once and copying its token ids to every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from swapmeet.llm.tasks import get_offsets

# Contraction suffixes (the part after the apostrophe) in the tokenizer's split pattern.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "0", _SYMBOL: "!"}


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer splits text like `WordSplitter` and has a token for every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


class WordSplitter:
    """Splits texts into words: runs of letters, digits or symbols with an optional leading space,
    contractions, runs of whitespace, and the tokenizer's added tokens."""

    def __init__(self, added_tokens: Sequence[str]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the words of each text as zero-copy views of the input buffer."""
        offsets = get_offsets(texts)
        content = texts.buffers()[2][offsets[0] : offsets[-1]]
        char_offsets = np.cumsum([0, *pc.utf8_length(texts).to_pylist()])
        is_start = np.frombuffer(content, np.uint8) & 0xC0 != 0x80
        is_start[is_start] = self._word_starts(str(content, "utf-8"), char_offsets)
        word_offsets = np.append(np.flatnonzero(is_start), content.size).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), content
        )
        return to_list_array(np.searchsorted(word_offsets, offsets - offsets[0]), words)

    def _word_starts(self, joined_text: str, char_offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters in the concatenated texts that start a word."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        added_spans = [
            match.span()
            for start, end in pairwise(char_offsets.tolist())
            for match in self._added.finditer(joined_text, start, end)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[char_offsets] = is_boundary[np.array(added_spans, int)] = True

        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _BLANK
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # The last character of a whitespace run starts a new word if more text follows it.
        is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return is_start[:-1]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Cache misses are classified by the tokenizer library, so results match its Unicode version.
        """
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds[code_points]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_by_parent_index(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted ascending."""
    return to_list_array(
        np.cumsum(np.bincount(parent_indices + 1, minlength=n_lists + 1)), values
    )


def concat_nested_lists(outer: pa.ListArray, inner: pa.ListArray) -> pa.ListArray:
    """For each list in `outer`, concatenate the `inner` lists that correspond to its elements."""
    return to_list_array(get_offsets(inner)[get_offsets(outer)], inner.values)
