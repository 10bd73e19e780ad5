"""Text encoding with the `tokenizers` library, cached so frequent words are encoded only once."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from swapmeet.llm.tasks import get_offsets
from swapmeet.llm.tokens.words import (
    WordSplitter,
    to_list_array,
    concat_nested_lists,
    is_plain_byte_bpe,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_WORDS = 2**19
WORDS_PER_CALL = 512

IDS = pa.list_(pa.int32())


def resolve_tokenizer_path(tokenizer_file: str | None) -> Path:
    """Return the given path, falling back to the default tokenizer in `TOKENIZER_DIR`."""
    return Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


class Encoder:
    """Encodes full texts using a tokenizer file, without special tokens, truncation or padding.

    The file is read where the encoder is constructed. Broadcast the encoder so that each worker
    reuses one instance, and its word cache, across tasks.
    """

    def __init__(self, tokenizer_file: str | None = None):
        path = resolve_tokenizer_path(tokenizer_file)
        content = path.read_bytes()
        config = json.loads(content)
        self.version = f"{path.stem}@{sha256(content).hexdigest()[:12]}"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._splitter = (
            WordSplitter(added_tokens) if is_plain_byte_bpe(config) else None
        )
        if self._splitter:
            # The input is already split into words, so skip the library's regex splitting.
            self._tokenizer.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._tokenizer.post_processor = None
        # Regular (non-added) tokens represent each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        # Word cache: an array of token id lists, and each word's index into that array.
        self._ids = pa.array([], IDS)
        self._places: dict[str, int] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self._splitter is None:
            encode = self._tokenizer.encode
            ids = (
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            )
            return pa.array(ids, IDS)
        words = self._splitter.split(texts)
        dict_array = words.values.dictionary_encode()
        return concat_nested_lists(
            words, self._recall(dict_array.dictionary).take(dict_array.indices)
        )

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        word_array = words.to_numpy(zero_copy_only=False)
        n_cached = len(self._ids)
        indices = np.fromiter(
            map(self._places.get, word_array, repeat(-1)), np.int64, len(word_array)
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = n_cached + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._ask_library(words.take(misses))])
        self._ids = ids[:REMEMBERED_WORDS]
        self._places.update(zip(word_array[misses], range(n_cached, REMEMBERED_WORDS)))
        return ids.take(indices)

    def _ask_library(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words. The fast path omits word boundaries, so derive them from byte lengths."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        batches = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        id_lists = (
            self._tokenizer.encode_batch_fast([batch], **options)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        token_ends = np.cumsum(self._token_bytes[ids])
        offsets = get_offsets(words)
        return to_list_array(
            np.searchsorted(token_ends, offsets - offsets[0], side="right"), ids
        )
