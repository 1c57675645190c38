"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from brewlake.llm import arrays

_CACHE_SLOTS = 2**21
_CACHE_IDS = 2**23

# Keep batches small: encodings are large objects, and the process retains its peak memory.
_TEXTS_PER_CALL = 64

# Uncached words are packed this many to a tokenizer input, each followed by a rare separator word.
_WORDS_PER_TEXT = 32
_SEPARATOR = b" \x01 "


class Encoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # A task has one core. Extra threads would compete with other tasks and each retain memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count of each text."""
        strings = (text.decode(errors="replace") for text in texts)
        ids = [
            encoding.ids
            for batch in batched(strings, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


class CachedWordEncoder(Encoder):
    """Produces the same ids several times faster, for tokenizers that discard whitespace.

    These tokenizers encode each word independently of its context, so only cache misses are
    tokenised. The ids of recently seen words are read from a cache of about 50 MB.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._slots = np.zeros(
            _CACHE_SLOTS, [("word", "u8"), ("start", "i4"), ("count", "i4")]
        )
        max_id = max(self._tokenizer.get_vocab().values())
        self._ids = np.empty(_CACHE_IDS, np.min_scalar_type(max_id))
        self._used = 0
        self._mark_ids, _ = super().encode([_SEPARATOR])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _CACHE_IDS:
            self._slots["word"] = self._used = 0
            self._ids = np.empty(_CACHE_IDS, self._ids.dtype)
        words = arrays.tokenise_words(texts)
        entries = self._slots.take(words.hashes.view(np.int64) & (_CACHE_SLOTS - 1))
        misses = np.flatnonzero(entries["word"] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(words, misses[first_indices])[inverse]

        counts = entries["count"].astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[arrays.concat_ranges(entries["start"], counts)]
        return ids.astype("<u4"), np.diff(offsets[words.bounds])

    def _learn(self, words: arrays.Tokens, indices: np.ndarray) -> np.ndarray:
        data = words.units.tobytes()
        spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        ids, counts = self._encode_words([data[start:end] for start, end in spans])
        if self._used + len(ids) > len(self._ids):
            self._ids = np.pad(self._ids[: self._used], (0, len(ids)))
        self._ids[self._used : self._used + len(ids)] = ids

        entries = np.empty(len(indices), self._slots.dtype)
        entries["word"], entries["count"] = words.hashes[indices], counts
        entries["start"] = self._used + np.cumsum(counts) - counts
        self._slots[entries["word"] & np.uint64(_CACHE_SLOTS - 1)] = entries
        self._used += len(ids)
        return entries

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in packed batches, or individually if the separators are ambiguous."""
        texts = [
            _SEPARATOR.join([*batch, b""]) for batch in batched(words, _WORDS_PER_TEXT)
        ]
        ids, _ = super().encode(texts)
        separator_indices = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(separator_indices) != len(words):
            return super().encode(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process across tasks."""
    # An end-of-word suffix in the vocabulary implies that the tokenizer discards whitespace.
    end_of_word_suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    return CachedWordEncoder(definition) if end_of_word_suffix else Encoder(definition)
