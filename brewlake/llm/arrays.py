"""The words of a few texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import xxhash

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_TOKEN_BYTES = 64
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Tokens:
    """The tokens of texts that lie one after another in ``units``, as bytes or characters."""

    units: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The tokens of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        return self.hashes_of(self.starts, self.ends - self.starts)

    def hashes_of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of ``units``, read eight bytes at a time."""
        data = self.units.view(np.uint8)
        starts = starts * self.units.itemsize
        lengths = lengths * self.units.itemsize
        eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        first = eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(
            first + lengths.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_TOKEN_BYTES, 8):
            left = lengths[longer] - done
            part = eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            hashes[longer] = splitmix64(hashes[longer] ^ part)
            longer = longer[left > 8]
        for token in longer:
            hashes[token] = xxhash.xxh3_64_intdigest(
                data[starts[token] :][: lengths[token]]
            )
        return hashes

    def spans(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where some of the tokens start and end within their own texts."""
        offsets = self.offsets[self.rows[places]]
        return self.starts[places] - offsets, self.ends[places] - offsets

    def run_starts(self, width: int) -> np.ndarray:
        """The tokens that begin a run of ``width`` tokens within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def tokenise_words(texts: Sequence[bytes]) -> Tokens:
    """The runs of bytes between ASCII white space."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    return _tokens_from_mask(
        data, _text_offsets(texts), (data != 32) & (data - np.uint8(9) > 4)
    )


def terms(texts: Sequence[str]) -> Tokens:
    """The runs of letters, marks and digits, in lower case. Positions count code points."""
    characters, offsets = casefold_texts(texts, "LMN")
    return _tokens_from_mask(characters, offsets, characters != 0)


def casefold_texts(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with 16 bits per character, and where each one starts.

    Characters outside the major Unicode ``categories`` are 0, as are the gaps between the texts.
    """
    joined = " ".join(["", *texts, " " * 8])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return _build_casefold_table(categories).take(code_points), _text_offsets(texts)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive tokens, from sums of a rolling polynomial."""
    count = max(len(hashes) - width + 1, 0)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _GOLDEN_RATIO_64, np.uint64).cumprod(),
        out=sums[1:],
    )
    undo = np.full(count, pow(_GOLDEN_RATIO_64, -1, 2**64), np.uint64).cumprod()
    return splitmix64((sums[width:] - sums[:count]) * undo)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection under which every bit affects all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, one range after another."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shifts, lengths)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def deduplicate_row_keys(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, and the distinct pairs of a row and a place among those keys."""
    distinct, places = np.unique(keys, return_inverse=True)
    width = max(len(distinct), 1)
    return distinct, *np.divmod(sorted_unique(rows * width + places), width)


def _tokens_from_mask(
    units: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> Tokens:
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return Tokens(units, offsets, edges[::2] + 1, edges[1::2] + 1)


def _text_offsets(texts: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    return np.cumsum([1, *(len(text) + 1 for text in texts)])


@cache
def _build_casefold_table(categories: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for code in range(len(table)):
        if unicodedata.category(chr(code))[0] in categories:
            lower = ord(chr(code).lower()[0])
            # The rare characters beyond 16 bits share the codes of the surrogates.
            table[code] = (
                lower if lower < 2**16 else _SURROGATES[lower % len(_SURROGATES)]
            )
    return table
