"""Vectorized tokenization of a batch of texts into word positions and hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from booktally.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class TokenizedTexts:
    """Texts split into runs of letters, digits and combining marks, hashed case-insensitively.

    ``points`` holds the code points of all texts, with a newline before and after each, and text
    ``i`` begins at ``origins[i]``. ``starts`` and ``ends`` are each word's offsets in ``points``.
    ``owners`` holds each word's text index; text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(["", *texts, ""])
        self.points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._alphabet = np.flatnonzero(np.bincount(self.points))

        normalised = self.map_characters(_normalise_code_point, np.uint64)
        boundaries = np.flatnonzero(np.diff(normalised != 0)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.owners = lengths_to_segment_ids(np.diff(self.bounds))

        # Polynomial prefix hashes of the joined text give the hash of any substring in O(1).
        normalised *= _powers(_HASH_BASE, len(normalised))
        self._prefix_sums = np.cumsum(normalised, out=normalised)
        self._start_factors = _powers(_INVERSE_HASH_BASE, len(normalised))[self.starts]
        self.hashes = self.hashes_up_to(self.ends)

    def hashes_up_to(
        self, ends: np.ndarray, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the prefix of each selected word (all by default) up to its offset in ``ends``."""
        sums = (
            self._prefix_sums[ends - 1]
            - self._prefix_sums[self.starts[word_indices] - 1]
        )
        return mix64(sums * self._start_factors[word_indices])

    def map_characters(self, func, dtype) -> np.ndarray:
        """Map ``func`` over the characters in ``points``, with one call per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table[self.points]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, and the per-text offsets."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for shift in range(width):
            hashes = (
                hashes * np.uint64(_HASH_BASE)
                + self.hashes[shift : shift + num_windows]
            )
        within_text = self.owners[:num_windows] == self.owners[width - 1 :]
        return mix64(hashes[within_text]), lengths_to_offsets(
            (np.diff(self.bounds) - width + 1).clip(min=0)
        )


def _normalise_code_point(character: str) -> int:
    is_word_char = character.isalnum() or unicodedata.category(character).startswith(
        "M"
    )
    return ord(character.lower()[0]) if is_word_char else 0


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
