"""Byte-level BPE encoding from a vocabulary file, with a cache of token ids for recent words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from booktally.llm.arrays import lengths_to_offsets, concat_ranges, mix64

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_BYTES = 2**21
_SHORT_WORD_BYTES = 64
_KEY_BYTES, _IDS_PER_SLOT = 16, 8
_CACHE_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "i8"), ("end", "i8")]
)
_TAIL_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pre-tokenization regex that a byte-level BPE tokenizer applies before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SEPARATOR = "\uffff"
# UTF-8 lead bytes of two-byte and three-byte non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class SubwordEncoder:
    """A much faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    ``path`` is a ``tokenizers`` vocabulary file and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. It is read on construction, so executors don't need the file. Up to
    ``remembered_words`` words are cached with their token ids, at about 50 bytes each. The cache
    size does not affect the output.
    """

    def __init__(self, path: str | None = None, remembered_words: int = 2**20) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = vocab_path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not splits_at_spaces
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary.")
        self.vocabulary_size = Tokenizer.from_str(self._definition).get_vocab_size()
        special_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._not_plain = "|".join([r"[^\x00-\x{23f}]", *special_patterns])
        self._ranks = _build_merge_ranks(config["model"])
        self._remembered_words = remembered_words
        self._memory = self._tokenizer = self._quick_tokenizer = None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self._memory is None:
            self._start()
        words, word_offsets = _pretokenize(texts)
        ids, offsets = self._memory.ids_of(words, self._tokenize)
        offsets = offsets[word_offsets]
        return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _start(self) -> None:
        """Lazily initialise state that is unserialisable or too large to send to executors."""
        special_tokens = {_SEPARATOR: self.vocabulary_size}
        self._quick_tokenizer = Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._memory = _WordCache(
            self._remembered_words, np.min_scalar_type(self.vocabulary_size)
        )

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids and each word's start and end offsets into them.

        Short Latin-script words use ``tiktoken``, which applies the same merges in a third of the
        time. The rest fall back to ``tokenizers``, because the two libraries' Unicode tables may
        differ for other scripts.
        """
        words = words.cast(pa.large_string())
        use_fallback = np.array(pc.match_substring_regex(words, self._not_plain))
        use_fallback |= pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        strings = words.to_numpy(zero_copy_only=False)
        joined = _SEPARATOR.join([*strings[~use_fallback], ""])
        fast_ids = self._quick_tokenizer.encode_to_numpy(joined, allowed_special="all")
        fallback_ids = [
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids, np.uint32
            )
            for word in strings[use_fallback]
        ]
        starts, ends = np.zeros((2, len(words)), np.int64)
        separators = np.flatnonzero(fast_ids == self.vocabulary_size)
        starts[~use_fallback], ends[~use_fallback] = (
            np.append(0, separators + 1)[:-1],
            separators,
        )
        offsets = len(fast_ids) + lengths_to_offsets([len(ids) for ids in fallback_ids])
        starts[use_fallback], ends[use_fallback] = offsets[:-1], offsets[1:]
        return np.concatenate([fast_ids, *fallback_ids]), starts, ends


class _WordCache:
    """A direct-mapped cache from words to token ids, with vectorized batch lookup.

    The key is a word's bytes and length, so hits are exact; words too long for the key aren't
    cached. Each key hashes to a single slot, and a collision evicts the earlier entry. Slots point
    into a pool of token ids, and the whole cache is cleared when the pool is full.
    """

    def __init__(self, slots: int, id_type: np.dtype) -> None:
        self._slots = np.zeros(1 << max(slots.bit_length() - 1, 0), _CACHE_SLOT_DTYPE)
        self._pool = np.zeros(_IDS_PER_SLOT * slots, id_type)
        self._used = 0
        self._masks = np.uint8(0xFF) * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)

    def ids_of(
        self, words: pa.Array, tokenize: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets of non-empty words, tokenizing each distinct miss once."""
        if self._used > (_IDS_PER_SLOT - 1) * len(self._slots):
            self._slots, self._used = np.zeros(len(self._slots), _CACHE_SLOT_DTYPE), 0
        heads, tails, lengths = self._keys(words)
        slot_indices = mix64(heads + tails * _TAIL_HASH_MULTIPLIER).view(np.int64) & (
            len(self._slots) - 1
        )
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero((entries["head"] != heads) | (entries["tail"] != tails))

        dict_encoded = words.take(misses).dictionary_encode()
        ids, starts, ends = tokenize(dict_encoded.dictionary)
        pool_offset = self._append(ids)
        codes = dict_encoded.indices.to_numpy()
        new_entries = np.empty(len(misses), _CACHE_SLOT_DTYPE)
        new_entries["head"], new_entries["tail"] = heads[misses], tails[misses]
        new_entries["start"], new_entries["end"] = (
            pool_offset + starts[codes],
            pool_offset + ends[codes],
        )
        entries.put(misses, new_entries)
        is_cacheable = lengths[misses] < _KEY_BYTES
        self._slots.put(slot_indices[misses[is_cacheable]], new_entries[is_cacheable])
        starts = entries["start"].copy()
        ends = entries["end"].copy()
        return self._pool.take(concat_ranges(starts, ends)), lengths_to_offsets(
            ends - starts
        )

    def _keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the two 64-bit halves of each word's cache key, and the length stored in it."""
        data, offsets = _get_buffers(words)
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        sliding_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, _KEY_BYTES)
        keys &= self._masks.take(lengths, axis=0)
        keys[:, -1] = lengths
        return *keys.view(np.uint64).T, lengths

    def _append(self, ids: np.ndarray) -> int:
        """Append ids to the pool, growing it if needed, and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start


def _build_merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each single byte and merged token to its id, which must also be its merge rank."""
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    placeholders = count(0x100)
    byte_decoder = {
        byte if byte in printable_bytes else next(placeholders): byte
        for byte in range(0x100)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)):
        raise ValueError(
            "The ids of a byte-level BPE vocabulary must follow its merges."
        )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words' bytes and the per-text word offsets.

    Splits only where the tokenizer also splits: it never merges whitespace with a preceding
    visible character, or a full stop or comma with a preceding letter.
    """
    data, offsets = _get_buffers(texts.cast(pa.large_binary()))
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    maybe_unicode_space = (prev2 == _TWO_BYTE_SPACE_LEAD) | np.isin(
        prev3, _THREE_BYTE_SPACE_LEADS
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    before_punctuation = data.take(punctuation - 1, mode="clip")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[np.where(prev1 < 0x80, prev1 > ord(" "), ~maybe_unicode_space)]
    ] = True
    is_boundary[
        punctuation[(before_punctuation >= ord("a")) & (before_punctuation <= ord("z"))]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy Arrow binary array, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array; the inverse of ``pack_binary_array``."""
    data, offsets = _get_buffers(packed.cast(pa.large_binary()))
    return data.view(dtype), offsets // dtype.itemsize


def _get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
