"""Batch tokenization of texts using a `tokenizers` JSON definition."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from namepoll.llm.batches import expand_runs, sizes_to_offsets
from namepoll.llm.words import utf8_bytes

# The word cache is reset when it exceeds either limit, at about 70 MB.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 64

# Words are looked up by a hash of their cache key: their bytes and length packed into three uint64s.
_KEY_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_KEY_BYTES = _KEY_FACTORS.nbytes
_SLOT_BITS = 22


@lru_cache(1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder for a tokenizer's JSON, reusing its cache across tasks."""
    return Encoder(definition)


class Encoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode` with no special tokens added.

    A plain byte-level BPE never merges across the space before a word. For these tokenizers, each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating null texts as empty."""
        if not self._by_words:
            return self._encode_directly(texts.fill_null("").to_pylist())
        words, first_word_indices = _split_at_word_boundaries(texts)
        dict_array = words.dictionary_encode()
        entries = self._entries_for(dict_array.dictionary)
        starts = self._bounds[entries]
        sizes = (self._bounds[entries + 1] - starts)[dict_array.indices]
        offsets = sizes_to_offsets(sizes)
        cache_indices = np.repeat(
            starts[dict_array.indices] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        return self._ids[cache_indices], offsets[first_word_indices]

    def _entries_for(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache entry, encoding words that are new, evicted or too long for a key."""
        if len(self._keys) > _REMEMBERED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        keys, fits_in_key = _compute_word_keys(words)
        slots = (keys @ _KEY_FACTORS) >> np.uint64(64 - _SLOT_BITS)
        entries = self._entries[slots]
        is_cached = fits_in_key & (entries >= 0)
        is_cached[is_cached] = (self._keys[entries[is_cached]] == keys[is_cached]).all(
            axis=1
        )
        misses = np.flatnonzero(~is_cached)
        uncached_words = words.take(misses).to_numpy(zero_copy_only=False).tolist()
        entries[misses] = len(self._keys) + np.arange(len(misses))
        ids, _ = self._encode_directly(_merge_adjacent_words(uncached_words))
        word_ends = np.cumsum(np.fromiter(map(len, uncached_words), np.int64))
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        _append_in_place(self._bounds, len(self._ids) + id_ends)
        _append_in_place(self._ids, ids)
        _append_in_place(self._keys, keys[misses])
        self._entries[slots[misses]] = entries[misses]
        return entries

    def _encode_directly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library does not spawn threads alongside Spark tasks.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            list(map(len, ids))
        )

    def _forget(self) -> None:
        self._entries = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._keys = np.empty((0, len(_KEY_FACTORS)), np.uint64)
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)


def _append_in_place(array: np.ndarray, rows: np.ndarray) -> None:
    """Append rows in place to avoid a second copy in memory. The array must have no views."""
    old_length = len(array)
    array.resize((old_length + len(rows), *array.shape[1:]), refcheck=False)
    array[old_length:] = rows


def _compute_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and whether the whole word fits in it."""
    sizes = pc.binary_length(words).to_numpy()
    fits_in_key = sizes < _KEY_BYTES
    word_idx, byte_idx = expand_runs(sizes * fits_in_key)
    keys = np.zeros((len(words), _KEY_BYTES), np.uint8)
    keys[word_idx, byte_idx] = np.frombuffer(
        words.filter(fits_in_key).buffers()[2] or b"", np.uint8, len(word_idx)
    )
    keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys.view(np.uint64), fits_in_key


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            _is_visible(ord(char))
            for token in added_tokens
            for char in token["content"]
        )
    )


def _is_visible(byte: int | np.ndarray) -> bool | np.ndarray:
    """Return whether a byte is visible ASCII, and so cannot be part of a whitespace character."""
    return (byte > 0x20) & (byte < 0x7F)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII byte.

    Return the words and the index of each text's first word.
    """
    content, offsets = utf8_bytes(texts)
    data = np.frombuffer(b" " + content + b"  ", np.uint8)
    visible = _is_visible(data)
    is_boundary = (data[1:-1] == 0x20) & (visible[:-2] | visible[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, boundaries.searchsorted(offsets)


def _merge_adjacent_words(words: list[bytes]) -> list[str]:
    """Concatenate adjacent words wherever a token boundary between them is still guaranteed."""
    content = b"".join(words)
    data = np.frombuffer(b" " + content + b"  ", np.uint8)
    offsets = sizes_to_offsets(list(map(len, words)))
    prev_byte = data[offsets]
    current_byte = data[offsets + 1]
    next_byte = data[offsets + 2]
    can_merge = (current_byte == 0x20) & (
        _is_visible(prev_byte) | _is_visible(next_byte)
    )
    can_merge[::_WORDS_PER_CALL] = can_merge[-1] = False
    boundaries = offsets[~can_merge].tolist()
    return [
        content[start:end].decode() for start, end in zip(boundaries, boundaries[1:])
    ]
