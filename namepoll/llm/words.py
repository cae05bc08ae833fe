"""Compute 64-bit hashes of the words and word n-grams in batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namepoll.llm.batches import expand_runs, sizes_to_offsets

_BLANK = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(_BLANK if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
_PUNCTUATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3004}\x{FF01}-\x{FF0F}]"
)


@dataclass(frozen=True)
class Words:
    """Concatenated word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """Map word hashes to ids starting at 1. Out-of-vocabulary words map to 0."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.concatenate([[np.uint64(0)], np.unique(hashes)])
        # A sparse table indexed by the high bits of each hash resolves most words in one lookup.
        self._shift = np.uint64(60 - len(self._hashes).bit_length())
        slots = (self._hashes[1:] >> self._shift).view(np.int64)
        self._by_slot = np.zeros(1 << 64 - int(self._shift), np.int32)
        self._by_slot[slots] = np.arange(1, len(self._hashes))
        self._by_slot[slots[1:][slots[1:] == slots[:-1]]] = -1

    def __len__(self) -> int:
        return len(self._hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        word_ids = self._by_slot.take((hashes >> self._shift).view(np.int64))
        collisions = np.flatnonzero(word_ids < 0)
        word_ids[collisions] = self._hashes[:-1].searchsorted(hashes[collisions])
        return word_ids * (self._hashes.take(word_ids) == hashes)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating null texts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return content, offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(
    hashes: np.ndarray, next_values: np.ndarray | np.uint64
) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    return mix64(hashes * _GOLDEN_GAMMA + next_values)


def split_words(texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE) -> Words:
    """Apply `translation_table`, split on spaces and hash each word."""
    content, offsets = utf8_bytes(texts)
    normalized = np.frombuffer(
        content.translate(translation_table) + b" " * 8, np.uint8
    )
    delimited = np.insert(normalized, offsets, _BLANK)
    in_word = delimited != _BLANK
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(
        _hash_spans(delimited, starts, ends - starts), np.diff(first_word_indices)
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into hashed words, ignoring case and punctuation."""
    cleaned_texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned_texts), _PUNCTUATION_TABLE)


def shingle_hashes(words: Words, width: int) -> Words:
    """Hash every shingle of `width` words, keeping duplicates.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    first_word_indices = sizes_to_offsets(words.counts)[:-1]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = words.hashes.copy()
    for length in range(1, width):
        short_text_starts = first_word_indices[
            (words.counts > 0) & (words.counts <= length)
        ]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-length] = extend_hashes(hashes[:-length], words.hashes[length:])
        hashes[short_text_starts] = short_text_hashes
    text_idx, shingle_idx = expand_runs(shingle_counts)
    return Words(hashes[first_word_indices[text_idx] + shingle_idx], shingle_counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. `data` needs 7 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    span_idx, block_idx = expand_runs((lengths - 1) >> 3)
    byte_offsets = 8 * (block_idx + 1)
    tail_blocks = uint64_view[starts[span_idx] + byte_offsets]
    tail_blocks &= _BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    np.add.at(
        hashes,
        span_idx,
        extend_hashes(mix64(tail_blocks), byte_offsets.view(np.uint64)),
    )
    return hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA
