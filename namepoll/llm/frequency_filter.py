"""The log-frequency Bloom filter of Talbot and Osborne (2007)."""

from dataclasses import dataclass

import numpy as np

from namepoll.llm.batches import expand_runs
from namepoll.llm.words import extend_hashes

# Maps each 18-bit value to three bits of a 64-bit word. An entry sets two such masks in the same
# word, so a probe needs only one access to the filter.
_THREE_BIT_MASKS = np.bitwise_or.reduce(
    [
        np.uint64(1) << (np.arange(1 << 18, dtype=np.uint64) >> shift & 63)
        for shift in (0, 6, 12)
    ]
)
_LEVELS = 64


@dataclass(frozen=True)
class FrequencyFilter:
    """Stores a count c as the entries (key, 1) to (key, level), with level = 1 + floor(log2 c).

    A lookup probes successive levels until an entry is missing. It never underestimates, and
    overestimates by d with probability about p^d, where p is the false-positive rate: 4% at 8 bits
    per entry, 1% at 12. Levels up to `implied_levels` are assumed present and are not stored.
    """

    bits_per_entry: int = 12
    implied_levels: int = 0

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build and serialise a filter sized to fit the given counts."""
        key_idx, level_offsets = expand_runs(
            np.maximum(quantise_counts(counts) - self.implied_levels, 0)
        )
        words = np.zeros(len(key_idx) * self.bits_per_entry // 64 + 1, np.uint64)
        levels = (level_offsets + self.implied_levels + 1).view(np.uint64)
        np.bitwise_or.at(words, *_bit_positions(keys[key_idx], levels, len(words)))
        return words.tobytes()

    def read(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key in a serialised filter."""
        words = np.frombuffer(packed, np.uint64)
        last_level = self.implied_levels + 1
        is_present = _contains(words, keys, np.uint64(last_level))
        levels = is_present + self.implied_levels
        active_idx, stride = np.flatnonzero(is_present), 4
        # Few keys reach the higher levels, so probe more levels on each iteration.
        while len(active_idx) and last_level < _LEVELS:
            probe_levels = np.arange(
                last_level + 1, last_level + 1 + stride, dtype=np.uint64
            )
            hits = np.logical_and.accumulate(
                _contains(words, keys[active_idx], probe_levels[:, None])
            )
            levels[active_idx] += hits.sum(axis=0)
            active_idx = active_idx[hits[-1]]
            last_level = last_level + stride
            stride = stride * 4
        return np.minimum(levels, _LEVELS)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to log2 levels: 0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.int64)


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    lower_bounds = 2.0 ** np.arange(_LEVELS)
    return np.concatenate([[0], (3 * lower_bounds - 1) / 2])[levels]


def _bit_positions(
    keys: np.ndarray, levels: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each (key, level) entry."""
    hashes = extend_hashes(keys, levels).view(np.int64)
    masks = (
        _THREE_BIT_MASKS[hashes & 0x3FFFF] | _THREE_BIT_MASKS[hashes >> 18 & 0x3FFFF]
    )
    return (hashes >> 36 & 0xFFFFFFF) * num_words >> 28, masks


def _contains(words: np.ndarray, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    word_idx, masks = _bit_positions(keys, levels, len(words))
    return words[word_idx] & masks == masks
