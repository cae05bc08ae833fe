"""Align one short word sequence against many others."""

from collections.abc import Iterator, Sequence


class SequencePattern:
    """A word sequence with a precomputed bitmask of each word's positions."""

    def __init__(self, words: Sequence[int]):
        self.size = len(words)
        self._words = words
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def common_subsequence(self, text: Sequence[int]) -> int:
        """Return the length of the longest common subsequence with `text`.

        Uses Hyyrö's bit-parallel recurrence (2004).
        """
        unmatched = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, text)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self.size - unmatched.bit_count()

    def shares_run(self, text: Sequence[int], length: int) -> bool:
        """Check if the pattern and `text` share an n-gram of `length` words."""
        return not set(_iter_ngrams(self._words, length)).isdisjoint(
            _iter_ngrams(text, length)
        )


def _iter_ngrams(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))
