"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized batch queries."""

import numpy as np

from cinetally.llm.arrays import lengths_to_offsets, run_start_mask


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree with each level stored as one bit vector (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, which stably sorts the symbols. A traversal
    therefore ends at the count of smaller symbols plus the rank: the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray, bit_width: int) -> None:
        self._levels = []
        for bit in range(bit_width):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position, defaulting to its own symbol."""
        for bit, level in enumerate(self._levels):
            ones_before = level.rank(positions)
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


def build_suffix_array(text: np.ndarray, bit_width: int) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0 sentinel."""
    size, prefix_length = len(text), 63 // bit_width
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with suffixes sampled every ``stride`` positions."""

    def __init__(self, text: np.ndarray, stride: int = 16) -> None:
        text = np.pad(text, (0, 1))
        self._size = len(text)
        self._largest = int(text.max())
        bit_width = max(self._largest.bit_length(), 1)
        suffix_array = build_suffix_array(text, bit_width)
        self._transform = WaveletTree(text[suffix_array - 1], bit_width)
        is_sampled = suffix_array % stride == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each pattern ``symbols[start:start + length]``.

        Returns two rows: the start and exclusive end of each pattern's suffix array interval.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        remaining = lengths
        while len(active):
            remaining = remaining - 1
            symbol = symbols[starts[active] + remaining]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            lo, hi = bounds[:, active] = (
                self._transform.sorted_rank(bounds[:, active], symbol) * in_alphabet
            )
            is_active = (lo < hi) & (remaining > 0)
            active = active[is_active]
            remaining = remaining[is_active]
        return bounds

    def locate(self, indices: np.ndarray) -> np.ndarray:
        """Map suffix array indices to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(indices), np.int64)
        active = np.arange(len(indices))
        steps = 0
        while len(active):
            is_sampled = self._sampled.get(indices)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(indices[is_sampled])] + steps
            )
            active = active[~is_sampled]
            indices = self._transform.sorted_rank(indices[~is_sampled])
            steps = steps + 1
        return positions
