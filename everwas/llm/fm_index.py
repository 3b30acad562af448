"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard's passages, with vectorized pattern search."""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Stores a symbol sequence as one packed bit vector per level, in the pointer-free wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range(max(alphabet_size - 1, 1).bit_length()):
            is_one = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(packed).astype(np.int64)
            self._levels.append(
                (
                    packed,
                    popcounts.cumsum() - popcounts,
                    len(is_one) - int(popcounts.sum()),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus the equal symbols before its position (the LF mapping).

        Levels start at the least significant bit, so traversing them is a radix sort and needs no count table.
        """
        for bit, (packed, ones_before, num_zeros) in enumerate(self._levels):
            word_index = positions >> 6
            ones_rank = ones_before.take(word_index) + np.bitwise_count(
                packed.take(word_index) & _LOW_BIT_MASKS.take(positions & 63)
            )
            positions = positions - ones_rank
            positions += (symbols >> bit & 1) * (num_zeros + ones_rank - positions)
        return positions


class FMIndex:
    """Counts occurrences of symbol sequences in passages. Matches never cross passage boundaries."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        """Build the index. Passage `i` is `symbols[offsets[i]:offsets[i + 1]]`, and symbols are zero-based."""
        sequence = np.insert(symbols + 1, offsets[1:], 0)
        self._size = len(sequence)
        self._transform = WaveletTree(
            sequence[_build_suffix_array(sequence) - 1], int(sequence.max()) + 1
        )

    def matching_statistics(
        self,
        text: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        min_occurrences: np.ndarray,
    ) -> np.ndarray:
        """For each end offset in `text`, return the length of the longest suffix with at least `min_occurrences` hits.

        Backward searches run in lockstep, each up to its `max_lengths` entry. `text` uses the index's alphabet.
        """
        lengths = np.zeros(len(ends), np.int64)
        active_queries = np.flatnonzero(max_lengths > 0)
        ranges = np.repeat([[0], [self._size]], len(active_queries), axis=1)
        length = 0
        while len(active_queries):
            length += 1
            ranges = self._transform.sorted_place(
                text[ends[active_queries] - length].astype(np.int64) + 1, ranges
            )
            is_match = ranges[1] - ranges[0] >= min_occurrences[active_queries]
            lengths[active_queries[is_match]] = length
            can_extend = is_match & (max_lengths[active_queries] > length)
            active_queries = active_queries[can_extend]
            ranges = ranges.compress(can_extend, axis=1)
        return lengths


def _build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Separators get distinct ranks, so the longest passage bounds the pass count."""
    size = len(sequence)
    is_separator = sequence == 0
    rank = np.where(
        is_separator, is_separator.cumsum() - 1, sequence + is_separator.sum()
    )
    prefix_length = 1
    while True:
        keys = rank * (int(rank.max()) + 1) + np.roll(rank, -prefix_length)
        order = keys.argsort()
        rank[order] = np.concatenate([[0], (np.diff(keys[order]) != 0).cumsum()])
        if rank[order[-1]] == size - 1:
            return order
        prefix_length *= 2
