"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by rank.

    Each bit in the lowest bitmap marks a non-empty bucket, and each bit in a higher bitmap marks a non-zero word
    in the level below. Finding the minimum rank takes one find-first-set per level, regardless of queue size.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps: list[list[int]] = []
        while not self._bitmaps or size > 1:
            size = -(-size // _WORD_BITS)
            self._bitmaps.append([0] * size)

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for bitmap in self._bitmaps:
            rank, bit = divmod(rank, _WORD_BITS)
            bitmap[rank] |= 1 << bit

    def push_each(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks >= 0]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked non-empty bucket and return its rank and its positions in ascending order."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        positions = np.concatenate(self._buckets.pop(rank))
        positions.sort()
        return rank, positions
