"""Word tokenization of a block of texts into arrays. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from everwas.llm.blocks import enumerate_runs, lengths_to_offsets

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The words of all texts as one flat, dictionary-encoded array. Null texts have no words.

    `ids` index into `vocabulary`, and text `i` spans positions `offsets[i]` to `offsets[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        if (empty_id := self.vocabulary.index("").as_py()) >= 0:
            is_word = self.ids != empty_id
            self.ids, self.offsets = (
                self.ids[is_word],
                lengths_to_offsets(is_word)[self.offsets],
            )
        self.counts = np.diff(self.offsets)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every sliding window of `width` words within a text."""
        text_idx, relative_starts = enumerate_runs(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_idx, self.offsets[text_idx] + relative_starts

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return 64-bit rolling hashes of n-grams. They depend only on the words, so are comparable across blocks."""
        prefix_sums, inverse_powers = self._polynomial
        hashes = (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]
        return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)).view(
            np.int64
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        terms = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]
        terms *= np.full(len(terms), _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        return (
            prefix_sums,
            np.full(len(prefix_sums), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod(),
        )
