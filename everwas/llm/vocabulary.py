"""Byte-level BPE vocabularies, where a token's id is also its merge rank."""

import base64
import json
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

NO_TOKEN = -1

# Bytes that map to their own code point in tokenizer files. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """Tokens indexed by id, with merge lookup tables. Two tokens merge if their concatenated bytes form a token."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.of_byte = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.of_two_bytes = np.array(
            [ids.get(pair.to_bytes(2), NO_TOKEN) for pair in range(2**16)], np.int32
        )
        merges_by_left = defaultdict(dict)
        merges_by_right = defaultdict(dict)
        for token, merged_id in ids.items():
            for split in range(1, len(token)):
                if (left := ids.get(token[:split])) is not None and (
                    right := ids.get(token[split:])
                ) is not None:
                    merges_by_left[left][right] = merges_by_right[right][left] = (
                        merged_id
                    )
        self.with_next = _MergeIndex(merges_by_left, len(tokens))
        self.with_previous = _MergeIndex(merges_by_right, len(tokens))

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a file with one Base64-encoded token and its rank per line. Ranks must be contiguous from 0."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        by_rank = {int(rank): base64.b64decode(token) for token, _, rank in entries}
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"the ranks in {path} have gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))])

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Self:
        """Read a plain byte-level BPE in the JSON format of the tokenizers library, without its special tokens."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        merged = [
            "".join(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model.get("merges", [])
        ]
        tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged)]
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_plain
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or tokens[256:] != merged
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE whose ids follow its merges"
            )
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=256))
        return cls(
            [token.translate(byte_decoder).encode("latin-1") for token in tokens]
        )


class _MergeIndex:
    """A lookup from each token to its sorted, mergeable neighbours on one side and the resulting merged tokens."""

    def __init__(self, merges: dict[int, dict[int, int]], size: int):
        rows = [sorted(merges.get(token, {}).items()) for token in range(size)]
        self._offsets = np.cumsum([0, *map(len, rows)]).tolist()
        entries = np.array([entry for row in rows for entry in row], np.int32).reshape(
            -1, 2
        )
        self._neighbours, self._joined = np.ascontiguousarray(entries.T)

    def __call__(self, token: int, neighbours: np.ndarray) -> np.ndarray:
        """Return the merged token id for `token` and each neighbour, or `NO_TOKEN` if they do not merge."""
        row = slice(self._offsets[token], self._offsets[token + 1])
        mergeable = self._neighbours[row]
        if not len(mergeable):
            return np.full(len(neighbours), NO_TOKEN, np.int32)
        indices = mergeable[:-1].searchsorted(neighbours)
        return np.where(
            mergeable.take(indices) == neighbours,
            self._joined[row].take(indices),
            NO_TOKEN,
        )
