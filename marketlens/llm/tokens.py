"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import array
import base64
import os

#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Markers that stand for one id wherever a text holds them.
MARKERS = {"<|endoftext|>": 50256}
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, remembering the ids of words.

    The split pattern never joins what stands before a blank with what stands
    after it, so a text can be encoded word by word. The exception is a blank
    followed by more white space; such texts are encoded whole.
    """

    def __init__(self, folder: str, ranks: str = "byte_bpe_50k.tiktoken"):
        import tiktoken

        with open(os.path.join(folder, ranks), "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=merges,
                                         special_tokens={}).encode_ordinary
        self._words: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        return array.array("I", self._encode(text)).tobytes()

    def _learn(self, words: list[str]) -> None:
        if len(self._words) > REMEMBERED:
            self._words.clear()
        for w in words:
            if w not in self._words:
                self._words[w] = None if not w or w[0].isspace() else self._ids(" " + w)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        for marker, number in MARKERS.items():
            if text and marker in text:
                return array.array("I", [number]).tobytes().join(map(self.encode, text.split(marker)))
        first, *words = (text or "").split(" ")
        try:
            ids = [*map(self._words.__getitem__, words)]
        except KeyError:
            self._learn(words)
            ids = [*map(self._words.__getitem__, words)]
        if None in ids:
            return self._ids(text)
        return self._ids(first) + b"".join(ids)
