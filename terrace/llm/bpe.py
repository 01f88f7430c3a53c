"""Byte-level BPE encoding by dynamic programming over prefixes.

Every byte prefix of a piece of text has exactly one valid encoding, so it is
enough to store each prefix's last token. The last token of a longer prefix is
the one vocabulary entry that ends there and whose join with the last token
before it is itself encoded as these two. Text can therefore be appended
exactly without encoding the earlier part again, and after an edit only the
piece of text around it is encoded anew.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import regex

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000  # a worker's memory for pieces seen before
CACHED_BYTES = 64  # longer pieces are not kept


class Vocabulary:
    """Ranks by token (``token -> id``); lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(token) for token in self.tokens]
        self.longest = max(self.sizes)
        self._ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._ends.add_word(token.decode("latin-1"), rank)
        self._ends.make_automaton()
        self._valid: dict[tuple[int, int], bool] = {}
        self._pieces: dict[bytes, bytes] = {}
        self._split = regex.compile(SPLIT)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: one line per token, its base64 form and its id."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _merged(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first; only for joins of two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.tokens)), i) for i in range(len(parts) - 1))
            if rank == len(self.tokens):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` in a valid encoding."""
        if len(self._valid) >= CACHED_PIECES:
            self._valid.clear()
        valid = self._valid[left, right] = self._merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return valid

    def extend(self, data: bytes, last: list[int], begin: int = 0) -> None:
        """Append to ``last`` the last tokens of the prefixes of ``data[begin:]``
        that it lacks; tokens are found where they end, all in one pass."""
        known, follows, done = self._valid, self._follows, len(last)
        for end, token in self._ends.iter(data.decode("latin-1"), begin + max(0, done - self.longest)):
            end -= begin
            if end != len(last):
                continue  # this prefix has its token
            start = end - self.sizes[token]
            if start >= -1:
                if start >= 0:
                    pair = last[start], token
                    if not (known[pair] if pair in known else follows(*pair)):
                        continue
                last.append(token)
        if len(last) != len(data) - begin:
            raise ValueError("the vocabulary lacks single bytes")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last: list[int] = []
        self.extend(piece, last)
        return self.read_back(last)

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix, followed from its end."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text: each match of the split pattern is encoded separately."""
        known, out = self._pieces, []
        for piece in self._split.findall(text):
            ids = known.get(piece)
            if ids is None:
                data = piece.encode()
                ids = np.array(self.encode_piece(data), "<u4").tobytes()
                if len(data) <= CACHED_BYTES:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))


class EditableEncoding:
    """The encoding of a text that grows or changes.

    Pieces (matches of the split pattern) are kept with their ids. A change
    encodes again only from the last piece that ends before it, until the new
    pieces fall in with the old ones.
    """

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, text
        self.pieces = self._cut(text, 0, len(text))
        self._tail: tuple[int, list[int]] = (-1, [])  # start and prefix tokens of the last piece

    def _cut(self, text: str, start: int, end: int) -> list[tuple[int, list[int]]]:
        found = self.vocabulary._split.finditer(text, start)
        out = []
        for match in found:
            if match.start() >= end:
                break
            out.append((match.start(), self.vocabulary.encode_piece(match[0].encode())))
        return out

    def _grown(self, at: int, piece: str, goes_on: bool) -> list[int]:
        """Ids of a piece at the end, from the tokens of its earlier form if it goes on."""
        last = self._tail[1] if goes_on and self._tail[0] == at else []
        data = piece.encode()
        self.vocabulary.extend(data, last)
        self._tail = at, last
        return [self.vocabulary.ranks[data]] if data in self.vocabulary.ranks else self.vocabulary.read_back(last)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        shift = start + len(text) - end
        new = self.text[:start] + text + self.text[end:]
        # A piece can depend on what follows it by one character, so go back two pieces.
        keep = max(0, sum(at < start for at, _ in self.pieces) - 2)
        begin = self.pieces[keep][0] if keep < len(self.pieces) else 0
        later = {at + shift: i for i, (at, _) in enumerate(self.pieces) if at > end}
        ends = [at for at, _ in self.pieces[keep + 1 :]] + [len(self.text)]
        same = {(at, to): ids for (at, ids), to in zip(self.pieces[keep:], ends) if to <= start}
        size, made, rest = len(self.text), [], []
        if start < size:
            self._tail = -1, []
        for match in self.vocabulary._split.finditer(new, begin):
            if match.start() in later and match.start() > start + len(text):
                rest = [(at + shift, ids) for at, ids in self.pieces[later[match.start()] :]]
                break
            if match.span() in same and match.end() < len(new):
                ids = same[match.span()]
            elif start == size and match.end() > size >= match.start() or match.end() == len(new):
                ids = self._grown(match.start(), match[0], start == size and match.end() >= size)
            else:
                ids = self.vocabulary.encode_piece(match[0].encode())
            made.append((match.start(), ids))
        self.text, self.pieces = new, [*self.pieces[:keep], *made, *rest]

    @property
    def ids(self) -> list[int]:
        return [i for _, ids in self.pieces for i in ids]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python worker."""
    return Vocabulary.load(path)


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
