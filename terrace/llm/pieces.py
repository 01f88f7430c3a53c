"""Token counts of a piece vocabulary, without making the tokens.

A piece tokenizer merges the neighbouring symbols that form its best-ranked piece,
the leftmost first, until nothing merges. Only the symbols left over are counted
here. Pre-tokens of many texts lie in one ragged array, and each round merges the
best-ranked pair of every sequence at the same time, so a batch takes as many rounds
as its longest sequence and not one loop per word. Words met before keep their count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.llm.common import TEXTS_AT_ONCE

SPACE = "▁"  # stands for a blank within pieces
NEVER = np.iinfo(np.int32).max
WORDS_KEPT = 500_000  # counts that a worker remembers
KEPT_LENGTH = 64  # longer words are counted anew
TEXT_AT_ONCE = 1 << 20  # characters of one text whose words exist at a time


class PieceCounter:
    """Counts tokens as the sentencepiece library does for a byte-pair model with
    byte fallback; that library only normalises the texts.

    All places of a piece merge in one round, unless a better piece contains it: then
    what one place grows into may reach the next, so only places far apart merge at once.
    """

    def __init__(self, model: str):
        p = self.normalizer = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = {p.id_to_piece(i): -p.get_score(i) for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("pieces that go beyond a word are not supported")
        scores, ranks = np.unique(list(pieces.values()), return_inverse=True)
        rank = dict(zip(pieces, ranks.tolist()))
        shared = np.bincount(ranks) > 1

        # Symbols: the pieces, then characters that occur in pieces only.
        single = sorted({c for piece in pieces for c in piece})
        symbol = {s: i for i, s in enumerate([*pieces, *(c for c in single if c not in pieces)])}
        self.size = np.array([1 if s in pieces else len(s.encode()) for s in symbol], np.int32)
        self.char_symbols = np.full(0x110000, -1, np.int32)
        self.char_symbols[[ord(c) for c in single]] = [symbol[c] for c in single]

        # Every way to put a piece together, by left and right symbol.
        joins = {}
        self.grows = np.array([shared[rank[s]] if s in rank else False for s in symbol])
        for piece in pieces:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbol and right in symbol:
                    joins[symbol[left] << 32 | symbol[right]] = symbol[piece]
                for part in (left, right):
                    if rank.get(part, -1) > rank[piece]:
                        self.grows[symbol[part]] = True
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], np.int32)
        self.rank = np.array([*ranks, *[NEVER] * (len(symbol) - len(pieces) + 1)], np.int32)
        neighbours = {ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours), np.int64)

        self.longest = max(map(len, pieces))
        self.word = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, int] = {}
        # A long run of blanks may be cut where a full piece of them ends, if nothing but
        # the last blank of a run ever joins a word and merging shorter runs shows the same.
        full = max((len(s) for s in pieces if set(s) == {SPACE}), default=1)
        runs = self.merge([SPACE * n for n in range(1, 4 * full)]).tolist()
        if all(set(s) == {SPACE} for s in pieces if s.startswith(SPACE * 2)) and runs == [n // full + (n % full and runs[n % full - 1]) for n in range(1, 4 * full)]:
            self.word = re.compile(f"{SPACE}{{{full}}}(?={SPACE})|{self.word.pattern}")

    def join(self, symbols: np.ndarray, sequence: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The pieces that the symbols at ``places`` form with their next ones, or -1."""
        after = np.minimum(places + 1, len(symbols) - 1)
        pair = symbols[places].astype(np.int64) << 32 | symbols[after]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (sequence[places] == sequence[after]) & (after > places), self.joined[at], -1)

    def merge(self, words: Sequence[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.char_symbols[codes]
        tokens = np.zeros(len(words), np.int64)
        other = symbols < 0  # characters of no piece become one token a byte
        np.add.at(tokens, word[other], 1 + sum((codes[other] >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000)))

        # Sequences end with their word and between characters that no piece has side by side.
        pair = codes[:-1].astype(np.int64) << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        starts = np.ones(len(codes), bool)
        starts[1:] = (word[1:] != word[:-1]) | (self.neighbours[at] != pair)
        symbols, word, sequence = symbols[~other], word[~other], np.cumsum(starts)[~other]
        joined = self.join(symbols, sequence, np.arange(len(symbols)))
        while len(symbols):
            rank = self.rank[joined]  # the last one, of no piece, for -1
            first = np.flatnonzero(np.diff(sequence, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(symbols)))
            # Sequences in which nothing merges are done.
            keep = best != NEVER
            tokens += np.bincount(word[~keep], self.size[symbols[~keep]], len(tokens)).astype(np.int64)
            hits = np.flatnonzero((rank == best) & keep)
            # Of places in a row, which overlap, every other one merges, from the left. Pieces
            # that may grow at once merge only where no earlier place is near enough to matter.
            new = np.diff(sequence[hits], prepend=-1) != 0
            gap = np.diff(hits, prepend=-2)
            run = np.flatnonzero(new | (gap > 1))
            nth = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            hits = hits[np.where(self.grows[joined[hits]], new | (gap > 2 * self.longest), nth % 2 == 0)]
            symbols[hits] = joined[hits]
            keep[hits + 1] = False
            changed = np.cumsum(keep)[hits] - 1
            symbols, word, sequence, joined = symbols[keep], word[keep], sequence[keep], joined[keep]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            joined[changed] = self.join(symbols, sequence, changed)
        return tokens

    def slices(self, text: str) -> Iterator[str]:
        """``text`` in parts that begin where a word does, so a very long one needs little memory."""
        start, edge = 0, re.compile(f"(?<=[^{SPACE}]){SPACE}")
        while len(text) - start > TEXT_AT_ONCE and (cut := edge.search(text, start + TEXT_AT_ONCE)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; null and empty texts have none."""
        totals, waiting, size = [], [], 0
        for i, text in enumerate(texts):
            totals.append(0)
            for part in self.slices(self.normalizer.normalize(text or "")):
                waiting.append((i, self.word.findall(part)))
                size += len(part)
                if size >= TEXT_AT_ONCE:
                    self.add(waiting, totals)
                    waiting, size = [], 0
        self.add(waiting, totals)
        return totals

    def add(self, parts: list[tuple[int, list[str]]], totals: list[int]) -> None:
        """Add the tokens of (text, words) pairs to their texts' totals."""
        known = self.known
        new = list(set().union(*(words for _, words in parts)).difference(known))
        if new:
            known.update(zip(new, self.merge(new).tolist()))
        for i, words in parts:
            totals[i] += sum(map(known.__getitem__, words))
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in new:
            if len(word) > KEPT_LENGTH:
                known.pop(word, None)


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def counter(model: str) -> PieceCounter:
    """The counter of a model file, made once per worker."""
    return PieceCounter(model)


def token_count(model: str | None = None) -> Callable[[Column], Column]:
    """A column function from texts to their number of tokens under the model file,
    which every worker must be able to open."""
    path = model or default_model()

    def run(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(start, TEXTS_AT_ONCE).to_pylist() for start in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array(counter(path).count(chain.from_iterable(parts)), pa.int64())

    # Annotations are set here because they must be real types, not strings.
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")
