"""Exact repeated byte strings, by a depth-limited radix sort of text suffixes.

Only the first ``depth`` bytes of a suffix matter: suffixes with equal ones are
exactly the repeated strings. They are told apart by most-significant-digit
passes, and a group of one is finished after any pass.

Sorting a suffix for every byte would need many times the size of the texts.
Each string of ``depth`` bytes therefore has an anchor, the 32-byte gram with
the least hash in it, so equal strings have equal anchors, and strings next to
each other mostly share theirs and travel together as one block.

1. The first digit is the anchor's gram. A gram found once repeats nothing.
2. The second digit is the block's whole content. All but the first of equal
   blocks are repeats; the first ones go on if their gram has other blocks.
3. The last pass takes the remaining blocks apart into their single strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import saved

GRAM = 32
PIECE = 1 << 20  # bytes of a very long text hashed at once
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=2)
def _powers(multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2^64."""
    out = []
    for base in (multiplier, pow(multiplier, -1, 1 << 64)):
        powers = np.full(PIECE + 4096, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return tuple(out)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Hashes:
    """Hashes of any slices of some bytes (at most ``PIECE`` + 4096)."""

    def __init__(self, data: np.ndarray, multiplier: int):
        self.inverse = _powers(multiplier)[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(multiplier)[0][: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(data: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, gram hash, content hash) of runs of strings of
    ``depth`` bytes that share an anchor."""
    strings, width = len(data) - depth + 1, depth - GRAM + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    first, second = (Hashes(data, m) for m in MULTIPLIERS)
    starts = np.arange(len(data) - GRAM + 1)
    grams = first.of(starts, starts + GRAM)
    # High bits order the grams, low bits their places: of equal ones the first wins.
    ranked = grams & ~np.uint64((1 << 21) - 1) | starts.astype(np.uint64)
    least, span = ranked, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    anchors = np.minimum(least[:strings], least[width - span :][:strings]) & np.uint64((1 << 21) - 1)
    low = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
    high = np.append(low[1:], strings) - 1
    return low, high, grams[anchors[low].astype(np.int64)], second.of(low, high + depth)


def _pieces(data: bytes, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of a text that overlap so that every string lies in one."""
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, max(1, len(whole) - depth + 1), PIECE):
        yield start, whole[start : start + PIECE + depth - 1]


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _first_pass(depth: int):
    """Blocks of all texts. Of equal blocks in a batch only the first competes with
    other batches; the others are repeats already and get keys that spread them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = [(id, text) for id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()) if text and id is not None]
            for id, text in sorted(texts):
                for start, data in _pieces(text.encode(), depth):
                    low, high, gram, content = blocks(data, depth)
                    found.append((np.full(len(low), id), low + start, high - low + 1, gram, content))
            if not found:
                continue
            id, low, size, gram, content = map(np.concatenate, zip(*found))
            order = np.lexsort((np.arange(len(id)), content, gram))
            repeat = np.zeros(len(id), bool)
            repeat[order[1:]] = (np.diff(gram[order]) == 0) & (np.diff(content[order]) == 0)
            gram[repeat] = _mixed(id[repeat].astype(np.uint64) * np.uint64(MULTIPLIERS[0]) + low[repeat].astype(np.uint64))
            yield _batch({"gram": gram, "content": content, "id": id, "low": low, "size": np.where(repeat, -size, size)})

    return run


def _cut_out(depth: int):
    """The bytes of each block that is still open, with its gram."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lows, grams, parts = [], [], [], []
            for id, text, open_ in zip(*(batch[c].to_pylist() for c in ("id", "text", "open"))):
                data = text.encode() if open_ else b""
                for block in open_ or ():
                    ids.append(id)
                    lows.append(block["low"])
                    grams.append(block["gram"])
                    parts.append(data[block["low"] : block["low"] + block["size"] + depth - 1])
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(ids, pa.int64()), pa.array(lows, pa.int64()), pa.array(parts, pa.binary())], ["gram", "id", "low", "bytes"])

    return run


def _last_pass(depth: int):
    """The single strings of open blocks, which come sorted by gram: all but the
    first of equal ones are repeats."""

    def strings(batch: pa.RecordBatch) -> np.ndarray:
        """Rows of gram, string hash, id and start."""
        out = [np.zeros((0, 4), np.int64)]
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            parts = part["bytes"].to_pylist()
            sizes = np.array([len(p) for p in parts])
            counts, begin = sizes - depth + 1, np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(parts)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = begin[row] + offset
            hashes = Hashes(np.frombuffer(b"".join(parts), np.uint8), MULTIPLIERS[1]).of(start, start + depth)
            gram, id, low = (part[c].to_numpy()[row] for c in ("gram", "id", "low"))
            out.append(np.stack([gram, hashes.view(np.int64), id, low + offset], axis=1))
        return np.concatenate(out)

    def repeats(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[np.lexsort(rows.T[::-1])]
        again = rows[1:][(np.diff(rows[:, 0]) == 0) & (np.diff(rows[:, 1]) == 0)]
        again = again[np.lexsort((again[:, 3], again[:, 2]))]
        first = np.flatnonzero((np.diff(again[:, 2], prepend=-1) != 0) | (np.diff(again[:, 3], prepend=-9) != 1))
        return _batch({"id": again[first, 2], "low": again[first, 3], "size": np.diff(np.append(first, len(again)))})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            held = np.concatenate([held, strings(batch)])
            if len(held):
                whole = int(np.argmax(held[:, 0] == held[-1, 0]))  # the last gram may go on
                if whole:
                    yield repeats(held[:whole])
                    held = held[whole:]
        yield repeats(held)

    return run


def repeated_strings(texts: DataFrame, id: str = "doc_id", text: str = "text", depth: int = 100) -> DataFrame:
    """(id, low, size): runs of ``size`` starts from byte ``low`` on whose next
    ``depth`` bytes also start earlier, in a smaller id or further up in the text.

    ``id`` must be a unique integer. Null, empty and shorter texts have none. Runs may touch.
    """
    rows = texts.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    kinds = "gram long, content long, id long, low long, size long"
    found = rows.mapInArrow(_first_pass(depth), kinds)
    seen = found.selectExpr(
        "*", "row_number() over (partition by gram, content order by id, low) > 1 as again",
        "min(content) over (partition by gram) != max(content) over (partition by gram) as several",
    ).where("size < 0 or again or several")
    seen = saved(seen.selectExpr("gram", "id", "low", "abs(size) as size", "size > 0 and not again as open"))
    open_ = seen.where("open").groupBy("id").agg(F.collect_list(F.struct("gram", "low", "size")).alias("open"))
    # A left join, like the one in without_repeats, so that one shuffle of the texts serves both.
    parts = rows.join(open_, "id", "left").mapInArrow(_cut_out(depth), "gram long, id long, low long, bytes binary")
    single = parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_last_pass(depth), "id long, low long, size long")
    return seen.where("not open").select("id", "low", "size").unionByName(single)


def without_repeats(texts: DataFrame, id: str = "doc_id", text: str = "text", depth: int = 100) -> DataFrame:
    """One row per text: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    bytes that no repeated string covers. Null counts as empty."""
    runs = repeated_strings(texts, id, text, depth).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("low", "size"))).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, content, runs in zip(*(batch[c].to_pylist() for c in ("id", "text", "runs"))):
                data, kept, end, spans = (content or "").encode(), [], 0, 0
                for run in runs or ():
                    if run["low"] > end or not spans:
                        kept.append(data[end : run["low"]])
                        spans += 1
                    end = max(end, run["low"] + run["size"] + depth - 1)
                kept = b"".join([*kept, data[end:]])
                out.append((key, len(data), len(data) - len(kept), spans, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept"]) if out else pa.RecordBatch.from_pylist([], pa.schema(list(zip(("id", "n_bytes", "n_removed", "n_spans", "kept"), kinds))))

    rows = texts.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.join(runs, "id", "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id)
