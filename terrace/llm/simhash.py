"""SimHash near-duplicates, found with Golay-code keys.

A text's 64-bit fingerprint has a bit set where over half of its word shingles'
hashes have it. Fingerprints that differ in at most three bits are linked.

To find them without comparing all pairs, a fingerprint is cut into segments of
22, 21 and 21 bits. The perfect Golay code assigns each segment to the one
codeword within three bits; the segments one bit away lead to at most six
codewords. Three errors over three segments leave either one segment intact and
another with at most one error, or one error in each; every case has a key of an
exact part and a codeword that both fingerprints share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from terrace.llm.common import saved
from terrace.llm.components import components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MAX_DISTANCE = 3  # what the segments are laid out for
GENERATOR = 0b101011100011  # of the binary Golay code of length 23


def fingerprint(text: str | None, words: int = 3) -> int:
    """Fingerprint as an unsigned integer; 0 without a word. Only A-Z are
    lower-cased, and a text of fewer words than a shingle is one shingle."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, 42) for shingle in shingles], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes())


def fingerprints(words: int = 3) -> Callable[[Column], Column]:
    """Column function: text to its fingerprint as a (signed) long."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text, words) for text in texts.to_pylist()], np.uint64).view(np.int64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, LongType())


@lru_cache(maxsize=1)
def codewords() -> np.ndarray:
    """For each 23-bit vector, the 12-bit index of its codeword."""
    vectors = np.arange(1 << 23, dtype=np.uint32)

    def remainder(v):
        for bit in range(22, 10, -1):
            v = np.where(v >> bit & 1, v ^ np.uint32(GENERATOR << (bit - 11)), v)
        return v

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.uint32)
    error_of = np.zeros(1 << 11, np.uint32)
    error_of[remainder(errors)] = errors
    out = np.empty(1 << 23, np.uint16)
    for part in np.split(vectors, 64):
        out[part] = (part ^ error_of[remainder(part)]) >> 11
    return out


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: any two fingerprints within three bits share a key."""
    table, n = codewords(), len(prints)
    parts = [(prints >> np.uint64(start)) & np.uint64((1 << size) - 1) for start, size in SEGMENTS]
    near = []  # per segment, the codewords reached by changing at most one bit
    for part, (_, size) in zip(parts, SEGMENTS):
        part = part.astype(np.uint32)
        near.append(np.sort(np.stack([table[part], *(table[part ^ np.uint32(1 << b)] for b in range(size))], axis=1), axis=1))
    rows, keys = [], []

    def put(kind: int, exact: np.ndarray, segment: int) -> None:
        codes = near[segment]
        fresh = np.ones(codes.shape, bool)
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        at, column = np.nonzero(fresh)
        rows.append(at)
        keys.append(np.uint64(kind) << np.uint64(40) | exact[at] << np.uint64(12) | codes[at, column].astype(np.uint64))

    for kind, (intact, other) in enumerate(permutations(range(3), 2)):
        put(kind, parts[intact], other)
    # One error in each segment: half of the second and half of the third are intact.
    for kind in range(4):
        halves = [parts[i + 1] >> np.uint64(11) if kind >> i & 1 else parts[i + 1] & np.uint64(0x7FF) for i in range(2)]
        put(6 + kind, halves[0] << np.uint64(11) | halves[1], 0)
    return np.concatenate(rows) if n else np.zeros(0, int), np.concatenate(keys) if n else np.zeros(0, np.uint64)


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 4096):
            prints = batch.column(0).to_numpy(zero_copy_only=False)[start : start + 4096]
            rows, keys = golay_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(prints[rows])], ["key", "print"])


def near_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within ``prints``: from each member
    reached, to those not reached before. A tight group costs one pass. Bits are counted
    on unsigned numbers: of a negative one, numpy counts those of its absolute value."""
    rest = np.unique(prints)
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            close = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if close.any():
                found = rest[close]
                yield from ((int(one), int(other)) for other in found)
                todo.extend(found)
                rest = rest[~close]


def _linked(distance: int):
    """Compare the fingerprints under each key; rows come sorted by key."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def close(keys, prints):
            edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
            for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
                found.update(near_links(prints[a:b], distance))

        def ready():
            pairs = np.array(list(found), np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if whole:
                    close(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
            if len(found) > 100_000:
                yield ready()
        if len(keys):
            close(keys, prints)
        yield ready()

    return run


def near_duplicates(texts: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """One row per input row: id, ``print`` (signed 64 bits) and ``component``, the
    least id that links lead to. Null and wordless texts have fingerprint 0 and
    are linked like any other. ``distance`` may be 0 to 3."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    rows = saved(texts.select(F.col(id).alias("id"), fingerprints(words)(F.col(text)).alias("print")))
    groups = saved(rows.groupBy("print").agg(F.min("id").alias("first")))  # equal fingerprints count once
    spread = groups.select("print").mapInArrow(_spread, "key long, print long")
    links = spread.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(distance), "a long, b long")
    roots = components(links).withColumnRenamed("node", "print")
    grouped = groups.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component"))
    of_print = grouped.join(least, "root").select("print", "component")
    return rows.join(of_print, "print").select(F.col("id").alias(id), "print", "component")
