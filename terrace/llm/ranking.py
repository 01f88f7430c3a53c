"""Ranked lexical search with Block-Max MaxScore over sharded inverted lists.

Documents are indexed in shards. A term's postings lie in blocks, compressed on
their own, with the greatest frequency and the least document length of each block
kept beside them. Both bound what a block can add to a score, whatever the corpus
turns out to hold.

A search adds up a query's terms from the highest bound down. As soon as the terms
left could not reach the query's current k-th score by themselves, they are no
longer essential: they find no new documents, and only blocks that could still lift
a document found before are decompressed. Each task carries its best scores from
shard to shard; the tasks' results are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK = 64  # postings
SHARD_BYTES = 8 << 20  # of text; a longer text is a shard of its own
SHARD_TEXTS = 16_384
FILE_SHARDS = 2  # Parquet is written and read by thousands of rows at once, but never across files
QUERIES_AT_ONCE = 2_000

# ASCII letters and digits and all bytes above them make up terms; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# One row per shard. Lists of postings follow each other by term, in blocks; docs are gaps.
SHARD = pa.schema([
    *((name, pa.list_(kind)) for name, kind in (
        ("ids", pa.int64()), ("lengths", pa.int32()), ("terms", pa.string()), ("found_in", pa.int32()),
        ("last", pa.int32()), ("most", pa.int32()), ("shortest", pa.int32()), ("doc_bytes", pa.int8()), ("count_bytes", pa.int8()),
    )),
    ("docs", pa.binary()), ("counts", pa.binary()),
])


def width(values: np.ndarray) -> np.ndarray:
    """Bytes that each value needs."""
    return 1 + sum((values >= limit).astype(np.int8) for limit in (1 << 8, 1 << 16, 1 << 24))


def pack(values: np.ndarray, widths: np.ndarray) -> bytes:
    """The low ``widths`` bytes of each value."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < widths[:, None]].tobytes()


def unpack(data: np.ndarray, widths: np.ndarray) -> np.ndarray:
    out = np.zeros((len(widths), 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = data
    return out.view("<u4").ravel().astype(np.int64)


def term_lists(texts: list[str | None]) -> pa.ListArray:
    """The terms of each text, in order and with repeats."""
    folded = pa.array([(text or "").encode().translate(FOLD).strip() for text in texts], pa.binary())
    return pc.ascii_split_whitespace(folded.cast(pa.large_string()))


def index_shard(ids: list[int], texts: list[str | None]) -> pa.RecordBatch:
    """One shard as a single row."""
    lists = term_lists(texts)
    words = lists.flatten()
    doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    some = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)  # an empty text gives one empty word
    coded, doc = words.filter(pa.array(some)).dictionary_encode(), doc[some]
    lengths = np.bincount(doc, minlength=len(texts))
    posting, count = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + doc, return_counts=True)
    term, doc = np.divmod(posting, len(texts))
    found_in = np.bincount(term, minlength=len(coded.dictionary))
    start = np.repeat(np.cumsum(found_in) - found_in, found_in)
    block = np.flatnonzero((np.arange(len(doc)) - start) % BLOCK == 0)
    gap = np.diff(doc, prepend=0)
    gap[block] = doc[block]
    size = np.diff(block, append=len(doc))
    most, largest = (np.maximum.reduceat(v, block) if len(block) else v for v in (count, gap))
    doc_bytes, count_bytes = width(largest), width(most)
    values = {
        "ids": ids, "lengths": lengths, "terms": coded.dictionary.cast(pa.string()), "found_in": found_in, "last": doc[block + size - 1], "most": most,
        "shortest": np.minimum.reduceat(lengths[doc], block) if len(block) else block, "doc_bytes": doc_bytes, "docs": pack(gap, np.repeat(doc_bytes, size)),
        "count_bytes": count_bytes, "counts": pack(count, np.repeat(count_bytes, size)),
    }
    row = []
    for field in SHARD:
        value = values[field.name]
        if pa.types.is_list(field.type):
            value = pa.array(value, field.type.value_type)
            row.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
        else:
            row.append(pa.array([value], field.type))
    return pa.RecordBatch.from_arrays(row, schema=SHARD)


def build_index(texts: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the inverted index of ``texts`` to the new folder ``path`` and return it.

    ``id`` must be an integer; rows without one are left out. Rows with equal ids are
    indexed each on their own. Null texts have no terms.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for batch in batches:
            for id, text in zip(*batch.columns):
                ids.append(id.as_py())
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= SHARD_BYTES or len(ids) >= SHARD_TEXTS:
                    yield index_shard(ids, held)
                    ids, held, size = [], [], 0
        if ids:
            yield index_shard(ids, held)

    rows = texts.where(F.col(id).isNotNull()).select(F.col(id).cast("long"), text)
    schema = from_arrow_schema(SHARD)
    rows.mapInArrow(shards, schema).write.option("maxRecordsPerFile", FILE_SHARDS).parquet(path)
    return texts.sparkSession.read.schema(schema).parquet(path)


class Shard:
    """A shard's lists, with the bounds that the corpus gives its blocks."""

    def __init__(self, row: dict, impact):
        self.ids, self.lengths, self.terms, self.impact = row["ids"].to_numpy(), row["lengths"].to_numpy(), row["terms"], impact
        found_in = row["found_in"].to_numpy().astype(np.int64)
        blocks = -(-found_in // BLOCK)
        self.first = np.concatenate([[0], np.cumsum(blocks)])  # block of each term
        nth = np.arange(self.first[-1]) - np.repeat(self.first[:-1], blocks)
        self.size = np.minimum(BLOCK, np.repeat(found_in, blocks) - nth * BLOCK)
        self.last = row["last"].to_numpy()
        self.bound = impact(row["most"].to_numpy().astype(np.int64), row["shortest"].to_numpy().astype(np.int64))
        self.list_bound = np.maximum.reduceat(self.bound, self.first[:-1]) if len(found_in) else self.bound
        self.streams = []
        for widths, data in (("doc_bytes", "docs"), ("count_bytes", "counts")):
            widths = row[widths].to_numpy()
            self.streams.append((widths, np.cumsum(self.size * widths) - self.size * widths, np.frombuffer(row[data].as_buffer(), np.uint8)))
        self.whole: dict[int, tuple] = {}

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of these blocks, decompressed, and the term's impact there."""
        size, (gaps, counts) = self.size[blocks], (self._values(blocks, *stream) for stream in self.streams)
        begin = np.cumsum(size) - size
        sums = np.cumsum(gaps)
        docs = sums - np.repeat(sums[begin] - gaps[begin], size)
        return docs, self.impact(counts, self.lengths[docs].astype(np.int64))

    def _values(self, blocks, widths, start, data) -> np.ndarray:
        lengths = self.size[blocks] * widths[blocks]
        at = np.arange(lengths.sum()) + np.repeat(start[blocks] - np.cumsum(lengths) + lengths, lengths)
        return unpack(data[at], np.repeat(widths[blocks], self.size[blocks]))

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All postings of a term, kept for the next query that needs them."""
        if term not in self.whole:
            self.whole[term] = self.postings(np.arange(self.first[term], self.first[term + 1]))
        return self.whole[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of every document that scores ``least`` or more, and above 0."""
        order = np.argsort(weights * self.list_bound[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        reach = np.cumsum(weights * self.list_bound[terms])  # of a term and all with lower bounds
        essential = int(np.searchsorted(reach, least))
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms[essential:].tolist(), weights[essential:]):
            docs, impact = self.whole_list(term)
            scores[docs] += weight * impact
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            found = found[scores[found] + reach[i] >= least]
            low, high = self.first[terms[i]], self.first[terms[i] + 1]
            block = low + np.searchsorted(self.last[low:high], found)
            inside = block < high
            most = np.where(inside, weights[i] * self.bound[np.minimum(block, high - 1)], 0)
            alive = scores[found] + most + (reach[i - 1] if i else 0) >= least
            found, block = found[alive], block[alive & inside]
            if len(block):
                docs, impact = self.postings(np.unique(block))
                scores[docs] += weights[i] * impact
        found = found[scores[found] >= max(least, 1)]
        return found, scores[found]


def rank(index: DataFrame, queries: DataFrame, id: str = "item_id", text: str = "text", k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents: ``id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores by smaller document id, none with score 0.

    A term counts once a query. It weighs floor(1000 * ln((2N + 2) / (2 df + 1))), N being
    the documents with any term and df those with this one. With tf occurrences in a document
    of n terms it adds its weight times 10**9 tf // (1000 tf + 8 m), where m is
    10 + 90 n N // L and L the length of all documents. Queries without an id or without a
    known term give no rows. They are searched in blocks, each in one pass over the index.
    """
    spark = index.sparkSession
    queries = queries.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    total = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        part = _rank_block(spark, index, rows, *total, k)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id)


def _rank_block(spark, index: DataFrame, queries: list, documents: int, words: int, k: int) -> DataFrame:
    coded = term_lists([q.text for q in queries])
    terms = [t for t in coded.flatten().unique().to_pylist() if t]
    wanted = F.broadcast(spark.createDataFrame([(t,) for t in terms], "term string"))  # of so many queries only
    lists = index.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t")).select(F.col("t.terms").alias("term"), "t.found_in")
    counts = {r.term: r.n for r in lists.join(wanted, "term").groupBy("term").agg(F.sum("found_in").alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in counts.items()}
    place = {t: i for i, t in enumerate(weight)}
    plans = [np.array([place[t] for t in set(q) if t in place], np.int64) for q in coded.to_pylist()]
    names, weights, ids = pa.array(list(weight), pa.string()), np.array(list(weight.values()), np.int64), [q.id for q in queries]

    def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 10**9 * count // (1000 * count + 8 * (10 + 90 * length * documents // max(1, words)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plans)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                shard = Shard({name: value.values if pa.types.is_list(value.type) else value for name, value in row.items()}, impact)
                here = pc.index_in(names, value_set=shard.terms).fill_null(-1).to_numpy()
                for number, plan in enumerate(plans):
                    plan = plan[here[plan] >= 0]
                    if len(plan):
                        docs, scores = best[number]
                        more, new = shard.search(here[plan], weights[plan], scores[-1] if len(scores) == k else 1)
                        docs, scores = np.concatenate([docs, shard.ids[more]]), np.concatenate([scores, new])
                        top = np.lexsort((docs, -scores))[:k]
                        best[number] = docs[top], scores[top]
        sizes = [len(docs) for docs, _ in best]
        columns = [np.repeat(np.arange(len(plans)), sizes), np.repeat(np.array(ids, np.int64), sizes)]
        columns += [np.concatenate([np.zeros(0, np.int64), *(b[side] for b in best)]) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "id", "doc_id", "score"])

    found = index.mapInArrow(search, "query long, id long, doc_id long, score long")
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("id", "rank", "doc_id", "score")
