"""Phrase search in a stored index of terms and their positions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.text_index import tokens
from terrace.streaming.keyed import append_once, batch_ids


def _places(lists: pa.Array) -> pa.Array:
    """The distinct terms of each list, each with its positions in order."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    key = row * max(1, len(coded.dictionary)) + coded.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    found = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(place[order], pa.int32()))
    terms = coded.dictionary.take(coded.indices.take(pa.array(order[first]))).cast(pa.string())
    ends = np.searchsorted(row[order[first]], np.arange(len(sizes) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([terms, found], ["term", "positions"]))


# Annotations are set here because they must be real types, not strings.
_places.__annotations__ = {"lists": pa.Array, "return": pa.Array}


def positions(texts: DataFrame, id: str, text: str) -> DataFrame:
    """(term, id, positions) per text and lower-cased token, positions from 0 in order.
    Each text's tokens are grouped where the text is read."""
    places = F.arrow_udf(_places, "array<struct<term:string,positions:array<int>>>")
    return texts.select(F.col(id).alias("id"), F.explode(places(tokens(F.lower(text)))).alias("p")).select("p.term", "id", "p.positions")


class PhraseIndex:
    """The index below ``path``, one batch for each set of texts added.

    A batch is sorted by term, and its files hold ranges of (term, text): a search skips
    the files of other terms, and a term that occurs in every text is spread over many.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, texts: DataFrame, batch_id: int, id: str = "doc_id", text: str = "text") -> None:
        """Index further texts; their ids must be new. A batch id seen before changes nothing."""
        if batch_id not in batch_ids(self.spark, self.path):
            files = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            append_once(positions(texts, id, text).repartitionByRange(files, "term", "id").sortWithinPartitions("term", "id"), self.path, batch_id)

    def search(self, phrases: Sequence[str]) -> DataFrame:
        """(phrase, id, n_occurrences, first_position) of each text that holds a phrase's
        tokens in order and without gaps. Occurrences may overlap. Phrases with equal
        tokens count once, and those without any find nothing."""
        asked = self.spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string").select(tokens(F.lower("phrase")).alias("terms"))
        asked = [tuple(row.terms) for row in asked.distinct().collect() if row.terms]
        places = [(" ".join(terms), len(terms), place, term) for terms in asked for place, term in enumerate(terms)]
        wanted = self.spark.createDataFrame(places, "phrase string, size int, place int, term string")
        found = self.spark.read.parquet(self.path).where(F.col("term").isin(*{term for *_, term in places}))
        # Where the phrase would begin, by each of its tokens; it does where all of them agree.
        begins = F.transform("positions", lambda p: p - F.col("place"))
        by_token = found.join(F.broadcast(wanted), "term").groupBy("phrase", "size", "id", "place").agg(F.flatten(F.collect_list(begins)).alias("begins"))
        lists = by_token.groupBy("phrase", "size", "id").agg(F.collect_list("begins").alias("lists"))
        common = F.aggregate("lists", F.col("lists")[0], lambda a, b: F.array_intersect(a, b))
        whole = lists.where(F.size("lists") == F.col("size")).select("phrase", "id", common.alias("begins")).where(F.size("begins") > 0)
        return whole.select("phrase", "id", F.size("begins").cast("long").alias("n_occurrences"), F.array_min("begins").alias("first_position"))
