"""Matching texts with up to two spelling errors, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PARTS = EDITS + 1


def _plain(text) -> Column:
    """Trimmed, in lower case: what is compared."""
    return F.lower(F.trim(text))


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """(start, size) of one of the ``PARTS`` parts, as even as possible, of a text this long."""
    size, longer = F.floor(length / PARTS), PARTS - length % PARTS
    return number * size + F.greatest(number - longer, F.lit(0)), size + F.when(number >= longer, 1).otherwise(0)


def _key(text: Column, length: Column, number: Column, start: Column, size: Column) -> Column:
    """A hash of a part, its place, the whole text's length and its digits."""
    return F.xxhash64(text.substr((start + 1).cast("int"), size.cast("int")), length.cast("int"), number, F.regexp_replace(text, "[^0-9]", ""))


def part_keys(text: Column) -> Column:
    """One key for each part of the text."""
    length = F.length(text)
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: _key(text, length, i, *_part(length, i)))


def probe_keys(text: Column) -> Column:
    """The keys under which any text within ``EDITS`` edits may be found: two edits
    leave one of its three parts whole, at most two places away."""
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))

    def keys(longer: Column, i: Column) -> Column:
        length = F.length(text) + longer
        start, size = _part(length, i)
        inside = lambda by: (length >= 0) & (start + by >= 0) & (start + by + size <= F.length(text))
        return F.transform(F.filter(shifts, inside), lambda by: _key(text, length, i, start + by, size))

    parts = lambda longer: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: keys(longer, i)))
    return F.array_distinct(F.flatten(F.transform(shifts, parts)))


def closest(texts: DataFrame, col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Each distinct text with the known row that takes the fewest edits, at most two:
    ``col``, ``n_edits`` and ``match``, a struct of the known row.

    Case and blanks around a text don't matter. Digits are never corrected: both texts
    must have the same ones in the same order. Of several equally near rows the one with
    exactly the same text is taken, else the first by code point order. Texts without a
    match are left out. Both tables may be large: they meet on hashed parts.
    """
    asked = texts.select(F.col(col).alias("asked")).where(F.col(col).isNotNull()).distinct()
    rows = known.where(F.col(known_col).isNotNull()).select(F.col(known_col).alias("text"), F.struct("*").alias("match"))
    probes = asked.select("asked", F.explode(probe_keys(_plain("asked"))).alias("key"))
    index = rows.select("text", "match", F.explode(F.array_distinct(part_keys(_plain("text")))).alias("key"))
    digits = lambda text: F.regexp_replace(_plain(text), "[^0-9]", "")
    near = probes.join(index, "key").withColumn("n_edits", F.levenshtein(_plain("asked"), _plain("text"), EDITS))
    near = near.where((F.col("n_edits") >= 0) & (digits("asked") == digits("text")))
    best = near.groupBy("asked").agg(F.min(F.struct("n_edits", (F.col("text") != F.col("asked")).alias("other"), "text", "match")).alias("best"))
    return best.select(F.col("asked").alias(col), "best.n_edits", "best.match")
