"""Enrichment through a caller-supplied per-row service, batched with Arrow.

This is the one place a Python function runs per value: an iterator pandas
UDF creates the caller's client once per task, sends it whole Arrow batches,
and returns a struct; a failed lookup gives a struct of NULLs. Callers pass
distinct inputs only (see ``enrich_distinct``), so each value is looked up
once however often it repeats.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_enrich(col, factory: Callable[[], Callable[[str], dict | None]], schema: T.StructType):
    """A Column: ``factory()`` builds a lookup once per task; the lookup maps
    one value to a dict of ``schema``'s fields, or None."""
    names = [f.name for f in schema.fields]

    @F.pandas_udf(schema)
    def enrich(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookup = factory()
        for values in batches:
            out = []
            for v in values:
                try:
                    hit = lookup(v) if v is not None else None
                except Exception:
                    hit = None
                out.append({n: (hit or {}).get(n) for n in names})
            yield pd.DataFrame(out, columns=names)

    return enrich(F.col(col) if isinstance(col, str) else col)


def enrich_distinct(df: DataFrame, col: str, factory, schema: T.StructType, name: str) -> DataFrame:
    """Look up each distinct non-NULL value of ``col`` once, then join the
    result back; rows whose value is NULL or unknown get a struct of NULLs."""
    keys = df.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    looked = keys.select("_k", batch_enrich("_k", factory, schema).alias("_v"))
    joined = df.join(looked, df[col] == looked["_k"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_v"), F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))).drop(
        "_k", "_v"
    )
