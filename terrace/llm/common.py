"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from terrace.session import ensure_checkpoint_dir

BLANKS = " \t\n\v\f\r"  # what separates words: space and U+0009 to U+000D
TEXTS_AT_ONCE = 256  # results that a worker holds as Python objects


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    so that later uses neither repeat the work nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def per_text(schema: str, function: Callable[[str | None], tuple]) -> Callable[[Column], Column]:
    """A column function from a text column to a struct column, computed by
    ``function`` on Arrow batches; ``function`` returns one tuple per text. Only a
    few hundred texts and results at a time exist as Python objects."""
    kind: DataType = StructType.fromDDL(schema)
    arrow = to_arrow_type(kind)
    names = [field.name for field in kind]

    def run(texts: pa.Array) -> pa.Array:
        done = [pa.array([], type=arrow)]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
            done.append(pa.array([dict(zip(names, function(text))) for text in part], type=arrow))
        return pa.concat_arrays(done)

    # Annotations are set here because they must be real types, not strings.
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)
