"""Reading landed tables and writing layer tables.

Tables are Parquet folders. A ``Lakehouse`` keeps one folder per
(layer, table) below a root that the caller chooses; writing a table replaces
it by recording a new version. Nothing here deletes a folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources import fs


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, schema=None) -> DataFrame:
    """Read a landed table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(source_dir, name))


#: Options, for writing and reading alike, with which every text survives a CSV file:
#: NULL is ``\\N``, quotes are doubled, and blanks and line breaks stay.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "quoteAll": True, "nullValue": r"\N", "emptyValue": "", "multiLine": True, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv_typed(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True, date_format: str | None = None) -> DataFrame:
    """CSV with a declared schema; unparseable fields become NULL."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types (one extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


class Lakehouse:
    """Layer tables below ``root``, one folder per (layer, table).

    Writing a table creates a new version folder and then records it in the
    table's ``_versions`` log; readers follow the newest record. Replacing a
    table therefore never deletes or overwrites earlier files, a failed write
    is invisible, and earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def base(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        return sorted(n for n in fs.list_names(self.spark, f"{self.base(layer, name)}/_versions") if not n.endswith(".tmp"))

    def path(self, layer: str, name: str) -> str:
        """Folder of the current version."""
        versions = self.versions(layer, name)
        if not versions:
            raise FileNotFoundError(f"no table {layer}.{name} under {self.root}")
        return fs.read_text(self.spark, f"{self.base(layer, name)}/_versions/{versions[-1]}").strip()

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, partition_by=None) -> DataFrame:
        """Replace the table with ``df``; returns a fresh read of what was stored."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        data = f"{self.base(layer, name)}/v-{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        fs.write_text(self.spark, f"{self.base(layer, name)}/_versions/{version}", data)
        return self.spark.read.parquet(data)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to the current version (a new table if there is none)."""
        if not self.exists(layer, name):
            return self.write(df, layer, name)
        df.write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def lookup_table(spark: SparkSession, mapping, columns) -> DataFrame:
    """Literal rows as a relation: a list of tuples, or a nested dict
    flattened to (key, ..., value) rows."""
    def flatten(prefix, value):
        if isinstance(value, dict):
            for k, v in value.items():
                yield from flatten(prefix + (k,), v)
        else:
            yield prefix + (value,)

    rows = list(flatten((), mapping)) if isinstance(mapping, dict) else [tuple(r) for r in mapping]
    return spark.createDataFrame(rows, columns)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name, then
    run ``sql`` over them (CTEs included)."""
    for view, df in frames.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)


def save_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Save ``df`` as a catalog table (external when ``path`` is given)."""
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
