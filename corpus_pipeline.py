"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns the
documents it keeps, or for the last one their tokens. ``run`` writes every
stage's result to the shared folder and reads it for the next, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import bpe, language, mixing, secrets, simhash
from terrace.llm.common import per_text, read_table
from terrace.llm.queries import held_out
from terrace.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Predict each document's language and store it as its ``lang``. Documents without
    a letter go, and with ``languages`` also those in any other language. If no labelled
    document teaches a language, every document keeps the one it has."""
    profiles = language.learn_profiles(docs.where(~held_out()))
    if profiles:
        predict = language.identify(profiles).asNondeterministic()  # else the filter predicts once more
        docs = docs.withColumn("lang", predict(F.col("text"))["lang_pred"]).where(F.col("lang") != language.UNKNOWN)
    else:
        docs = docs.where(language.has_letter()(F.col("text")))
    return docs if languages is None else docs.where(F.col("lang").isin(*languages))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest
    id, null ids last. Rows may share an id; each still belongs to its text's group,
    and of rows equal in id and text one stays."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    groups = simhash.near_duplicates(rows.select("key", "row.text"), id="key")
    first = groups.where("key = component").select("key")
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the texts by its kind."""
    clean = docs.withColumn("text", secrets.find_secrets()(F.col("text"))["clean"])
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, repeats included, in training order."""
    return mixing.curriculum(mixing.mix(docs))


def file_order(docs: DataFrame) -> Column:
    """A row's place in the order in which ``docs`` was written: the task and file
    that wrote it and the row's number there. Spark reads files in another order. Rows
    that come from no file are numbered as they are."""
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.struct(F.lit(0).alias("part"), F.lit(0).alias("file"), F.monotonically_increasing_id().alias("row"))
    number = lambda pattern: F.regexp_extract(file["file_name"], pattern, 1).try_cast("int")
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), file["row_index"].alias("row"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, after a check that they decode to the same text.
    Sorting by ``position`` gives the training order."""
    path = bpe.default_vocabulary()

    def encode(text):
        vocabulary = bpe.vocabulary(path)
        ids = vocabulary.encode(text or "")
        if vocabulary.decode(ids) != (text or "").encode():
            raise ValueError("tokens do not decode to their text")
        return len(ids), ids.view("i4")

    tokens = per_text("n_tokens long, tokens array<int>", encode)
    placed = docs.select("doc_id", "source", file_order(docs).alias("position"), tokens(F.col("text")).alias("t"))
    return placed.select("doc_id", "source", "position", "t.*")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the tokens."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
