"""Whole-table jobs of the training-data operators.

Each takes (spark, folder of the tables) and returns a compact digest of what
its operator computed, one row per document unless stated otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import bpe, filter_audit, language, mixing, pieces, quality, ranking, repeats, search, secrets, simhash
from terrace.llm.common import per_text, read_table, saved
from terrace.session import run_folder

BASE_KINDS = ("assign", "access", "hex")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of each document and whether it is good enough to keep: it
    must have ten words, repeat at most a fifth of them, and satisfy the trees
    learnt from the labelled documents."""
    documents = read_table(spark, folder, "documents")
    measured = saved(documents.select("doc_id", quality.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*"))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model, limit = quality.learn_quality(measured.join(labels, "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = measured.withColumn("quality_score", quality.quality_score(model)(F.col("features"))).withColumn("base_failed", failed)
    return scored.drop("features").withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= limit))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the basic kinds, a digest of their spans, and
    all spans as ``kind:start:end``, comma-joined."""
    spans = secrets.find_secrets()(F.col("text"))
    found = read_table(spark, folder, "documents").select("doc_id", spans.alias("s")).select("doc_id", "s.spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes, beside its size,
    its source's size and its source's target, and the document's places in the
    training order, one for each time it is taken."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n"))
    mixed = saved(mixing.mix(saved(sized), size=F.col("n")))
    taken = mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
    places = F.coalesce("places", F.array().cast("array<long>")).alias("training_places")
    return taken.join(mixing.training_places(mixed), "doc_id", "left").select(*taken.columns, places)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint (hexadecimal) and near-duplicate group,
    named by its smallest document id."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode each document, decode it again, and return digests of both."""
    path = vocabulary or bpe.default_vocabulary()

    def digest(text):
        vocabulary = bpe.vocabulary(path)
        ids = vocabulary.encode(text or "")
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(vocabulary.decode(ids)).hexdigest()

    digests = per_text("n_tokens long, ids_sha256 string, decoded_sha256 string", digest)
    return read_table(spark, folder, "documents").select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, teaches no language."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language and score; held-out documents taught nothing."""
    documents = read_table(spark, folder, "documents")
    predict = language.identify(language.learn_profiles(documents.where(~held_out())))
    return documents.select("doc_id", held_out().alias("held_out"), predict(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the greatest inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", search.whole_components(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, F.col("vec_id") % 20 == 0)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes seen before."""
    kept = repeats.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, at each place of every order."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than ``limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), pieces.token_count(model)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item, by their common terms."""
    index = ranking.build_index(read_table(spark, folder, "documents"), f"{run_folder(spark, 'lexical-index')}/documents")
    return ranking.rank(index, read_table(spark, folder, "benchmark"))
