"""Corpus jobs by name: functions of ``(spark, data_dir)`` over the text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanheat.llm import (
    decontamination,
    lexical,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    superminhash,
    toxicity,
    url_rules,
    whitening,
)
from urbanheat.llm.common import settled, word_count

#: Host, path prefix and action.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A fixed fold of the documents: the CRC-32 of the id's digits modulo ``divisor``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor)), F.lit(0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be crawled, by host and path rules."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, numbered within each."""
    text = F.col("text")
    slim = _table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.coalesce(F.octet_length(text), F.lit(0)).alias("length")
    )
    dealt = sharding.assign_shards(slim, F.col("length") + 8, ["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of the basic kinds."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    basic = F.filter("spans", lambda span: span["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources by weight takes."""
    documents = _table(spark, data_dir, "documents")
    sized = settled(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing.position("doc_id", "text").alias("position")))
    drawn = mixing.with_repeats(sized, mixing.mixture(sized))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_times")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a test item, copied or edited."""
    found = decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_quality(documents.select("doc_id", "text"), quality.train(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents, toxicity.train(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shingle_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct word shingles and the smallest document id
    among those that share four fifths of them, directly or through others."""
    groups = superminhash.near_duplicates(_table(spark, data_dir, "documents"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four main axes of all distinct ones, with measures of the fit.

    ``deviation`` is null where it exceeds 64 bits.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    points = settled(whitening.quantized(_table(spark, data_dir, "embeddings").select("vec_id", "embedding")))
    distinct = settled(points.select("x").distinct())
    model = whitening.fit(distinct)
    if model is None:
        return spark.createDataFrame([], columns)
    n, sums = F.lit(model.count).cast("long"), F.array(*(F.lit(int(total)).cast("long") for total in model.sums))
    apart = F.zip_with("x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, part: F.try_add(total, F.try_multiply(part, part)))
    shares = F.array(*(F.lit(float(variance / model.total)) for variance in model.variances))
    rows = whitening.whiten(points, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("vec_id").cast("long"),
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(distinct, model)).alias("identity_error"),
    )


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
