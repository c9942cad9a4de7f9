"""From raw documents to packed training batches, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame. ``run`` writes every
stage's result as Parquet in the cluster's shared folder and reads it again for
the next, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanheat.llm import decontamination, mixing, packing, quality, simhash
from urbanheat.llm.common import free_name, settled, word_count, without
from urbanheat.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = free_name(docs, "quality_score")
    return quality.with_quality(docs, quality.train(docs, labels), score).where(F.col(score) >= 0.5).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins the sources' documents until they have their target weights."""
    place = mixing.position("doc_id", "text").alias("position")
    sized = settled(docs.select("source", word_count(F.col("text")).alias("size"), place))
    rows = docs.select(F.struct(*without(docs)).alias("row"), "source", place)
    drawn = mixing.with_repeats(rows, mixing.mixture(sized))
    return drawn.select("row", F.explode(F.array_repeat(F.lit(1), F.col("taken_times")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into matrices."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("source mixture", mixed),
    ("token packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
