"""Cleans a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; the result is
written to the cluster's shared folder and read back as the next stage's input.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import contamination, disclosure, jobs, pieces, shingles, toxicity
from marketlake.llm.common import settings, staged

#: Whole texts handed to Python at once when a stage is written. Executors still hold the memory of earlier stages.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
#: Words whose token ids a Python worker keeps, for the same reason.
REMEMBERED = 100_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned lexicon does not call toxic."""
    scored = toxicity.score_toxicity(docs, jobs.fit_toxicity(spark, folder))
    return scored.where("predicted = 0").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates; all documents without words."""
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    grouped = staged(shingles.link_groups(keyed.select("doc_id", "_row", "text")).drop("text"), "near-duplicates")
    kept = (
        grouped.where("group is not null")
        .groupBy("group", "_row")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .groupBy("group")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "copies")).alias("best"))
        .select("best._row", "best.copies")
    )
    alone = kept.where("copies = 1").select("_row").unionByName(grouped.where("group is null").select("_row"))
    repeated = keyed.join(kept.where("copies > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(alone, "_row", "left_semi").unionByName(repeated).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item; items of a few characters are no sign of a copied benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.length("text") >= contamination.Q)
    return docs.where(F.size(contamination.benchmark_overlaps(docs, benchmark)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it masked."""
    masked = disclosure.sanitise(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their packed token ids and the text these decode to."""
    return pieces.encode_and_decode(docs, jobs.piece_model(), remembered=REMEMBERED)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        kept = stage(spark, docs, folder)
        with settings(spark, BATCH):
            docs = staged(kept, f"corpus-{name.replace(' ', '-')}")
    return docs
