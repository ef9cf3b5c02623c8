"""Runnable jobs over a folder with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    byte_pairs,
    contamination,
    disclosure,
    language,
    phrases,
    pieces,
    repeats,
    restaurants,
    runs,
    shingles,
    spellings,
    toxicity,
)
from marketlake.llm.common import fold, read_documents, staged

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def piece_model() -> str:
    """The byte-pair model in the tokenizer folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, per document."""
    coded = pieces.encode_and_decode(read_documents(spark, folder).select("doc_id", "text"), piece_model())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """Lexicon learned from the labelled documents of four folds out of five."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0)
    return toxicity.learn_lexicon(toxicity.labelled_rows(read_documents(spark, folder), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of five never takes part in learning."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_toxicity(spark, folder))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "terms")


def _written(spans, kind=None):
    """Spans as kind:start:end, comma-joined."""
    name = (lambda s: s["kind"]) if kind is None else (lambda s: F.lit(kind))
    return F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string")))


def _of_kind(kind):
    return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and places of entities and of the words that disclose them."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    rows = disclosure.with_terms(disclosure.find_disclosures(docs, ["doc_id"]))
    base = _written(F.col("entities"))
    return rows.select(
        "doc_id",
        *[_of_kind(kind).alias(f"n_{kind}") for kind in disclosure.PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _written(F.col("terms"), "term")), ",").alias("spans"),
        F.size("terms").cast("long").alias("n_term"),
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by an 85 % overlap of their four-word shingles, under the smallest id of their group."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    grouped = staged(shingles.link_groups(docs, shingles.Similarity(4, 85)).select("doc_id", "n_shingles", "group"), "grouped")
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.where("group is not null").join(smallest, "group").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(
        grouped.where("group is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their place and number of edits."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    overlaps = contamination.benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", F.inline(overlaps))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprint of every document, of the document with its second half replaced, and their likeness."""
    compared = phrases.compare_with_edits(read_documents(spark, folder))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four never takes part in learning."""
    docs = read_documents(spark, folder)
    network = language.train(docs.where(fold(4) != 2).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; one fold of five never takes part in learning."""
    docs = read_documents(spark, folder).select("doc_id", "text", (fold(5) == 1).alias("held_out"))
    scored = restaurants.score_texts(docs.withColumn("learn", ~F.col("held_out")), "learn")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is removed as strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    cleaned = repeats.remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the byte-pair ids and of the decoded bytes, per document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS)
    coded = byte_pairs.encode_and_decode(read_documents(spark, folder).select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the one with most repetitions, and digests of all and of the collapsed text."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as exponent, -r.start as start, -r.period as period, r.length as length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed_text", "UTF-8"), 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the documents with the number of words one letter apart and the form and root they are variants of."""
    return spellings.group_spellings(docs).select("word", "form", "root", "n", "n_near", "form_n")
