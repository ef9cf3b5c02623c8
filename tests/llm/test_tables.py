"""Clashing column names, edited texts, languages and the stages of the corpus pipeline. All texts are made up for the test."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import disclosure, jobs, language, phrases, pieces, repeats, restaurants, shingles
from marketlake.llm.common import fold, read_documents
from tests.llm.test_texts import ODD


@pytest.mark.parametrize(
    "operator, names",
    [
        (disclosure.sanitise, ["_hash", "_key", "_entities"]),
        (repeats.remove_repeats, ["text_key", "covered", "_bytes"]),
        (shingles.link_groups, ["text_key", "node"]),
        (lambda docs: restaurants.score_texts(docs.withColumn("learn", F.lit(True)), "learn"), ["TEXT_KEY", "key"]),
        (lambda docs: language.identify(docs, language.train(docs.select("text", F.lit("en").alias("lang"), F.lit(1).alias("doc_id")))), ["_found"]),
    ],
    ids=["disclosure", "repeats", "shingles", "restaurants", "language"],
)
def test_own_columns_of_an_operator_may_be_in_the_table(spark, operator, names):
    texts = [*ODD, "mail jo@ex.org now", "some words in plain English"]
    docs = spark.createDataFrame([(t, *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)], ["text", *names])
    found = operator(docs).select(*names).collect()
    assert sorted(map(tuple, found)) == sorted(tuple(f"{n}{i}" for n in names) for i in range(len(texts)))


def test_the_second_half_gives_way_to_the_next_document(spark):
    texts = [t or "" for t in ODD] + ["some longer text", "é" * 7, *[f"text number {i}" for i in range(600)], "the last"]
    docs = spark.createDataFrame([(3 * i, t or None) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id // 3: r for r in phrases.compare_with_edits(docs).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (rows[i].n_chars, rows[i].edited_text) == (len(text), edited)
        assert rows[i].edited_fingerprint == phrases.fingerprint(edited)


def test_languages_of_unseen_documents_are_told_apart(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir)
    network = language.train(docs.where(fold(4) != 2).select("doc_id", "text", "lang"))
    unseen = docs.where(fold(4) == 2).where("lang is not null and length(text) > 50")
    found = language.identify(unseen, network).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, network).collect()} == {("und", 0.0)}


ITEM = "Which river flows through the old town before it reaches the northern harbour and the sea?"
CLEAN = "A quiet report on {} gardens and how they were planted by neighbours over {} years of patient work together"


def corpus(spark):
    """A folder with toxic and clean texts, near copies, a benchmark passage and personal data."""
    folder = tempfile.mkdtemp(prefix="marketlake-corpus-")
    clean = [(i, CLEAN.format(f"town{i} field{i} lane{i} hill{i}", i), 0) for i in range(60)]
    toxic = [(100 + i, f"you are a blorgish snarfling number {i} and everyone around here knows it well", 1) for i in range(30)]
    long = " ".join(f"word{i}" for i in range(80))
    others = [(200, long, 0), (201, long + " more", 0), (202, "Intro. " + ITEM + " Outro.", 0), (203, "write to jo@ex.org please", 0), (204, None, 0), (205, "", 0)]
    rows = clean + toxic + others
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t, _ in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, bad) for i, _, bad in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_of_the_pipeline_drops_what_it_should_and_keeps_the_rest(spark):
    folder = corpus(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    gone = {"toxicity": set(range(100, 130)), "near duplicates": {201}, "benchmark decontamination": {202}}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), stage(spark, docs.limit(0), folder).schema)
        left -= gone.get(name, set())
        assert {r.doc_id for r in docs.collect()} == left, name
        assert docs.columns[: len(columns)] == columns
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[203].text == "write to [EMAIL] please" and texts[203].n_chars == len(texts[203].text)
    assert texts[204].text is None and texts[5].decoded_text == texts[5].text == CLEAN.format("town5 field5 lane5 hill5", 5)


def test_the_pipeline_runs_over_an_empty_table(spark):
    folder = corpus(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_stages_take_few_texts_at_once_and_remember_few_words(spark, tmp_path, monkeypatch):
    @F.pandas_udf("long")
    def at_once(texts: pd.Series) -> pd.Series:
        return pd.Series(len(texts), index=texts.index)

    made_up = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    made_up.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.withColumn("n", at_once("text")))])
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.max("n")).first()[0] <= 200
    vocabulary = pieces.load_vocabulary(jobs.piece_model())
    few, many = pieces.Codec(vocabulary, remembered=10), pieces.Codec(vocabulary)
    texts = [f"word{i} and word{i + 1}" for i in range(100)]
    assert [few.encode(t) for t in texts] == [many.encode(t) for t in texts]
    assert len(few.words) < 20 < len(many.words)
