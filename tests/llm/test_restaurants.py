"""Seating in restaurants is random, but the same for the same texts. All texts are made up for the test."""

import random

import numpy as np

from marketlake.llm import restaurants


def test_scores_do_not_depend_on_how_rows_are_split(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [(i, " ".join(draw.choices(words, range(40, 0, -1), k=80)), i % 5 != 1) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean")
    one, many = ({r.doc_id: r.score for r in restaurants.score_texts(docs.repartition(n, "text"), "learn").collect()} for n in (1, 7))
    assert one.keys() == many.keys() and np.allclose([one[i] for i in one], [many[i] for i in one], rtol=1e-12)


def test_drawn_numbers_have_mean_and_spread_of_a_binomial():
    keys = np.arange(200_000, dtype=np.uint64)
    for trials, chance in ((1, 0.3), (5, 0.3), (90, 0.1), (4000, 0.05)):
        n = np.full(len(keys), trials)
        found = restaurants.successes(n, np.full(len(keys), chance), restaurants.uniforms(keys, 7, 0), restaurants.uniforms(keys, 7, 1))
        assert abs(found.mean() / (trials * chance) - 1) < 0.01
        assert abs(found.var() / (trials * chance * (1 - chance)) - 1) < 0.03
