"""Periodic runs of words against a search of every period. All texts are made up for the test."""

import random

from marketlake.llm import runs
from tests.llm.test_texts import ODD, frame


def every_run(words, limits):
    found = []
    for period in range(1, len(words) // limits.repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(limits.words, limits.repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(3)
    for _ in range(3000):
        limits = draw.choice([runs.Limits(), runs.Limits(4, 2), runs.Limits(7, 3), runs.Limits(1, 2)])
        letters = draw.choice(["ab", "abc", "abcdef"])
        words = draw.choices(letters, k=draw.randint(0, 40))
        at, phrase = draw.randint(0, len(words)), draw.choices(letters, k=draw.randint(1, 8))
        words[at:at] = (phrase * 7)[: draw.randint(0, 60)]
        expected = every_run(words, limits)
        assert runs.find_runs(words, limits) == expected
        assert runs.text_runs(" ".join(words), limits)[0] == expected


def test_repeated_phrases_collapse_to_one(spark):
    texts = ODD + ["so  it " + "goes on " * 5 + "goes off", "la " * 20000]
    rows = runs.collapse_runs(frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    found = {r.text: ([tuple(s) for s in r.runs], r.collapsed_text) for r in rows}
    assert found[texts[-2]] == ([(2, 11, 2)], "so it goes on off")
    assert found[texts[-1]] == ([(0, 20000, 1)], "la")
    assert all(found[t] == ([], " ".join((t or "").split())) for t in ODD)


def test_an_empty_table_gives_an_empty_result(spark):
    found = runs.collapse_runs(spark.createDataFrame([], "text string, runs int, _found int"))
    assert found.count() == 0 and found.columns == ["text", "runs", "_found", "collapsed_text"]
