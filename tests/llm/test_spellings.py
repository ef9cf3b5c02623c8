"""Spelling variants against a comparison of all words. All words are made up for the test."""

import collections
import random

from marketlake.llm import spellings
from tests.llm.test_texts import ODD, frame


def edits(one, other):
    """Whether exactly one insertion, deletion or replacement leads from one word to the other."""
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return any(one == other[:i] + other[i + 1 :] for i in range(len(other)))


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    draw = random.Random(4)
    # Small cells, so that the larger groups are cut.
    monkeypatch.setattr(spellings, "CELL_WORDS", 7)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(250)]
    texts = ODD + [" ".join(draw.choices(words, k=40)) + ", ÀBCDE-Abcde1abcde" for _ in range(60)]
    docs = frame(spark, texts)
    counts = collections.Counter()
    for row in docs.collect():
        letters = "".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else c.lower() if "A" <= c <= "Z" else " " for c in row.text or "")
        counts.update(w for w in letters.split() if len(w) >= 5)
    known = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in known if edits(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 2 * known[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = {r.word: r for r in spellings.group_spellings(docs).collect()}
    assert rows.keys() == known.keys() and any(form.values())
    for word, row in rows.items():
        expected = (known[word], len(near[word]), form[word], known.get(form[word]), root(word))
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == expected


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "text string, word int, n string")
    assert spellings.group_spellings(empty).count() == 0
