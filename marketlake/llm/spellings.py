"""Spelling variants: words one letter apart, grouped under their most frequent form.

The words of a corpus are counted, and words that differ by exactly one
inserted, deleted or replaced character are found with a bit-sliced index: for
each position and character, a bit set of the words that have it there. A word
is looked up by walking its characters over these sets. Four sets go along: the
words that match so far, and those with one character replaced, one more or one
less, which read the index at the same, the next and the previous position. Each
step handles all words of the index at once.

No index holds the whole vocabulary. Two words one edit apart agree either in the
first half or in the rest, so only words that share one of these are compared.
Larger groups are dealt to cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of an index, and words looked up in it, at most. The bit sets of an index then take about a megabyte.
CELL_WORDS = 4096


@dataclass(frozen=True)
class Limits:
    """Shortest word, fewest occurrences, and how many times as frequent a form must be."""

    characters: int = 5
    occurrences: int = 3
    ratio: int = 2


def spelled(text: Column) -> Column:
    """The words of a text: runs of Latin letters, with only A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(docs: DataFrame, limits: Limits, text: str = "text") -> DataFrame:
    """Words that are long and frequent enough, with their number of occurrences ``n``."""
    words = docs.select(F.explode(spelled(F.col(text))).alias("word")).where(F.length("word") >= limits.characters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= limits.occurrences)


class PositionIndex:
    """Bit sets of the words that have a character at a position. Bit i is word i."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = {}
        self.sized: dict[int, int] = {}
        self.all = (1 << len(words)) - 1
        at, sized = self.at, self.sized
        for i, word in enumerate(words):
            bit = 1 << i
            sized[len(word)] = sized.get(len(word), 0) | bit
            for place in enumerate(word):
                at[place] = at.get(place, 0) | bit

    def near(self, word: str, shared: int = 0) -> int:
        """Words exactly one edit away; those that agree in the first ``shared`` characters are left out."""
        get = self.at.get
        equal = more = self.all
        replaced = less = agreeing = 0
        for i, character in enumerate(word):
            here = get((i, character), 0)
            replaced = replaced & here | equal & ~here
            less = less & get((i - 1, character), 0) | equal
            equal &= here
            more = more & get((i + 1, character), 0) | equal
            if i + 1 == shared:
                agreeing = equal
        size, sized = len(word), self.sized.get
        found = replaced & sized(size, 0) | more & sized(size + 1, 0) | less & sized(size - 1, 0)
        return found & ~agreeing


def _compared(words: DataFrame, limits: Limits) -> DataFrame:
    """Each word once per group (``shorter``, ``tail``, ``part``) in which it may meet a near word.

    A pair's group is named by the length of its shorter word, half of which is
    the first part. So a word goes to groups of its own length and of one less.
    """
    own = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(own, own - 1)).alias("shorter")).where(F.col("shorter") >= limits.characters)
    half = F.floor(F.col("shorter") / 2).cast("int")
    first, rest = F.substring("word", F.lit(1), half), F.substring("word", half - F.col("shorter"), F.col("shorter") - half)
    parts = F.array(F.struct(F.lit(False).alias("tail"), first.alias("part")), F.struct(F.lit(True).alias("tail"), rest.alias("part")))
    return sized.select("word", "n", "shorter", F.inline(parts))


def _cells(compared: DataFrame) -> DataFrame:
    """Groups as arrays of words, larger ones cut into cells that pair each block of words with each other.

    In a cell, the words of one block are listed in the index and those of another are looked up.
    """
    group = ["shorter", "tail", "part"]
    sizes = compared.groupBy(*group).agg(F.ceil(F.count("*") / CELL_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    dealt = compared.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.expr("cast(pmod(xxhash64(word), blocks) as int)")
    dealt = dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    roles = F.when(F.col("block") == F.col("other"), F.array(F.struct(F.col("block").alias("listed"), F.col("block").alias("asked"), F.lit("both").alias("role"))))
    roles = roles.otherwise(
        F.array(
            F.struct(F.col("block").alias("listed"), F.col("other").alias("asked"), F.lit("listed").alias("role")),
            F.struct(F.col("other").alias("listed"), F.col("block").alias("asked"), F.lit("asked").alias("role")),
        )
    )
    return (
        dealt.select("word", "n", *group, F.inline(roles))
        .groupBy(*group, "listed", "asked")
        .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"), F.collect_list("role").alias("roles"))
        .where(F.size("words") > 1)
        .select("shorter", "tail", "words", "counts", "roles")
    )


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and cell with near words: their number, and the most frequent of them."""
    for batch in batches:
        rows = []
        for shorter, tail, words, counts, roles in batch.itertuples(index=False):
            # The most frequent word comes first, so it is the lowest bit of any set.
            members = sorted(zip((-counts).tolist(), words.tolist(), roles.tolist()))
            listed = [(word, -n) for n, word, role in members if role != "asked"]
            index = PositionIndex([word for word, _ in listed])
            for _, word, role in members:
                if role == "listed":
                    continue
                found = index.near(word, shorter // 2 if tail else 0)
                # Two words of the longer length meet in another group.
                found &= index.sized.get(shorter, 0) if len(word) > shorter else -1
                if found:
                    best, n = listed[(found & -found).bit_length() - 1]
                    rows.append((word, found.bit_count(), best, n))
        yield pd.DataFrame(rows, columns=["word", "n_near", "form", "form_n"])


def _followed(forms: DataFrame) -> DataFrame:
    """Each word with the last form (``root``) that its form leads to.

    A form is more frequent than its word by the ratio, so the ways are short. Each turn doubles the steps taken.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = staged(moved, "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, limits: Limits = Limits(), text: str = "text") -> DataFrame:
    """The words of a corpus with their near words and the form they are grouped under.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` and ``form_n`` (the most frequent near word, ties to the smallest,
    if it is ``limits.ratio`` times as frequent as the word, else null) and
    ``root`` (the last form reached from the word, or the word itself). Missing
    and empty texts have no words; an empty table gives an empty result. Only the
    text column is read, so other columns and repeated ids need no care.
    """
    words = staged(count_words(docs, limits, text), "words")
    found = _cells(_compared(words, limits)).mapInPandas(_look_up, "word string, n_near long, form string, form_n long")
    # The most frequent form, then the smallest.
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    partial = found.select("word", F.lit(None).cast("long").alias("n"), "n_near", "form", "form_n")
    alone = words.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("long"))
    merged = partial.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    led = -F.col("best.rank") >= limits.ratio * F.col("n")
    near = staged(
        merged.select(
            "word", "n", "n_near", F.when(led, F.col("best.form")).alias("form"), F.when(led, -F.col("best.rank")).alias("form_n")
        ),
        "near-words",
    )
    roots = _followed(near.where("form is not null").select("word", "form"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
