"""Text scores from a hierarchical Pitman-Yor language model.

In a Pitman-Yor restaurant each token is a customer who joins a table serving
the same dish or opens a new one; every new table is a customer of the parent
restaurant. Rare events so borrow strength from more general contexts.

Every word, and the end of a text, has a restaurant for what follows it. Their
common parent is the restaurant of all words, whose own parent gives every known
word and "unknown" the same probability, so texts with unseen words can be
compared by perplexity.

Tables are sampled by Gibbs sweeps over both levels: each sweep seats the
customers by the tables that the last one opened. What the later sweeps agree on
is averaged. All counts cover the whole corpus and stay in Spark tables; only
words above a fixed share of all tokens, whose number is so bounded, are also
looked up without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import MULTIPLIER, sets_aside, settings, staged, word_hashes

#: Share of the training tokens from which a word is looked up without a shuffle (so at most a million).
COMMON_SHARE = 1e-6
DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS, KEPT = 8, 5
#: Key of the end of a text, which is also what stands before its first word.
END = 0
#: Seating takes short rows, so many fit a batch.
SEATING = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}


def uniforms(keys: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A number between 0 and 1 per key, the same wherever and with whatever other rows it is drawn."""
    mixed = keys + np.uint64((seed << 32 | step) * MULTIPLIER % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def successes(trials: np.ndarray, chance: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Binomial numbers made from two uniform ones each: exact up to a mean of 30, then normally distributed."""
    out = (one < chance).astype(np.int64)
    many = np.flatnonzero(trials > 1)
    if len(many):
        n, p, one, other = trials[many], chance[many], one[many], other[many]
        mean = n * p
        normal = np.sqrt(-2 * np.log(one)) * np.cos(2 * np.pi * other)
        found = np.clip(np.rint(mean + np.sqrt(mean * (1 - p)) * normal), 0, n).astype(np.int64)
        few = np.flatnonzero(mean < 30)
        found[few] = 0
        n, odds, one = n[few], p[few] / (1 - p[few]), one[few]
        exactly = np.exp(n * np.log1p(-p[few]))
        upto, k = exactly.copy(), 0
        while len(going := np.flatnonzero((one > upto) & (k < n))):
            k += 1
            found[few[going]] = k
            exactly *= odds * (n - k + 1) / k
            upto += exactly
        out[many] = found
    return out


def seat(customers: np.ndarray, fresh: np.ndarray, keys: np.ndarray, seed: int) -> np.ndarray:
    """Tables that the customers of each dish open; ``fresh`` is the weight of a new table.

    Customers are seated one by one up to eight, then in blocks of an eighth of
    those already seated, for which the chance of a new table is held. All random
    numbers of a dish follow from its key and the seed.
    """
    tables = (customers > 0).astype(np.int64)
    seated = tables.copy()
    waiting, step = np.flatnonzero(seated < customers), 0
    while len(waiting):
        here, there = seated[waiting], tables[waiting]
        block = np.minimum(customers[waiting] - here, np.maximum(1, here // 8))
        chance = fresh[waiting] / (fresh[waiting] + here - DISCOUNT * there)
        tables[waiting] += successes(block, chance, uniforms(keys[waiting], seed, step), uniforms(keys[waiting], seed, step + 1))
        seated[waiting] += block
        waiting, step = waiting[seated[waiting] < customers[waiting]], step + 2
    return tables


def _seater(draws: int, seed: int):
    """Column function of (key, customers, weight of a new table): tables opened, averaged over ``draws``."""

    @F.pandas_udf("double")
    def run(key: pd.Series, customers: pd.Series, fresh: pd.Series) -> pd.Series:
        keys, n, weight = key.to_numpy(np.int64).view(np.uint64), customers.to_numpy(np.int64), fresh.to_numpy(float)
        return pd.Series(np.mean([seat(n, weight, keys, seed + draw) for draw in range(draws)], axis=0))

    return run


def _attach(pairs: DataFrame, words: DataFrame, common: Column) -> DataFrame:
    """Add ``followed`` and ``opened`` of the word before and ``parent`` of the word itself to every pair."""
    before = words.select(F.col("key").alias("before"), "followed", "opened", common.alias("common"))
    word = words.select(F.col("key").alias("word"), "parent", common.alias("common"))
    tried = pairs.join(F.broadcast(before.where("common").drop("common")), "before", "left")
    tried = tried.join(F.broadcast(word.where("common").drop("common")), "word", "left")
    found = F.col("opened").isNotNull() & F.col("parent").isNotNull()
    others = tried.where(~found).select(*pairs.columns)
    return tried.where(found).unionByName(others.join(before.drop("common"), "before").join(word.drop("common"), "word"))


def follow_scores(pairs: DataFrame) -> DataFrame:
    """(before, word, score) for every pair: log10 of the probability of the word after the one before.

    ``pairs`` has each pair of keys once, with the number ``n`` of times it was
    learned, which is 0 for pairs that are only asked for. A pair learned once
    has one table in any seating, so sweeps visit the others.
    """
    alone, some = (F.col("n") == 1).cast("long"), (F.col("n") > 0).cast("long")
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("before").alias("key"), none.alias("n"), F.col("n").alias("followed"), none.alias("sent_once"),
                 alone.alias("opened_once"), some.alias("opened")),
        F.struct(F.col("word").alias("key"), F.col("n").alias("n"), none.alias("followed"), alone.alias("sent_once"),
                 none.alias("opened_once"), none.alias("opened")),
    )
    sums = ("n", "followed", "sent_once", "opened_once", "opened")
    fixed = ("key", "n", "followed", "sent_once", "opened_once")
    words = staged(pairs.select(F.inline(sides)).groupBy("key").agg(*[F.sum(c).alias(c) for c in sums]), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    common = F.greatest("n", "followed") >= max(1.0, COMMON_SHARE * tokens)
    repeated = staged(pairs.where("n > 1"), "repeated")
    fresh = (STRENGTH + DISCOUNT * F.col("opened")) * F.col("parent")
    zero = F.lit(0.0)
    state = words.select(*fixed, F.col("opened").cast("double").alias("opened"), F.lit(1 / (distinct + 1)).alias("parent"),
                         zero.alias("all_opened"), zero.alias("all_parent"))
    top = float(distinct)
    for sweep in range(SWEEPS):
        seated = _attach(repeated, state, common).select("before", "word", _seater(1, 2 * sweep)(F.xxhash64("before", "word"), "n", fresh).alias("tables"))
        moved = seated.select(F.inline(F.array(
            F.struct(F.col("before").alias("key"), F.col("tables").alias("more_opened"), zero.alias("more_sent")),
            F.struct(F.col("word").alias("key"), zero.alias("more_opened"), F.col("tables").alias("more_sent")),
        ))).groupBy("key").agg(F.sum("more_opened").alias("more_opened"), F.sum("more_sent").alias("more_sent"))
        sent = F.col("sent_once") + F.coalesce("more_sent", zero)
        weight = F.lit((STRENGTH + DISCOUNT * top) / (distinct + 1))
        opened = staged(
            state.join(moved, "key", "left")
            .select(*fixed, "all_opened", "all_parent", (F.col("opened_once") + F.coalesce("more_opened", zero)).alias("opened"), sent.alias("sent"))
            .withColumn("above", _seater(1, 2 * sweep + 1)("key", "sent", weight)),
            "sweep",
        )
        customers, top = opened.agg(F.coalesce(F.sum("sent"), zero), F.coalesce(F.sum("above"), zero)).first()
        parent = (F.col("sent") - DISCOUNT * F.col("above") + (STRENGTH + DISCOUNT * top) / (distinct + 1)) / (STRENGTH + customers)
        kept = float(sweep >= SWEEPS - KEPT)
        state = opened.withColumn("parent", parent).select(
            *fixed, "opened", "parent",
            (F.col("all_opened") + kept * F.col("opened")).alias("all_opened"),
            (F.col("all_parent") + kept * F.col("parent")).alias("all_parent"),
        )
    mean = state.select(*fixed, (F.col("all_opened") / KEPT).alias("opened"), (F.col("all_parent") / KEPT).alias("parent"))
    tables = _seater(KEPT, 2 * SWEEPS)(F.xxhash64("before", "word"), "n", fresh).alias("tables")
    seated = staged(_attach(repeated, mean, common).select("before", "word", "n", tables), "seated")
    # The tables of a context are counted in this last seating, so that its probabilities add up to one.
    more = seated.groupBy(F.col("before").alias("key")).agg(F.sum("tables").alias("more"))
    final = staged(
        mean.join(more, "key", "left").select("key", "n", "followed", "parent", (F.col("opened_once") + F.coalesce("more", zero)).alias("opened")),
        "restaurants",
    )
    every = pairs.where("n < 2").select("before", "word", "n", F.col("n").cast("double").alias("tables")).unionByName(seated)
    share = (F.col("n") - DISCOUNT * F.col("tables") + fresh) / (STRENGTH + F.col("followed"))
    return _attach(every, final, common).select("before", "word", F.log10(share).alias("score"))


@dataclass
class Common:
    """Counts of the common words, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the common ones, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _neighbours(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(before, word) of every token of some texts, ends included, and the number of tokens of each text."""
    end = np.full(1, END, np.uint64)
    hashes = [word_hashes(data) for data in texts]
    before = np.concatenate([end[:0], *[part for h in hashes for part in (end, h)]])
    word = np.concatenate([end[:0], *[part for h in hashes for part in (h, end)]])
    return before, word, np.array([len(h) + 1 for h in hashes], np.int64)


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        before, word, sizes = _neighbours(batch["_bytes"])
        learned = np.repeat(batch["learn"].to_numpy(np.int64), sizes)
        _, first, place = np.unique(before * np.uint64(MULTIPLIER) + (word ^ (word >> np.uint64(29))), return_index=True, return_inverse=True)
        n = np.bincount(place, learned, len(first)).astype(np.int64)
        yield pd.DataFrame({"before": before[first].view(np.int64), "word": word[first].view(np.int64), "n": n})


def _list_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        before, word, sizes = _neighbours(batch["_bytes"])
        keys = np.repeat(batch["text_key"].to_numpy(np.int64), sizes)
        yield pd.DataFrame({"text_key": keys, "before": before.view(np.int64), "word": word.view(np.int64)})


@sets_aside("text_key")
def score_texts(docs: DataFrame, learn: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row.

    Rows for which the boolean column ``learn`` holds train the model. Tokens
    are the words (A-Z lower-cased, split at ASCII white space) and one end, so
    a missing or empty text has one token. Scores are log10 probabilities: the
    base of a smoothed word count, the score of the model.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumn("text_key", F.xxhash64(whole))
    texts = keyed.select("text_key", whole.alias("_bytes"), F.col(learn).alias("learn"))
    spark = docs.sparkSession
    counted = texts.select("_bytes", "learn").mapInPandas(_count_pairs, "before long, word long, n long")
    pairs = staged(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs")
    words = staged(pairs.groupBy(F.col("word").alias("key")).agg(F.sum("n").alias("n")), "counts")
    tokens, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0))
    ).first()
    known = words.where(F.col("n") >= max(1.0, COMMON_SHARE * tokens)).toPandas()
    known["key"] = known["key"].to_numpy(np.int64).view(np.uint64)
    known = known.sort_values("key")
    model = spark.sparkContext.broadcast(Common(known["key"].to_numpy(), known["n"].to_numpy()))
    rate = float(tokens + 0.5 * (distinct + 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = model.value
        for batch in batches:
            rows = []
            for key, data in zip(batch["text_key"], batch["_bytes"]):
                hashes = word_hashes(data)
                found = m.find(hashes)
                hits = found[found >= 0]
                base = np.log10((m.counts[hits] + 0.5) / rate).sum() + np.log10((ends + 0.5) / rate)
                rows.append((key, len(hashes) + 1, len(hits) + (ends > 0), base, hashes[found < 0].view(np.int64)))
            yield pd.DataFrame(rows, columns=["text_key", "n_tokens", "n_known", "base_score", "rare"])

    schema = "text_key long, n_tokens long, n_known long, base_score double, rare array<long>"
    direct = staged(texts.select("text_key", "_bytes").mapInPandas(count, schema), "direct")
    rare = (
        direct.select("text_key", F.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy("text_key")
        .agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"), F.sum(F.log10((F.col("n") + 0.5) / rate)).alias("more_base"))
    )
    pair = F.xxhash64("before", "word").alias("pair")
    asked = texts.select("text_key", "_bytes").mapInPandas(_list_pairs, "text_key long, before long, word long").select("text_key", pair)
    with settings(spark, SEATING):
        follow = follow_scores(pairs).select(pair, "score")
    follows = staged(asked.join(follow, "pair").groupBy("text_key").agg(F.sum("score").alias("score")), "follows")
    # Copies of a text add the same amounts, so their sums are divided by the number of copies.
    plain = direct.groupBy("text_key").agg(F.count("*").alias("copies"), *[F.max(c).alias(c) for c in ("n_tokens", "n_known", "base_score")])
    result = plain.join(follows, "text_key").join(rare, "text_key", "left").select(
        "text_key", "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce(F.col("more_base") / F.col("copies"), F.lit(0.0))).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return keyed.drop(*added).join(result, "text_key").drop("text_key")
