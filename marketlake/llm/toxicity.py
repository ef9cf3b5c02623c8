"""Toxicity scores from a weighted lexicon.

A text is folded first: lower case, look-alike letters of other alphabets and
digits used as letters become the letter they stand for, punctuation becomes a
space. An Aho-Corasick automaton then finds all lexicon terms at word starts in
one pass. A term inside an exception phrase ("trash can") does not count. The
weights of the found terms are added up, set against the length of the text and
mapped to a probability.

The lexicon starts from a few common English insults. Terms of other languages
and the weights are learned from labelled rows: a term is a word beginning that
is far more frequent in toxic documents than in others.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a lexicon is learned from, at most; picked by a hash of their id.
LABELLED_ROWS = 20_000
#: Smallest likelihood ratio statistic of a learned term (chance in ten million).
EVIDENCE = 28.0
#: Weight of a common insult that the labels say nothing about.
DEFAULT_WEIGHT = 4.0
#: Lengths of the word beginnings that are tried as terms.
STEM_LENGTHS = range(3, 11)

INSULTS = (
    "idiot", "moron", "loser", "scum", "trash", "worthless", "stupid", "clown", "pathetic", "disgusting",
    "imbecile", "dumbass", "retard", "bastard", "asshole",
)
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "losers bracket")

# Letters of other alphabets and signs that look like the Latin letter below them.
LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁɡһкмтвнαβεικνορτυχ013457@$",
    "aeopcyxijsdghkmtbhabeiknoptuxoieastas",
    strict=True,
))
# Signs without a width that stand inside words: the soft hyphen and the two joiners.
INSIDE_WORDS = "\u00ad\u200c\u200d"


class Fold(dict):
    """Translation table that is filled as characters occur: all but letters, marks and numbers become a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char if unicodedata.category(char)[0] in "LMN" or char in INSIDE_WORDS else " "
        return self[code]


FOLD = Fold(str.maketrans(LOOK_ALIKES))


def fold_text(text: str | None) -> str:
    """The folded text with a space in front, so that every word start follows a space."""
    return " " + (text or "").lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Terms (folded word beginnings) with weights, exception phrases, and the line from term density to log-odds."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -3.0
    slope: float = 6.0

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * density, -30, 30)))


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        found.add_word(fold_text(phrase), (phrase, None))
    for term, weight in lexicon.weights:
        found.add_word(" " + term, (term, weight))
    found.make_automaton()
    return found


def match(lexicon: Lexicon, text: str | None) -> tuple[float, list[str]]:
    """(density, terms found): log of one plus the summed weights per hundred words."""
    folded = fold_text(text)
    terms, excused = [], []
    for end, (term, weight) in _automaton(lexicon).iter(folded):
        if weight is None:
            excused.append((end - len(term), end))
        else:
            terms.append((end - len(term), term, weight))
    kept = [(term, weight) for at, term, weight in terms if not any(a <= at <= b for a, b in excused)]
    if not kept:
        return 0.0, []
    words = folded.count(" ") + 1
    return math.log1p(100 * sum(w for _, w in kept) / (100 + words)), sorted({t for t, _ in kept})


def _with_matches(docs: DataFrame, lexicon: Lexicon, text: str, into: str) -> DataFrame:
    @F.pandas_udf("density double, terms array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([match(lexicon, t) for t in texts], columns=["density", "terms"])

    return docs.withColumn(into, run(F.col(text)))


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other documents hold a word beginning, per batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold_text(text).split())
            counts[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        stems = list(counts[0] | counts[1])
        yield pd.DataFrame(
            {"stem": stems, "toxic": [counts[1][s] for s in stems], "other": [counts[0][s] for s in stems]}
        )


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn terms, weights and the final line from rows of (text, toxic 0 or 1).

    Without toxic or without other rows the default lexicon is returned. All
    terms with enough evidence are kept; the sample of labelled rows bounds them.
    """
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    defaults = {word: DEFAULT_WEIGHT for word in INSULTS}
    if not toxic or not other:
        return Lexicon(tuple(defaults.items()))
    t, o = F.col("toxic"), F.col("other")
    n, share = t + o, toxic / (toxic + other)
    evidence = 2 * (
        t * F.log(t / (n * share)) + F.when(o > 0, o * F.log(o / (n * (1 - share)))).otherwise(0.0)
    )
    weight = F.log((t + 0.5) / (toxic + 1) * (other + 1) / (o + 0.5))
    found = (
        labelled.select("text", "toxic")
        .mapInPandas(_stems, "stem string, toxic long, other long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((t > 4 * o) & (t / toxic > 20 * o / other) & (evidence >= EVIDENCE))
        .select("stem", weight.alias("weight"))
        .collect()
    )
    learned: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r.stem), r.stem)):
        if not any(row.stem[:k] in learned for k in STEM_LENGTHS if k < len(row.stem)):
            learned[row.stem] = row.weight
    covered = {w for w in defaults if any(w.startswith(s) for s in learned)}
    weights = learned | {w: x for w, x in defaults.items() if w not in covered}
    lexicon = Lexicon(tuple(sorted(weights.items())))
    bins = (
        _with_matches(labelled, lexicon, "text", "found")
        .groupBy(F.round("found.density", 2).alias("density"), "toxic")
        .count()
        .toPandas()
    )
    return fit_line(lexicon, bins["density"].to_numpy(), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float))


def fit_line(lexicon: Lexicon, density: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> Lexicon:
    """Logistic regression of the label on the density, with a light pull to zero, by Newton steps."""
    x = np.stack([np.ones_like(density), density], axis=1)
    line, pull = np.zeros(2), np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (count * (toxic - p)) - pull @ line
        bend = (x * (count * p * (1 - p))[:, None]).T @ x + pull
        step = np.linalg.solve(bend, slope)
        line += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, float(line[0]), float(max(line[1], 0.0)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``terms`` (terms found).

    Missing and empty texts hold no term and get the score of a text without
    any. Each row is scored by itself; columns of the three names are replaced.
    """
    found = "_found"
    while found in docs.columns:
        found += "_"
    odds = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), lexicon.intercept + lexicon.slope * F.col(f"{found}.density")))
    return (
        _with_matches(docs, lexicon, text, found)
        .withColumns({"score": 1 / (1 + F.exp(-odds)), "terms": F.col(f"{found}.terms")})
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop(found)
    )


def labelled_rows(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, picked by a hash of their id."""
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
