"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads text up to white space (long runs in pieces of ``SPAN``
bytes) forwards and backwards and gives every byte a probability per language.
A document's probabilities are the mean over all its bytes. As a word is read
without its neighbours, each distinct word of a batch is read once.

Training is plain numpy: backpropagation through time with Adam, on words of a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import sets_aside

#: Bytes read in one go.
SPAN = 24
#: Labelled documents to learn from, per language at most.
LABELLED_ROWS = 800
UNITS, STEPS, WORDS_PER_STEP, RATE = 12, 500, 1024, 0.02
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def spans(text: str | None) -> list[bytes]:
    """All bytes of a text but white space, in runs of at most ``SPAN``."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if max(map(len, words), default=0) <= SPAN:
        return words
    return [w[i : i + SPAN] for w in words for i in range(0, len(w), SPAN)]


class Reader:
    """One direction of the network: a gated recurrent unit with weights looked up by byte."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.weights = {
            "bytes": rng.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32),
            "state": rng.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32),
        }

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; data is (words, bytes)."""
        state = np.zeros((len(data), UNITS), np.float32)
        out = np.empty((data.shape[1], len(data), UNITS), np.float32)
        for at in range(data.shape[1]):
            given, kept = self.weights["bytes"][data[:, at]], state @ self.weights["state"]
            gates = _sigmoid(given[:, : 2 * UNITS] + kept[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = np.tanh(given[:, 2 * UNITS :] + reset * kept[:, 2 * UNITS :])
            if trace is not None:
                trace.append((state, update, reset, fresh, kept[:, 2 * UNITS :]))
            state = out[at] = fresh + update * (state - fresh)
        return out

    def learn(self, data: np.ndarray, trace: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time, from the errors of the states."""
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
        carried = np.zeros_like(errors[0])
        for at in range(data.shape[1] - 1, -1, -1):
            state, update, reset, fresh, kept = trace[at]
            error = errors[at] + carried
            into_fresh = error * (1 - update) * (1 - fresh**2)
            into = np.concatenate(
                [error * (state - fresh) * update * (1 - update), into_fresh * kept * reset * (1 - reset), into_fresh], axis=1
            )
            np.add.at(slopes["bytes"], data[:, at], into)
            into[:, 2 * UNITS :] *= reset
            slopes["state"] += state.T @ into
            carried = error * update + into @ self.weights["state"].T
        return slopes


@dataclass
class Network:
    """Both readers and the layer that labels every byte."""

    languages: list[str]
    seed: int = 7

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.forward, self.backward = Reader(rng), Reader(rng)
        self.top = {
            "out": rng.normal(0, 0.3, (2 * UNITS, len(self.languages))).astype(np.float32),
            "bias": np.zeros(len(self.languages), np.float32),
        }

    def label(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(probabilities, states), each (bytes, words, ...), for words of one length."""
        one, two = traces or (None, None)
        states = np.concatenate([self.forward.read(data, one), self.backward.read(data[:, ::-1], two)[::-1]], axis=2)
        scores = states @ self.top["out"] + self.top["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def fit(self, words: list[bytes], labels: np.ndarray) -> None:
        """Adam steps on random words of one length at a time, lengths drawn by their share of all bytes."""
        rng = np.random.default_rng(self.seed)
        lengths = np.array([len(w) for w in words])
        by_length = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        share = np.array([n * len(rows) for n, rows in by_length.items()], float)
        groups = [self.forward.weights, self.backward.weights, self.top]
        moments = [{k: [np.zeros_like(w), np.zeros_like(w)] for k, w in g.items()} for g in groups]
        for step in range(1, STEPS + 1):
            rows = rng.choice(by_length[rng.choice(list(by_length), p=share / share.sum())], WORDS_PER_STEP)
            data = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), -1)
            traces: tuple[list, list] = ([], [])
            chance, states = self.label(data, traces)
            chance[:, np.arange(len(rows)), labels[rows]] -= 1
            errors = chance / (len(rows) * data.shape[1])
            below = errors @ self.top["out"].T
            slopes = [
                self.forward.learn(data, traces[0], below[:, :, :UNITS]),
                self.backward.learn(data[:, ::-1], traces[1], below[::-1, :, UNITS:]),
                {"out": np.einsum("tbu,tbl->ul", states, errors), "bias": errors.sum(axis=(0, 1))},
            ]
            rate = RATE * (1 - step / (STEPS + 1))
            for group, moment, slope in zip(groups, moments, slopes):
                for name, weights in group.items():
                    mean, square = moment[name]
                    mean += 0.1 * (slope[name] - mean)
                    square += 0.01 * (slope[name] ** 2 - square)
                    weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[str | None]) -> np.ndarray:
        """Mean probabilities over all bytes of each text (zeros for a text without any)."""
        index: dict[bytes, int] = {}
        rows, ends = [], [0]
        for text in texts:
            rows += [index.setdefault(w, len(index)) for w in spans(text)]
            ends.append(len(rows))
        words = list(index)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sums = np.zeros((len(words) + 1, len(self.languages) + 1), np.float32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            data = np.frombuffer(b"".join(words[i] for i in same), np.uint8).reshape(len(same), length)
            for at in range(0, len(same), 8192):
                sums[same[at : at + 8192], :-1] = self.label(data[at : at + 8192])[0].sum(axis=0)
            sums[same, -1] = length
        out = np.zeros((len(texts), len(self.languages)))
        found = np.array(rows, np.int64)
        for doc, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                total = sums[found[a:b]].sum(axis=0, dtype=np.float64)
                out[doc] = total[:-1] / total[-1]
        return out


def train(labelled: DataFrame) -> Network:
    """A network learned from rows of (doc_id, text, lang); at most ``LABELLED_ROWS`` a language, by a hash of the id."""
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Network([UNKNOWN])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, LABELLED_ROWS / n))])
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(part < shares[F.col("lang")]).select("text", "lang").toPandas()
    network = Network(sorted(sizes))
    words = [(w, network.languages.index(lang)) for text, lang in zip(sample["text"], sample["lang"]) for w in spans(text)]
    if words and len(sizes) > 1:
        network.fit([w for w, _ in words], np.array([lang for _, lang in words]))
    return network


@sets_aside("_found")
def identify(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability.

    A missing text or one without a letter is ``und`` with score 0. Only the
    text is read; columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = shared.value.documents(list(texts))
            names = np.array(shared.value.languages, dtype=object)
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": np.minimum(found.max(axis=1), 1.0)})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    made = docs.drop("lang_pred", "score").withColumn("_found", run(F.col(text)))
    return made.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_found.lang")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
