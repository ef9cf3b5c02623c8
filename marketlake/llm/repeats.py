"""Removes long strings that occur more than once in a corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else. Comparing every such string would need a row per byte. Instead:

1. Each string is named after the smallest hash among its ``GRAM``-byte pieces.
   Neighbouring strings mostly share that name, so a text is a sequence of short
   runs of strings with one name. Equal strings have equal names.
2. A run whose whole content occurs twice is repeated in full.
3. Only runs that share a name with a different run, which is where repeated
   passages begin and end, are compared string by string.

Strings are compared by 64-bit hashes. Texts that occur more than once are read
once and removed in full if they are long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import powers_up_to, sets_aside, staged

LENGTH, GRAM = 400, 200


def hashes_at(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the strings of the given sizes at the given places."""
    powers, inverse = powers_up_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])
    found = (sums[starts + sizes] - sums[starts]) * inverse[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(name, content hash, first start, number of starts, repeats itself) of each run of a text."""
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none, none.astype(bool)
    grams = hashes_at(data, np.arange(len(data) - gram + 1), gram)
    span, least, width = length - gram + 1, grams, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, len(least)))
    names = least[first]
    content = hashes_at(data, first, count - 1 + length)
    again = [np.count_nonzero(grams[a : a + n - 1 + span] == name) > 1 for a, n, name in zip(first.tolist(), count.tolist(), names)]
    return names.view(np.int64), content.view(np.int64), first, count, np.array(again, bool)


def _cover(size: int, covered: np.ndarray) -> tuple[np.ndarray, int]:
    """(mask of removed bytes, number of removed runs) from (start, end) rows."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, covered[:, 0], 1)
    np.add.at(steps, covered[:, 1], -1)
    gone = np.cumsum(steps[:-1]) > 0
    return gone, int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))) if size else 0


@sets_aside("text_key", "_bytes", "covered", "_cut", "runs", "copies", "end")
def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` and ``kept`` (remaining bytes).

    A missing text counts as empty; texts shorter than ``length`` stay whole.
    Rows are matched by a hash of the text, so ids may repeat or be missing.
    Columns of the five names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumns({"text_key": F.xxhash64(whole), "_bytes": whole})
    texts = keyed.select("text_key", "_bytes")

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                pd.DataFrame(dict(zip(("name", "content", "start", "n", "inner"), runs(np.frombuffer(t, np.uint8), length)))).assign(text_key=k)
                for k, t in zip(batch["text_key"], batch["_bytes"])
                if len(t) >= length
            ]
            if parts:
                yield pd.concat(parts)[["text_key", "name", "content", "start", "n", "inner"]]

    schema = "text_key long, name long, content long, start int, n int, inner boolean"
    # Most names are unique, and so are the strings that bear them.
    named = Window.partitionBy("name")
    shared = staged(
        texts.mapInPandas(find_runs, schema)
        .dropDuplicates(["text_key", "start"])
        .withColumns({"times": F.count("*").over(named), "any_inner": F.max("inner").over(named)})
        .where("times > 1 or any_inner")
        .drop("times", "any_inner"),
        "shared-runs",
    )
    contents = shared.groupBy("name", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "start", "n", "inner")).alias("one")
    )
    contents = staged(contents, "contents")
    several = contents.groupBy("name").agg(F.count("*").alias("kinds"))
    full = contents.where("times > 1").select("name", "content")
    repeated = shared.join(full, ["name", "content"], "left_semi").select(
        "text_key", F.col("start").alias("begin"), (F.col("start") + F.col("n") - 1 + length).alias("end")
    )
    # One run of each content stands for all; a run that occurs once may also repeat within itself.
    compared = (
        contents.join(several.where("kinds > 1").select("name"), "name", "left_semi")
        .select("one.text_key", "one.start", "one.n")
        .unionByName(contents.where("times = 1 and one.inner").select("one.text_key", "one.start", "one.n"))
        .distinct()
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )

    def find_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, data, chosen in zip(batch["text_key"], batch["_bytes"], batch["runs"]):
                at = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in chosen])
                found = hashes_at(np.frombuffer(data, np.uint8), at, length)
                yield pd.DataFrame({"string": found.view(np.int64), "text_key": key, "begin": at})

    strings = staged(
        texts.join(compared, "text_key").dropDuplicates(["text_key"]).mapInPandas(find_strings, "string long, text_key long, begin int"),
        "strings",
    )
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    single = strings.join(twice, "string", "left_semi").select("text_key", "begin", (F.col("begin") + length).alias("end"))
    copies = texts.where(F.octet_length("_bytes") >= length).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.max(F.octet_length("_bytes")).alias("end")
    )
    copied = copies.where("copies > 1").select("text_key", F.lit(0).alias("begin"), "end")
    # Stored before the texts are joined, so that the strings and the texts are not shuffled at the same time.
    covered = staged(
        repeated.union(single).union(copied).groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("covered")),
        "covered",
    )

    @F.pandas_udf("n_removed long, n_spans long, kept binary, kept_sha256 string")
    def cut(column: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, chosen in zip(column, spans):
            removed, pieces = 0, 0
            if chosen is not None and len(chosen):
                gone, pieces = _cover(len(data), np.array([(s["begin"], s["end"]) for s in chosen], np.int64))
                removed, data = int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((removed, pieces, data, hashlib.sha256(data).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept", "kept_sha256"])

    added = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    return (
        keyed.drop(*added)
        .join(covered, "text_key", "left")
        .withColumns({"n_bytes": F.octet_length("_bytes").cast("long"), "_cut": cut("_bytes", "covered")})
        .select(*[c for c in docs.columns if c not in added], "n_bytes", "_cut.*")
    )
