"""Periodic runs of words: passages that repeat a phrase again and again.

A run is a stretch of words with a smallest period, repeated a minimal number
of times, that no neighbouring word extends. Runs are found as words are
appended to a text:

* The states of a suffix automaton over the words form a tree in which the way
  from a prefix to the root names all strings that end there.
* Each way is cut into segments by where its strings occurred last. Appending a
  word visits the segments on its way (the access step of a link-cut tree) and
  recolours them with the new position.
* A segment whose longest string is at least as long as the distance to its
  last occurrence is a square; it is extended in both directions to a run.

The segments are kept on the heavy paths of the finished tree, where every way
crosses few of them.

Every five neighbouring words of a run with the default limits occur twice in
the text. So the automaton is built only over stretches made up of such
repeats, which are rare in ordinary prose.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import MULTIPLIER, word_hashes


@dataclass(frozen=True)
class Limits:
    """Fewest words of a run, and how often it holds its period at least (2 or more)."""

    words: int = 6
    repeats: int = 4

    def repeated_words(self) -> int:
        """Neighbouring words that, anywhere in a run, also occur one period before or after."""
        return min(max(self.words, self.repeats * period) - 2 * period + 1 for period in range(1, self.words + 1))


def repeated_stretches(hashes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Longest stretches (start, end) in which every ``width`` neighbouring words occur again in the text."""
    if len(hashes) <= width:
        return []
    mixed = reduce(
        lambda sofar, at: (sofar ^ hashes[at : len(hashes) - width + 1 + at]) * np.uint64(MULTIPLIER),
        range(width),
        np.zeros(len(hashes) - width + 1, np.uint64),
    )
    _, found, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], counts[found] > 1, [False]]).astype(np.int8)))
    return [(int(start), int(end) + width - 1) for start, end in zip(edges[::2], edges[1::2])]


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of a sequence: the state of each prefix, and every state's link and longest length."""
    follow, link, length, last, prefixes = [{}], [-1], [0], 0, []
    for word in words:
        state = len(link)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] != length[at] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
        prefixes.append(state)
    return prefixes, link, length


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's heavy path; a way to the root changes paths only a few times."""
    size, heavy, top = [1] * len(link), [-1] * len(link), list(range(len(link)))
    upwards = sorted(range(1, len(link)), key=length.__getitem__, reverse=True)
    for state in upwards:
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in reversed(upwards):
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def find_runs(words: list, limits: Limits = Limits()) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start, then period."""
    prefixes, link, length = suffix_tree(words)
    top = heavy_paths(link, length)
    # Per heavy path its segments from the bottom up to the top one: longest length, position of the last occurrence.
    segments: dict[int, list[tuple[int, int]]] = {}
    reached: dict[int, int] = {}
    found = []
    for end, state in enumerate(prefixes, 1):
        while state > 0:
            path = segments.setdefault(top[state], [])
            deepest = length[state]
            while path:
                reach, before = path[-1]
                period, repeated = end - before, min(reach, deepest)
                if (
                    repeated >= (limits.repeats - 1) * period
                    and repeated + period >= limits.words
                    and reached.get(period, 0) < end
                ):
                    start, stop = end - repeated - period, end
                    while start > 0 and words[start - 1] == words[start - 1 + period]:
                        start -= 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    reached[period] = stop
                    found.append((start, stop - start, period))
                if reach <= deepest:
                    path.pop()
                if reach >= deepest:
                    break
            path.append((deepest, end))
            state = link[top[state]]
    return sorted(found, key=lambda run: (run[0], run[2]))


def text_runs(text: str, limits: Limits = Limits()) -> tuple[list[tuple[int, int, int]], str]:
    """Runs of a text, and its words joined by one space without the repetitions."""
    data = text.encode()
    words = data.split()
    runs = [
        (start + first, length, period)
        for first, end in repeated_stretches(word_hashes(data), limits.repeated_words())
        for start, length, period in find_runs(words[first:end], limits)
    ]
    for start, length, period in runs:
        words[start + period : start + length] = [None] * (length - period)
    return runs, b" ".join(w for w in words if w is not None).decode()


def collapse_runs(docs: DataFrame, limits: Limits = Limits(), text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every row.

    ``runs`` lists start (word number from 0), length and period, by start, then
    period. ``collapsed_text`` has the words joined by single spaces, where each
    run keeps its first period only. Words are separated by ASCII white space. A
    missing or empty text has no runs and an empty collapsed text. Rows are
    handled one by one, so repeated rows, other columns and an empty table need
    no care; columns of the two names are replaced.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [text_runs(t or "", limits) for t in texts]
        named = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found]
        return pd.DataFrame({"runs": named, "collapsed_text": [collapsed for _, collapsed in found]})

    both = "_found"
    while both in docs.columns:
        both += "_"
    return (
        docs.withColumn(both, run(F.col(text)))
        .withColumns({"runs": F.col(f"{both}.runs"), "collapsed_text": F.col(f"{both}.collapsed_text")})
        .drop(both)
    )
