"""Finds benchmark passages in documents, with a few edits allowed.

The q-gram lemma: a text of m characters that occurs with k edits shares at
least m + 1 - q * (k + 1) character q-grams with its occurrence, and their
diagonals (position in the document minus position in the item) lie within k of
each other. So shared q-grams are counted in overlapping diagonal bands; only
regions that reach the bound are aligned, within their band, to get the exact
number of edits.

Items too short for a q-gram are matched exactly, where they stand as words of
their own.

Documents are searched some at a time, as one array of bounded size. Benchmarks
are held in blocks of bounded size, and every document is searched for every
block in one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
#: Edits allowed, as a share of the item's characters.
EDIT_SHARE = 0.05
#: Characters of benchmark items per block (about 16 bytes of index each).
BLOCK_CHARACTERS = 2_000_000
#: Characters of a whole benchmark, which every worker holds; larger ones must be searched in parts.
BENCHMARK_CHARACTERS = 40_000_000
#: Characters of documents searched as one array (about 30 bytes of memory each); a longer document is one by itself.
SEARCHED_CHARACTERS = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = np.uint64(22)
STEP = np.int64(1) << 32
OVERLAPS = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def folded(text: str) -> str:
    """Lower case with as many characters: the only letter whose lower case is longer stays as it is."""
    return "İ".join(part.lower() for part in text.split("İ"))


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q characters from each position on."""
    if len(chars) < q:
        return np.empty(0, np.uint64)
    size = len(chars) - q + 1
    out = np.zeros(size, np.uint64)
    power, width, done = chars.astype(np.uint64) + np.uint64(1), 1, 0
    while True:
        if q & width:
            out = out * np.uint64(pow(int(BASE), width, 1 << 64)) + power[done : done + size]
            done += width
        if done == q:
            return out ^ (out >> np.uint64(31))
        power = power[:-width] * np.uint64(pow(int(BASE), width, 1 << 64)) + power[width:]
        width *= 2


@dataclass
class Block:
    """Some benchmark items with an index of their q-grams."""

    ids: list[int]
    texts: list[str]

    def __post_init__(self) -> None:
        self.budget = np.array([min(int(EDIT_SHARE * len(t)), max(0, (len(t) - Q) // Q)) for t in self.texts], np.int64)
        self.bound = np.array([max(1, len(t) + 1 - Q * (k + 1)) for t, k in zip(self.texts, self.budget)], np.int64)
        grams = [gram_hashes(characters(t)) for t in self.texts]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offsets = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.seen = np.zeros(1 << int(FILTER_BITS), bool)
        self.seen[self.hashes >> (np.uint64(64) - FILTER_BITS)] = True
        self.short = ahocorasick.Automaton()
        for item, text in enumerate(self.texts):
            if len(text) < Q:
                self.short.add_word(text, item)
        self.short.make_automaton()

    def words(self, text: str) -> list[tuple[int, int, int]]:
        """(item, start, end) of the short items that no letter or digit touches."""
        found = []
        for last, item in self.short.iter(text) if len(self.short) else ():
            start, end = last + 1 - len(self.texts[item]), last + 1
            if not any(map(str.isalnum, text[max(0, start - 1) : start] + text[end : end + 1])):
                found.append((item, start, end))
        return found

    def candidates(self, chars: np.ndarray) -> np.ndarray:
        """Distinct (item, band) rows in which the shared q-grams reach the bound."""
        grams = gram_hashes(chars)
        at = np.flatnonzero(self.seen[grams >> (np.uint64(64) - FILTER_BITS)])
        low = np.searchsorted(self.hashes, grams[at], "left")
        many = np.searchsorted(self.hashes, grams[at], "right") - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item = self.items[entry]
        band = (np.repeat(at, many) - self.offsets[entry]) // (self.budget[item] + 1)
        keys = (item << 40) + band + (1 << 39)
        found, count = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        found = found[count >= self.bound[found >> 40]]
        return np.stack([found >> 40, (found & ((1 << 40) - 1)) - (1 << 39)], axis=1)


def align(item: np.ndarray, chars: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best occurrence of the item with diagonals from ``low`` to ``high``.

    Each cell holds the edits and the start of its alignment in one number, so
    that the smaller number is the better alignment. Row i covers the document
    positions i + low to i + high.
    """
    width = high - low + 1
    steps = np.arange(width, dtype=np.int64) * STEP
    never = np.int64(1) << 60
    ends = np.arange(low, high + 1, dtype=np.int64)
    row = np.where((ends >= 0) & (ends <= len(chars)), ends, never)
    for i, char in enumerate(item):
        at = ends + i
        inside = (at >= 0) & (at < len(chars))
        same = inside & (chars[np.clip(at, 0, len(chars) - 1)] == char)
        kept = np.where(inside, row + np.where(same, 0, STEP), never)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + STEP)
        row = np.minimum(np.minimum.accumulate(kept - steps) + steps, never)
        row[(at + 1 > len(chars)) | (at + 1 < 0)] = never
    best = int(np.argmin(row))
    return int(row[best] >> 32), int(row[best] & (STEP - 1)), int(ends[best]) + len(item)


def search(block: Block, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
    """Per text, (item id, start, end, edits) of every item that occurs within its edit budget."""
    texts = [folded(t or "") for t in texts]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    chars = characters("\0".join(texts) + "\0")
    best: dict[tuple[int, int, int], tuple[int, int, int]] = {}
    for item, band in block.candidates(chars).tolist():
        text, budget = block.texts[item], int(block.budget[item])
        low = band * (budget + 1)
        high = low + 2 * budget + 1
        first = int(np.searchsorted(starts, max(low, 0), "right")) - 1
        last = int(np.searchsorted(starts, min(high + len(text), len(chars) - 1), "right")) - 1
        for doc in range(first, min(last, len(texts) - 1) + 1):
            begin, whole = int(starts[doc]), texts[doc]
            exact = whole.find(text, max(0, low - begin), max(0, high + 1 + len(text) - begin))
            if exact >= 0:
                edits, start, end = 0, exact, exact + len(text)
            elif len(whole) + budget >= len(text):
                own = chars[begin : begin + len(whole)]
                edits, start, end = align(characters(text), own, low - begin - budget, high - begin + budget)
            else:
                continue
            if edits <= budget:
                key = (doc, item, start // (len(text) // 2 + 1))
                best[key] = min(best.get(key, (edits, start, end)), (edits, start, end))
    out: dict[int, dict[tuple[int, int], tuple[int, int, int, int]]] = defaultdict(dict)
    for (doc, item, _), (edits, start, end) in sorted(best.items()):
        out[doc][item, end] = (block.ids[item], start, end, edits)
    for doc, whole in enumerate(texts):
        for item, start, end in block.words(whole):
            out[doc][item, end] = (block.ids[item], start, end, 0)
    return [sorted(out[doc].values()) if doc in out else [] for doc in range(len(texts))]


def portions(texts: Iterable[str | None], characters: int = SEARCHED_CHARACTERS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most so many characters or of one text."""
    portion: list[str | None] = []
    room = characters
    for text in texts:
        size = len(text or "") + 1
        if portion and size > room:
            yield portion
            portion, room = [], characters
        portion.append(text)
        room -= size
    if portion:
        yield portion


def blocks_of(benchmark: DataFrame) -> list[Block]:
    """The benchmark's distinct texts in blocks; blank ones are left out."""
    named = benchmark.where(F.trim("text") != "")
    size = named.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > BENCHMARK_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of at most {BENCHMARK_CHARACTERS}")
    rows = named.groupBy("text").agg(F.min("item_id").alias("item_id")).orderBy("item_id")
    blocks: list[tuple[list[int], list[str]]] = []
    room = 0
    for row in rows.toLocalIterator():
        if room <= 0:
            blocks.append(([], []))
            room = BLOCK_CHARACTERS
        blocks[-1][0].append(-1 if row.item_id is None else row.item_id)
        blocks[-1][1].append(folded(row.text))
        room -= len(row.text)
    return [Block(ids, texts) for ids, texts in blocks]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Column:
    """Array of (item_id, start, end, edits) for the benchmark items that a row's text contains.

    Missing and empty texts contain none. Items with equal texts count as the
    one with the smallest id (-1 if it has none); blank items are left out.
    """
    found = F.expr(f"cast(array() as {OVERLAPS})")
    for block in blocks_of(benchmark):
        found = F.concat(found, _searcher(docs.sparkSession.sparkContext.broadcast(block))(F.col(text)))
    return found


def _searcher(shared):
    @F.pandas_udf(OVERLAPS)
    def run(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "end", "edits")
        found = chain.from_iterable(search(shared.value, portion) for portion in portions(texts))
        return pd.Series([[dict(zip(names, x)) for x in items] for items in found], dtype=object)

    return run
