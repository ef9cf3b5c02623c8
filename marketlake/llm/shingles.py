"""Set-similarity join of documents on word shingles, and the groups it links.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is size-aware:

* All shingles get one global order, rare ones first, so that the start of a
  set (its prefix) holds its rarest shingles. Two similar sets must share at
  least one shingle of their prefixes, and two of slightly longer prefixes.
* Small sets post every two-element subset of the longer prefix. Sharing such
  a subset is rare for sets that are not similar.
* Large sets, for which subsets would be too many, post single shingles to
  inverted lists, which are scanned. Small sets near the boundary post both.
* The boundary is the size at which both ways cost the same, given the lengths
  of the inverted lists found in the corpus.

Equal sets are one node of the join. Groups of many similar sets are not
compared pair by pair: each node is first compared with two others, the smallest
and the largest node that it shares most lists with, and only pairs that are then
still in different groups are compared in a second pass. No link can be lost, because a skipped pair is
already in one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import sets_aside, staged, word_hashes
from marketlake.operators.components import connected_components

#: Slots in which shingles are counted for the global order: the counts need a megabyte at any corpus size.
SLOTS = 1 << 17
#: Preceding lists of a node that each of its list entries names, to tell pairs that met before.
EARLIER_LISTS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Words per shingle and the smallest Jaccard similarity in percent."""

    words: int = 5
    percent: int = 80

    def overlap(self, size: int) -> int:
        """Shingles that a set of this size shares with any similar set, at least."""
        return max(1, -(-size * self.percent // 100))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        mixed = (mixed ^ hashes[at : len(hashes) - width + 1 + at]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def slot_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the corpus fall into each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            total += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS) if sets else 0
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    found = texts.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS, dtype=np.int64)
    out[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def cost_boundary(counts: np.ndarray, similarity: Similarity) -> int:
    """Largest set size for which subsets cost no more than scanning inverted lists.

    A posted subset costs one row. A posted shingle costs one row and the other
    entries of its list. Their expected number is by how much the slots vary
    more than they would by chance, leaving out slots of frequent shingles,
    which the global order keeps out of the prefixes.
    """
    usual = counts[counts <= counts.mean() + 4 * math.sqrt(counts.mean() + 1)]
    others = max(0.0, float(usual.var() / max(usual.mean(), 1e-9)) - 1) if len(usual) else 0.0
    size = 2
    while size < 1000:
        prefix = size + 1 - similarity.overlap(size + 1)
        if math.comb(prefix + 2, 2) > (prefix + 1) * (1 + others):
            break
        size += 1
    return size


def postings(shingles: np.ndarray, counts: np.ndarray, boundary: int, similarity: Similarity) -> np.ndarray:
    """Keys under which a set meets the sets similar to it: subsets of two, single shingles, or both."""
    size = len(shingles)
    if size < 2:
        return shingles[:0]
    order = (np.minimum(counts[_slot(shingles)], 65535).astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
    rare_first = shingles[np.argsort(order, kind="stable")]
    spare = size - similarity.overlap(size)
    keys = []
    if size <= boundary:
        prefix = rare_first[: spare + 2]
        a, b = np.triu_indices(len(prefix), 1)
        low, high = np.minimum(prefix[a], prefix[b]), np.maximum(prefix[a], prefix[b])
        keys.append((low * MIX ^ high) * MIX)
    if size > boundary or similarity.overlap(boundary + 1) <= size:
        keys.append(rare_first[: spare + 1])
    return np.concatenate(keys)


def _hashed(found: np.ndarray) -> int | None:
    """The node of a shingle set; None for the empty set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)) if len(found) else None


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of about one bit per shingle, each bit flipped by every shingle that falls on it.

    Two bitmaps differ in at most as many bits as their sets differ in
    shingles, so unlike sets are told apart without reading them.
    """
    width = 1 << max(6, len(shingles).bit_length())
    flips = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def _signed(texts: DataFrame, similarity: Similarity, counts: np.ndarray, boundary: int) -> DataFrame:
    """Per distinct text: the node (hash of its shingle set), its size, keys and bitmap."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, similarity.words) for t in batch["_bytes"]]
            yield pd.DataFrame(
                {
                    "text_key": batch["text_key"],
                    "node": pd.array([_hashed(s) for s in sets], "Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "keys": [postings(s, shared.value, boundary, similarity).view(np.int64) for s in sets],
                    "bits": [parity_bits(s) for s in sets],
                }
            )

    schema = "text_key long, node long, n_shingles long, keys array<long>, bits array<long>"
    return texts.mapInPandas(run, schema).dropDuplicates(["text_key"])


def _may_fit(percent: int, one: str, other: str) -> Column:
    """Whether sizes and bitmaps of two sets allow the similarity; never false for similar sets."""
    a, b = F.col(f"{one}bits"), F.col(f"{other}bits")
    width = F.least(F.size(a), F.size(b))

    def narrow(bits: Column) -> Column:
        halves = F.zip_with(F.slice(bits, 1, width), F.slice(bits, width + 1, width), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > width, halves).otherwise(bits)

    differing = F.aggregate(
        F.zip_with(narrow(a), narrow(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
    )
    n, m = F.col(f"{one}n_shingles"), F.col(f"{other}n_shingles")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def _similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets reach the threshold."""

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, similarity.words).tobytes() for t in column])

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= similarity.percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keyed = signed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
    chosen = texts.join(keyed, "text_key").dropDuplicates(["node"])
    sets = staged(chosen.select("node", packed("_bytes").alias("shingles")), "sets")
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return staged(pairs.join(a, "a").join(b, "b").where(close("left", "right")).select("a", "b"), "links")


@sets_aside("text_key")
def link_groups(docs: DataFrame, similarity: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``group`` to every row.

    ``group`` is equal for rows that are linked directly or through others, and
    null for rows without any word, which link with nothing. Rows with equal
    texts are always in one group. Ids are not used, so they may repeat or be
    missing; columns of the two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(whole).alias("text_key"), whole.alias("_bytes"))
    counts = slot_counts(texts.select(F.col("_bytes").alias("text")), similarity.words)
    signed = staged(_signed(texts, similarity, counts, cost_boundary(counts, similarity)), "signed")
    nodes = signed.where("node is not null").dropDuplicates(["node"])
    on_list = Window.partitionBy("key")
    lists = staged(
        nodes.select(F.explode("keys").alias("key"), "node")
        .withColumns(
            {
                "low": F.min("node").over(on_list),
                "high": F.max("node").over(on_list),
                "members": F.expr("bit_xor(xxhash64(node))").over(on_list),
            }
        )
        .where("low < high"),
        "lists",
    )
    # The shingles of a shared passage have lists with the same members; one of them tells it all.
    telling = lists.groupBy("members", "low", "high").agg(F.min("key").alias("key")).select("key")
    lists = staged(lists.drop("members").join(telling, "key", "left_semi"), "telling-lists")
    looks = staged(nodes.join(lists.select("node").distinct(), "node", "left_semi").select("node", "n_shingles", "bits"), "looks")

    def side(name: str) -> DataFrame:
        return looks.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n_shingles", "bits")])

    def usual_partner(end: str) -> DataFrame:
        """Each node with the end of its lists that it shares most of them with."""
        often = lists.where(f"node != {end}").groupBy("node", end).agg(F.count("*").alias("n"))
        return often.groupBy("node").agg(F.max_by(end, F.struct("n", end)).alias("end")).select(
            F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")
        )

    first = staged(
        usual_partner("low").union(usual_partner("high")).distinct()
        .join(side("a"), "a").join(side("b"), "b")
        .where(_may_fit(similarity.percent, "a_", "b_"))
        .select("a", "b"),
        "hub-pairs",
    )
    found = _similar(first, signed, texts, similarity)
    ids = looks.select(F.col("node").alias("id"))
    groups = connected_components(ids, found).withColumnRenamed("id", "node")

    placed = lists.select("key", "node").join(groups, "node")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    before = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_LISTS, -1)
    apart = placed.join(mixed.select("key"), "key", "left_semi").withColumn("earlier", F.collect_list("key").over(before))
    apart = staged(apart.join(looks, "node"), "mixed-lists")
    left = apart.select(*[F.col(c).alias(f"l_{c}") for c in apart.columns])
    right = apart.select(*[F.col(c).alias(f"r_{c}") for c in apart.columns])
    unlike = (F.col("l_key") == F.col("r_key")) & (F.col("l_component") < F.col("r_component"))
    # Similar nodes share many lists. The first of them has no shared one before it, so every pair is met at least once.
    unlike &= ~F.arrays_overlap("l_earlier", "r_earlier")
    second = staged(
        left.join(right, unlike & _may_fit(similarity.percent, "l_", "r_"))
        .select(F.least("l_node", "r_node").alias("a"), F.greatest("l_node", "r_node").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti"),
        "other-pairs",
    )
    links = found.unionByName(_similar(second, signed, texts, similarity))
    groups = connected_components(ids, links).withColumnRenamed("id", "node")
    named = signed.select("text_key", "node", "n_shingles").join(groups, "node", "left")
    named = named.select("text_key", "n_shingles", F.coalesce("component", "node").alias("group"))
    rows = docs.drop("n_shingles", "group").withColumn("text_key", F.xxhash64(whole))
    return rows.join(named, "text_key").drop("text_key")
