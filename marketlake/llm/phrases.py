"""Document fingerprints from Lempel-Ziv phrases.

A text is cut into phrases as a dictionary compressor would: each phrase is the
longest one seen before plus one more character. Texts that compress well
together share many phrases. The phrase set is hashed into a fixed number of
slots that keep their smallest hash, so the share of equal slots of two
fingerprints estimates the overlap of their phrase sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import segment_hashes

SLOTS = 64
#: Neighbouring documents are handled in runs, read as streams. Both the number of runs and their length grow with
#: the square root of the number of documents; a run is this many squared times as long as there are runs.
STRETCH = 4


def phrases(text: str) -> list[str]:
    """The distinct phrases of a text in order; an unfinished last one repeats an earlier one and is left out."""
    seen: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return list(seen)


def fingerprint(text: str | None) -> str:
    """``SLOTS`` numbers of four hexadecimal digits; all zero for a missing or empty text."""
    if not text:
        return "0" * 4 * SLOTS
    found = phrases(text)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[: ends[-1]]
    hashes = segment_hashes(characters.astype(np.uint64) + np.uint64(1), np.concatenate([[0], ends[:-1]]))
    slots = (hashes >> np.uint64(58)).astype(np.int64)
    order = np.lexsort((hashes, slots))
    full, first = np.unique(slots[order], return_index=True)
    # An empty slot takes the value of the next full one, so short texts compare fairly.
    values = hashes[order][first][np.searchsorted(full, np.arange(SLOTS)) % len(full)]
    return ((values ^ (values >> np.uint64(32))) % np.uint64(65535) + np.uint64(1)).astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of equal slots, from 0 to 1; two empty texts are equal."""
    a, b = np.frombuffer(bytes.fromhex(one), ">u2"), np.frombuffer(bytes.fromhex(other), ">u2")
    return float((a == b).mean())


def _in_runs(docs: DataFrame) -> DataFrame:
    """Rows dealt to runs of neighbouring ids, each run followed by the first row of the next one (``ahead``)."""
    runs = max(1, math.isqrt(docs.count()) // STRETCH)
    shares, accuracy = [i / runs for i in range(1, runs)], max(10_000, 10 * runs)
    cuts = sorted(set(docs.select(F.percentile_approx("doc_id", shares, accuracy)).first()[0] or [])) if shares else []
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").try_cast("array<long>")
    # Binary search for the number of cuts below the id.
    steps = F.lit([1 << k for k in reversed(range(max(1, len(cuts).bit_length())))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))
    keyed = docs.withColumns(
        {
            "run": F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(below),
            "unnamed": F.col("doc_id").isNull(),
            "tie": F.xxhash64("text"),
        }
    )
    heads = keyed.groupBy("run").agg(F.min(F.struct("unnamed", "doc_id", "tie")).alias("head")).orderBy("run").collect()
    follows = [(h.run, h.head.doc_id, h.head.tie, heads[i - 1].run) for i, h in enumerate(heads)]
    first = docs.sparkSession.createDataFrame(follows, "run int, head_id long, head_tie long, before int")
    is_head = (keyed["run"] == first["run"]) & keyed["doc_id"].eqNullSafe(first["head_id"]) & (keyed["tie"] == first["head_tie"])
    copies = F.when(F.col("before").isNull(), F.array(F.struct(keyed["run"].alias("run"), F.lit(False).alias("ahead")))).otherwise(
        F.array(F.struct(keyed["run"].alias("run"), F.lit(False).alias("ahead")), F.struct(F.col("before").alias("run"), F.lit(True).alias("ahead")))
    )
    dealt = keyed.join(F.broadcast(first), is_head, "left").select("doc_id", "text", "unnamed", "tie", F.inline(copies))
    return dealt.repartition(max(1, len(cuts) + 1), "run").sortWithinPartitions("run", "ahead", "unnamed", "doc_id", "tie")


COLUMNS = {
    "doc_id": "long", "n_chars": "long", "edited_text": "string", "fingerprint": "string",
    "edited_fingerprint": "string", "near_edited": "double", "near_next": "double",
}


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half of a document is replaced.

    The second half of each document gives way to the beginning of the next one
    by id (after the last comes the first; rows without an id come last, equal
    ids are ordered by a hash of the text). Returns both fingerprints and the
    likeness to the edited text and to the next document.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, part, ahead in zip(batch["doc_id"], batch["text"], batch["run"], batch["ahead"]):
                text = text or ""
                if last is not None and last[2] == part and not last[3]:
                    half = len(last[1]) // 2
                    edited = last[1][: len(last[1]) - half] + text[:half]
                    own = last[4]
                    mark, changed = fingerprint(text), fingerprint(edited)
                    rows.append((last[0], len(last[1]), edited, own, changed, likeness(own, changed), likeness(own, mark)))
                else:
                    mark = "" if ahead else fingerprint(text)
                last = (None if pd.isna(doc_id) else int(doc_id), text, part, ahead, mark)
            yield pd.DataFrame(rows, columns=list(COLUMNS)).astype({"doc_id": "Int64"})

    schema = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    return _in_runs(docs.select("doc_id", "text")).mapInPandas(run, schema)
