"""Byte-level byte-pair encoding and decoding.

A text is first split into parts by a pattern. Within a part, byte-pair
encoding merges, again and again, the adjacent pair whose joined token has the
lowest rank. A token sequence is the encoding of its bytes exactly if every
adjacent pair of tokens is the encoding of its own joined bytes. So every byte
prefix of a part has one valid last token, and a table of these is filled from
left to right: of the tokens that end at a position (found by an Aho-Corasick
automaton), the one kept is compatible with the last token of the prefix that
it leaves. Walking the table backwards gives the ids.

The table also makes edits cheap: an entry depends only on the bytes before it,
so appending never changes earlier entries, and after an edit only those up to
the point where the old table is met again are computed anew (``Draft``).

Token ids are kept as packed little-endian unsigned 32-bit integers, the form
in which training shards store them.
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_left
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a match of the pattern may look at past its start, even if it is shorter.
LOOKAHEAD = 3
#: Parts remembered per Python worker before the memory is cleared, and the longest part worth it.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 40


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes in rank order, the split pattern, and the characters it must not take for letters or numbers."""

    tokens: tuple[bytes, ...]
    pattern: str
    newer: str


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers of this environment's regular expressions that the tokenizer library does not know yet.

    The two follow different versions of Unicode.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single_bytes, special_tokens={})
    found = set(bytes(known.encode_ordinary(characters)).decode())
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", characters) if c not in found)


@lru_cache(maxsize=4)
def load_vocabulary(rank_file: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a rank file: a base64 token and its rank on each line (a few tens of thousands)."""
    with open(rank_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    tokens = tuple(ranks[i] for i in range(len(ranks)))
    if not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError("every single byte must be a token")
    return Vocabulary(tokens, pattern, newer_characters())


class Remembered(dict):
    """Packed ids by part; a part seen for the first time is encoded."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, part: str) -> bytes:
        data = part.encode()
        known = self.codec.ids.get(data)
        ids = [known] if known is not None else PrefixTable(self.codec, data).ids()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= REMEMBERED_LENGTH:
            self[part] = packed
        return packed


class Codec:
    """Encodes and decodes single texts; built once per Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.ids = {token: i for i, token in enumerate(self.tokens)}
        self.pattern = regex.compile(vocabulary.pattern)
        self.newer = frozenset(vocabulary.newer)
        self.longest = max(map(len, self.tokens))
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        # The two tokens that each token is merged from; none for single bytes and for those that only stand for a whole part.
        made = (self.merge(token, below=i) for i, token in enumerate(self.tokens))
        self.halves = [tuple(parts) if len(parts) == 2 else None for parts in made]
        self.alone = {i for i, token in enumerate(self.tokens) if len(token) == 1 or self.halves[i]}
        self.fits: dict[tuple[int, int], bool] = {}
        self.remembered = Remembered(self)

    def merge(self, data: bytes, below: int) -> list[int]:
        """Merge pair by pair, lowest rank first, leftmost on ties, with ranks under ``below`` only. For short data."""
        parts, ids = [data[i : i + 1] for i in range(len(data))], self.ids
        while len(parts) > 1:
            ranks = [ids.get(a + b, below) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest >= below:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ids[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the pair is the encoding of its own joined bytes.

        It is not if, at some time of the merging, the tokens on both sides of
        the border would rather have merged with each other. Their merges are
        undone one by one, the latest first, to see each pair that met there.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        ids, tokens, halves = self.ids, self.tokens, self.halves
        if left == len(tokens):
            self.fits[left, right] = right in self.alone
            return right in self.alone
        a, b = left, right
        a_until = b_until = never = len(tokens)
        while True:
            joined = ids.get(tokens[a] + tokens[b], never)
            if joined < a_until and (joined < b_until or joined == b_until < never):
                break
            if halves[a] and (a > b or not halves[b]):
                a_until, a = a, halves[a][1]
            elif halves[b]:
                b_until, b = b, halves[b][0]
            else:
                self.fits[left, right] = True
                return True
        self.fits[left, right] = False
        return False

    def splittable(self, text: str) -> str:
        """The text as the pattern must see it: newer letters and numbers are signs."""
        if text.isascii() or self.newer.isdisjoint(text):
            return text
        return "".join("\ue000" if c in self.newer else c for c in text)

    def split(self, text: str) -> list[str]:
        seen = self.splittable(text)
        if seen == text:
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(seen)]

    def encode(self, text: str) -> bytes:
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        return b"".join(map(self.remembered.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class PrefixTable:
    """The bytes of one part with the last token of each of their prefixes."""

    def __init__(self, codec: Codec, data: bytes):
        self.codec, self.data = codec, data
        # The empty prefix ends with a mark that fits every token that merging can reach.
        last = self.last = [len(codec.tokens)] + [-1] * len(data)
        fits = codec.fits.get
        for at, (length, i) in codec.automaton.iter(data.decode("latin-1")):
            if last[at + 1] < 0:
                before = last[at + 1 - length]
                good = fits((before, i))
                if good or (good is None and codec.compatible(before, i)):
                    last[at + 1] = i

    def change(self, data: bytes) -> None:
        """Take on new bytes; entries that the change cannot reach are kept."""
        codec, old, old_last = self.codec, self.data, self.last
        shorter = min(len(old), len(data))
        same = next((i for i in range(shorter) if old[i] != data[i]), shorter)
        tail = next((i for i in range(shorter - same) if old[-1 - i] != data[-1 - i]), shorter - same)
        shift, agreeing = len(data) - len(old), 0
        last = old_last[: same + 1] + [-1] * (len(data) - same)
        begin = max(0, same - codec.longest)
        for at, (length, i) in codec.automaton.iter(data[begin:].decode("latin-1")):
            end = begin + at + 1
            if end > same and last[end] < 0 and codec.compatible(last[end - length], i):
                last[end] = i
                # An entry depends only on the bytes and entries that the longest token can reach back to.
                agreeing = agreeing + 1 if end > len(data) - tail and old_last[end - shift] == i else 0
                if agreeing >= codec.longest:
                    last[end + 1 :] = old_last[end - shift + 1 :]
                    break
        self.data, self.last = data, last

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.codec.tokens[out[-1]])
        return out[::-1]


@dataclass
class Draft:
    """A text whose encoding is kept current while it is edited.

    An edit splits and encodes again only the parts near it.
    """

    codec: Codec
    text: str = ""
    ends: list[int] = field(default_factory=list)
    tables: list[PrefixTable] = field(default_factory=list)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to before ``end``."""
        text = self.text[:start] + new + self.text[end:]
        shift = len(text) - len(self.text)
        kept = 0
        while kept < len(self.ends) and max((self.ends[kept - 1] if kept else 0) + LOOKAHEAD, self.ends[kept] + 1) <= start:
            kept += 1
        begin = self.ends[kept - 1] if kept else 0
        ends, tables = self.ends[:kept], self.tables[:kept]
        met = len(self.ends)
        for part in self.codec.pattern.finditer(self.codec.splittable(text), begin):
            old = bisect_left(self.ends, part.start() - shift)
            if part.start() >= start + len(new) and old < len(self.ends) and self.ends[old] == part.start() - shift:
                met = old + 1
                break
            data = text[part.start() : part.end()]
            # The first part is often an old one with a change in it.
            if len(ends) == kept < len(self.tables):
                table = self.tables[kept]
                table.change(data.encode())
            else:
                table = PrefixTable(self.codec, data.encode())
            ends.append(part.end())
            tables.append(table)
        self.text = text
        self.ends = ends + [e + shift for e in self.ends[met:]]
        self.tables = tables + self.tables[met:]

    def ids(self) -> list[int]:
        out: list[int] = []
        for table in self.tables:
            whole = self.codec.ids.get(table.data)
            out += table.ids() if whole is None else [whole]
        return out


@lru_cache(maxsize=2)
def _codec(vocabulary: Vocabulary) -> Codec:
    return Codec(vocabulary)


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` (both binary) to every row.

    A missing or empty text has no ids and decodes to no bytes. Rows are handled
    one by one, so repeated rows, other columns and an empty table need no care;
    columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(rank_file))

    @F.pandas_udf("token_ids binary, decoded binary")
    def run(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(shared.value)
        packed = [codec.encode(t or "") for t in texts]
        return pd.DataFrame({"token_ids": packed, "decoded": [codec.decode(p) for p in packed]})

    both = "_encoded"
    while both in docs.columns:
        both += "_"
    return (
        docs.withColumn(both, run(F.col(text)))
        .withColumns({"token_ids": F.col(f"{both}.token_ids"), "decoded": F.col(f"{both}.decoded")})
        .drop(both)
    )
