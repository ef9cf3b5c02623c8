"""SentencePiece encoding and decoding with a byte-pair vocabulary.

Byte-pair encoding merges, again and again, the adjacent pair whose joined
piece has the best score. Its outcome has a useful property: a sequence of
pieces is the encoding of its text exactly if every adjacent pair of pieces is
the encoding of its own joined text. So each prefix of a text has one last
piece, and a table of these is filled from left to right: of the pieces that
end at a position (found by an Aho-Corasick automaton) the one compatible with
the last piece of the prefix before it is kept. Walking the table backwards
gives the ids, in time linear in the text.

No piece of such a vocabulary continues past the end of a word into a space,
so words are encoded apart and frequent ones are remembered.

Token ids are kept as packed little-endian unsigned 32-bit integers, the form
in which training shards store them.
"""

from __future__ import annotations

import codecs
import heapq
import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words remembered per Python worker before the memory is cleared.
REMEMBERED = 600_000

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order with their scores, and the ids with a special role."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    control_ids: tuple[int, ...]
    unknown_id: int
    begin_id: int
    end_id: int


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback (a few tens of thousands of pieces)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    found = Vocabulary(
        tuple(model.id_to_piece(i) for i in ids),
        tuple(model.get_score(i) for i in ids),
        tuple(i for i in ids if model.is_byte(i)),
        tuple(i for i in ids if model.is_control(i)),
        model.unk_id(),
        model.bos_id(),
        model.eos_id(),
    )
    if len(found.byte_ids) != 256:
        raise ValueError("the model must fall back to bytes for unknown characters")
    special = {*found.byte_ids, *found.control_ids, found.unknown_id}
    normal = {p for i, p in enumerate(found.pieces) if i not in special}
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal) or any(c not in normal for p in normal for c in p):
        raise ValueError("pieces must not run over word ends, and each of their characters must be a piece")
    return found


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass
class Codec:
    """Encodes and decodes single texts; built once per Python worker."""

    vocabulary: Vocabulary
    remembered: int = REMEMBERED
    words: dict[str, bytes] = field(default_factory=dict)
    fits: dict[tuple[int, int], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        v = self.vocabulary
        special = {*v.byte_ids, *v.control_ids, v.unknown_id}
        self.ids = {p: i for i, p in enumerate(v.pieces) if i not in special}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.alone = {i for p, i in self.ids.items() if self.merge(p) == [i]}
        self.texts = [p.replace(SPACE, " ").encode() for p in v.pieces]
        for value, i in enumerate(v.byte_ids):
            self.texts[i] = bytes([value])
        for i in v.control_ids:
            self.texts[i] = b""
        self.texts[v.unknown_id] = " ⁇ ".encode()

    def merge(self, text: str) -> list[int]:
        """Merge pair by pair, best score first, leftmost on ties. For short texts and runs of spaces."""
        parts, score = list(text), self.vocabulary.scores
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < len(parts) and (i := self.ids.get(joined := parts[a] + parts[after[a]])) is not None:
                heapq.heappush(heap, (-score[i], a, joined))

        for a in range(len(parts)):
            offer(a)
        while heap:
            _, a, joined = heapq.heappop(heap)
            if not parts[a] or after[a] >= len(parts) or parts[a] + parts[after[a]] != joined:
                continue
            gone = after[a]
            parts[a], parts[gone], after[a] = joined, "", after[gone]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a])
            offer(a)
        return [self.ids[p] for p in parts if p]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the pair is the encoding of its own joined text."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            pieces = self.vocabulary.pieces
            known = self.fits[left, right] = self.merge(pieces[left] + pieces[right]) == [left, right]
        return known

    def known_run(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces, by the table of last pieces."""
        last, size, fits = [-1] * (len(text) + 1), [0] * (len(text) + 1), self.fits.get
        for end, (length, i) in self.automaton.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - length
                if start == 0:
                    good = i in self.alone
                else:
                    pair = (last[start], i)
                    good = fits(pair)
                    if good is None:
                        good = self.compatible(*pair)
                if good:
                    last[end + 1], size[end + 1] = i, length
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= size[at]
        return out[::-1]

    def word(self, text: str) -> bytes:
        """Packed ids of one word with the spaces before it."""
        encode = self.merge if text.startswith(SPACE * 2) else self.known_run
        if self.characters.issuperset(text):
            return pack(encode(text))
        out: list[int] = []
        start = 0
        for at, char in enumerate(text):
            if char not in self.ids:
                out += encode(text[start:at]) if at > start else []
                out += [self.vocabulary.byte_ids[b] for b in char.encode()]
                start, encode = at + 1, self.known_run
        out += encode(text[start:]) if start < len(text) else []
        return pack(out)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, with begin and end."""
        words, out = self.words, [pack([self.vocabulary.begin_id])]
        if len(words) > self.remembered:
            words.clear()
        for word in WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = words.get(word)
            if ids is None:
                ids = self.word(word)
                if len(word) <= 40:
                    words[word] = ids
            out.append(ids)
        out.append(pack([self.vocabulary.end_id]))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, without the space that encoding puts in front."""
        out = b"".join(map(self.texts.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return out.removeprefix(b" ").decode("utf-8", "one_mark_per_byte")


@lru_cache(maxsize=2)
def _codec(vocabulary: Vocabulary, remembered: int) -> Codec:
    return Codec(vocabulary, remembered)


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """Add ``token_ids`` (binary, packed) and ``decoded_text`` to every row.

    A missing text counts as empty: begin and end ids only, and an empty
    decoded text. Rows are handled one by one, so repeated rows, other columns
    and an empty table need no care; columns of the two names are replaced.
    Every Python worker keeps the ids of about ``remembered`` words: fewer take
    less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.pandas_udf("token_ids binary, decoded_text string")
    def run(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(shared.value, remembered)
        packed = [codec.encode(t or "") for t in texts]
        return pd.DataFrame({"token_ids": packed, "decoded_text": [codec.decode(p) for p in packed]})

    both = "_encoded"
    while both in docs.columns:
        both += "_"
    return (
        docs.withColumn(both, run(F.col(text)))
        .withColumns({"token_ids": F.col(f"{both}.token_ids"), "decoded_text": F.col(f"{both}.decoded_text")})
        .drop(both)
    )
