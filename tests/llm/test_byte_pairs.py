"""Byte-pair encoding against the tokenizer library, whole texts and edited ones. All texts are made up for the test."""

import os
import random
import struct

import pytest
import tiktoken

from marketlake.llm import byte_pairs
from tests.llm.test_texts import ODD, frame

LETTERS = "abcdething  .\n\té😀ß019_中'srlvem֌͸"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    tokens = byte_pairs.load_vocabulary(ranks).tokens
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def drawn(draw, longest):
    if draw.random() < 0.3:
        return draw.choice(["=", "abc", " ", "é"]) * draw.randint(1, longest)
    return "".join(draw.choice(LETTERS) for _ in range(draw.randint(0, longest)))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    draw = random.Random(1)
    texts = ODD + [drawn(draw, 60) for _ in range(500)]
    rows = byte_pairs.encode_and_decode(frame(spark, texts), ranks).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == (row.text or "").encode()


def test_an_edited_draft_has_the_ids_of_its_text(ranks, library):
    codec = byte_pairs.Codec(byte_pairs.load_vocabulary(ranks))
    draw = random.Random(2)
    for _ in range(60):
        draft = byte_pairs.Draft(codec)
        draft.append(text := drawn(draw, 300))
        for _ in range(20):
            start = draw.randint(0, len(text))
            end, new = min(len(text), start + draw.choice([0, 0, 1, 5, 50])), drawn(draw, 4)
            text = text[:start] + new + text[end:]
            draft.replace(start, end, new)
            assert draft.text == text and draft.ids() == library.encode_ordinary(text)


def test_an_edit_keeps_the_table_beyond_it(ranks):
    codec = byte_pairs.Codec(byte_pairs.load_vocabulary(ranks))
    table = byte_pairs.PrefixTable(codec, b"abcdefgh" * 100)
    changed = b"abcdefgh" * 30 + b"zz" + b"abcdefgh" * 70
    table.change(changed)
    assert table.last == byte_pairs.PrefixTable(codec, changed).last


def test_an_empty_table_gives_an_empty_result(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string, token_ids int, _encoded int")
    found = byte_pairs.encode_and_decode(empty, ranks)
    assert found.count() == 0 and "_encoded" in found.columns
