"""Each text operator against a brute-force version or an exact round trip, on small rows made up for the test."""

import collections
import hashlib
import math
import os
import random
import re
from types import SimpleNamespace

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketlake.llm import contamination, disclosure, phrases, pieces, repeats, restaurants, shingles, toxicity, url_lists

ODD = [None, "", " \n ", "a", "a" * 5000, "é😀 ▁x", "same text twice", "same text twice"]


def frame(spark, texts):
    """Rows with a repeated and a missing id, and an extra column."""
    rows = [(None if i == 1 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, node string")


def test_pieces_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("abcdeth  .\n\té😀ß▁019_中") for _ in range(draw.randint(1, 40))) for _ in range(500)]
    rows = pieces.encode_and_decode(frame(spark, texts), model).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded_text == library.decode(ids)


def linked_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_shingle_groups_equal_all_pairs(spark, words, percent):
    draw = random.Random(words)
    texts = list(ODD)
    for _ in range(25):
        base = [str(draw.randint(0, 99)) for _ in range(draw.choice([1, 3, 6, 15, 60]))]
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice([copy[0], "new"])
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in shingles.link_groups(docs, shingles.Similarity(words, percent)).collect()}
    sets, expected = linked_groups(texts, words, percent)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    first = {}
    for i in range(len(texts)):
        if sets[i]:
            assert first.setdefault(expected[i], rows[i].group) == rows[i].group
        else:
            assert rows[i].group is None
    assert len(set(first.values())) == len(first)


def test_repeated_strings_equal_a_count_of_all_strings(spark):
    draw = random.Random(2)
    word = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared = [word(900), word(420), word(399)]
    texts = ODD + [word(draw.randint(0, 700)) + draw.choice(shared)[draw.randint(0, 30) :] + word(99) for _ in range(30)]
    texts += ["ab" * 700, shared[0], word(450) * 3]
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeats.remove_repeats(docs).collect():
        own = data[row.doc_id]
        gone = [False] * len(own)
        for i in range(len(own) - 399):
            if counts[own[i : i + 400]] > 1:
                gone[i : i + 400] = [True] * 400
        assert row.n_removed == sum(gone)
        assert row.kept_sha256 == hashlib.sha256(bytes(b for b, g in zip(own, gone) if not g)).hexdigest()


def test_entities_are_placed_and_masked(spark):
    # Made-up contact data.
    texts = ODD + ["é mail jo@ex.org, a@b", "at 10.0.0.256 or 10.0.0.1", "card 4539 1488 0343 6467", "+1 (555) 010-2030 now"]
    rows = disclosure.find_entities(frame(spark, texts)).collect()
    spans = {(s.kind, s.value) for r in rows for s in r.entities if r.text[s.start : s.end] == s.value}
    assert spans == {("email", "jo@ex.org"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-2030")}
    masked = [r.text for r in disclosure.sanitise(frame(spark, texts)).collect()]
    assert len(masked) == len(texts) + 1 and "é mail [EMAIL], a@b" in masked and None in masked


def test_words_seen_only_with_an_address_are_removed(spark):
    # A made-up name that always stands beside one address.
    texts = [f"note {i} by Zyx jo@ex.org about {i} things {c}" for i, c in enumerate("abcdefgh")] + ["by about things note"] * 60
    masked = [r.text for r in disclosure.sanitise(frame(spark, texts)).collect()]
    assert not any("Zyx" in t for t in masked) and sum("about" in t for t in masked) == len(masked)


def test_benchmark_items_are_found_within_the_edit_budget(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew some tea."
    edited = item.replace("jumps", "jumbs").replace("seven", "sevn")
    texts = ODD + ["x" * 50 + item + " end", "start " + edited.upper(), item[:40] + "#" * 40, item.replace("e", "_")]
    docs = frame(spark, texts)
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, "short")], "item_id long, text string")
    found = docs.withColumn("o", contamination.benchmark_overlaps(docs, benchmark)).where("size(o) > 0").collect()
    assert {(r.text, tuple(map(tuple, r.o))) for r in found if r.text != texts[-1]} == {
        (texts[-4], ((7, 50, 50 + len(item), 0),)),
        (texts[-3], ((7, 6, 6 + len(edited), 2),)),
    }


def test_capitals_are_no_edits_beside_a_letter_with_a_longer_lower_case():
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew some tea."
    block = contamination.Block([7], [contamination.folded(item)])
    assert contamination.search(block, ["İ " + item.upper()]) == [[(7, 2, 2 + len(item), 0)]]


def test_long_batches_are_searched_in_portions(spark, monkeypatch):
    sizes = []
    whole = contamination.search
    monkeypatch.setattr(contamination, "search", lambda block, texts: sizes.append(sum(len(t or "") for t in texts)) or whole(block, texts))
    item = "an item long enough to be found by its parts"
    texts = pd.Series([None, "x" * 400_000 + item, "y" * 400_000, "", "z" * 700_000, item])
    search = contamination._searcher(SimpleNamespace(value=contamination.Block([7], [item]))).func
    assert [[x["start"] for x in found] for found in search(texts)] == [[], [400_000], [], [], [], [0]]
    assert sum(sizes) == texts.str.len().sum() and max(sizes) == 700_000


def test_short_benchmark_items_are_found_as_words():
    block = contamination.Block([1, 2], ["pi = 3.14", "ohm"])
    assert contamination.search(block, ["So PI = 3.14, or 1 Ohm.", "pi = 3.141 ohms", None]) == [[(1, 3, 12, 0), (2, 19, 22, 0)], [], []]


def test_toxic_terms_are_learned_folded_and_excused(spark):
    rows = [(f"plain words {i} here", 0) for i in range(60)] + [(f"plain blorgish{i % 3} words {i}", 1) for i in range(30)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ODD + ["you blorgishest one", "what an 1dіot", "the trash can is full"]
    scored = {r.text: r for r in toxicity.score_toxicity(frame(spark, texts), lexicon).collect()}
    assert [scored[t].predicted for t in texts[-3:]] == [1, 1, 0]
    assert all(scored[t].predicted == 0 for t in ODD)


def test_toxic_terms_are_found_after_any_sign(spark):
    # Made-up insults after signs outside ASCII.
    texts = ["¡Idiota!", "“idiot”", "so—idiot", "you\u00a0idiot", "\u200fidiot"]
    lexicon = toxicity.Lexicon((("idiot", 4.0),))
    assert [toxicity.match(lexicon, t)[1] for t in texts] == [["idiot"]] * len(texts)
    assert toxicity.fold_text("हिन्दी") == " हिन्दी"


def test_base_scores_equal_word_counts_and_the_model_is_a_distribution(spark):
    texts = ODD + ["The cat sat", "the dog sat", "a cat ran"] * 5 + ["unseen words"]
    docs = spark.createDataFrame([(i, t, i % 4 != 1) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = collections.Counter(w for i, words in enumerate(split) if i % 4 != 1 for w in words)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in restaurants.score_texts(docs, "learn").collect():
        words = split[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / total) for w in words))
        assert row.score < 0
    import numpy as np

    counts = np.random.default_rng(1).poisson(2, (30, 31))
    counts[:, 30] = 0  # a word that was never learned
    pairs = spark.createDataFrame([(u, w, int(n)) for (u, w), n in np.ndenumerate(counts)], "before long, word long, n long")
    follow = restaurants.follow_scores(pairs).groupBy("before").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("total")).collect()
    assert len(follow) == 30 and np.allclose([r.total for r in follow], 1)


def test_a_rare_word_is_a_context_of_its_own(spark):
    # Made-up texts: "zig" and "zag" are far below a thousandth of all tokens.
    learned = ["filler words " * 2000] * 4 + ["zig one", "zag two"] * 3
    texts = [(t, True) for t in learned] + [("zig one ", False), ("zig two ", False)]
    rows = restaurants.score_texts(spark.createDataFrame(texts, "text string, learn boolean"), "learn").collect()
    scores = {r.text: r.score for r in rows}
    assert scores["zig one "] > scores["zig two "] + 0.5


def test_a_word_seen_in_many_places_is_likelier_in_a_new_one(spark):
    # Made-up texts: both words are learned 40 times, one of them always after the same word.
    learned = ["filler words " * 15000] * 2 + [f"w{i} spread" for i in range(40)] + ["glue stuck"] * 40
    texts = [(t, True) for t in learned] + [("new spread", False), ("new stuck", False)]
    rows = restaurants.score_texts(spark.createDataFrame(texts, "text string, learn boolean"), "learn").collect()
    scores = {r.text: r.score for r in rows}
    assert scores["new spread"] > scores["new stuck"] + 0.5


def test_phrase_fingerprints_compare_the_next_document(spark):
    texts = ODD + ["some longer text to cut in two " * 5]
    assert phrases.phrases("aababc") == ["a", "ab", "abc"]
    rows = phrases.compare_with_edits(frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    marks = {}
    for row in rows:
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        marks.setdefault(row.fingerprint, row)
    assert phrases.likeness(phrases.fingerprint(texts[-1]), phrases.fingerprint(texts[-1])) == 1


def test_list_entries_hold_from_their_date_on(spark):
    captures = spark.sql("""select * from values (1, 'http://a.ex.org/x', timestamp'2024-02-01'), (2, 'http://ex.org', timestamp'2024-01-01'),
        (3, 'http://ex.org', timestamp'2024-03-01'), (4, null, timestamp'2024-02-01'), (5, 'http://b.net', null) as t(capture_id, url, fetched_at)""")
    entries = spark.sql("""select * from values ('l', 'ex.org', true, timestamp'2024-01-15'), ('l', 'ex.org', false, timestamp'2024-02-15'),
        ('l', null, true, timestamp'2024-01-01') as t(list, domain, blocked, listed_at)""")
    assert {r.capture_id: r.blocked for r in url_lists.decide_captures(captures, entries).collect()} == {
        1: True, 2: False, 3: False, 4: False, 5: False,
    }


@pytest.mark.parametrize("operator", [pieces, shingles, repeats, disclosure, toxicity])
def test_empty_tables_give_empty_results(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    run = {
        pieces: lambda d: pieces.encode_and_decode(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
        shingles: shingles.link_groups,
        repeats: repeats.remove_repeats,
        disclosure: disclosure.sanitise,
        toxicity: lambda d: toxicity.score_toxicity(d, toxicity.learn_lexicon(d.select("text", F.lit(1).alias("toxic")))),
    }[operator]
    assert run(empty).count() == 0


def test_a_name_far_from_its_address_is_removed(spark):
    # A made-up name, apart from its address by a dot leader and by a second address.
    texts = [f"note {c} by Zyx {'.' * 500} 10.0.0.{i}, jo@ex.org about {c} things" for i, c in enumerate("abcdefgh")]
    masked = [r.text for r in disclosure.sanitise(frame(spark, texts + ["by about things note"] * 60)).collect()]
    assert not any("Zyx" in t for t in masked) and sum("[IP], [EMAIL]" in t for t in masked) == len(texts)


def plain_entities(text):
    """Base entities of a text, by the plain patterns."""
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_entities_equal_the_plain_patterns(spark):
    draw = random.Random(3)
    # Made-up scraps of contact data in random order, and a text with thousands of addresses.
    scraps = ["jo@ex.org", "@", ".", "+", "1", "10.0.0.1", "256", " ", "-", "é", "😀", "4539 1488 0343 6467", "(555) 010-2030", "a", "+1"]
    texts = ODD + ["".join(draw.choices(scraps, k=draw.randint(1, 15))) for _ in range(400)]
    texts.append("".join(f"host {i} 10.0.{i % 256}.{i % 99}\n" for i in range(8000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in disclosure.find_entities(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.entities] == plain_entities(texts[row.doc_id] or ""), texts[row.doc_id]
    masked = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert masked[len(texts) - 1].count("[IP]") == 8000
