"""Personal data and the words that give it away, with DataFrame functions only.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Masking them is not enough when other words identify the same person:
a surname that only ever stands beside one address says as much as the address.
Information theory measures this. With N documents, an entity e has an
information content of log(N / df(e)); a word t standing near it discloses
their mutual information log(N * df(e, t) / (df(e) * df(t))). Their ratio is 1
when the word appears with nothing but the entity, and near 0 for common words.
Words over one threshold are generalised, over a higher one removed.

All counts are over the whole corpus. A pair must recur in different
surroundings, so copies of one text are no evidence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import sets_aside, staged

#: Words on each side of an entity that can disclose it.
NEAR_WORDS = 5
#: Share of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.7, 0.9
#: Words on each side that make up the surroundings of an entity; a pair must occur in two different ones.
AROUND = 20

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Pattern of each kind in reporting order. Possessive repeats and the look-behinds change no match;
# they keep the search linear on very long runs of one character class.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a kind cannot occur, to skip the pattern on most texts.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
SPAN = "struct<kind:string,start:int,end:int,value:string>"
LETTERS = r"\p{L}+"
#: Characters per piece that a long text is cut into before spans are taken from it.
PIECE = 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array. Each turn reaches twice as far back, so long arrays stay fast."""

    def turn(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        further = F.transform(totals, lambda x, i: F.coalesce(add(x, F.get(totals, i - back)), x))
        return F.when(back < F.size(totals), further).otherwise(totals)

    return F.aggregate(F.sequence(F.lit(0), F.lit(30)), values, turn)


def _placed(gaps: Column, matches: Column) -> Column:
    """(value, start, end, gap) of each match, from the texts between matches; ``gap`` is the one before it."""

    def place(pairs: Column) -> Column:
        ends = _running(
            F.transform(pairs, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))), lambda x, y: x + y
        )
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            p["value"].alias("value"), (end - F.length(p["value"])).alias("start"), end.alias("end"), p["gap"].alias("gap")
        ))

    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.filter(_named(pairs, place), lambda m: m["value"].isNotNull())


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: VALID[kind](s["value"]))


def find_entities(docs: DataFrame, text: str = "text", into: str = "entities") -> DataFrame:
    """Add the valid spans of all kinds (code points, end exclusive) by kind, then start.

    A missing or empty text has none. Within a kind, matches are leftmost and do
    not overlap; kinds may overlap each other.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    for kind, pattern in PATTERNS.items():
        able = whole.contains(NEEDED[kind]) if NEEDED[kind] else F.lit(True)
        docs = docs.withColumn(f"_{kind}", F.when(able, F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))))
    for kind, pattern in PATTERNS.items():
        some = F.size(f"_{kind}") > 0
        docs = docs.withColumn(f"_{kind}_gaps", F.when(some, F.split(whole, pattern, -1)))
    def spans(kind: str) -> Column:
        placed = F.when(F.size(f"_{kind}") > 0, _placed(F.col(f"_{kind}_gaps"), F.col(f"_{kind}")))
        named = F.transform(placed, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"]))
        return F.coalesce(_valid(named, kind), F.expr(f"cast(array() as array<{SPAN}>)"))

    return docs.withColumn(into, F.concat(*map(spans, PATTERNS))).drop(*[f"_{k}{s}" for k in PATTERNS for s in ("", "_gaps")])


def _words(text: Column) -> Column:
    """(word, start, gap) of every word outside e-mail addresses, in order; no other kind holds letters."""
    mails = F.regexp_extract_all(text, F.lit(PATTERNS["email"]), F.lit(0))
    sections = _placed(F.concat(F.array(F.lit("")), mails), F.split(text, PATTERNS["email"], -1))

    def within(section: Column) -> Column:
        found = _placed(F.split(section["value"], LETTERS, -1), F.regexp_extract_all(section["value"], F.lit(LETTERS), F.lit(0)))
        return F.transform(found, lambda w: F.struct(
            w["value"].alias("word"), (section["start"] + w["start"]).alias("start"), F.xxhash64(w["gap"]).alias("gap")
        ))

    return F.flatten(F.transform(sections, within))


def _who(entity: Column) -> Column:
    """One name for all spellings of an entity."""
    return F.when(entity["kind"] == "email", F.lower(entity["value"])).otherwise(_digits(entity["value"]))


def _mentions(text: Column, entities: Column) -> Column:
    """(who, near, surroundings) per entity: the nearest words of the whole text on both sides, whatever lies between."""

    def between(words: Column, first: Column, count: int) -> Column:
        near = F.transform(F.sequence(first - count, first + count - 1), lambda i: F.get(words, i))
        return F.filter(near, lambda w: w.isNotNull())

    def describe(words: Column, entities: Column) -> Column:
        # Words and entities in one order: the words counted up to an entity are those before it.
        places = F.sort_array(F.concat(
            F.transform(words, lambda w: F.struct(w["start"].alias("start"), F.lit(-1).alias("entity"))),
            F.transform(entities, lambda e, i: F.struct(e["start"].alias("start"), i.alias("entity"))),
        ))

        def count(places: Column) -> Column:
            before = _running(F.transform(places, lambda p: (p["entity"] < 0).cast("int")), lambda x, y: x + y)
            return F.zip_with(places, before, lambda p, n: F.struct(p["entity"].alias("entity"), n.alias("before")))

        return F.transform(
            F.filter(_named(places, count), lambda p: p["entity"] >= 0),
            lambda p: F.struct(
                _who(F.get(entities, p["entity"])).alias("who"),
                F.transform(between(words, p["before"], NEAR_WORDS), lambda w: F.struct(w["word"], w["start"])).alias("near"),
                F.xxhash64(F.transform(between(words, p["before"], AROUND), lambda w: F.struct(w["word"], w["gap"]))).alias("surroundings"),
            ),
        )

    return _named(F.struct(_words(text).alias("words"), entities.alias("entities")), lambda x: describe(x["words"], x["entities"]))


@dataclass
class Disclosures:
    """``rows``: the input columns kept plus text_key and entities; ``terms``: disclosing words per text_key."""

    rows: DataFrame
    terms: DataFrame


def find_disclosures(docs: DataFrame, keep: list[str], text: str = "text") -> Disclosures:
    """Entities of every row, and per text the nearby words that disclose them.

    Rows are matched to their words by a hash of the text, so repeated rows and
    missing or repeated ids are safe.
    """
    some = F.size("entities") > 0
    found = staged(
        find_entities(docs.select(*keep, F.col(text).alias("_text")), "_text", "entities")
        .withColumn("text_key", F.when(some, F.xxhash64("_text")))
        .withColumn("mentions", F.when(some, _mentions(F.col("_text"), F.col("entities"))))
        .select(*keep, "text_key", "entities", "mentions"),
        "entities",
    )
    entities = found.where("text_key is not null").select("text_key", F.inline("mentions"))
    mentions = entities.select("text_key", "who", "surroundings", F.inline("near")).select(
        "text_key", "who", "surroundings", F.lower("word").alias("term"), "start", (F.col("start") + F.length("word")).alias("end")
    )
    pairs = staged(
        mentions.groupBy("who", "term")
        .agg(F.min("surroundings").alias("one"), F.max("surroundings").alias("other"), F.count("*").alias("together"))
        .where("one < other")
        .select("who", "term", "together"),
        "pairs",
    )
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("term"))
    usual = words.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("df_term"))
    known = entities.groupBy("who").agg(F.count("*").alias("df_who"))
    total = F.lit(float(max(found.count(), 2)))
    mutual = F.log(total * F.least("together", "df_term", "df_who") / (F.col("df_who") * F.col("df_term")))
    telling = (
        pairs.join(usual, "term")
        .join(known, "who")
        .withColumn("disclosed", F.least(F.lit(1.0), mutual / F.greatest(F.log(total / F.col("df_who")), F.lit(1e-9))))
        .where(F.col("disclosed") >= GENERALISE)
        .select("who", "term", "disclosed")
    )
    terms = (
        mentions.select("text_key", "who", "term", "start", "end")
        .distinct()
        .join(telling, ["who", "term"])
        .groupBy("text_key", "start", "end")
        .agg(F.max("disclosed").alias("disclosed"))
        .groupBy("text_key")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "start", "end",
                        F.when(F.col("disclosed") >= REMOVE, "removed").otherwise("generalised").alias("kind"),
                    )
                )
            ).alias("terms")
        )
    )
    return Disclosures(found.drop("mentions"), terms)


def with_terms(found: Disclosures) -> DataFrame:
    """``rows`` with an array ``terms`` (start, end, kind) of disclosing words, in order."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")
    named = found.rows.where("text_key is not null").join(found.terms, "text_key", "left")
    return named.withColumn("terms", F.coalesce("terms", none)).unionByName(
        found.rows.where("text_key is null").withColumn("terms", none)
    )


def mask(text: Column, entities: Column, terms: Column) -> Column:
    """The text with entities replaced by their kind, telling words generalised to a mark or removed."""
    spans = F.array_sort(
        F.concat(
            F.transform(entities, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("mark"))),
            F.transform(terms, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                  F.when(s["kind"] == "removed", "").otherwise("[WORD]").alias("mark"))),
        )
    )

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """Characters ``start`` to ``end``, read from the few pieces that hold them."""
        first = F.floor(start / PIECE).cast("int")
        held = F.slice(pieces, first + 1, F.greatest(F.lit(0), F.ceil(end / PIECE).cast("int") - first))
        return F.substring(F.array_join(held, ""), start - first * PIECE + 1, end - start)

    def rewrite(pieces: Column, spans: Column) -> Column:
        # Where the spans up to each one end; a span that starts before the last end lies in an earlier one.
        ends = _running(F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"])), F.greatest)
        last = F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("mark")))
        parts = F.zip_with(F.concat(spans, last), ends, lambda s, at: F.when(
            s["start"] >= at, F.concat(cut(pieces, at, s["start"]), s["mark"])
        ).otherwise(""))
        return F.array_join(parts, "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    changed = _named(F.struct(pieces.alias("pieces"), spans.alias("spans")), lambda x: rewrite(x["pieces"], x["spans"]))
    return F.when(F.size(entities) + F.size(terms) == 0, text).otherwise(changed)


@sets_aside("_hash", "_key", "_entities", "_terms")
def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same columns with personal data and disclosing words taken out of the text.

    Missing and empty texts stay as they are.
    """
    found = find_disclosures(docs, [], text)
    names = found.rows.where("text_key is not null").dropDuplicates(["text_key"])
    marked = with_terms(Disclosures(names, found.terms)).select(
        F.col("text_key").alias("_key"), F.col("entities").alias("_entities"), F.col("terms").alias("_terms")
    )
    keyed = docs.withColumn("_hash", F.xxhash64(F.col(text)))
    joined = keyed.join(marked, F.col("_hash") == F.col("_key"), "left")
    changed = F.when(F.col("_key").isNotNull(), mask(F.col(text), F.col("_entities"), F.col("_terms"))).otherwise(F.col(text))
    return joined.withColumn(text, changed).select(*docs.columns)
