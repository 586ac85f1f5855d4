"""Find and remove personal data, and the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities and are found by
pattern.  A word in the same document can disclose it just as well, when it hardly occurs elsewhere.
How strongly word t reveals entity c is their pointwise mutual information in the corpus,

    PMI(t, c) = log2(p(t, c) / (p(t) p(c))),

set against the information of the entity itself, IC(c) = -log2 p(c): at a ratio of 1 the word
occurs only together with the entity.  From ``generalise`` on, a word is replaced by a general
mark, from ``remove`` on it is taken out, in all documents that hold the entity.  A pair counts
only if it stands in at least ``contexts`` different surroundings, so copies of one sentence
prove nothing: in so many documents where the text around the word or around the entity differs,
or close together in so many places.  And it counts only if chance does not explain it: by chance alone, n documents
that hold the word all hold the entity with a probability of 2 ** (-n PMI), which must be below one in the square
of the number of documents.

Everything here is a Spark expression or join: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

#: Patterns of the protected entities.  Possessive repeats and look-behinds keep them linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
WHITE = r"[\x20\x09-\x0D]"
NEAR = 60  # characters on either side of an entity that count as its surroundings
NEIGHBOURS = 3  # words on either side of a word that count as its surroundings
NAME = r"^(?=..)[\p{L}\p{M}]+(?:['\u2019\u2010\u2011-][\p{L}\p{M}]+)*$"  # two letters or more, also O'Brien and Jean-Luc


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    back = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 1, F.substring(back, i, F.lit(1)).cast("int")).otherwise(
        F.get(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), F.substring(back, i, F.lit(1)).cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(short, lambda p: (F.length(p) < 4) & (F.coalesce(F.substring(p, 1, 3).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


SPAN = "struct<start:int,kind:int,stop:int,value:string>"
PART = 256


def _in_turn(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str,
             extract: Callable[[Column, Column], Column] = lambda at, last: F.lit("")) -> Column:
    """What ``step`` gives for each item, in one array of ``kind``.

    ``step`` takes ``done`` and an item, and returns the next place in the text and an array of results.  ``done`` has the
    place reached so far, ``at``.  Items are taken in parts, as adding to one long array would copy it each time;
    ``extract`` may cut out the text that a part needs, from the place reached to the part's last item, which is
    ``done["text"]`` and begins at ``done["first"]``.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        at, found = step(done, item)
        return F.struct(at.alias("at"), done["first"].alias("first"), done["text"].alias("text"), F.concat(done["found"], found).alias("found"))

    def whole(items: Column) -> Column:
        def part(done: Column, number: Column) -> Column:
            some, at = F.slice(items, number, F.lit(PART)), F.element_at(done, -1)["at"]
            text = extract(at, F.element_at(some, -1))
            start = F.struct(at.alias("at"), at.alias("first"), text.alias("text"), none.alias("found"))
            return F.array_append(done, F.aggregate(some, start, add, lambda d: F.struct(d["at"].alias("at"), d["found"].alias("found"))))

        begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")))
        numbers = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(PART))).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(F.aggregate(numbers, begin, part), lambda p: p["found"]))

    return F.transform(F.array(items), whole)[0]  # named by a lambda, the items are computed only once


def _found(text: Column, kind: str) -> Column:
    """Spans of one kind: matches lie between the pieces that splitting at the pattern leaves."""
    values = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.zip_with(F.split(text, PATTERNS[kind], -1), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(done: Column, piece: Column) -> tuple[Column, Column]:
        first = done["at"] + F.length(piece["gap"])
        after = first + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), after.alias("stop"), piece["value"].alias("value"))
        good = F.when(piece["value"].isNotNull(), _valid(kind, piece["value"])).otherwise(False)
        return after, F.when(good, F.array(span)).otherwise(nothing)

    nothing = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(values) > 0, _in_turn(pieces, step, SPAN)).otherwise(nothing)


def entity_spans(text: str) -> Column:
    """Protected entities in a text as (start, kind, stop, value), by start and then in the order of ``KINDS``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.array_sort(F.concat(*[_found(whole, k) for k in KINDS]))


def _word(w: Column) -> Column:
    """A word in lower case without the punctuation around it."""
    return F.regexp_replace(F.lower(w), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _pairs_in_documents(docs: DataFrame, mentions: DataFrame, contexts: int) -> DataFrame:
    """(entity, word, contexts, together) of the words anywhere in the documents that hold an entity."""
    holders = mentions.groupBy("entity", "doc_id").agg(F.min(F.xxhash64("near")).alias("around_entity"))
    often = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= contexts)  # others have too few documents
    holders = write_and_reload(holders.join(often.select("entity"), "entity", "left_semi"), run_folder(docs.sparkSession, "repeated_entities"))
    pieces = F.split("text", WHITE)
    around = lambda i: F.xxhash64(F.slice("pieces", F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.least(i, F.lit(NEIGHBOURS)) + 1 + NEIGHBOURS))
    words = docs.join(holders.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", pieces.alias("pieces"))
    words = words.select("doc_id", F.explode(F.transform("pieces", lambda w, i: F.struct(_word(w).alias("word"), around(i).alias("around")))).alias("w"))
    words = words.where(F.col("w.word").rlike(NAME)).groupBy("doc_id", F.col("w.word").alias("word")).agg(F.min("w.around").alias("around_word"))
    pairs = words.join(holders, "doc_id").groupBy("entity", "word", "around_entity", "around_word").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("together"))


def _revealing_words(docs: DataFrame, contexts: int, generalise: float, remove: float) -> DataFrame:
    """(doc_id, words): per document the words that reveal its entities, each with whether to remove it."""
    spark = docs.sparkSession
    spans = docs.select("doc_id", "text", F.explode(entity_spans("text")).alias("s"))
    near = F.concat(F.when(F.col("s.start") <= NEAR, " ").otherwise(""),  # a blank where the text itself begins or ends
                    F.substring("text", F.greatest(F.col("s.start") + 1 - NEAR, F.lit(1)), F.least(F.col("s.start"), F.lit(NEAR))),
                    F.lit(" \x00 "), F.substring("text", F.col("s.stop") + 1, F.lit(NEAR)),
                    F.when(F.length("text") <= F.col("s.stop") + NEAR, " ").otherwise(""))
    entity = F.concat_ws(":", F.col("s.kind"), F.lower("s.value"))
    mentions = write_and_reload(spans.select("doc_id", entity.alias("entity"), near.alias("near")), run_folder(spark, "mentions"))
    # The outermost pieces may be cut off, so they don't count; at an end of the text they are empty.
    inner = F.split("near", WHITE)
    words = F.array_distinct(F.transform(F.slice(inner, F.lit(2), F.greatest(F.size(inner) - 2, F.lit(0))), _word))
    pairs = mentions.select("doc_id", "entity", F.xxhash64("near").alias("context"), F.explode(words).alias("word"))
    pairs = pairs.where(F.col("word").rlike(NAME)).groupBy("entity", "word", "context").agg(
        F.count_distinct("doc_id").alias("n"))
    pairs = pairs.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("together"))
    pairs = pairs.unionByName(_pairs_in_documents(docs, mentions, contexts)).groupBy("entity", "word").agg(
        F.max("contexts").alias("contexts"), F.max("together").alias("together"))
    pairs = write_and_reload(pairs.where(F.col("contexts") >= contexts), run_folder(spark, "disclosing_pairs"))
    terms = pairs.select("word").distinct()
    held = F.array_distinct(F.transform(F.split("text", WHITE), _word))
    if pairs.isEmpty():
        frequency = terms.withColumn("with_word", F.lit(1))
    else:
        frequency = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    entities = mentions.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"))
    total = F.lit(float(max(2, docs.count())))
    known = pairs.join(frequency, "word").join(entities, "entity")
    together = F.least("together", "with_word", "with_entity")
    known = known.withColumn("share", F.log2(together * total / (F.col("with_word") * F.col("with_entity"))) /
                             F.greatest(F.log2(total / F.col("with_entity")), F.lit(1e-9)))
    proof = together * F.log2(together * total / (F.col("with_word") * F.col("with_entity")))
    revealing = known.where((F.col("share") >= generalise) & (proof >= 2 * F.log2(total))).select("entity", "word", (F.col("share") >= remove).alias("remove"))
    of_documents = mentions.select("doc_id", "entity").distinct().join(revealing, "entity")
    return of_documents.groupBy("doc_id", "word").agg(F.max("remove").alias("remove")).groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "remove"))).alias("words"))


def _word_spans(text: str, words: str) -> Column:
    """Spans of the listed words: kind 4 to generalise, 5 to remove."""
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, piece: Column) -> tuple[Column, Column]:
        remove = F.element_at(words, _word(piece))
        first = done["at"] + F.length(F.regexp_extract(piece, r"^[^\p{L}\p{N}]*", 0))
        bare = F.regexp_replace(piece, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
        span = F.struct(first.alias("start"), F.when(remove, 5).otherwise(4).alias("kind"),
                        (first + F.length(bare)).alias("stop"), bare.alias("value"))
        return done["at"] + F.length(piece) + 1, F.when(remove.isNotNull(), F.array(span)).otherwise(nothing)

    return F.when(F.col(words).isNotNull(), _in_turn(F.split(text, WHITE, -1), step, SPAN)).otherwise(nothing)


def find_personal_data(docs: DataFrame, contexts: int = 3, generalise: float = 0.9, remove: float = 0.98) -> DataFrame:
    """``docs`` with ``entities`` and ``revealing``, arrays of (start, kind, stop, value) in code points.

    ``entities`` are the protected entities, ``revealing`` the words that disclose them.  A NULL or
    empty text has neither.  Repeated rows are treated alike; other columns are kept.
    """
    words = _revealing_words(docs.select("doc_id", "text"), contexts, generalise, remove)
    words = write_and_reload(words, run_folder(docs.sparkSession, "revealing_words")).withColumnRenamed("words", "_words")
    out = docs.join(words, "doc_id", "left")
    return out.withColumn("entities", entity_spans("text")).withColumn("revealing", _word_spans("text", "_words")).drop("_words")


def sanitised(text: str, spans: Column) -> Column:
    """The text with its spans replaced by a mark of their kind; words to remove leave nothing."""
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in (*KINDS, "word")], F.lit(""))
    end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("kind"), F.length(text).alias("stop"), F.lit("").alias("value"))

    def step(done: Column, span: Column) -> tuple[Column, Column]:
        at = done["at"]
        gap = F.substring(done["text"], at - done["first"] + 1, span["start"] - at)
        mark = F.when(span["kind"] >= 0, F.get(marks, span["kind"])).otherwise("")
        apart = span["start"] >= at  # of overlapping spans the first names the mark
        return F.greatest(at, span["stop"]), F.when(apart, F.array(gap, mark)).otherwise(F.array().cast("array<string>"))

    needed = lambda at, last: F.substring(F.col(text), at + 1, last["start"] - at)
    parts = _in_turn(F.array_append(F.array_sort(spans), end), step, "string", needed)
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(F.col(text))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words taken out of ``text``; every row stays."""
    found = find_personal_data(docs.withColumnsRenamed({c: f"_kept_{c}" for c in docs.columns if c in ("entities", "revealing", "_words")}))
    clean = found.withColumn("text", sanitised("text", F.concat("entities", "revealing"))).drop("entities", "revealing")
    return clean.withColumnsRenamed({f"_kept_{c}": c for c in docs.columns}).select(*docs.columns)


def personal_data(spark: SparkSession, lake: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities, and all spans."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "word", "word")])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    found = find_personal_data(read_table(spark, lake, "documents").select("doc_id", "text"))
    kinds = F.col("entities.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("entities")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("entities", "revealing"))).alias("spans"))
