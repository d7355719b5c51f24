"""Removing repeated lines by an exact set-similarity join.

A line is its set of distinct words, ordered by rarity. Lines with a Jaccard
similarity of at least ``t`` share a word within their first
``n - ceil(t * n) + 1`` words, so only lines that meet at such a word are
compared; lengths and positions rule out most of those before the full sets
are fetched and verified. Everything is DataFrame functions.

Long lines share some rare word with very many others. They meet at two words
instead that follow each other in the order: of a line's first such pairs, a
word that the other line lacks breaks two, and one that only the other has
breaks one, so similar lines keep one of their first ``2 * (1 - t) * n + 1``.

Copies cost little: equal sets count once, and each line is first compared
with the earliest line at each of its words. Only lines still unmatched are
then joined with all others that they meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import discard, once, stored

SLOTS = 1 << 17
SHARE_BITS = 12  # a share of a frequent word has about 4096 lines
LONG = 80  # distinct words from which on lines meet at pairs of words
TURNS = 2  # the words are compared in so many turns; each turn's shuffle files go before the next


def _lines(docs: DataFrame) -> DataFrame:
    line = F.posexplode(F.split("text", "\n")).alias("line", "s")
    return docs.select(F.col("doc_id").alias("doc"), line)


def _words(line: Column) -> Column:
    for blank in "\t\r\f\v":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _rarity(docs: DataFrame) -> Column:
    """Level of each word slot, 0 to 99 by the logarithm of its count in all
    texts: one byte a slot, whose hexadecimal digits read as a decimal number."""
    words = docs.select(F.explode(_words(F.replace(F.col("text"), F.lit("\n"), F.lit(" ")))).alias("w"))
    counts = words.groupBy(F.xxhash64("w").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).count()
    level = F.least(F.lit(99), F.floor(4 * F.log2("count"))).cast("int")
    found = counts.groupBy(level.alias("level")).agg(F.collect_list("slot").alias("slots"))
    levels = bytearray(SLOTS)
    for row in found.toLocalIterator():
        for slot in row["slots"]:
            levels[slot] = int(str(row["level"]), 16)
    return F.lit(bytes(levels))


def _codes(line: str, rarity: Column) -> Column:
    """The line's distinct words as numbers, rarest first."""
    # A constant, so Spark makes this array once and not for each line.
    levels = F.split(F.regexp_replace(F.hex(rarity), "(..)(?=.)", "$1 "), " ").cast("array<bigint>")

    def code(h: Column) -> Column:
        level = F.coalesce(F.get(levels, h.bitwiseAND(SLOTS - 1).cast("int")), F.lit(0).cast("bigint"))
        return F.call_function("shiftleft", level, F.lit(56)).bitwiseOR(F.shiftrightunsigned(h, 8))

    hashes = F.array_distinct(F.transform(_words(F.col(line)), lambda w: F.xxhash64(w)))
    return F.sort_array(F.transform(hashes, code))


def _meeting_points(similarity: float) -> tuple[Column, Column]:
    """From ``codes``: where a line meets others, single words before pairs, and how many are single words."""
    n, long = F.size("codes"), LONG if similarity >= 0.6 else 1 << 30  # pairs of less similar lines may all be broken
    singles = F.when(F.lit(similarity) * n <= long + 1e-9, n - F.ceil(F.lit(similarity) * n - 1e-9) + 1).otherwise(0).cast("int")
    pairs = F.when(n > long, F.floor(F.lit(2 * (1 - similarity)) * n + 1e-9) + 1).otherwise(0).cast("int")

    def pair(code: Column, following: Column) -> Column:
        """A number with the level of the rarer word."""
        return code.bitwiseAND(F.lit(127 << 56)).bitwiseOR(F.shiftrightunsigned(F.xxhash64(code, following), 8))

    return F.concat(F.slice("codes", 1, singles), F.zip_with(F.slice("codes", 1, pairs), F.slice("codes", 2, pairs), pair)), singles


def _marks(codes: str, half: int) -> Column:
    """Half 0 or 1 of 128 bits, each telling whether an odd number of the words fall
    on it. Two lines differ in at least as many words as both halves do in bits.
    With 64 bits, lines of over 100 words would all look alike."""
    mine = lambda c: F.shiftright(c, 6).bitwiseAND(1).bitwiseXOR(F.lit(1 - half).cast("bigint"))
    bit = lambda c: F.call_function("shiftleft", mine(c), c.bitwiseAND(63).cast("int"))
    return F.aggregate(codes, F.lit(0).cast("bigint"), lambda marks, c: marks.bitwiseXOR(bit(c)))


def _share(code: str) -> Column:
    """Into how many shares the lines at a word are dealt: one for most words,
    more for frequent ones, so that no task gets all lines at a word."""
    doublings = F.shiftrightunsigned(code, 58).cast("int") - SHARE_BITS  # the level is four times the logarithm
    return F.pow(F.lit(2), F.greatest(doublings, F.lit(0))).cast("int")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """(doc, line, h) of each line to remove: its document, its
    number from 0 and its hash. A line goes if an earlier line (by doc_id,
    then number) has at least the given word similarity. Lines of fewer than
    ``least_words`` distinct words stay, and blank ones always do."""
    rarity = _rarity(docs)
    points, singles = _meeting_points(similarity)
    lines = once(_lines(docs).where("doc is not null"), codes=_codes("s", rarity)).where(F.size("codes") >= max(least_words, 1))
    lines = stored(
        lines.select("doc", "line", F.xxhash64("s").alias("h"), F.xxhash64("codes").alias("set"), F.xxhash64(F.lit(1), "codes").alias("set2"),
                     F.size("codes").alias("n"), _marks("codes", 0).alias("marks"), _marks("codes", 1).alias("marks2"),
                     points.alias("points"), singles.alias("singles")), "lines")
    key = ["set", "set2"]
    # Equal sets count once, and get numbers in the order of their first lines.
    sets = lines.groupBy(*key).agg(F.min(F.struct("doc", "line", "n", "marks", "marks2", "points", "singles")).alias("f"), F.count("*").alias("copies"))
    firsts = stored(sets.select("f.*", *key, "copies"), "lines")
    copied = firsts.where("copies > 1").select(*key, F.struct("doc", "line").alias("first"))
    equal = stored(lines.join(copied, key).where(F.struct("doc", "line") != F.col("first")).select("doc", "line", "h"), "lines")
    discard(lines)
    in_order = firsts.drop(*key, "copies").repartitionByRange("doc", "line").sortWithinPartitions("doc", "line")
    sets = stored(in_order.withColumn("id", F.monotonically_increasing_id()), "lines")
    discard(firsts)
    # One word more or less takes a very short line below the similarity: only equal sets reach it.
    longer = sets.where(F.col("n") >= F.lit(similarity) * (F.col("n") + 1) - 1e-9)

    def posted(some: DataFrame, *more: str) -> DataFrame:
        """Where lines meet, and how many words they can share there: after a first shared word, the rest."""
        some = some.select("id", "n", "marks", "marks2", "singles", *more, F.posexplode("points").alias("k", "code"))
        rest = F.when(F.col("k") < F.col("singles"), F.col("n") - F.col("k")).otherwise(F.col("n"))
        return some.select("id", "n", rest.alias("rest"), "marks", "marks2", *more, "code")

    def possible(one: str, other: str) -> Column:
        """Whether lengths, places of the shared word and marks allow the similarity."""
        (n, rest, *marks), (n2, rest2, *marks2) = ([F.col(f"{side}{c}") for c in ("n", "rest", "marks", "marks2")] for side in (one, other))
        near = F.least(rest, rest2) >= F.lit(similarity / (1 + similarity)) * (n + n2) - 1e-9
        differing = sum(F.bit_count(mine.bitwiseXOR(its)) for mine, its in zip(marks, marks2))
        return near & (differing <= F.lit((1 - similarity) / (1 + similarity)) * (n + n2) + 1e-9)

    def verified(pairs: DataFrame) -> DataFrame:
        """(id, doc, line, h) of lines similar enough to an earlier one; ``pairs`` has (id, id2)."""
        pairs = pairs.distinct()
        for k in ("", "2"):
            pairs = pairs.join(sets.select(F.col("id").alias(f"id{k}"), F.col("doc").alias(f"doc{k}"), F.col("line").alias(f"line{k}")), f"id{k}")
        pairs = stored(pairs, "lines")
        ends = pairs.select("doc", "line").union(pairs.select("doc2", "line2")).groupBy("doc").agg(F.collect_set("line").alias("ends"))
        some = docs.select(F.col("doc_id").alias("doc"), "text").join(ends, "doc")
        some = once(some, parts=F.split("text", "\n")).select("doc", "parts", F.explode("ends").alias("line"))
        some = some.select("doc", "line", F.get("parts", "line").alias("s")).where("s is not null")
        words = stored(once(some, codes=_codes("s", rarity)).select("doc", "line", F.xxhash64("s").alias("h"), "codes"), "lines")
        other = words.select(F.col("doc").alias("doc2"), F.col("line").alias("line2"), F.col("codes").alias("codes2"))
        both = once(pairs.join(words, ["doc", "line"]).join(other, ["doc2", "line2"]), shared=F.size(F.array_intersect("codes", "codes2")))
        alike = F.col("shared") >= F.lit(similarity) * (F.size("codes") + F.size("codes2") - F.col("shared")) - 1e-9
        found = stored(both.where(alike).select("id", "doc", "line", "h").distinct(), "lines")
        discard(pairs, words)
        return found

    def in_turns(some: DataFrame, find, *more: str) -> list[DataFrame]:
        """The pairs that ``find`` makes of the places where ``some`` lines meet."""
        places = [posted(some, *more).where(F.pmod("code", F.lit(TURNS)) == turn) for turn in range(TURNS)]
        return [stored(find(p).select("id", "id2").distinct(), "lines") for p in places]

    # Within a share of a word's lines, each line first meets the earliest one.
    shares = _share("code")
    share = F.when(shares > 1, F.pmod(F.xxhash64("id"), shares)).otherwise(0)
    in_share = Window.partitionBy("code", "share").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_leader(places: DataFrame) -> DataFrame:
        leader = F.first(F.struct("id", "n", "rest", "marks", "marks2")).over(in_share)
        met = places.withColumn("share", share).withColumn("leader", leader)
        return met.where((F.col("leader.id") != F.col("id")) & possible("", "leader.")).withColumn("id2", F.col("leader.id"))

    turns = in_turns(longer, with_leader)
    similar = verified(reduce(DataFrame.union, turns))
    discard(*turns)

    # Lines still unmatched then meet all earlier ones. ``who`` is the id and whether the line is
    # unmatched, in one column: both sides of the join then need the same columns, and are one shuffle.
    matched = similar.select("id", F.lit(0).alias("open")).distinct()
    who = 2 * F.col("id") + F.coalesce("open", F.lit(1))
    marked = longer.join(matched, "id", "left").withColumn("who", who)

    def with_earlier(places: DataFrame) -> DataFrame:
        places = places.drop("id")
        later, earlier = places.alias("a"), places.alias("b")
        wanted = F.when(F.col("a.who") % 2 == 1, F.col("b.who")).otherwise(F.col("a.who")) < F.col("a.who")
        pairs = later.join(earlier, F.col("a.code") == F.col("b.code")).where(wanted & possible("a.", "b."))
        id_of = lambda side: F.shiftright(F.col(f"{side}.who"), 1)
        return pairs.select(id_of("a").alias("id"), id_of("b").alias("id2")).where("id != id2")

    turns = in_turns(marked, with_earlier, "who")
    late = verified(reduce(DataFrame.union, turns))
    discard(sets, *turns)
    return equal.union(similar.drop("id")).union(late.drop("id")).distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, others) without repeated lines, and
    ``removed_lines``. Null texts and rows with a null doc_id stay as they are;
    a document may end up empty. Rows that share a doc_id count as one document."""
    gone = repeated_lines(docs.select("doc_id", "text"), similarity, least_words)
    gone = stored(gone.groupBy("doc").agg(F.collect_set(F.struct("line", "h")).alias("gone")), "lines")
    own = {c: f"c{k}" for k, c in enumerate(docs.columns)}  # names that clash with none below
    joined = docs.toDF(*own.values()).join(gone, F.col(own["doc_id"]) == F.col("doc"), "left")
    joined = once(joined, parts=F.when(F.col("gone").isNotNull(), F.split(own["text"], "\n")))
    here = F.filter("gone", lambda g: F.xxhash64(F.get("parts", g["line"])) == g["h"])
    cuts = F.concat(F.sort_array(F.array_distinct(F.transform(here, lambda g: g["line"]))), F.array(F.size("parts")))
    joined = once(joined, cuts=cuts)

    def between(cut: Column, k: Column) -> Column:
        """The lines after the last removed one and before this one."""
        after = F.when(k == 0, F.lit(0)).otherwise(F.get("cuts", k - 1) + 1)
        return F.slice("parts", after + 1, cut - after)

    kept = F.array_join(F.flatten(F.transform("cuts", between)), "\n")
    joined = once(joined, kept=F.when(F.col("parts").isNull(), F.col(own["text"])).otherwise(kept))
    others = [F.col("kept" if c == "text" else k).alias(c) for c, k in own.items() if c != "removed_lines"]
    return joined.select(*others, F.coalesce(F.size("cuts") - 1, F.lit(0)).alias("removed_lines"))


def deduplicated_documents(spark, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))


def line_stage(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated lines; documents left without any word go."""
    clean = drop_repeated_lines(docs)
    return clean.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).select(docs.columns)
