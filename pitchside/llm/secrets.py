"""Secrets in text: known key formats, and credential values that are hard to guess.

A value that stands in a credential's place is scored by the cheapest way to
guess it: dynamic programming cuts it into words, dates, repeats, keyboard
walks and brute-force characters. Placeholders such as ``password123`` cost
little; real secrets cost much. The words are those of the documents themselves,
so that ordinary prose behind ``password:`` costs little too.
"""

from __future__ import annotations

import hashlib
import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import discard, map_texts, stored

FORMATS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
VALUE = r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)["']?\x20*(?::=|=>|[:=])\x20*["']?([^\s"'<>]{8,})"""
CONTEXT = re.compile(f"(?ai){VALUE}")
# Words most used in passwords and placeholders, commonest first.
WORDS = """password admin welcome login letmein dragon monkey master sunshine princess football baseball shadow
qwerty secret token change changeme example test user guest root default access hello love super star summer winter
spring autumn your here key the and my new pass word null none true false value string""".split()
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?")
RANKS = {w: log2(k + 2) for k, w in enumerate(WORDS)}
LONGEST = 24  # letters of a word
STEPS = {a + b for row in WALKS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}


def common_words(docs: DataFrame, least_docs: int = 10, most: int = 50_000, text_col: str = "text") -> dict[str, float]:
    """The words that most documents have, with the base-2 logarithm of their rank.

    Only words of at least ``least_docs`` documents count, and never those in a
    credential's place, so that a secret in many copies stays out. There are at
    most ``most`` words of ``LONGEST`` letters, however large the vocabulary.
    """
    prose = F.lower(F.regexp_replace(F.col(f"`{text_col}`"), f"(?i){VALUE}", " "))
    words = docs.select(F.explode(F.array_distinct(F.split(prose, r"[^\p{L}]+"))).alias("w")).where(F.length("w").between(3, LONGEST))
    counts = stored(words.groupBy("w").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs), "words")
    level, least, total = F.floor(8 * F.log2("n")), None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred at most
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    chosen = [] if least is None else counts.where(level >= least).collect()
    discard(counts)
    return {r["w"]: log2(k + 2) for k, r in enumerate(sorted(chosen, key=lambda r: (-r["n"], r["w"])))}


def guess_bits(value: str, ranks: dict[str, float] = RANKS) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation needs."""
    low, cost = value.lower(), [0.0] + [float("inf")] * len(value)
    for i, c in enumerate(low):
        def reach(end: int, bits: float, i=i) -> None:
            cost[end] = min(cost[end], cost[i] + bits + 1)  # one bit for the kind of piece

        each = log2(10 if c.isdigit() else 26 if c.isalpha() else 33)
        cost[i + 1] = min(cost[i + 1], cost[i] + each + (c != value[i]))
        for end in range(i + 2, min(len(low), i + LONGEST) + 1):
            if low[i:end] in ranks:
                reach(end, ranks[low[i:end]] + (low[i:end] != value[i:end]))
        if date := DATE.match(low, i):
            reach(date.end(), log2(200 * (1 if len(date[0]) == 4 else 366)))
        if i == 0 or low[i - 1] != c:
            end = i + 1
            while end < len(low) and low[end] == c:
                end += 1
            if end > i + 2:
                reach(end, each + log2(end - i))
        if low[i : i + 2] in STEPS and low[i - 1 : i + 1] not in STEPS:
            end = i + 2
            while low[end - 1 : end + 1] in STEPS:
                end += 1
            if end > i + 2:
                reach(end, log2(len(WALKS) * 20) + log2(end - i))
    return cost[-1]


def find_secrets(text: str | None, least_bits: float = 35, ranks: dict[str, float] = RANKS) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guess bits) by start; ``guess`` marks values found by their cost alone."""
    text = text or ""
    found = []
    for k, (kind, pattern, group, size) in enumerate(FORMATS):
        for m in pattern.finditer(text):
            if len(m[group]) >= size:
                found.append((m.start(), k, kind, m.end(), guess_bits(m[group], ranks) if kind == "assign" else None))
    for m in CONTEXT.finditer(text):
        if any(a <= m.start(1) < b for a, _, _, b, _ in found):
            continue
        if (bits := guess_bits(m[1], ranks)) >= least_bits:
            found.append((m.start(1), len(FORMATS), "guess", m.end(1), bits))
    return [(kind, start, end, bits) for start, _, kind, end, bits in sorted(found, key=lambda f: f[:2])]


def scan_secrets(docs: DataFrame, least_bits: float = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and ``found``, an array of (kind, start, end, bits) in
    code points. Null and empty texts have an empty array."""
    kind, common = docs.schema[id_col].dataType.simpleString(), common_words(docs, text_col=text_col)
    sent = docs.sparkSession.sparkContext.broadcast(common | {w: min(bits, common.get(w, bits)) for w, bits in RANKS.items()})

    def make():
        ranks = sent.value
        return lambda ids, texts: ((i, [dict(zip(("kind", "start", "end", "bits"), f)) for f in find_secrets(t, least_bits, ranks)]) for i, t in zip(ids, texts))

    schema = f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint, bits: double>>"
    return map_texts(docs, schema, make, id_col, text_col)


def document_secrets(spark, folder: str) -> DataFrame:
    """Per document: secrets by kind, and all their places as kind:start:end."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    place = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    base = F.filter("found", lambda f: f["kind"] != "guess")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k, *_ in FORMATS),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"),
    )
