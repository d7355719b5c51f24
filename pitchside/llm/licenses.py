"""License notices in text, also with typing errors.

Short notices are cut into one piece more than the edits allowed; a text that
holds a piece exactly is a candidate, and the ``regex`` library's bounded-error
matching verifies the words around it and gives the span.
"""

from __future__ import annotations

import re
from bisect import bisect

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts

PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
# Notices in lower case, words only.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "mozilla public license version 2 0": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license version 1 0": "bsl",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
}
# The six Creative Commons licenses, by their conditions' short and long names.
CONDITIONS = {"nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
for own in ((), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")):
    label = "-".join(("cc", "by", *own))
    NOTICES[" ".join(("creative commons attribution", *(CONDITIONS[c] for c in own)))] = label
    for version in ("2 0", "2 5", "3 0", "4 0"):
        NOTICES[" ".join(("cc by", *own, version))] = label
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class NoticeFinder:
    def __init__(self, notices: dict[str, str], rate: float):
        self.notices, self.automaton, pieces = [], ahocorasick.Automaton(), {}
        for text, label in notices.items():
            edits = int(len(text) * rate)
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.notices), b))
            self.notices.append((label, text, edits, regex.compile(rf"(?be)\b(?:{regex.escape(text, literal_spaces=True)}){{e<={edits}}}\b")))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, words: str):
        """(label, first word, end word, edits) of each notice in single-spaced lower-case words."""
        seen, spaces = {}, None
        for end, places in self.automaton.iter(words):
            for k, after in places:
                label, text, edits, pattern = self.notices[k]
                start = end + 1 - after
                if start < seen.get(k, 0):
                    continue
                if m := pattern.search(words, max(0, start - edits), start + len(text) + edits):
                    seen[k] = m.end()
                    if spaces is None:
                        spaces = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), "<u4") == 32)
                    first = int(np.searchsorted(spaces, m.start()))
                    yield label, first, first + m[0].strip().count(" ") + 1, sum(m.fuzzy_counts)


def nearest(found) -> list[dict]:
    """Of notices that share words, those with the fewest edits, then the longest."""
    starts, kept = [], []
    for f in sorted(found, key=lambda f: (f[3], f[1] - f[2], f[1])):
        at = bisect(starts, f[1])
        if (not at or kept[at - 1][2] <= f[1]) and (at == len(kept) or f[2] <= kept[at][1]):
            starts.insert(at, f[1])
            kept.insert(at, f)
    return [dict(zip(("label", "first", "end", "edits"), f)) for f in kept]


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, rate: float = 0.08, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: doc_id, n_words, ``phrases`` (label, first) for each place of a
    license's name and ``notices`` (label, first, end, edits) for each notice
    with at most ``rate`` edits a character; places count words from 0.
    Null and empty texts have no words and empty arrays."""
    kind = docs.schema[id_col].dataType.simpleString()
    phrase = re.compile(b"(?<![^ ])(" + b"|".join(PHRASES) + b")(?![^ ])")

    def make():
        finder = NoticeFinder(notices, rate)

        def scan(ids, texts):
            for doc, text in zip(ids, texts):
                words = (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_WORDS).split()
                joined = b" ".join(words)
                names = list(phrase.finditer(joined)) if b" license" in joined else []
                if names:
                    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                    firsts = np.searchsorted(spaces, [m.start() for m in names]).tolist()
                    names = [{"label": PHRASES[m[1]], "first": k} for m, k in zip(names, firsts)]
                yield doc, len(words), names, nearest(finder.search(joined.decode("utf-8", "replace")))

        return scan

    schema = f"""doc_id {kind}, n_words bigint, phrases array<struct<label: string, first: bigint>>,
        notices array<struct<label: string, first: bigint, end: bigint, edits: bigint>>"""
    return map_texts(docs, schema, make, id_col, text_col)


def document_licenses(spark, folder: str) -> DataFrame:
    """Per document: its license names and notices. The score is 1 for an exact
    notice, less by a tenth for each edit, 0.5 for a bare name and 0 for none."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    notice = F.when(F.size("notices") > 0, F.greatest(F.lit(0.5), 1 - F.array_min("notices.edits") / 10))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        labels("phrases.label").alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(notice, F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
