"""Finding benchmark items in documents within a bounded edit distance.

An item with an error budget of k edits is cut into k + 1 pieces; a copy with
at most k edits keeps one piece whole. One automaton finds all exact pieces in
a text, and Myers' bit-parallel distance verifies the text around each hit.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts, stored


LEAST_CHARS = 30  # shorter items name no source


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def nearest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and that part's end."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score, 0
    for end, c in enumerate(text, 1):
        x = masks.get(c, 0) | down
        zero = (((x & up) + up) ^ up) | x
        plus, minus = down | (full & ~(zero | up)), up & zero
        score += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(zero | plus)), plus & zero
        if score < best[0]:
            best = score, end
    return best


def in_word(text: str, at: int) -> bool:
    """Whether a cut before character ``at`` would part a word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class Finder:
    """Searches texts for (id, text) items with up to ``rate`` edits a character,
    and for those under ``least_chars`` characters exactly, as whole words."""

    def __init__(self, items: list[tuple], rate: float, least_chars: int = 0):
        self.items, self.automaton = [], ahocorasick.Automaton()
        pieces: dict[str, list] = {}
        for item_id, text in items:
            text = normal(text)
            short = len(text) < least_chars
            budget = 0 if short else int(len(text) * rate)
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, text, budget, short))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str | None):
        """(item id, distance, start, end, short) of each place, in the lower-cased text with single spaces."""
        text, starts = normal(text), {}
        for end, places in self.automaton.iter(text) if self.items else ():
            for k, after in places:
                starts.setdefault(k, set()).add(end + 1 - after)
        for k, found in starts.items():
            item_id, item, budget, short = self.items[k]
            found, begin = sorted(found), 0
            if short:
                found = [at for at in found if not in_word(text, at) and not in_word(text, at + len(item))]
            for i, at in enumerate(found, 1):  # hits of one copy differ by less than its budget
                if i < len(found) and found[i] - at <= budget:
                    continue
                low = max(0, found[begin] - budget)
                window = text[low : at + len(item) + budget]
                begin = i
                distance, end = (0, w + len(item)) if (w := window.find(item)) >= 0 else nearest(item, window)
                if distance <= budget:
                    back = nearest(item[::-1], window[:end][::-1])[1] if distance else len(item)
                    yield item_id, distance, low + end - back, low + end, short


def find_items(
    docs: DataFrame, items: DataFrame, rate: float = 0.05, least_chars: int = LEAST_CHARS, block_chars: int = 20_000_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, distance, start, end, short) of every place in ``docs`` that
    holds an item of ``items`` (item_id, text) with at most ``rate`` edits a character.

    Case and white space don't count; offsets are those of the lower-cased
    text with single spaces. Items under ``least_chars`` characters are
    found only exactly, as whole words, and marked ``short``: they may stand in a
    text by chance, so the caller decides what they mean. Items are broadcast in blocks of about
    ``block_chars`` characters, each of which is searched in all documents.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    usable = items.select("item_id", "text").where("text is not null").distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = total // block_chars + 1, None
    for k in range(blocks):
        block = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect() if normal(r[1])])

        def make(sent=sent):
            finder = Finder(sent.value, rate, least_chars)
            return lambda ids, texts: ((i, *hit) for i, t in zip(ids, texts) for hit in finder.search(t))

        part = map_texts(docs, f"doc_id {kind}, item_id {item_kind}, distance int, start bigint, end bigint, short boolean", make, id_col, text_col)
        found = part if found is None else found.union(part)
    return found


def leaked_items(spark, folder: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item, or nearly."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaks(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item or a line of one that is
    long enough to name it: removing repeated lines may have left no more of a
    quoted item. Short items reject none. Rows with a null doc_id stay."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    lines = items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long = items.union(lines).where(F.length("text") >= LEAST_CHARS)
    hits = stored(find_items(docs, long).where("not short").select("doc_id").distinct(), "leaks")
    return docs.join(hits, "doc_id", "left_anti").select(docs.columns)
