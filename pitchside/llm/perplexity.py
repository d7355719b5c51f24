"""Quality rules for documents, and perplexity under character trigram models.

Each language has its own model with modified Kneser-Ney smoothing. Spark counts
the trigrams of every whole text, so the models grow with the corpus. Characters
are kept as they are: three code points of 21 bits make a trigram's key. The
commonest trigrams go to every task as sorted arrays of keys with their
log-probabilities; texts' other trigrams are joined to the stored model.

A document is rejected if its perplexity lies outside its language's band: above
it are texts put together unlike the rest, below it those that repeat themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts, stored

BLANK = " \t\n\v\f\r"
WORD = re.compile(f"[^{BLANK}]+")
LAST, LAST_TWO = (1 << 21) - 1, (1 << 42) - 1
STRETCH = 1 << 20  # characters turned into keys at a time


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Keys of a text's trigrams in order, with two edges before it and one after.
    Blanks between words count as one space."""
    text = f"\0\0{' '.join(text.split())}\0"
    for k in range(0, len(text) - 2, STRETCH):
        points = np.frombuffer(text[k : k + STRETCH + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        yield points[:-2] << 42 | points[1:-1] << 21 | points[2:]


def count_trigrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``k`` and ``n``: how often each language has each trigram."""

    def make():
        def count(langs, texts):
            held: dict[str, list[np.ndarray]] = {}

            def counted(lang):
                keys, sums = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
                return zip([lang] * len(keys), keys.tolist(), sums.tolist())

            for lang, text in zip(langs, texts):
                if text and WORD.search(text):
                    for keys in trigrams(text):
                        own = held.setdefault(lang or "", [])
                        own.append(keys)
                        if sum(map(len, own)) > STRETCH:
                            yield from counted(lang or "")
            for lang in list(held):
                yield from counted(lang)

        return count

    return map_texts(docs, "lang string, k bigint, n bigint", make, lang_col, text_col).groupBy("lang", "k").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``counts`` (lang, k, n) with ``log``, the log-probability of a trigram's last character."""

    def discounted(table: DataFrame, context: Column) -> DataFrame:
        sizes = table.groupBy("lang").agg(*(F.greatest(F.lit(1), F.count_if(F.col("n") == j)).alias(f"n{j}") for j in range(1, 5)))
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        cuts = [F.greatest(F.lit(0.1), F.least(F.lit(0.9 * j), j - (j + 1) * y * F.col(f"n{j + 1}") / F.col(f"n{j}"))) for j in (1, 2, 3)]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        same = Window.partitionBy("lang", "context")  # as many rows as characters follow the context
        return (
            table.join(sizes, "lang").select(*table.columns, cut.alias("cut"), context.alias("context"))
            .withColumn("total", F.sum("n").over(same)).withColumn("back", F.sum("cut").over(same) / F.col("total"))
            .withColumn("own", (F.col("n") - F.col("cut")) / F.col("total"))
        )

    two = counts.groupBy("lang", F.col("k").bitwiseAND(F.lit(LAST_TWO)).alias("pair")).agg(F.count("*").alias("n"))
    last = F.col("pair").bitwiseAND(F.lit(LAST)).alias("last")
    one = two.groupBy("lang", last).agg((F.count("*") + 0.1).alias("n"))
    one = one.select("lang", "last", (F.col("n") / F.sum("n").over(Window.partitionBy("lang"))).alias("p1"))
    two = discounted(two, F.shiftright("pair", 21)).select("*", last).join(one, ["lang", "last"])
    two = two.select("lang", "pair", (F.col("own") + F.col("back") * F.col("p1")).alias("p2"))
    three = discounted(counts, F.shiftright("k", 21)).withColumn("pair", F.col("k").bitwiseAND(F.lit(LAST_TWO)))
    return three.join(two, ["lang", "pair"]).select("lang", "k", "n", F.log(F.col("own") + F.col("back") * F.col("p2")).alias("log"))


def base_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if x.strip(BLANK)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, reach = {w for w, n in Counter(windows).items() if n > 1}, 0
        for k, w in enumerate(windows):
            if w in often:
                repeated += k + 3 - max(k, reach)
                reach = k + 3
    symbols = sum(map(text.count, "#*$%&|<>"))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated


def score_quality(
    docs: DataFrame, above: float = 6.0, below: float = 12.0, most_sent: int = 1_000_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Per row: doc_id, lang, the base figures, ``nats`` (mean negative
    log-probability of a character; null without words) and ``in_band``.

    A language's band reaches from its median ``above`` times the distance between
    median and lower quartile upwards, and ``below`` times downwards. The lower
    quartile measures it since poor texts mostly lie above the median. ``most_sent``
    bounds the trigrams sent to every task; it does not change the result.

    Null and empty languages are one language. Null texts are empty, and texts
    without words are in the band. Repeated rows are counted and scored each.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    model = stored(kneser_ney(stored(count_trigrams(docs, text_col, lang_col), "trigrams")), "trigram-model")
    common = model.orderBy(F.desc("n"), "lang", "k").limit(most_sent).toArrow().to_pandas().sort_values("k")
    sent = spark.sparkContext.broadcast({lang: (t["k"].to_numpy(), t["log"].to_numpy()) for lang, t in common.groupby("lang")})
    none = np.array([-1]), np.zeros(1)

    def scorer():
        def score(ids, texts, langs):
            for doc, text, lang in zip(ids, texts, langs):
                text = text or ""
                rules, total, size, others = base_rules(text), 0.0, 0, []
                for keys in trigrams(text) if rules[0] else ():
                    known, logs = sent.value.get(lang or "", none)
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    found = known[at] == keys
                    total, size = total + float(logs[at[found]].sum()), size + len(keys)
                    others += keys[~found].tolist()
                yield doc, lang, *rules, total, size, others

        return score

    schema = f"""doc_id {kind}, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, total double, size bigint, others array<bigint>"""
    scored = map_texts(docs, schema, scorer, id_col, text_col, (lang_col,)).withColumn("row", F.monotonically_increasing_id())
    scored, of = stored(scored, "quality"), F.coalesce("lang", F.lit(""))
    rare = scored.select("row", of.alias("lang"), F.explode("others").alias("k")).join(model, ["lang", "k"])
    rare = rare.groupBy("row").agg(F.sum("log").alias("rest"))
    nats = -(F.col("total") + F.coalesce("rest", F.lit(0.0))) / F.col("size")
    scored = scored.drop("others").join(rare, "row", "left").withColumn("nats", F.when(F.col("size") > 0, nats)).drop("row", "total", "size", "rest")
    quartiles = scored.where("n_words >= 50").groupBy(of.alias("of")).agg(F.percentile_approx("nats", [0.25, 0.5], 1000).alias("q"))
    middle, spread = F.col("q")[1], F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.005))
    bands = stored(quartiles.select("of", (middle - below * spread).alias("low"), (middle + above * spread).alias("high")), "bands")
    joined = scored.join(bands, of == F.col("of"), "left")  # stored, so that Spark knows its size
    return joined.withColumn("in_band", F.coalesce(F.col("nats").between(F.col("low"), F.col("high")), F.lit(True))).drop("of")


def document_quality(spark, folder: str) -> DataFrame:
    """Per document: the base figures and whether it is kept."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & F.col("in_band")).alias("kept"), F.exp("nats").alias("perplexity"),
    )
