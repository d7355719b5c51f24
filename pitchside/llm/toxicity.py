"""Toxic spans and document scores from a linear-chain conditional random field.

Each token is toxic or not. Labels are known per document only, so the tokens'
own labels are latent: in a clean document every token is clean, and in a toxic
one at least one token is toxic. The field's weights are fitted by gradient ascent
on the likelihood of just that. Its features are a word, its beginnings and the
words beside it. Forward-backward marginals give each token's probability and the
offending spans; the chance that a document has no toxic token gives its score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts

TOKEN = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """The word itself, and the beginnings that it goes on from: a stem alone may be harmless."""
    word = word.lower()
    return [f"={word}", *(word[:k] for k in range(4, min(9, len(word))))]


def chain(scores: np.ndarray, starts: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each token of a batch of texts laid end to end, and
    log P(clean | the tokens before it in its text are clean).

    ``scores`` are log-odds of the tokens, ``starts`` marks first tokens and
    ``stay`` holds the 2 x 2 transition weights. The row is cut into about
    sqrt(n) columns whose 2 x 2 products are taken side by side, so long texts
    cost no more than short ones.
    """
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros(0)
    side = int(np.sqrt(n)) + 1
    step = np.broadcast_to(np.eye(2), (side * side, 2, 2)).copy()
    step[:n] = np.where(starts[:, None, None], 0.5, stay)
    step[:n, :, 1] *= np.exp(np.clip(scores, -30, 30))[:, None]

    def forward(m: np.ndarray) -> np.ndarray:
        m = m.reshape(side, side, 2, 2)
        total = np.broadcast_to(np.eye(2), (side, 2, 2))
        for k in range(side):
            total = total @ m[:, k]
            total = total / total.sum(axis=(1, 2), keepdims=True)
        enter, now = np.empty((side, 1, 2)), np.full((1, 2), 0.5)
        for k in range(side):
            enter[k] = now
            now = now @ total[k]
            now = now / now.sum()
        out = np.empty((side, side, 2))
        for k in range(side):
            enter = enter @ m[:, k]
            enter /= enter.sum(axis=2, keepdims=True)
            out[:, k] = enter[:, 0]
        return out.reshape(-1, 2)

    ahead = forward(step)[:n]
    # Backward messages are forward ones over the reversed, transposed steps.
    back = forward(step[::-1].transpose(0, 2, 1))[::-1]
    behind = np.ones((n, 2))
    behind[: n - 1] = back[1:n]
    both = ahead * behind
    turn = step[:n, 0] * behind
    return both[:, 1] / both.sum(axis=1), -np.log1p(turn[:, 1] / turn[:, 0])


def per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))


class Tagger:
    def __init__(self, weights: dict[str, float], bias: float, stay: np.ndarray, curve=(0.0, 1.0)):
        self.weights, self.bias, self.stay, self.curve, self.known = weights, bias, stay, curve, {}

    def word_scores(self, word: str) -> tuple[float, float, float]:
        """What a word adds to its own log-odds, to the next word's and to the one's before."""
        if (s := self.known.get(word)) is None:
            if len(self.known) > 500_000:
                self.known.clear()
            low, get = word.lower(), self.weights.get
            s = self.known[word] = sum(get(f, 0.0) for f in features(word)), get(f"<{low}", 0.0), get(f">{low}", 0.0)
        return s

    def tag(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The tokens' P(toxic) in each text, and the texts' scores."""
        words = [TOKEN.findall(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.zeros(int(sizes.sum()) + 1, bool)
        starts[np.cumsum(sizes) - sizes] = True
        starts, index = starts[:-1], {}
        codes = np.fromiter((index.setdefault(w, len(index)) for ws in words for w in ws), np.int64, len(starts))
        own, after, before = np.array([self.word_scores(w) for w in index] or np.zeros((1, 3))).T
        scores = self.bias + own[codes]
        inner = np.flatnonzero(~starts)
        scores[inner] += after[codes[inner - 1]]
        scores[inner - 1] += before[codes[inner]]
        p, clean = chain(scores, starts, self.stay)
        x = self.evidence(per_text(clean, sizes))
        return np.split(p, np.cumsum(sizes)[:-1]), 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * x)))

    @staticmethod
    def evidence(clean: np.ndarray) -> np.ndarray:
        """From the log-probabilities that texts have no toxic token."""
        return np.log(1e-2 - clean)


def telling(words: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """Features that toxic texts have more often than chance explains, with their log-odds."""
    seen, toxic = Counter(), Counter()
    for ws, y in zip(words, labels):
        low = [w.lower() for w in ws]
        found = {f for w in set(low) for f in features(w)} | {f"<{w}" for w in low[:-1]} | {f">{w}" for w in low[1:]}
        seen.update(found)
        if y:
            toxic.update(found)
    family = lambda f: f[0] if f[0] in "=<>" else len(f)
    sizes = Counter(map(family, seen))
    rate, out = (labels.sum() + 0.5) / (len(labels) + 1), {}
    for f, n in toxic.items():
        share = min(n / seen[f], 1 - 1e-9)
        if n >= 3 and share > rate:
            surprise = seen[f] * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))
            if surprise > np.log(10 * sizes[family(f)]):  # a tenth of a feature of each kind by chance
                out[f] = float(np.log((n + 0.5) / (seen[f] - n + 0.5)) - np.log(rate / (1 - rate)))
    return out


def train(texts: list[str], labels: list[int], rounds: int = 40, rate: float = 0.1, decay: float = 0.02) -> Tagger:
    """Fits the field by Adam; ``decay`` draws weights to nought."""
    words, y = [TOKEN.findall(t) for t in texts], np.array(labels, float)
    odds = telling(words, y)
    names = sorted(odds)
    index = {f: k for k, f in enumerate(names)}
    flat = [w.lower() for ws in words for w in ws]
    sizes = np.array([len(w) for w in words], np.int64)
    doc = np.repeat(np.arange(len(words)), sizes)
    starts = np.diff(doc, prepend=-1) > 0
    kinds = {w: ([index[f] for f in features(w) if f in index], index.get(f"<{w}"), index.get(f">{w}")) for w in set(flat)}
    places = []
    for t, w in enumerate(flat):
        own, after, before = kinds[w]
        places += ((t, k) for k in own)
        if after is not None and t + 1 < len(flat) and not starts[t + 1]:
            places.append((t + 1, after))
        if before is not None and not starts[t]:
            places.append((t - 1, before))
    at, of = np.array(places, np.int64).reshape(-1, 2).T
    weights, bias, stay = np.array([odds[f] for f in names]) / 2, -7.0, np.full((2, 2), 0.5)
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for k in range(rounds if len(flat) and names else 0):
        p, clean = chain(bias + np.bincount(at, weights[of], len(flat)), starts, stay)
        none = np.exp(per_text(clean, sizes))
        # Of a toxic text's tokens, P(toxic | at least one is) - P(toxic); of a clean one's, 0 - P(toxic).
        gap = p * np.where(y > 0, none / np.maximum(1 - none, 1e-9), -1)[doc]
        slope = np.append(np.bincount(of, gap[at], len(names)) - decay * weights, gap.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9 ** (k + 1))) / (np.sqrt(second / (1 - 0.99 ** (k + 1))) + 1e-6)
        weights, bias = weights + move[:-1], bias + move[-1]
        if k % 10 == 9:  # transitions by the tags found so far, the tokens' own odds taken out
            tags, inner = ((p > 0.5) & (y[doc] > 0)).astype(int), ~starts[1:]
            stay = np.ones((2, 2))
            np.add.at(stay, (tags[:-1][inner], tags[1:][inner]), 1)
            stay /= stay.sum(axis=0)
            stay /= stay.sum(axis=1, keepdims=True)
    tagger = Tagger(dict(zip(names, weights.tolist())), float(bias), stay)
    p, clean = chain(bias + np.bincount(at, weights[of], len(flat)), starts, stay)
    x, a, b = tagger.evidence(per_text(clean, sizes)), 0.0, 1.0
    for _ in range(3000 if len(y) else 0):
        gap = y - 1 / (1 + np.exp(-(a + b * x)))
        a, b = a + 0.5 * gap.mean(), b + 0.1 * (gap * x).mean()
    tagger.curve = (float(a), max(0.1, float(b)))
    return tagger


def fit(docs: DataFrame, labels: DataFrame, most_docs: int = 2500) -> Tagger:
    """A tagger from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text): at
    most ``most_docs`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").collect()
    return train([r["text"] for r in rows], [int(r["toxic"]) for r in rows])


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, score (0 to 1) and ``spans`` (start, end, p) of tokens
    more likely toxic than not. Null and empty texts have the least score."""
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        own = sent.value

        def score(ids, texts):
            for k in range(0, len(ids), 500):
                part = [t or "" for t in texts[k : k + 500]]
                for doc, text, p, total in zip(ids[k : k + 500], part, *own.tag(part)):
                    spans = []
                    if (p > 0.5).any():
                        places = [m.span() for m in TOKEN.finditer(text)]
                        spans = [{"start": places[i][0], "end": places[i][1], "p": float(p[i])} for i in np.flatnonzero(p > 0.5)]
                    yield doc, float(total), spans

        return score

    return map_texts(docs, f"doc_id {kind}, score double, spans array<struct<start: bigint, end: bigint, p: double>>", make, id_col, text_col)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tagger = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out()))
    return score_toxicity(docs, tagger).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )


def drop_toxic(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a score under 0.3; rows with a null doc_id stay."""
    from pitchside.llm.batches import stored

    tagger = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = stored(score_toxicity(docs, tagger).where("score >= 0.3").select("doc_id").distinct(), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
