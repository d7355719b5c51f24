"""Document quality by attention over passages, learned from document labels.

Labels say whether a document is good, not which of its passages spoil it. So a
document is a bag of passages: each passage is encoded, a gated attention layer
weighs it, and a logistic layer scores the weighted mean. All layers are fitted
together on a bounded sample of labelled documents; scoring reads every passage of
every document, a stretch at a time, so that long texts need no more memory.

A passage's encoding holds how often each hashed byte trigram occurs in it and the
shares of capitals, digits, marks and so on. Only the text counts, not the
document's other columns.

Odd input: a null text is empty, and an empty text is one empty passage. Repeated
rows get a score each. Without labels every score is one half; with labels of one
kind only, it is 0 or 1. Labels with a null id or value are left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts

PASSAGE = 400  # bytes
STRETCH = 1000 * PASSAGE  # bytes encoded at a time
BUCKETS, HIDDEN, GATES = 256, 32, 16
KINDS = np.zeros(256, np.int64)  # of a byte: other controls, space, capital, small letter, digit, pause, mark, beyond ASCII
for kind, members in enumerate((b" \t\n\r", range(65, 91), range(97, 123), range(48, 58), b".,;:'\"-?()", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)), 1):
    KINDS[list(members)] = kind
WIDTH = BUCKETS + 8 + 1


def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each passage's encoding, and the number of passages in each piece."""
    sizes = np.array([len(p) for p in pieces])
    passages = np.maximum(1, -(-sizes // PASSAGE))
    flat = np.frombuffer(b"".join(p + b"\0\0" for p in pieces) + b"\0\0", np.uint8).astype(np.uint32)
    of = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of]
    passage = (np.cumsum(passages) - passages)[of] + place // PASSAGE
    at = np.arange(len(of)) + 2 * of
    trigram = flat[at] | flat[at + 1] << 8 | flat[at + 2] << 16
    bucket = (trigram * np.uint32(2654435761)) >> 24
    total = int(passages.sum())
    counts = np.bincount(passage * BUCKETS + bucket, minlength=total * BUCKETS).reshape(total, BUCKETS)
    kinds = np.bincount(passage * 8 + KINDS[flat[at]], minlength=total * 8).reshape(total, 8)
    length = np.maximum(1, kinds.sum(axis=1, keepdims=True))
    variety = (counts > 0).sum(axis=1, keepdims=True) / np.sqrt(length) / 10
    return np.hstack([np.sqrt(counts / length), kinds / length, variety]).astype(np.float32), passages


def stretches(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[k : k + STRETCH] for k in range(0, max(1, len(data)), STRETCH)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Attention:
    """The weights of all layers; ``fixed`` is the score where nothing could be learned."""

    def __init__(self, fixed: float | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"W": (WIDTH, HIDDEN), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES,), "c": (HIDDEN,)}
        self.p = {k: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.p |= {"b": np.zeros(HIDDEN, np.float32), "d": np.zeros(1, np.float32)}
        self.mean, self.spread, self.fixed = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), fixed

    def layers(self, x: np.ndarray):
        p = self.p
        h = np.tanh(((x - self.mean) / self.spread) @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        return h, t, s, np.exp(np.clip((t * s) @ p["w"], -50, 50))

    def score(self, texts: list[str | None]) -> list[float]:
        if self.fixed is not None:
            return [self.fixed] * len(texts)
        weight, total = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))

        def add(group):
            x, passages = encode([piece for _, piece in group])
            h, _, _, a = self.layers(x)
            starts = np.cumsum(passages) - passages
            owners = [k for k, _ in group]
            np.add.at(weight, owners, np.add.reduceat(a, starts))
            np.add.at(total, owners, np.add.reduceat(a[:, None] * h, starts))

        group, size = [], 0
        for k, text in enumerate(texts):
            for piece in stretches(text):
                group.append((k, piece))
                size += len(piece)
                if size >= STRETCH:
                    add(group)
                    group, size = [], 0
        if group:
            add(group)
        return sigmoid(total / weight[:, None] @ self.p["c"] + self.p["d"]).tolist()

    def gradients(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss over documents laid end to end."""
        p, starts = self.p, np.cumsum(passages) - passages
        of = np.repeat(np.arange(len(passages)), passages)
        h, t, s, a = self.layers(x)
        share = a / np.add.reduceat(a, starts)[of]
        z = np.add.reduceat(share[:, None] * h, starts)
        gap = (sigmoid(z @ p["c"] + p["d"]) - labels) * weights / len(labels)
        dz = gap[:, None] * p["c"]
        de = share * ((h - z[of]) * dz[of]).sum(axis=1)
        dg = de[:, None] * p["w"]
        dv, du = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (share[:, None] * dz[of] + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
        x = (x - self.mean) / self.spread
        return {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dv, "U": h.T @ du, "w": (t * s).T @ de, "c": z.T @ gap, "d": gap.sum(keepdims=True)}


def train(bags: list[np.ndarray], labels: list[int], weights: list[float], epochs: int = 40, rate: float = 0.003, decay: float = 0.003) -> Attention:
    """Fits by Adam over mini-batches of 64 documents."""
    if len(set(labels)) < 2:
        return Attention(fixed=float(labels[0]) if labels else 0.5)
    model, rng = Attention(), np.random.default_rng(1)
    every = np.concatenate(bags)
    model.mean, model.spread = every.mean(axis=0), every.std(axis=0) + 0.01
    y, w = np.array(labels, np.float32), np.array(weights, np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for k in range(0, len(order), 64):
            own, step = order[k : k + 64], step + 1
            found = model.gradients(np.concatenate([bags[i] for i in own]), np.array([len(bags[i]) for i in own]), y[own], w[own])
            for name, g in found.items():
                g = g + decay * model.p[name]
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g * g
                model.p[name] = model.p[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most_docs: int = 3000, most_passages: int = 32, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Attention:
    """A model from ``labels`` (0 or 1 per id) of ``docs``.

    It learns from at most ``most_docs`` documents, half of each label, chosen by a
    hash of their ids, and from at most ``most_passages`` passages of each, evenly
    spread. Weights restore the labels' frequencies.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = dict(known.groupBy("label").count().collect())
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most_docs // 2) for k in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    picked = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")

    def make():
        def bags(ids, texts, labels):
            for doc, text, label in zip(ids, texts, labels):
                x = np.concatenate([encode([piece])[0] for piece in stretches(text)])
                take = np.unique(np.linspace(0, len(x) - 1, min(len(x), most_passages)).astype(int))
                yield doc, label, x[take].astype(np.float16).tobytes()

        return bags

    kind = texts.schema["id"].dataType.simpleString()
    encoded = map_texts(picked, f"id {kind}, label int, bag binary", make, "id", "text", ("label",))
    rows = encoded.orderBy(F.xxhash64("id"), "id", "bag").limit(most_docs).collect()
    used = {k: max(1, sum(r["label"] == k for r in rows)) for k in (0, 1)}
    share = {k: counts.get(k, 0) / max(1, sum(counts.values())) * len(rows) / used[k] for k in (0, 1)}
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, WIDTH).astype(np.float32) for r in rows]
    return train(bags, [r["label"] for r in rows], [share[r["label"]] for r in rows])


def score_passages(docs: DataFrame, model: Attention, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and score (0 to 1, higher for better documents)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda ids, texts: zip(ids, sent.value.score(texts))

    return map_texts(docs, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double", make, id_col, text_col)


def document_quality(spark, folder: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_passages(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
