"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits; two are linked at ``distance`` or fewer differing
bits. The bits are cut into three blocks of 22, 21 and 21. Each block is
covered by the perfect binary Golay code: every word has a codeword (anchor)
within radius 3. Of at most four differing bits, some two blocks hold at most
two, so the midpoint of the pair within these blocks lies within one bit of
both fingerprints. Each fingerprint is therefore sent to the anchors of itself
and of its one-bit neighbours, for each pair of blocks: about thirty anchors of
24 bits each, and every linked pair meets at one of them. Only distinct
fingerprints are compared, so exact copies cost nothing.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.batches import map_texts, stored
from pitchside.operators.components import connected_components

BLOCKS = ((0, 22), (22, 21), (43, 21))
GOLAY = 0b101011100011  # generator polynomial of the [23, 12] code


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


@lru_cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the error pattern of each remainder."""
    rest = []
    for bit in range(23):
        word = 1 << bit
        for k in range(22, 10, -1):
            if word >> k & 1:
                word ^= GOLAY << (k - 11)
        rest.append(word)
    leader = np.zeros(2048, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            leader[np.bitwise_xor.reduce([rest[b] for b in bits])] = sum(1 << b for b in bits)
    return np.array(rest, np.int64), leader


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) pairs, each once."""
    rest, leader = _code()
    own, near = [], []
    for start, width in BLOCKS:
        word = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        syndrome = np.zeros_like(word)
        for b in range(width):
            syndrome ^= np.where(word >> b & 1, rest[b], 0)
        flips = 1 << np.arange(width, dtype=np.int64)
        own.append(word ^ leader[syndrome])
        near.append((word[:, None] ^ flips) ^ leader[syndrome[:, None] ^ rest[:width]])
    keys, values = [], []
    for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        both = np.concatenate([
            (own[i] << 23 | own[j])[:, None], near[i] << 23 | own[j][:, None], own[i][:, None] << 23 | near[j]
        ], axis=1)
        both.sort(axis=1)
        first = np.ones(both.shape, bool)
        first[:, 1:] = both[:, 1:] != both[:, :-1]
        row, _ = np.nonzero(first)
        keys.append(both[first] | k << 46)
        values.append(prints[row])
    return np.concatenate(keys), np.concatenate(values)


def link_bucket(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect an anchor's fingerprints as all their links would.

    A search over the not yet reached fingerprints: a dense group is reached
    in a few steps, so it costs far less than all its pairs.
    """
    found, waiting = [], np.unique(prints)
    while len(waiting) > 1:
        root, waiting = waiting[0], waiting[1:]
        frontier = [root]
        while frontier and len(waiting):
            near = np.bitwise_count((waiting ^ frontier.pop()).view(np.uint64)) <= distance
            if near.any():
                reached = waiting[near]
                found += [(int(root), int(x)) for x in reached]
                frontier += list(reached)
                waiting = waiting[~near]
    return found


def simhash_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (signed 64 bits) and
    component_id, the least id reachable over links of ``distance`` bits (at most 4).

    Null and empty texts have fingerprint 0 and are linked like others.
    Repeated rows come back repeated. An empty table gives an empty result.
    """
    if distance > 4:
        raise ValueError("the anchors cover distances of up to 4 bits")
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()

    def prints():
        return lambda ids, texts: ((i, fingerprint(t, shingle)) for i, t in zip(ids, texts))

    rows = stored(map_texts(docs, f"doc_id {kind}, fingerprint bigint", prints, id_col, text_col), "fingerprints")
    least = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")

    def replicate(batches):
        for batch in batches:
            keys, values = anchors(batch.column(0).to_numpy())
            for k in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[k : k + 100_000]), pa.array(values[k : k + 100_000])], ["anchor", "f"])

    def compare(batches):
        def links(f, key):
            cuts = np.flatnonzero(np.diff(key)) + 1
            out = [e for part in np.split(f, cuts) if len(part) > 1 for e in link_bucket(part, distance)]
            a, b = zip(*out) if out else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held_k, held_f = [], []
        for batch in batches:
            key, f = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            if held_k and held_k[0][-1] == key[-1]:  # one anchor goes on
                held_k.append(key)
                held_f.append(f)
                continue
            last = np.searchsorted(key, key[-1])
            yield links(np.concatenate([*held_f, f[:last]]), np.concatenate([*held_k, key[:last]]))
            held_k, held_f = [key[last:]], [f[last:]]
        if held_k:
            yield links(np.concatenate(held_f), np.concatenate(held_k))

    sent = least.select("fingerprint").mapInArrow(replicate, "anchor bigint, f bigint")
    edges = sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint")
    groups = connected_components(spark, edges).withColumnRenamed("node", "fingerprint")
    of = least.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = of.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(of.join(smallest, "component").select("fingerprint", "component_id"), "fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of every document, fingerprints as 16 hex digits."""
    found = simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without near duplicates: of each group the least doc_id stays.
    Rows with a null doc_id stay."""
    drop = simhash_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(drop, "fingerprints"), "doc_id", "left_anti").select(docs.columns)
