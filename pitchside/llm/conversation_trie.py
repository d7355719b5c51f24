"""A prefix trie over conversations: which openings are shared, and what sharing saves.

A node is a distinct sequence of first turns. Conversations that start with it
are its members. Texts are hashed once, where they are read; from then on a
node is two 64-bit numbers.

Subtree totals come from time-forward processing. Nodes are split into shards,
each a connected piece of the trie with at most ``FANOUT`` nodes per depth: a
shard holds nodes whose numbers of members lie between the same two powers of
``FANOUT``, below one topmost node. Spark sorts a shard's nodes from the deepest
up, and each node passes its total to its parent through a priority queue that
spills to disk. The shards' own roots then pass theirs, summed by parent, to the
shards of the next power. A node with a third of all conversations below it thus
costs no task more than any other node does.

Odd input: rows without a conversation id belong to no conversation. A null turn
number comes first; equal numbers are ordered by their content's hash. A null
role or text is empty. Repeated rows are turns of their own. Without any
conversation there is no node, not even a root.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import stored
from pitchside.operators.joins import broadcast_if_small

FANOUT = 64  # a power of two
WORD = r"[^\x20\x09-\x0D]+"
KEY, PARENT, SHARD = ["k1", "k2"], ["p1", "p2"], ["s1", "s2"]
IDS_PER_PIECE = 4096


class Trie(NamedTuple):
    """``nodes`` are keyed by (k1, k2); ``ends`` has each conversation's last node."""

    nodes: DataFrame
    ends: DataFrame


class SpillingQueue:
    """A priority queue whose contents go to disk as a sorted run whenever it holds ``limit`` items."""

    def __init__(self, limit: int = 100_000):
        self.limit, self.heap, self.runs, self.spilled = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) >= self.limit:
            self.spilled += 1
            run = self._run(sorted(self.heap))
            heapq.heappush(self.runs, (next(run), self.spilled, run))
            self.heap = []

    @staticmethod
    def _run(items: list):
        with tempfile.TemporaryFile() as file:  # has no name: it is gone with its task
            for k in range(0, len(items), 1000):
                pickle.dump(items[k : k + 1000], file)
            left = len(items)
            del items
            file.seek(0)
            while left > 0:
                part = pickle.load(file)
                left -= len(part)
                yield from part

    def first(self) -> tuple | None:
        return min((*self.heap[:1], *(run[0] for run in self.runs[:1])), default=None)

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] < self.runs[0][0]:
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        if (after := next(run, None)) is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (after, number, run))
        return item


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and node on its path, the root (depth 0) included."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = short.withColumn("depth", F.row_number().over(by_turn).cast("long"))
    # The position is part of each hash, so that their running XOR stands for the sequence.
    own = [F.xxhash64("depth", "a"), F.xxhash64("b", "depth")]
    steps = placed.select(
        "conv_id", "depth", "words", *[o.alias(f"o{k}") for k, o in enumerate(own)],
        *[F.bit_xor(o).over(so_far).alias(k) for o, k in zip(own, KEY)],
        F.lead("depth").over(by_turn).isNull().alias("ends"),
    )
    steps = steps.select(
        "conv_id", "depth", "words", *KEY, *[F.col(k).bitwiseXOR(F.col(f"o{j}")).alias(p) for j, (k, p) in enumerate(zip(KEY, PARENT))], "ends"
    )
    steps = stored(steps, "conversation-steps")
    started = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(started, "conv_id", "left_anti")
        started = started.unionByName(silent.withColumn("ends", F.lit(True)))
    none = [F.lit(0).cast("long").alias(c) for c in ("depth", "words", *KEY, *PARENT)]
    return steps.unionByName(stored(started.select("conv_id", *none, "ends"), "conversation-starts"))


def sharded_nodes(paths: DataFrame) -> DataFrame:
    """One row per node with its level (a power of FANOUT) and its shard's topmost node."""
    crowded = paths.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FANOUT)
    # (n - 1) in base FANOUT has level + 1 digits.
    digits = F.floor((F.length(F.bin(F.col("n") - 1)) - 1) / F.lit(FANOUT.bit_length() - 1))
    crowded = stored(crowded.select(*KEY, digits.cast("int").alias("level")), "crowded-nodes")
    placed = paths.join(broadcast_if_small(crowded), KEY, "left").withColumn("level", F.coalesce("level", F.lit(0)))
    piece = Window.partitionBy("conv_id", "level").orderBy("depth")
    placed = placed.select("*", *[F.first(k).over(piece).alias(s) for k, s in zip(KEY, SHARD)])
    same = [F.first(c).alias(c) for c in ("depth", "words", *PARENT, "level", *SHARD)]  # equal in all rows of a node
    return placed.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same)


SWEPT = ["k1", "k2", "p1", "p2", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"]


def _sweep(batches):
    """Totals of a partition's shards, whose nodes come from the deepest up.

    A node's row waits in the queue for its parent, which adds it up and names
    itself in it. The row of a shard's root leaves with its parent unnamed.
    """
    queue = SpillingQueue()
    for batch in batches:
        done = []
        for s1, s2, depth, k1, k2, p1, p2, conv, n_convs, words, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            saved += (n_convs - 1) * words
            while (head := queue.first()) is not None and head[:3] == (-depth, k1, k2):
                row = queue.pop()[3]
                children, leaves, saved = children + 1, leaves + row[8], saved + row[9]
                done.append((*row, conv))
            row = (k1, k2, p1, p2, conv, depth, n_convs, children, leaves or 1, saved)
            if (k1, k2) == (s1, s2):
                done.append((*row, None))
            else:
                queue.push((1 - depth, p1, p2, row))
        columns = zip(*done) if done else [[] for _ in SWEPT]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=SWEPT)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id), without turns.
    A node has its smallest member (conv_id), depth, its parent's smallest member
    (parent_conv_id, null for the root), n_convs, n_children, the childless nodes
    n_leaves in its subtree, and saved_tokens: the words that its subtree's
    members need not repeat.
    """
    paths = conversation_paths(turns, conversations)
    nodes = stored(sharded_nodes(paths), "trie-nodes")
    top = nodes.agg(F.max("level")).first()[0]
    swept, sums = [], [F.col(c).cast("long") for c in ("n_children", "n_leaves", "saved_tokens")]
    for level in range((top or 0) + 1):
        here = nodes.where(F.col("level") == level).drop("level")
        if swept:
            below = reduce(DataFrame.unionByName, swept)
            sent = below.where("parent_conv_id is null").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
                F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
            )
            here = here.join(sent, KEY, "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
        else:
            here = here.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
        here = here.select(*SHARD, "depth", *KEY, *PARENT, "conv_id", "n_convs", "words", *sums)
        here = here.repartition(*SHARD).sortWithinPartitions(*SHARD, F.desc("depth"), *KEY)
        swept.append(stored(here.mapInArrow(_sweep, ", ".join(f"{c} bigint" for c in SWEPT)), "trie-totals"))
    totals = reduce(DataFrame.unionByName, swept)
    # Roots of shards learn their parent's name from the nodes of the levels above.
    above = nodes.where("level > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("above"))
    named = totals.where("parent_conv_id is not null or depth = 0")
    roots = totals.where("parent_conv_id is null and depth > 0").join(broadcast_if_small(above), PARENT)
    roots = roots.withColumn("parent_conv_id", F.col("above"))
    return Trie(named.select(SWEPT).unionByName(roots.select(SWEPT)).drop(*PARENT), paths.where("ends").select(*KEY, "conv_id"))


def _id_pieces(batches):
    """Runs of a node's sorted ids as comma-joined text, at most IDS_PER_PIECE in each."""
    for batch in batches:
        rows = []
        for key, group in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[:2]):
            ids = [r[2] for r in group]
            for k in range(0, len(ids), IDS_PER_PIECE):
                part = ids[k : k + IDS_PER_PIECE]
                rows.append((*key, part[0], ",".join(map(str, part))))
        columns = list(zip(*rows)) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[*KEY, "first", "ids"])


def _digests(batches):
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    done = []

    def flush():
        columns = list(zip(*done)) if done else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()])], names=[*KEY, "ends_sha256"])

    for key, pieces in groupby(rows, key=lambda r: r[:2]):
        digest, comma = hashlib.sha256(), ""
        for piece in pieces:
            digest.update(f"{comma}{piece[3]}".encode())
            comma = ","
        done.append((*key, digest.hexdigest()))
        if len(done) >= 10_000:
            yield flush()
            done = []
    yield flush()


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there, in order
    and comma-joined. Many tasks sort and join a node's ids, one reads the text."""
    key = "k1 bigint, k2 bigint"
    pieces = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(_id_pieces, f"{key}, first bigint, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digests, f"{key}, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each."""
    trie = build_trie(turns, conversations)
    nothing = hashlib.sha256().hexdigest()
    return trie.nodes.join(end_digests(trie.ends), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
