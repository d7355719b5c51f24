"""Packing by powers of two: no sequence crosses documents or needs padding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.batches import map_texts

CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 400  # their words are in memory together
STRINGS_AT_ONCE = 100  # per call of the tokenizer: its results take far more memory than the ids


@lru_cache(1)  # a Python worker keeps its known words from task to task
def encoder(path: str):
    """A function from texts to their ids, as little-endian unsigned 32-bit bytes.

    A byte-level split never joins a word with the space before the next, so
    texts are cut there and each distinct word is encoded once. Texts in which
    a space stands before other white space, or special tokens, go whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    whole = re.compile("|".join([r" (?:\s|\Z)", *(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())]))
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space
    opens[[k for token, k in vocabulary.items() if token[0] == "\u0120"]] = True
    known: dict[str, bytes] = {}

    def ids(texts: list[str]) -> Iterator[np.ndarray]:
        for k in range(0, len(texts), STRINGS_AT_ONCE):
            yield from [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts[k : k + STRINGS_AT_ONCE], add_special_tokens=False)]

    def learn(words: list[str]) -> None:
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        runs = [new[k : k + 30] for k in range(0, len(new), 30)]
        for run, got in zip(runs, ids([" " + " ".join(r) for r in runs])):
            raw, cuts = got.tobytes(), [*(4 * np.flatnonzero(opens[got])).tolist(), 4 * len(got)]
            known.update((w, raw[a:b]) for w, a, b in zip(run, cuts, cuts[1:]))

    def encode(texts: list[str]) -> list[bytes]:
        odd = [bool(whole.search(t)) for t in texts]
        words = pc.split_pattern(pa.array(["" if o else t for t, o in zip(texts, odd)], pa.large_string()), " ")
        ends = np.asarray(words.offsets)
        distinct = words.flatten().dictionary_encode()
        at = np.asarray(distinct.indices).astype(np.int64)
        names = distinct.dictionary.to_pylist()
        learn(names)
        # A text's first word has no space before it. These words, and odd texts, are entries of their own.
        firsts = ids([t if o else t.partition(" ")[0] for t, o in zip(texts, odd)])
        at[ends[:-1]] = len(names) + np.arange(len(texts))
        entries = [*map(known.__getitem__, names), *(f.tobytes() for f in firsts)]
        table, sizes = np.frombuffer(b"".join(entries), "<u4"), np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        starts, own = np.cumsum(sizes) - sizes, sizes[at]
        done = np.concatenate([[0], np.cumsum(own)])
        out = table[np.repeat(starts[at] - done[:-1], own) + np.arange(done[-1])]
        return [out[a:b].tobytes() for a, b in zip(done[ends[:-1]].tolist(), done[ends[1:]].tolist())]

    return encode


def pack(
    docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", batch_size: int = 256
) -> DataFrame:
    """One row per sequence: doc_id, start (ids of the document before it),
    length (a power of two, at most ``longest``), ids (little-endian unsigned
    32-bit), doc_tokens, batch_id and sequence_id.

    A document is its ids and ``end_id``; it is cut into as many sequences of
    ``longest`` as fit, then into the powers of two that make up the rest.
    Sequences are bucketed by length: a batch holds at most ``batch_size`` of one
    length. Each task fills batches of its own, so the many longest sequences
    never meet in one place; ``write.partitionBy("length")`` keeps lengths apart
    in files too. A null or empty text is one sequence of ``end_id``. Repeated rows
    are packed as often as they stand there. ``sequence_id`` is unique within the
    result.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, batches, filled = TaskContext.get().partitionId() << 33, count(), {}

        def batch_of(size: int) -> int:
            batch, n = filled.get(size, (None, batch_size))
            filled[size] = batch, n = (next(batches), 1) if n == batch_size else (batch, n + 1)
            return task + batch

        def cut(doc_ids, texts):
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                for doc, ids in zip(doc_ids[k : k + TEXTS_AT_ONCE], encode([t or "" for t in texts[k : k + TEXTS_AT_ONCE]])):
                    ids += end
                    start, total = 0, len(ids) // 4
                    while start < total:
                        size = min(longest, 1 << (total - start).bit_length() - 1)
                        yield doc, start, size, ids[4 * start : 4 * (start + size)], total, batch_of(size)
                        start += size

        return cut

    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, batch_id bigint"
    return map_texts(docs, schema, make, id_col, text_col).withColumn("sequence_id", F.monotonically_increasing_id())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark, folder: str) -> DataFrame:
    """Every document's sequences with a checksum of their ids; each piece is a
    sequence of its own, at offset 0."""
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"), "batch_id",
    )


def pack_stage(spark, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, tokenizer_file())
