"""From raw documents to packed training sequences.

Each stage's result is written as Parquet and read as the next one's
documents, so a lost executor or a failed stage costs that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm import decontaminate, line_dedup, packing, simhash, toxicity
from pitchside.session import new_work_dir

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line dedup", line_dedup.line_stage),
    ("near-dedup", simhash.keep_one_per_group),
    ("decontamination", decontaminate.drop_leaks),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents under ``sf_dir`` that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
