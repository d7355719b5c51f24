"""Loading rejected rows whose numbers are only written differently.

Rows move from the quarantine table to the club statistics table exactly once.
The load's id is derived from the quarantine's current version. Rows are appended
first and then leave the quarantine, whose version thereby changes. A run that
stops in between is repeated under the same id: what it appended is removed and
appended anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import coerce, records
from pitchside.plans.loading import forget_loads
from pitchside.schema import CANONICAL_NAMES, TARGET_VALUE_COLUMNS
from pitchside.session import new_work_dir
from pitchside.sinks.tables import append_to_table, replace_table, table_location

WHOLE_NUMBERS = ("ID", "MATCHES_PLAYED", "WON", "DRAWN", "LOST")
PERCENTAGES = ("POSSESSION", "PASSING_ACCURACY")


def plain_whole_number(text: str) -> Column:
    """``12.0`` as ``12``."""
    return F.regexp_replace(text, r"(?<=[0-9])\.0+\z", "")


def plain_percentage(text: str) -> Column:
    """``50,5%`` as ``50.5``."""
    bare = F.regexp_replace(text, r"(?<=[0-9])%\z", "")
    return F.regexp_replace(bare, r"\A([+-]?[0-9]+),([0-9]+)\z", "$1.$2")


def repaired_rows(quarantine: DataFrame, content: DataFrame) -> DataFrame:
    """Quarantined records that convert once their numbers are written plainly."""
    objects = quarantine.select("object_key").distinct()
    small = records.is_small(objects)
    layouts = records.file_layouts(content, objects, small)
    # The kept text has lost its carriage return; mapping removes one.
    rows = quarantine.select("object_key", "record_no", F.concat("raw_text", F.lit("\r")).alias("text"))
    mapped = records.map_columns(rows.join(F.broadcast(layouts) if small else layouts, "object_key"))
    plain = {c: plain_whole_number(c) for c in WHOLE_NUMBERS} | {c: plain_percentage(c) for c in PERCENTAGES}
    typed = coerce.coerce_to_target(mapped.select("object_key", "record_no", *[plain.get(c, F.col(c)).alias(c) for c in CANONICAL_NAMES]))
    return coerce.skip_bad_rows(typed)[0].drop("error")


def salvage_rejected_rows(spark: SparkSession, quarantine: str, content: DataFrame, target: str) -> DataFrame:
    """Move the repairable rows of table ``quarantine`` to table ``target`` and return them."""
    held = spark.table(quarantine)
    staging = new_work_dir(spark, "salvage")
    repaired_rows(held, content).write.parquet(staging)
    staged = spark.read.parquet(staging)
    load_id = int.from_bytes(hashlib.sha256(table_location(spark, quarantine).encode()).digest()[:7])
    forget_loads(spark, target, spark.createDataFrame([(load_id,)], "load_id bigint"))
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    append_to_table(staged.select(*TARGET_VALUE_COLUMNS, F.lit(load_id).alias("load_id"), now.alias("loaded_at")), target)
    replace_table(spark, quarantine, held.join(staged.select("object_key", "record_no"), ["object_key", "record_no"], "left_anti").select(held.columns))
    return staged
