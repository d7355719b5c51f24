"""Result tables that streams keep as small changes.

A micro-batch writes only its changed rows, to a folder of its own; a replayed
batch writes the same folder again. The table that readers see is a view: for each
key, the newest row. Folding, run when it suits, writes these rows as a new base,
so that readers need only the batches after it. The view moves to the base in one
step and shows the same rows before, during and after. Changes stay on disk as the
table's history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sinks import versions
from pitchside.sinks.tables import quote


@dataclass(frozen=True)
class ChangeLog:
    """Changes below ``root`` of rows with ``schema``, shown as view ``table``.

    ``keys`` name a row; nulls equal each other. Where a batch changes a row more
    than once, the greatest ``order`` column is the newest."""

    root: str
    table: str
    keys: tuple[str, ...]
    schema: T.StructType
    order: str | None = None

    def start(self, spark: SparkSession) -> ChangeLog:
        """Create the view over no rows, unless it is there."""
        if not spark.catalog.tableExists(self.table):
            self.write(spark.createDataFrame([], self.schema), -1)
            self._show(spark)
        return self

    def write(self, changes: DataFrame, batch_id: int) -> None:
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        changes.select(columns).write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")

    def history(self, spark: SparkSession) -> DataFrame:
        """Every change ever written."""
        return spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{self.root}/changes").drop("batch")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of each key, as of batch ``before`` if given."""
        return spark.sql(self._newest(spark, before))

    def fold(self, spark: SparkSession) -> None:
        """Write the current rows as the new base. The last batch stays out of it,
        since a stopped stream would replay that one."""
        last = spark.read.parquet(f"{self.root}/changes").agg(F.max("batch")).first()[0]
        if last is None or last < 1:
            return
        rows = spark.sql(self._newest(spark, last, keep_batch=True))
        versions.publish(spark, f"{self.root}/base", lambda path: rows.write.parquet(f"{path}/folded={last - 1}"))
        self._show(spark)

    def _show(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {quote(self.table)} AS {self._newest(spark)}")

    def _newest(self, spark: SparkSession, before: int | None = None, keep_batch: bool = False) -> str:
        columns = ", ".join(quote(f.name) for f in self.schema.fields)
        base, after = versions.current(spark, f"{self.root}/base"), -2
        rows = ""
        if base:
            after = spark.read.parquet(base).agg(F.max("folded")).first()[0]
            rows = f" UNION ALL SELECT {columns}, batch FROM parquet.`{base}`"
        until = "" if before is None else f" AND batch < {before}"
        rows = f"SELECT {columns}, batch FROM parquet.`{self.root}/changes` WHERE batch > {after}{until}{rows}"
        newest = f"batch DESC{f', {quote(self.order)} DESC' if self.order else ''}"
        keys = ", ".join(map(quote, self.keys))
        return f"SELECT {columns}{', batch' * keep_batch} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {newest}) AS _place FROM ({rows})) WHERE _place = 1"
