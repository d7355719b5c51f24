"""Running a plain function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from pitchside.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_AT_ONCE = 2000  # Spark's batches have 10,000 rows; their texts and results need not be in memory together
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that stored() wrote


def map_texts(
    docs: DataFrame,
    schema: str,
    make: Callable[[], Callable[[list, list], Iterator[tuple]]],
    id_col: str = "doc_id",
    text_col: str = "text",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of ``schema`` from the function that ``make`` returns once per task.

    That function gets the batch's ids, its whole texts and the ``extra``
    columns as lists, and yields tuples. Nulls arrive as None. Other columns
    of ``docs`` never leave the scan.
    """
    target = _parse_datatype_string(schema)
    assert isinstance(target, StructType)
    arrow = to_arrow_schema(target)

    def run(batches):
        work = make()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = list(work(*(c.to_pylist() for c in batch.columns)))
            columns = list(zip(*rows)) if rows else [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    picked = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate((id_col, text_col, *extra))]
    return docs.select(*picked).mapInArrow(run, target)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Its shuffle files go as soon as it is written: nothing reads them again.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` returned and nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` as generator output: Spark then neither repeats
    a costly expression per use nor copies it into filters that it pushes down."""
    for name, value in columns.items():
        df = df.select("*", F.explode(F.array(value)).alias(name))
    return df
