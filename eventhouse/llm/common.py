"""What the corpus operators share: written intermediate tables and row-wise Arrow steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventhouse.session import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't repeat its work.

    The files outlive any executor, which keeps the cut in the lineage safe.
    """
    return written_to(new_folder(df.sparkSession, name), df)


def written_to(path: str, df: DataFrame) -> DataFrame:
    """:func:`written`, to a new folder that the caller can remove after its last use."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_built: list = []


def built_once(build: Callable, source):
    """``build(source)``, kept by the process until another object is asked for.

    Processes outlive the tasks they run, so only the latest object is kept.
    """
    if not _built or _built[0] is not build or _built[1] is not source:
        _built.clear()
        _built.extend((build, source, build(source)))
    return _built[2]


def map_batches(df: DataFrame, columns: str, work: Callable[[pa.RecordBatch], Iterator[list]]) -> DataFrame:
    """Runs ``work`` on Arrow batches; it yields lists of arrays for the DDL ``columns``."""
    schema = T.StructType.fromDDL(columns)
    target = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for arrays in work(batch):
                yield pa.RecordBatch.from_arrays([a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, f.type)
                                                  for a, f in zip(arrays, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def with_text_columns(df: DataFrame, text: str, columns: str, work: Callable[[pa.Array], list]) -> DataFrame:
    """Every row of ``df`` as struct ``row``, beside ``columns`` that ``work`` computes from whole texts.

    Packing the row keeps its own column names apart from the computed ones.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    schema = T.StructType([packed.schema["row"], *T.StructType.fromDDL(columns)])
    target = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            arrays = [batch.column(0), *work(batch.column(1))]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, f.type)
                                              for a, f in zip(arrays, target, strict=True)], schema=target)

    return packed.mapInArrow(run, schema)
