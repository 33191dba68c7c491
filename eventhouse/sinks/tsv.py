r"""Headerless tab-separated files that round-trip values exactly and stay splittable.

A row is one line. Inside values a backslash, tab, line break and carriage return are written as
``\\``, ``\t``, ``\n`` and ``\r``, and a null as ``\N``, which no text is written as. Every other
character, quotes included, stands for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
LINE_OPTIONS = {"lineSep": "\n"}


def _escaped(value: Column) -> Column:
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for plain, mark in ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(mark))
    return value


def _unescaped(value: Column) -> Column:
    """What stands between escaped backslashes has no other backslashes than those of marks."""
    def restore(part: Column) -> Column:
        for plain, mark in ESCAPES.items():
            part = F.replace(part, F.lit(mark), F.lit(plain))
        return part

    parts = F.transform(F.split(value, r"\\\\", -1), restore)
    return F.when(F.contains(value, F.lit("\\")), F.array_join(parts, "\\")).otherwise(value)


def tsv_line(columns: list[str]) -> Column:
    """The named columns as one line."""
    return F.concat_ws("\t", *[F.coalesce(_escaped(F.col(f"`{c}`").cast("string")), F.lit(NULL_MARK)) for c in columns])


def tsv_fields(schema: T.StructType, fail_fast: bool = False) -> list[Column]:
    """The columns of ``schema`` from a line in ``value``, by position.

    What is missing or doesn't fit its type becomes null, or with ``fail_fast`` fails the job.
    """
    parts = F.split("value", "\t", -1)
    wrong = F.raise_error(F.concat(F.lit("line does not fit the schema: "), F.substring("value", 1, 200)))
    fields = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, F.lit(i))
        text = F.when(raw != NULL_MARK, _unescaped(raw))
        value = text.try_cast(field.dataType)
        if fail_fast:
            misfit = (F.size(parts) != len(schema.fields)) | (text.isNotNull() & value.isNull())
            value = F.when(misfit, wrong.cast(field.dataType)).otherwise(value)
        fields.append(value.alias(field.name))
    return fields


def write_tsv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df``'s columns as headerless TSV; ``append`` never touches existing files."""
    df.select(tsv_line(df.columns)).write.mode(mode).options(**LINE_OPTIONS).text(path)


def read_tsv(spark: SparkSession, path, schema: T.StructType, fail_fast: bool = False,
             recursive: bool = False) -> DataFrame:
    """Read files written by :func:`write_tsv` with a declared schema."""
    lines = spark.read.options(**LINE_OPTIONS).option("recursiveFileLookup", str(recursive).lower()).text(path)
    return lines.select(*tsv_fields(schema, fail_fast))
