"""File listing through the cluster's Hadoop file system, and day-file selection.

Raw files are selected by name: one batch date's export files are ``yyyyMMdd``, any six
characters, then exactly ``.export.csv``. Listing goes through Hadoop's ``FileSystem`` so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Files directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isFile())


def matching_files(spark: SparkSession, pattern: str) -> set[str]:
    """Paths that match a glob, found in one call; an absent folder has none."""
    fs, hpath = _fs_and_path(spark, pattern)
    return {str(s.getPath().toString()) for s in fs.globStatus(hpath) or ()}


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_and_path(spark, source)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself."""
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hpath = _fs_and_path(spark, folder)
    fs.mkdirs(hpath)


def days(start, end) -> list[dt.date]:
    """Every date in ``[start, end)``."""
    first = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    stop = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    return [first + dt.timedelta(days=i) for i in range(max((stop - first).days, 0))]


def day_glob(folder: str, day: dt.date, suffix: str) -> str:
    """The glob of one batch date's files: the date, six characters, then the suffix."""
    return f"{folder.rstrip('/')}/{day.strftime('%Y%m%d')}??????{suffix}"


def files_by_day(paths: list[str], suffix: str, rest: str = "[0-9]{6}") -> dict[dt.date, set[str]]:
    """The names of files named by a date, then ``rest`` (a pattern), then the suffix, by that date."""
    found: dict[dt.date, set[str]] = {}
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        match = re.fullmatch(f"([0-9]{{8}}){rest}{re.escape(suffix)}", name)
        if match:
            try:
                found.setdefault(dt.datetime.strptime(match[1], "%Y%m%d").date(), set()).add(name)
            except ValueError:
                pass  # no calendar date, so none of the days to load
    return found


def named_days(paths: list[str], suffix: str, rest: str = "[0-9]{6}") -> set[dt.date]:
    """The batch dates that :func:`files_by_day` finds."""
    return set(files_by_day(paths, suffix, rest))


class MissingDayError(FileNotFoundError):
    """A requested batch date has no matching file."""


def day_globs(spark: SparkSession, folder: str, start, end, suffix: str,
              skip_missing: bool = False) -> list[str]:
    """The per-day globs of ``[start, end)`` that match at least one file.

    A day without a file fails unless ``skip_missing`` is set, in which case it is left out.
    """
    present = named_days(list_files(spark, folder), suffix, rest=".{6}")
    wanted = days(start, end)
    missing = [day for day in wanted if day not in present]
    globs = [day_glob(folder, day, suffix) for day in wanted if day in present]
    if missing and not skip_missing:
        raise MissingDayError(f"no {suffix} file for: " + ", ".join(d.isoformat() for d in missing))
    return globs


def scan_day_files(spark: SparkSession, folder: str, start, end, schema, suffix: str,
                   skip_missing: bool = False, sep: str = "\t") -> DataFrame:
    """Rows of the selected days' files, with ``source_file`` and ``batch_date`` from the name.

    All days are read in one scan (one list of globs), so a backfill is a single plan.
    """
    globs = day_globs(spark, folder, start, end, suffix, skip_missing)
    if not globs:
        return spark.createDataFrame([], schema).withColumns({
            schemas.SOURCE_FILE: F.lit(None).cast("string"),
            schemas.BATCH_DATE: F.lit(None).cast("date")})
    rows = (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "PERMISSIVE").csv(globs))
    name = F.col("_metadata.file_name")
    return rows.withColumns({
        schemas.SOURCE_FILE: name,
        schemas.BATCH_DATE: F.to_date(F.substring(name, 1, 8), "yyyyMMdd"),
    })
