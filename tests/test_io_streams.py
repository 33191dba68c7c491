import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.session import new_folder
from eventhouse.sinks import tables as T
from eventhouse.sinks.tsv import read_tsv, write_tsv
from eventhouse.sources import files, lookups, tsv
from eventhouse.streaming import ingest, reports as stream_reports, staging as stream_staging

# Made-up values that stress the text format: spaces, quotes, tabs, empty strings, nulls.
ODD = [(" lead", "trail ", 'say "hi"', "a\tb", "", None), ("\\N?", "x", None, "", " ", '"'),
       ("\\N", "a\nb\r\n", "\\", "\\n\\\\t", "\\\n", None), (None, "", "", "", "", "")]
SCHEMA = "a string, b string, c string, d string, e string, f string"


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_tsv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    folder = new_folder(spark, "tsv")
    write_tsv(df, folder, "append")
    write_tsv(df, folder, "append")
    back = read_tsv(spark, folder, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(ODD * 2, key=str)


def test_bulk_load_is_all_or_nothing(spark):
    good = new_folder(spark, "good")
    write_tsv(spark.createDataFrame([("1", "2")], "a string, b string"), f"{good}/day=1")
    table = new_folder(spark, "table")
    spark.createDataFrame([], "a string, b string").write.parquet(table)
    schema = spark.createDataFrame([], "a string, b string").schema
    T.bulk_load_tsv(spark, good, table, schema)
    assert spark.read.parquet(table).count() == 1
    bad = new_folder(spark, "bad")
    os.makedirs(_local(bad))
    with open(os.path.join(_local(bad), "x.tsv"), "w") as f:
        f.write("3\t4\n5\t6\t7\t8\n")  # the second line has too many fields
    with pytest.raises(Exception):
        T.bulk_load_tsv(spark, bad, table, schema)
    assert spark.read.parquet(table).count() == 1


def test_partitioned_parquet_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("x", "2025", "01"), ("y", "2024", "12")], "v string, year string, month string")
    folder = new_folder(spark, "pq")
    T.write_partitioned_parquet(df, folder, ["year", "month"])
    T.write_partitioned_parquet(df, folder, ["year", "month"])
    back = T.read_partitioned_parquet(spark, folder, df.schema).collect()
    assert sorted(map(tuple, back)) == [("x", "2025", "01"), ("y", "2024", "12")]
    assert sorted(os.listdir(os.path.join(_local(folder), "year=2025"))) == ["month=01"]


def test_partitioned_parquet_moves_no_row(spark):
    folder = new_folder(spark, "pq")
    month = F.when(F.col("id") % 2 == 0, "01").otherwise("02").alias("month")
    T.write_partitioned_parquet(spark.range(0, 300, 1, 3).select("id", month), folder, ["month"])
    files_of = [[f for f in os.listdir(f"{_local(folder)}/month={m}") if f.startswith("part-")] for m in ("01", "02")]
    assert [len(names) for names in files_of] == [3, 3]  # each of the three tasks wrote its own rows


def test_table_append_fills_unnamed_columns_with_null(spark):
    folder = new_folder(spark, "target")
    spark.createDataFrame([(0, "A")], "k long, code string").write.parquet(folder)
    T.table_append(spark, spark.createDataFrame([("B", "ignored")], "code string, other string"), folder, ["code"])
    assert sorted(map(tuple, spark.read.parquet(folder).collect()), key=str) == [(0, "A"), (None, "B")]


def test_lookup_json_by_name_with_missing_field_and_malformed_line(spark):
    folder = new_folder(spark, "json")
    os.makedirs(_local(folder))
    with open(os.path.join(_local(folder), "eventcat.json"), "w") as f:
        f.write('{"relcat": "c", "relcd": "R1", "reldesc": "d"}\n{"relcd": "R2"}\nnot json\n')
    rows = lookups.scan_lookup_json(spark, f"{folder}/eventcat.json", schemas.CATEGORY_SCHEMA).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("R1", "d", "c"), ("R2", None, None), (None, None, None)],
                                                       key=str)


def test_day_files_are_case_sensitive_and_missing_days_fail(spark):
    folder = new_folder(spark, "raw")
    os.makedirs(_local(folder))
    line = "\t".join(["7"] + ["010"] * 33) + "\textra\n"
    for name in ("20250101000000.export.csv", "20250101001500.export.CSV", "20250102000000.export.csv"):
        with open(os.path.join(_local(folder), name), "w") as f:
            f.write(line)
    rows = files.scan_day_files(spark, folder, "2025-01-01", "2025-01-03", schemas.EVENT_SCHEMA, ".export.csv")
    got = sorted((r.source_file, r.batch_date, r.evntcd) for r in rows.collect())
    assert got == [("20250101000000.export.csv", dt.date(2025, 1, 1), "010"),
                   ("20250102000000.export.csv", dt.date(2025, 1, 2), "010")]
    with pytest.raises(files.MissingDayError):
        files.scan_day_files(spark, folder, "2025-01-01", "2025-01-04", schemas.EVENT_SCHEMA, ".export.csv")
    scanned = tsv.scan_events_tsv(spark, f"{folder}/2025010200*.export.csv").first()
    assert scanned.numarticles == "010" and scanned.source_file == "20250102000000.export.csv"


def _staging_rows(spark, tag, n):
    return spark.createDataFrame([tuple(f"{tag}{i}" if c == "globaleventid" else " v " for c in schemas.STAGING_FIELDS)
                                  for i in range(n)], schemas.STAGING_SCHEMA)


def test_streamed_pairs_are_completed_by_their_second_half(spark):
    columns = "globaleventid string, batch_date string, arrival long"
    events = spark.createDataFrame([("a", "d1", 0), ("b", "d1", 1), ("a", "d2", 1)], columns)
    mentions = spark.createDataFrame([("a", "d1", 0), ("a", "d1", 1), ("b", "d1", 0), ("b", "d1", 2)], columns)

    def pairs(batch_id):
        found = stream_staging.completed_pairs(events, mentions, batch_id)
        return sorted((r.globaleventid, r.arrival) for r in found.collect())

    assert [pairs(i) for i in range(3)] == [[("a", 0)], [("a", 1), ("b", 0)], [("b", 2)]]


def test_ingest_loads_each_file_once_across_restarts(spark):
    landing, table, ckpt = new_folder(spark, "landing"), new_folder(spark, "table"), new_folder(spark, "ckpt")
    write_tsv(_staging_rows(spark, "a", 3).coalesce(1), f"{landing}-tmp1", "overwrite")
    os.makedirs(_local(landing))
    src = [p for p in os.listdir(_local(f"{landing}-tmp1")) if p.startswith("part-")][0]
    os.rename(os.path.join(_local(f"{landing}-tmp1"), src), os.path.join(_local(landing), "20250101.tsv"))
    ingest.ingest_staged_files(spark, landing, table, ckpt)
    ingest.ingest_staged_files(spark, landing, table, ckpt)
    # A file rewritten under an already loaded path is not loaded again.
    with open(os.path.join(_local(landing), "20250101.tsv"), "a") as f:
        f.write("\t".join(["z"] * 28) + "\n")
    write_tsv(_staging_rows(spark, "b", 2).coalesce(1), f"{landing}-tmp2", "overwrite")
    src = [p for p in os.listdir(_local(f"{landing}-tmp2")) if p.startswith("part-")][0]
    os.rename(os.path.join(_local(f"{landing}-tmp2"), src), os.path.join(_local(landing), "20250102.tsv"))
    ingest.ingest_staged_files(spark, landing, table, ckpt)
    rows = spark.read.parquet(table).collect()
    assert sorted((r.globaleventid, str(r.batch_date)) for r in rows) == [
        ("a0", "2025-01-01"), ("a1", "2025-01-01"), ("a2", "2025-01-01"), ("b0", "2025-01-02"), ("b1", "2025-01-02")]
    assert {r.day for r in rows} == {" v "}


def test_running_outlet_counts_survive_restart(spark):
    landing, out, ckpt = new_folder(spark, "me"), new_folder(spark, "out"), new_folder(spark, "ckpt")
    cols = schemas.MENTION_FIELDS + ["source_file"]

    def land(rows, name):
        df = spark.createDataFrame([(i, "t", "t", "1", s, u, f) for i, s, u, f in rows], schemas.strings(cols))
        df.coalesce(1).write.parquet(f"{landing}/{name}")

    first = [("1", "A.example", "u1", "20250101000000.mentions.csv"), ("1", "a.example", "u1",
             "20250101000000.mentions.csv"), ("2", "a.example", None, "20250101001500.mentions.csv"),
             ("3", "b.example", "u3", "20250101000000.MENTIONS.csv")]
    land(first, "p1")
    stream_reports.run_mention_counts_by_source(spark, f"{landing}/p1", out, ckpt)
    land([("4", "a.example", "u4", "20250101003000.mentions.csv"), ("5", "a.example", "u1",
          "20250102000000.mentions.csv")], "p2")
    for f in [f for f in os.listdir(_local(f"{landing}/p2")) if f.startswith("part-")]:
        os.rename(os.path.join(_local(f"{landing}/p2"), f), os.path.join(_local(f"{landing}/p1"), "2-" + f))
    stream_reports.run_mention_counts_by_source(spark, f"{landing}/p1", out, ckpt)
    stream_reports.run_mention_counts_by_source(spark, f"{landing}/p1", out, ckpt)
    got = sorted((str(r.batch_date), r.outlet, r.mention_rows, r.articles)
                 for r in stream_reports.mention_counts_by_source(spark, out).collect())
    assert got == [("2025-01-01", "a.example", 4, 2), ("2025-01-02", "a.example", 1, 1)]


def test_replayed_and_late_batches_leave_exact_outlet_counts(spark):
    out = new_folder(spark, "out")
    day, later = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    batch = lambda rows: spark.createDataFrame(rows, "batch_date date, outlet string, evntname string")
    write = stream_reports.recount_touched_days(out)
    first = batch([(later, "a.example", "u1"), (later, None, "u1"), (later, None, None)])
    late = batch([(day, "a.example", "u1"), (later, "a.example", "u1"), (later, "a.example", "u2")])
    for rows, batch_id in ((first, 0), (first, 0), (late, 1), (late, 1), (batch([]), 2)):
        write(rows, batch_id)
    got = set(map(tuple, stream_reports.mention_counts_by_source(spark, out).collect()))
    assert got == {(day, "a.example", 1, 1), (later, "a.example", 3, 2), (later, None, 2, 1)}


def test_a_task_reads_few_packed_rows(spark, tmp_path):
    """Packed files grow many times in memory, so one task doesn't get several files of 6 MB each."""
    spark.range(0, 2_400_000, 1, 3).select(F.rand(1).alias("value")).write.parquet(f"{tmp_path}/packed")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # not dealt out to idle cores, as with many more files
    try:
        assert spark.read.parquet(f"{tmp_path}/packed").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
