from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventhouse import model, schemas
from eventhouse.operators import cleansing, dimensions as D, joins, quality
from eventhouse.operators.facts import typed_fact_projection
from eventhouse.session import configure
from eventhouse.sources import raw


def test_actor_fallbacks_are_independent(spark):
    rows = spark.createDataFrame(
        [("1", None, "FRA", None, "DEU", "GOV", "BUS", None, "CHR"),
         ("2", "A ", None, "", "DEU", None, None, "R1", "R2")],
        "globaleventid string, actorname string, cntrycd string, actor2name string, actor2countrycode string, "
        "actcd string, actor2type1code string, relcd string, actor2religion1code string")
    got = {r.globaleventid: r for r in cleansing.coalesce_actor_fields(rows).collect()}
    assert (got["1"].actorname, got["1"].cntrycd, got["1"].actcd, got["1"].relcd) == (None, "FRA", "GOV", "CHR")
    assert (got["2"].actorname, got["2"].cntrycd, got["2"].actcd, got["2"].relcd) == ("A ", "DEU", None, "R1")


def test_fill_unknown_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None, "", " ")], "a string, b string, c string")
    assert tuple(cleansing.fill_unknown(df, ["a", "b", "c"]).first()) == ("UNKWN", "", " ")


def test_rename_stops_at_shorter_list(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleansing.rename_columns(df, ["a", "b", "c"], ["x", "y"]).columns == ["x", "y", "c"]


def test_mentions_of_one_event_are_split_over_tasks(spark):
    # Half of all mentions name one event, rows repeat on both sides, and null ids never match.
    events = spark.createDataFrame([("hot", "d1", "x"), ("hot", "d1", "x"), (None, "d1", "z"), ("hot", "d2", "w")]
                                   + [(f"e{i}", "d1", "y") for i in range(2000)],
                                   "globaleventid string, batch_date string, code string")
    hot = spark.range(0, 20000, 1, 8).select(F.lit("hot").alias("globaleventid"), F.lit("d1").alias("batch_date"),
                                            F.sha2(F.col("id").cast("string"), 256).alias("url"))
    rest = spark.range(20000).select(F.concat(F.lit("e"), F.col("id") % 4000), F.lit("d1"), F.lit(None).cast("string"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        pairs = joins.join_event_mentions(events, hot.union(rest)).groupBy("code").agg(F.count("*").alias("n"), F.max("url"))
        assert {r.code: r.n for r in pairs.collect()} == {"x": 40000, "y": 10000}
        assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_lookups_drop_unknown_and_multiply_repeated_codes(spark):
    cols = schemas.CARRIED_FIELDS + [schemas.BATCH_DATE]
    base = {c: "v" for c in cols}
    rows = []
    for ev, act in (("010", "GOV"), ("10", "GOV"), ("020", "UNKWN")):
        r = dict(base, evntcd=ev, actcd=act, cntrycd="FRA", relcd="UNKWN")
        rows.append(tuple(r[c] for c in cols))
    filled = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    lk = {
        "event_class": spark.createDataFrame([("1", "c", "01", "t", "010", "s", "010", "a"),
                                              ("1", "c", "01", "t", "010", "s", "010", "b"),
                                              ("1", "c", "02", "t", "020", "s", "020", "c")],
                                             schemas.EVENT_CLASS_SCHEMA),
        "actor_class": spark.createDataFrame([("GOV", "g", "1", "x")], schemas.ACTOR_CLASS_SCHEMA),
        "location": spark.createDataFrame([("FRA", "Europe", "West", "France")], schemas.LOCATION_SCHEMA),
        "category": spark.createDataFrame([("UNKWN", "u", "u")], schemas.CATEGORY_SCHEMA),
    }
    out = joins.enrich_with_lookups(filled, lk)
    assert out.columns == schemas.STAGING_FIELDS + [schemas.BATCH_DATE]
    got = sorted(r.evntdesc for r in out.collect())
    assert got == ["a", "b"]  # '10' is not '010'; 'UNKWN' actor has no lookup row
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_keys_continue_after_max_in_code_order(spark):
    dim = model.LOCATION
    existing = spark.createDataFrame([(0, "AAA", "c", "r", "n"), (5, "MMM", "c", "r", "n")],
                                     "evntloc_key long, cntrycd string, continent string, region string, cntry string")
    staged = spark.createDataFrame([("ZZZ", "c", "r", "n"), ("MMM", "x", "y", "z"), ("BBB", "c2", "r", "n"),
                                    ("BBB", "c1", "r", "n"), (None, "c", "r", "n")], schemas.LOCATION_SCHEMA)
    new = D.anti_join_new_members(staged, existing, dim)
    keyed = D.assign_surrogate_keys(new, existing, dim).collect()
    assert [(r.evntloc_key, r.cntrycd, r.continent) for r in keyed] == [
        (6, None, "c"), (7, "BBB", "c1"), (8, "BBB", "c2"), (9, "ZZZ", "c")]
    added, whole = D.insert_new_members(staged, existing, dim)
    assert whole.count() == 6 and whole.where("evntloc_key = 5").first().continent == "c"


def test_dense_keys_match_the_window_numbering(spark):
    rows = spark.createDataFrame([(f"C{i % 37:03d}", f"v{i}") for i in range(500)], "code string, v string")
    rows = rows.repartition(7)
    dense = D.dense_keys(rows, ["code", "v"], 10, "k")
    got = sorted((r.k, r.code, r.v) for r in dense.collect())
    want = [(10 + i, c, v) for i, (c, v) in enumerate(sorted((r.code, r.v) for r in rows.collect()))]
    assert got == want


def test_empty_dimension_keys_start_at_zero(spark):
    dim = model.CATEGORY
    empty = spark.createDataFrame([], "evntcat_key long, relcd string, reldesc string, relcat string")
    staged = spark.createDataFrame([("R2", "b", "x"), ("R1", "a", "x")], schemas.CATEGORY_SCHEMA)
    keyed = D.assign_surrogate_keys(staged, empty, dim).collect()
    assert [(r.evntcat_key, r.relcd) for r in keyed] == [(0, "R1"), (1, "R2")]


def test_gates_report_all_failures_then_fail_once(spark):
    ok = spark.createDataFrame([("a", "b")], "x string, y string")
    nulls = spark.createDataFrame([(None, None), ("a", None)], "x string, y string")
    empty = spark.createDataFrame([], "x string, y string")
    checks = [quality.TableCheck("ok", ok, ("x",)), quality.TableCheck("nulls", nulls, ("x", "y")),
              quality.TableCheck("empty", empty, ("x",))]
    report = {(r.table_role, r.column_name): (r.null_count, r.passed)
              for r in quality.null_key_report(checks).collect()}
    assert report == {("ok", "x"): (0, True), ("nulls", "x"): (1, False), ("nulls", "y"): (2, False),
                      ("empty", "x"): (0, True)}
    counts = {r.table_role: (r.row_count, r.passed) for r in quality.non_empty_report(checks).collect()}
    assert counts == {"ok": (1, True), "nulls": (2, True), "empty": (0, False)}
    with pytest.raises(quality.DataQualityError, match="nulls.x.*nulls.y"):
        quality.gate(checks)
    with pytest.raises(quality.DataQualityError, match="empty table: empty"):
        quality.gate([checks[0], checks[2]])


def test_value_checks_run_all_and_name_every_failure(spark):
    one = spark.createDataFrame([(1,)], "n long")
    zero = spark.createDataFrame([(0,)], "n long")
    none = spark.createDataFrame([], "n long")
    report = quality.value_report([quality.ValueCheck("a", one, 0), quality.ValueCheck("b", zero, 0),
                                   quality.ValueCheck("c", none, 0)])
    got = {r.check_name: (r.observed, r.passed) for r in report.collect()}
    assert got == {"a": (1, False), "b": (0, True), "c": (None, False)}
    with pytest.raises(quality.DataQualityError, match="a, c"):
        quality.enforce(report, "check_name")


def test_typed_fact_is_strict_by_default(spark):
    row = {c: "1" for c in schemas.STAGING_FIELDS}
    row.update(day="20250105", goldsteinscale="3.45", nummentions="UNKWN")
    df = spark.createDataFrame([tuple(row[c] for c in schemas.STAGING_FIELDS)], schemas.STAGING_SCHEMA)
    df = df.withColumn(schemas.BATCH_DATE, F.lit("2025-01-05").cast("date"))
    with pytest.raises(Exception):
        typed_fact_projection(df).collect()
    lenient = typed_fact_projection(df, strict=False).first()
    assert lenient.num_mentions is None and lenient.goldstein_scale == __import__("decimal").Decimal("3.5")


def test_events_small_only_on_disk_are_not_broadcast(spark, tmp_path):
    configure(spark)
    path = str(tmp_path / "events")
    rows = spark.range(200000).select(F.col("id").cast("string").alias("globaleventid"), F.lit("d1").alias("batch_date"))
    rows.coalesce(1).write.parquet(path)
    size = sum(f.stat().st_size for f in Path(path).glob("*.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(5 * size))  # the rows take more than that in memory
    try:
        events = spark.read.parquet(path)
        plan = joins.join_event_mentions(events, events.withColumn("url", F.lit("u")))._jdf.queryExecution().executedPlan()
        assert "BroadcastHashJoin" not in plan.toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_an_event_of_a_hundred_megabytes_is_split_over_tasks(spark):
    configure(spark)
    events = spark.range(1000).select(F.col("id").cast("string").alias("globaleventid"), F.lit("d1").alias("batch_date"))
    text = F.concat(*(F.sha2(F.concat(F.lit(str(i)), F.col("id").cast("string")), 512) for i in range(8)))
    most = F.when(F.col("id") > 1000, "7").otherwise(F.col("id").cast("string")).alias("globaleventid")
    mentions = spark.range(0, 160000, 1, 8).select(most, F.lit("d1").alias("batch_date"), text.alias("url"))
    pairs = joins.join_event_mentions(events.hint("merge"), mentions).agg(F.count("*"), F.max("url"))
    assert pairs.collect()[0][0] == 159999  # all but the mention of event 1000
    assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()


def test_batch_dates_of_raw_rows_come_without_parsing_by_a_pattern(spark):
    names = ["20241231234500", "20250101000000", "20250228234500", "20250230000000", "20250301000000"]
    rows = spark.createDataFrame([(n + ".export.csv",) for n in names] + [("20250102000000.export.CSV",)], "source_file string")
    dated = raw.readable_exports(rows, "2025-01-01", "2025-03-01")
    assert sorted(str(r.batch_date) for r in dated.collect()) == ["2025-01-01", "2025-02-28"]
    assert len(raw.readable_exports(rows).collect()) == 4
    plan = dated._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "gettimestamp" not in plan and "yyyymmdd" not in plan
