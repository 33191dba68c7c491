import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventhouse import model, schemas
from eventhouse.operators import quality
from eventhouse.operators.quality import DataQualityError
from eventhouse.plans import reports
from eventhouse.plans import warehouse as W
from eventhouse.plans.staging import RawInputs, staging_rows_by_day
from eventhouse.session import new_folder
from eventhouse.sources.files import MissingDayError
from eventhouse.sources.lookups import LOOKUP_FILES
from eventhouse.sources.raw import RawTables

DAY1 = "20190101000000"
DAY2 = "20190102000000"
DAY3 = "20190103000000"


def event(eid, day, a1, a2, code, score, n, file=DAY1):
    """An export row: actor fields as (name, country, type, religion) for actor 1 and actor 2."""
    row = dict.fromkeys(schemas.EVENT_FIELDS)
    row.update(globaleventid=eid, day=day, month=day[:6], year=day[:4], evntcd=code, goldsteinscale=score,
               nummentions=n)
    row.update(actorname=a1[0], cntrycd=a1[1], actcd=a1[2], relcd=a1[3])
    row.update(actor2name=a2[0], actor2countrycode=a2[1], actor2type1code=a2[2], actor2religion1code=a2[3])
    return tuple(row[f] for f in schemas.EVENT_FIELDS) + (f"{file}.export.csv",)


NONE4 = (None, None, None, None)
EVENTS = [
    event("1", "20190101", ("PARIS", "FRA", "GOV", "CHR"), ("BERLIN", "DEU", "BUS", None), "010", "0.0", "4"),
    event("2", "20190101", NONE4, ("BERLIN", "DEU", "BUS", "CHR"), "190", "-10.0", "2"),
    event("3", "20190101", ("POLICE", None, "GOV", None), NONE4, "010", "1.0", "1"),
    event("4", "20190101", (None, "JPN", None, None), NONE4, "010", "3.4", "1"),
    event("5", "20190101", ("PARIS", "FRA", "GOV", None), NONE4, "010", "5.0", "1"),
    event("6", "20190101", ("NOWHERE", "ZZZ", "GOV", None), NONE4, "010", "5.0", "1"),
    event("7", "20180101", ("PARIS", "FRA", "GOV", None), NONE4, "010", "7.0", "1"),
    event("8", "20190101", ("PARIS", "FRA", "GOV", None), NONE4, "010", "9.0", "1", file="20190101001500.export.CSV"),
]
MENTIONS = [(i, s, u, DAY1) for i, s, u in [("1", "a", "u1"), ("1", "b", "u2"), ("2", "a", None), ("3", "a", "u3"),
                                             ("4", "c", "u4"), ("4", "c", "u4"), ("6", "a", "u6"), ("7", "a", "u7"),
                                             ("99", "a", "u9"), ("8", "a", "u8")]] + [("5", "a", "u5", DAY2)]


def inputs(spark, events=EVENTS, mentions=MENTIONS):
    ex = spark.createDataFrame(events, schemas.strings(schemas.EVENT_FIELDS + ["source_file"]))
    me = spark.createDataFrame(
        [(i, "t1", "t2", "1", s, u, f"{f}.mentions.csv") for i, s, u, f in mentions],
        schemas.strings(schemas.MENTION_FIELDS + ["source_file"]))
    lk = {
        "location": spark.createDataFrame([("FRA", "Europe", "West", "France"), ("DEU", "Europe", "West", "Germany"),
                                           ("JPN", "Asia", "East", "Japan"), ("BRA", "America", "South", "Brazil")],
                                          schemas.LOCATION_SCHEMA),
        "event_class": spark.createDataFrame([("1", "Cooperation", "01", "Statement", "010", "s", "010", "d"),
                                              ("4", "Conflict", "19", "Fight", "190", "s", "190", "d")],
                                             schemas.EVENT_CLASS_SCHEMA),
        "actor_class": spark.createDataFrame([(c, "d", "t", "td") for c in ("BUS", "GOV", "UNKWN")],
                                             schemas.ACTOR_CLASS_SCHEMA),
        "category": spark.createDataFrame([(c, "d", "c") for c in ("CHR", "UNKWN")], schemas.CATEGORY_SCHEMA),
    }
    return RawInputs(ex, me, lk, {})


def load(spark, wh, raw_inputs, start="2019-01-01", end="2019-01-02", **kw):
    return W.load_warehouse_date_range(raw_inputs, wh, dt.date.fromisoformat(start), dt.date.fromisoformat(end),
                                       dt.date(2019, 1, 1), dt.date(2019, 6, 3), **kw)


@pytest.fixture()
def golden(spark):
    wh = W.Warehouse(spark, new_folder(spark, "golden"))
    load(spark, wh, inputs(spark))
    return wh


def snapshot(wh):
    return {name: sorted(map(tuple, wh.read(name).collect()), key=str)
            for name in ["staging", "fact", "location_dim", "actor_class_dim", "event_class_dim", "category_dim",
                         "calendar"]}


def test_golden_staging_fact_and_reports(spark, golden):
    staging = golden.read("staging").collect()
    assert sorted(r.globaleventid for r in staging) == ["1", "1", "2", "4", "4", "7"]
    assert [r.evntname for r in staging if r.globaleventid == "2"] == ["UNKWN"]
    assert {r.actcd for r in staging if r.globaleventid == "4"} == {"UNKWN"}
    dims = golden.dimensions()
    assert [dims[k].count() for k in ("actor_class", "event_class", "location", "category")] == [3, 2, 3, 2]
    assert sorted(r.actcd for r in dims["actor_class"].orderBy("actor_key").collect()) == ["BUS", "GOV", "UNKWN"]
    assert [r.actor_key for r in dims["actor_class"].orderBy("actcd").collect()] == [0, 1, 2]
    fact = golden.read("fact")
    assert sorted(r.globaleventid for r in fact.collect()) == [1, 1, 2, 4, 4]
    star = (fact, dims["location"], dims["event_class"], golden.read("calendar"))
    r1 = {(r.continent, r.avg_goldstein, r.event_count)
          for r in reports.stability_by_continent(*star, 2019, 1).collect()}
    assert r1 == {("Asia", Decimal("3.40"), 2), ("Europe", Decimal("-3.33"), 3)}
    r2 = [tuple(r) for r in reports.event_types_by_country(*star, "Europe").collect()]
    assert r2 == [("France", "Cooperation", "Statement", 2), ("Germany", "Conflict", "Fight", 1)]


def test_members_of_a_day_are_no_combinations(spark):
    # Every combination of three events, two actors, two places and two religions was staged.
    sizes = {"event_class": 3, "actor_class": 2, "location": 2, "category": 2}
    rows = spark.range(1).select(F.lit(dt.date(2019, 1, 1)).alias("batch_date"))
    for role, n in sizes.items():
        members = [tuple(f"{f}{i}" for f in model.DIMENSIONS[role].fields) for i in range(n)]
        rows = rows.crossJoin(spark.createDataFrame(members, schemas.strings(model.DIMENSIONS[role].fields)))
    found = W.members_by_day(rows).collect()
    assert len(found) == 3
    for role, n in sizes.items():
        fields = model.DIMENSIONS[role].fields
        assert {tuple(r[f] for f in fields) for r in found} == {tuple(f"{f}{i}" for f in fields) for i in range(n)}


def test_staging_rows_move_before_they_get_lookup_columns(spark):
    plan = staging_rows_by_day(inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("RebalancePartitions")[0].count("Join Inner") == len(model.LOOKUP_ORDER)


def test_rerun_changes_no_table(spark, golden):
    before = snapshot(golden)
    load(spark, golden, inputs(spark))
    assert snapshot(golden) == before


def test_failed_gate_leaves_fact_untouched(spark, golden):
    before = snapshot(golden)["fact"]
    # A later day whose only event has an unknown country: staging is empty, so the gate fails.
    bad = inputs(spark, EVENTS + [event("9", "20190103", ("X", "ZZZ", "GOV", None), NONE4, "010", "1.0", "1",
                                        file=DAY3)],
                 MENTIONS + [("9", "a", "u", DAY3)])
    with pytest.raises(DataQualityError, match="empty table: staging"):
        load(spark, golden, bad, "2019-01-03", "2019-01-04")
    assert snapshot(golden)["fact"] == before


def test_missing_day_fails_unless_skipped(spark):
    wh = W.Warehouse(spark, new_folder(spark, "missing"))
    with pytest.raises(MissingDayError, match="2019-01-02"):
        load(spark, wh, inputs(spark), "2019-01-01", "2019-01-03")
    assert not wh.exists("staging")
    loaded = load(spark, wh, inputs(spark), "2019-01-01", "2019-01-03", skip_missing=True)
    assert loaded == [dt.date(2019, 1, 1)]
    assert wh.read("fact").count() == 5


def test_reload_leaves_staged_rows_of_other_days(spark):
    wh = W.Warehouse(spark, new_folder(spark, "staged"))
    second = event("9", "20190102", ("PARIS", "FRA", "GOV", None), NONE4, "010", "5.0", "1", file=DAY2)
    both = inputs(spark, [*EVENTS, second], [*MENTIONS, ("9", "a", "u", DAY2)])
    load(spark, wh, both, end="2019-01-03")
    before = sorted(map(str, wh.read("staged_fact").collect()))
    load(spark, wh, both, "2019-01-02", "2019-01-03")
    assert sorted(map(str, wh.read("staged_fact").collect())) == before


def test_late_mentions_are_added_once(spark):
    wh = W.Warehouse(spark, new_folder(spark, "late"))
    # Event 4 is exported again with another score; a mention of the day after finds the later row.
    again = event("4", "20190101", (None, "DEU", None, None), NONE4, "010", "4.4", "1", file=DAY2)
    late = inputs(spark, [*EVENTS, again], [*MENTIONS, ("4", "d", "u4", DAY2), ("4", "d", "u5", DAY3)])
    load(spark, wh, late, end="2019-01-04", skip_missing=True)
    before = [str(r) for r in wh.read("fact").collect()]
    for _ in range(2):
        W.load_late_mentions(late, wh, dt.date(2019, 1, 1), dt.date(2019, 1, 4))
        after = wh.read("fact").collect()
        added = [r for r in after if str(r) not in before]
        assert len(after) == len(before) + 2
        assert sorted((r.globaleventid, str(r.batch_date), str(r.goldstein_scale)) for r in added) == [
            (4, "2019-01-03", "4.4"), (5, "2019-01-02", "5.0")]


def test_tables_by_name_and_checks_as_sql(spark, golden):
    empty = W.Warehouse(spark, new_folder(spark, "empty"))
    empty.name_tables()
    assert spark.table("production.fact").schema.names == W.TABLE_SCHEMAS["fact"].names
    assert spark.sql("SELECT * FROM staging.staged_location").count() == 0
    golden.name_tables()
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM production.fact WHERE batch_date = '2019-01-01'").first()[0] == 5
    checks = [quality.sql_check(spark, name, sql, expected) for name, sql, expected in [
        ("facts", "SELECT count(*) FROM production.fact", 5), ("days", "SELECT count(*) FROM production.calendar", 1),
        ("places", "SELECT count(*) FROM production.location_dim", 0)]]
    with pytest.raises(DataQualityError, match="failed checks: days, places"):
        quality.enforce(quality.value_report(checks), "check_name")


def test_load_from_raw_files(spark, golden):
    raw_inputs, root = inputs(spark), new_folder(spark, "raw").removeprefix("file:")
    for kind, rows in (("exports", raw_inputs.exports), ("mentions", raw_inputs.mentions)):
        os.makedirs(f"{root}/{kind}")
        for row in rows.collect():
            with open(f"{root}/{kind}/{row.source_file}", "a") as file:
                file.write("\t".join(v or "" for v in row[:-1]) + "\n")
    for role, rows in raw_inputs.lookups.items():
        rows.write.json(f"{root}/lookups/{LOOKUP_FILES[role]}")
    files = RawInputs.from_files(spark, f"{root}/exports", f"{root}/mentions", f"{root}/lookups")
    wh = W.Warehouse(spark, new_folder(spark, "from-files"))
    load(spark, wh, files)
    assert snapshot(wh) == snapshot(golden)
    with pytest.raises(MissingDayError, match="2019-01-02"):
        load(spark, wh, files, end="2019-01-03")


def test_weekly_drop_outlet_share_and_late_events(spark):
    calendar = spark.createDataFrame([(20250100 + d, dt.date(2025, 1, d), 2025, 1) for d in range(1, 32)],
                                     "datekey int, date date, calendaryear int, calendarmonth int")
    places = spark.createDataFrame([(1, "FRA"), (2, "DEU")], "evntloc_key long, cntrycd string")
    # France falls by 2 in the weeks of the 13th and of the 20th; Germany's weeks are not adjacent.
    rows = [(1, 6, "5.0"), (1, 12, "3.0"), (1, 13, "2.0"), (1, 20, "0.0"), (2, 6, "5.0"), (2, 20, "1.0")]
    fact = spark.createDataFrame([(k, 20250100 + d, Decimal(s), dt.date(2025, 1, 13)) for k, d, s in rows],
                                 "evntloc_key long, date_key int, goldstein_scale decimal(3,1), batch_date date")
    drops = reports.sharpest_stability_drop_by_country(fact, places, calendar).collect()
    assert [tuple(r) for r in drops] == [("FRA", dt.date(2025, 1, 13), Decimal("4.00"), 2, Decimal("2.00"), 1,
                                          Decimal("-2.00"))]
    assert [tuple(r)[1:] for r in reports.late_event_share(fact).collect()] == [(6, 3, 0.5)]
    named = [(o, f"{DAY1}.mentions.csv") for o in ["A.example", "a.example", "b.example", "c.example"]]
    mentions = spark.createDataFrame(named, "newsource string, source_file string")
    assert tuple(reports.outlet_concentration(mentions, 1).first())[1:] == (4, 2, 0.5)


def test_backfill_equals_union_of_days_and_replay_equals_one_pass(spark, small_dir):
    raw = RawInputs.from_tables(RawTables(spark, small_dir))
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 4)
    whole = W.Warehouse(spark, new_folder(spark, "whole"))
    W.load_staging(raw, whole, start, end)
    daily = W.Warehouse(spark, new_folder(spark, "daily"))
    W.replay_daily_loads(raw, daily, start, end)
    assert snapshot(daily)["staging"] == snapshot(whole)["staging"]
    once = W.Warehouse(spark, new_folder(spark, "once"))
    W.replay_daily_loads_in_one_pass(raw, once, start, end)
    a, b = snapshot(daily), snapshot(once)
    for name in ["fact", "location_dim", "actor_class_dim", "event_class_dim", "category_dim"]:
        assert a[name] == b[name], name
    seed = {tuple(r) for r in RawTables(spark, small_dir).location_dim.collect()}
    assert seed <= set(a["location_dim"])
    keys = [r[0] for r in a["location_dim"]]
    assert len(keys) == len(set(keys))


def test_reload_replaces_only_that_day(spark, golden):
    before = golden.read("fact").where(F.col("globaleventid") != 4).collect()
    fewer = [m for m in MENTIONS if m[0] != "4"]
    W.reload_batch_date(inputs(spark, mentions=fewer), golden, dt.date(2019, 1, 1), dt.date(2019, 1, 1),
                        dt.date(2019, 6, 3))
    after = golden.read("fact").collect()
    assert sorted(map(tuple, after), key=str) == sorted(map(tuple, before), key=str)
    assert golden.read("actor_class_dim").count() == 3


def test_redelivery_that_empties_a_day_stops_the_load(spark, golden):
    fact = sorted(map(str, golden.read("fact").collect()))
    with pytest.raises(DataQualityError, match="empty table: staging"):
        load(spark, golden, inputs(spark, mentions=[("99", "a", "u", DAY1)]))
    assert golden.read("staging").count() == 0
    assert sorted(map(str, golden.read("fact").collect())) == fact


def test_day_left_without_rows_loses_its_facts(spark):
    wh = W.Warehouse(spark, new_folder(spark, "two-days"))
    second = event("9", "20190102", ("PARIS", "FRA", "GOV", None), NONE4, "010", "5.0", "1", file=DAY2)
    load(spark, wh, inputs(spark, [*EVENTS, second], [*MENTIONS, ("9", "a", "u", DAY2)]), end="2019-01-03")
    assert wh.read("fact").where("batch_date = '2019-01-02'").count() == 1
    load(spark, wh, inputs(spark, [*EVENTS, second]), end="2019-01-03")
    assert wh.read("fact").where("batch_date = '2019-01-02'").count() == 0
    assert wh.read("fact").where("batch_date = '2019-01-01'").count() > 0


def test_stopped_seeding_starts_again(spark):
    wh = W.Warehouse(spark, new_folder(spark, "stopped"))
    raw_inputs = inputs(spark)
    raw_inputs.seed_dimensions["location"] = spark.createDataFrame(
        [(40, "BRA", "America", "South", "Brazil")], W.TABLE_SCHEMAS["location_dim"])
    # An unfinished write, made up for the test: a folder with files that no job committed.
    spark.range(1).write.parquet(f"{wh.path('location_dim')}/_temporary/0")
    load(spark, wh, raw_inputs)
    keys = {r.cntrycd: r.evntloc_key for r in wh.read("location_dim").collect()}
    assert keys["BRA"] == 40 and min(k for c, k in keys.items() if c != "BRA") == 41


def test_staging_is_not_sorted_for_its_write(spark):
    plan = staging_rows_by_day(inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan and "Sort" not in plan


def test_tables_are_packed_with_zstd(golden):
    file = golden.read("staging").inputFiles()[0]
    footer = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert footer.row_group(0).column(0).compression == "ZSTD"


def test_joins_give_a_task_no_more_than_a_scan_does(spark):
    share = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == share
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == share
