"""Reports over time with rows worked out by hand, and loads that stop and go on. All rows are made up for the tests."""

import datetime as dt
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventhouse import model, schemas
from eventhouse.operators.quality import DataQualityError
from eventhouse.plans import trends
from eventhouse.plans import warehouse as W
from eventhouse.plans.staging import staging_rows
from eventhouse.session import new_folder
from eventhouse.sinks.tables import table_replace
from eventhouse.streaming.staging import run_staging_stream

from test_warehouse import DAY1, DAY2, DAY3, EVENTS, MENTIONS, NONE4, event, inputs, load, snapshot

D = dt.date


def star(spark, rows):
    """A fact with (country key, event, date, score, rows), three countries and a calendar of early 2025."""
    fact = spark.createDataFrame([(k, e, int(d.strftime("%Y%m%d")), Decimal(s), 1) for k, e, d, s, n in rows for _ in range(n)],
                                 "evntloc_key long, globaleventid int, date_key int, goldstein_scale decimal(3,1), evnt_cnt int")
    places = spark.createDataFrame([(1, "FRA", "Europe", "West", "France"), (2, "DEU", "Europe", "West", "Germany"),
                                    (3, "JPN", "Asia", "East", "Japan")], W.TABLE_SCHEMAS["location_dim"])
    return fact, places, W.generate_calendar(spark, D(2025, 1, 1), D(2025, 6, 1))


def test_counts_agree_between_levels(spark):
    rows = [(1, 1, D(2025, 1, 1), "1.0", 3), (2, 1, D(2025, 1, 1), "1.0", 1), (1, 2, D(2025, 1, 9), "1.0", 2),
            (3, 3, D(2025, 2, 1), "1.0", 1)]
    found = {tuple(r)[:6]: tuple(r)[6:] for r in trends.event_counts_by_level(*star(spark, rows)).collect()}
    assert found["year", D(2025, 1, 1), "world", None, None, None] == (7, 3)
    assert found["month", D(2025, 1, 1), "continent", "Europe", None, None] == (6, 2)
    assert found["day", D(2025, 1, 1), "region", "Europe", "West", None] == (4, 1)
    assert found["day", D(2025, 1, 1), "country", "Europe", "West", "FRA"] == (3, 1)
    assert len({key[0::2][:2] for key in found}) == 12
    assert all(sum(v[0] for k, v in found.items() if (k[0], k[2]) == level) == 7 for level in {(k[0], k[2]) for k in found})


def test_rolling_means_count_days_without_rows(spark):
    rows = [(1, 1, D(2025, 1, 1), "1.0", 1), (1, 2, D(2025, 1, 7), "2.0", 2), (1, 3, D(2025, 1, 16), "-1.0", 1)]
    found = {r.date.day: tuple(r)[2:] for r in trends.rolling_stability(*star(spark, rows)).collect()}
    mean = Decimal
    assert len(found) == 16
    assert found[1] == (mean("1.00"), 1, mean("1.00"), 1)
    assert found[7] == (mean("1.67"), 3, mean("1.67"), 3)
    assert found[8] == (mean("2.00"), 2, mean("1.67"), 3)
    assert found[14] == (None, 0, mean("1.67"), 3)
    assert found[16] == (mean("-1.00"), 1, mean("1.00"), 4)


def test_events_stay_where_their_country_was(spark):
    wh = W.Warehouse(spark, new_folder(spark, "places"))
    rows = [(1, 1, D(2025, 1, 31), "1.0", 1), (1, 2, D(2025, 2, 1), "2.0", 1), (1, 3, D(2025, 3, 1), "3.0", 1),
            (2, 4, D(2025, 3, 1), "4.0", 1)]
    fact, places, calendar = star(spark, rows)
    wh.replace("location_dim", places)
    for day, region in ((D(2025, 2, 1), "Centre"), (D(2025, 2, 1), "Centre"), (D(2025, 3, 1), "South")):
        delivery = spark.createDataFrame([("FRA", "Europe", region, "France"), ("DEU", "Europe", "West", "Germany"),
                                          ("NEW", "Europe", "West", "Newland")], schemas.LOCATION_SCHEMA)
        trends.record_locations(wh, delivery, day)
    spans = trends.location_history(wh).where("cntrycd = 'FRA'").orderBy("valid_from").collect()
    assert [(r.region, r.valid_to) for r in spans] == [("West", D(2025, 1, 31)), ("Centre", D(2025, 2, 28)), ("South", None)]
    assert trends.location_history(wh).count() == 5
    found = trends.stability_by_place_at_the_time(fact, trends.location_history(wh), calendar).collect()
    assert {(r.calendarmonth, r.region, str(r.avg_goldstein), r.event_count) for r in found} == {
        (1, "West", "1.00", 1), (2, "Centre", "2.00", 1), (3, "South", "3.00", 1), (3, "West", "4.00", 1)}


def mention_files(spark, rows):
    return spark.createDataFrame([(e, o, f"{time}.mentions.csv") for e, o, time in rows],
                                 "globaleventid string, newsource string, source_file string")


def test_bursts_end_after_more_than_the_gap(spark):
    rows = [("1", "a", "20250101180000"), ("1", "A", "20250101180000"), ("1", "b", "20250102000000"),
            ("1", "b", "20250102061500"), ("2", "a", "20250102000000"), ("1", "a", "20250102996000")]
    found = trends.coverage_bursts(mention_files(spark, rows)).select(
        "globaleventid", F.date_format("burst_start", "dd HH:mm"), F.date_format("burst_end", "dd HH:mm"), "mention_rows",
        "outlets").collect()
    assert {tuple(r) for r in found} == {("1", "01 18:00", "02 00:00", 3, 2), ("1", "02 06:15", "02 06:15", 1, 1),
                                         ("2", "02 00:00", "02 00:00", 1, 1)}


def test_outlet_reach_comes_from_stored_days(spark):
    wh = W.Warehouse(spark, new_folder(spark, "reach"))
    days = [D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3)]
    rows = [(str(e), "Big.example" if e % 2 else "big.example", f"2025010{day}000000") for day in (1, 2, 3)
            for e in range(day * 2000, day * 2000 + 4000)] + [("1", "small.example", "20250102000000")] * 2
    trends.summarise_outlet_days(wh, mention_files(spark, rows), days)
    periods = [(days[0], days[2]), (days[1], days[1])]
    found = {(r.period_start.day, r.outlet): (r.mention_rows, r.approx_events)
             for r in trends.outlet_reach_by_period(wh, periods).collect()}
    assert {k: v[0] for k, v in found.items()} == {(1, "big.example"): 12000, (2, "big.example"): 4000,
                                                  (1, "small.example"): 2, (2, "small.example"): 2}
    for key, exact in {(1, "big.example"): 8000, (2, "big.example"): 4000, (2, "small.example"): 1}.items():
        assert abs(found[key][1] - exact) <= 0.05 * exact
    trends.summarise_outlet_days(wh, mention_files(spark, [("1", "other.example", "20250102000000")]), [days[1]])
    assert {r.outlet: r.mention_rows for r in trends.outlet_reach_by_period(wh, periods[:1]).collect()} == {
        "big.example": 8000, "other.example": 1}


# ---- loads ------------------------------------------------------------------------------

SECOND_DAY = event("9", "20190102", ("PARIS", "DEU", "GOV", None), NONE4, "190", "5.0", "1", file=DAY2)
THIRD_DAY = event("10", "20190103", ("RIO", "BRA", "BUS", None), NONE4, "010", "5.0", "1", file=DAY3)


def test_stopped_schedule_goes_on_with_the_same_keys(spark, monkeypatch):
    three = inputs(spark, [*EVENTS, SECOND_DAY, THIRD_DAY], [*MENTIONS, ("9", "a", "u", DAY2), ("10", "a", "u", DAY3)])
    span = (D(2019, 1, 1), D(2019, 1, 4), D(2019, 1, 1), D(2019, 6, 3))
    whole, stopped = (W.Warehouse(spark, new_folder(spark, n)) for n in ("whole", "stopped"))
    assert len(W.replay_daily_loads(three, whole, *span)) == 3
    one_day = W.load_production_star

    def stop_on_second_day(wh, seeds, batch_dates, *calendar):
        if batch_dates == [D(2019, 1, 2)]:
            W.extend_dimensions(wh, seeds, wh.read_dates("staged_members", batch_dates))
            raise KeyboardInterrupt
        one_day(wh, seeds, batch_dates, *calendar)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(W, "load_production_star", stop_on_second_day)
        W.replay_daily_loads(three, stopped, *span)
    assert {r.batch_date for r in stopped.read("fact").collect()} == {D(2019, 1, 1)}
    assert W.replay_daily_loads(three, stopped, *span) == [D(2019, 1, 2), D(2019, 1, 3)]
    assert snapshot(stopped) == snapshot(whole)
    assert W.replay_daily_loads(three, stopped, *span) == []
    nowhere = event("9", "20190102", ("X", "ZZZ", "GOV", None), NONE4, "010", "5.0", "1", file=DAY2)
    gap = inputs(spark, [*EVENTS, nowhere, THIRD_DAY], [*MENTIONS, ("9", "a", "u", DAY2), ("10", "a", "u", DAY3)])
    wh = W.Warehouse(spark, new_folder(spark, "gap"))
    with pytest.raises(DataQualityError, match="2019-01-02"):
        W.replay_daily_loads(gap, wh, *span)
    assert {r.batch_date for r in wh.read("fact").collect()} == {D(2019, 1, 1)}


def test_schedule_writes_the_facts_of_several_days_side_by_side(spark, monkeypatch):
    two = inputs(spark, [*EVENTS, SECOND_DAY], [*MENTIONS, ("9", "a", "u", DAY2)])
    together, replace_dates = threading.Barrier(2, timeout=60), W.Warehouse.replace_dates

    def wait_for_the_other_day(wh, name, *args, **kw):
        if name == "daily_fact":
            together.wait()
        replace_dates(wh, name, *args, **kw)

    monkeypatch.setattr(W.Warehouse, "replace_dates", wait_for_the_other_day)
    wh = W.Warehouse(spark, new_folder(spark, "together"))
    W.replay_daily_loads(two, wh, D(2019, 1, 1), D(2019, 1, 3), D(2019, 1, 1), D(2019, 6, 3))
    assert {r.batch_date for r in wh.read("fact").collect()} == {D(2019, 1, 1), D(2019, 1, 2)}


def test_reloads_keep_late_rows_and_all_staged_members(spark):
    wh = W.Warehouse(spark, new_folder(spark, "kept"))
    both = inputs(spark, [*EVENTS, SECOND_DAY], [*MENTIONS, ("9", "a", "u", DAY2)])
    load(spark, wh, both, end="2019-01-03")
    W.load_late_mentions(both, wh, D(2019, 1, 2), D(2019, 1, 3), exported_since=D(2019, 1, 1))
    before = sorted(map(str, wh.read("fact").collect()))
    members = {d.role: wh.read(f"staged_{d.role}").count() for d in model.FACT_KEY_ORDER}
    assert members["location"] == 3 and any("u5" in row for row in before)
    load(spark, wh, both, "2019-01-02", "2019-01-03")
    assert sorted(map(str, wh.read("fact").collect())) == before
    assert {d.role: wh.read(f"staged_{d.role}").count() for d in model.FACT_KEY_ORDER} == members


def test_replaced_table_is_whole_at_any_moment(spark):
    name, folders = "replaced_places", [new_folder(spark, "places") for _ in range(4)]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (id LONG) USING parquet LOCATION '{folders[0]}'")
    table_replace(spark.range(3), name, folders[1])
    with pytest.raises(Exception, match="stopped"):
        table_replace(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
                                            .cast("long").alias("id")), name, folders[2])
    assert spark.table(name).count() == 3
    table_replace(spark.table(name).where("id > 0"), name, folders[3])
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_staging_stream_takes_files_in_any_order(spark):
    raw_inputs = inputs(spark, [*EVENTS, SECOND_DAY], [*MENTIONS, ("9", "a", "u", DAY2), ("9", "b", "v", DAY2)])
    exports, mentions, table, store, checkpoint = (new_folder(spark, n) for n in ("ex", "me", "staging", "arrived", "ckpt"))
    odd = F.pmod(F.xxhash64("globaleventid", "source_file"), F.lit(2)) == 1
    spark.createDataFrame([], raw_inputs.exports.schema).write.parquet(exports)
    for part in (~odd, odd):
        raw_inputs.mentions.where(part).write.mode("append").parquet(mentions)
        run_staging_stream(spark, exports, mentions, raw_inputs.lookups, table, store, checkpoint, max_files_per_trigger=2)
        raw_inputs.exports.where(part).write.mode("append").parquet(exports)
    for _ in range(2):
        run_staging_stream(spark, exports, mentions, raw_inputs.lookups, table, store, checkpoint, max_files_per_trigger=1)
    expected = staging_rows(raw_inputs, D(2019, 1, 1), D(2019, 1, 3))
    found = spark.read.schema(W.TABLE_SCHEMAS["staging"]).parquet(table).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
