"""Runnable jobs over a folder of input tables: one function per job, taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``event_exports``, ``event_mentions``,
the four code lookups and ``location_dim``). Jobs that load the warehouse write it under
the session's checkpoint folder; report jobs read the warehouse that the full-range load
leaves, building it once per application and input folder. Jobs on staging alone build only that.

Parameters default to the shipped data's spans: batch dates 2025-01-01 up to 2025-03-01,
a calendar from 2025-01-01 to 2025-06-03, the daily job's sample day 2025-01-20, the
reports' month January 2025 and continent ``Europe``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import model, schemas
from eventhouse.operators import cleansing, dimensions, joins, quality
from eventhouse.operators.facts import typed_fact_projection
from eventhouse.plans import diagnostics, reports, trends
from eventhouse.plans import warehouse as W
from eventhouse.plans.staging import RawInputs, filled_rows, staging_rows
from eventhouse.session import configure, new_folder
from eventhouse.sinks import tables as table_sinks
from eventhouse.sinks.tsv import read_tsv, write_tsv
from eventhouse.sources import raw
from eventhouse.sources.files import days

SAMPLE_DAY = dt.date(2025, 1, 20)
REPORT_YEAR, REPORT_MONTH = 2025, 1
REPORT_CONTINENT = "Europe"
PERIOD_A, PERIOD_B = (2025, 1), (2025, 2)
NEW_PLACES_FROM = dt.date(2025, 2, 1)
REACH_PERIODS = [(dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (dt.date(2025, 1, 18), dt.date(2025, 2, 14)),
                 (dt.date(2025, 1, 1), dt.date(2025, 2, 28))]

_staged: dict = {}
_loaded: set = set()


def inputs_of(spark: SparkSession, tables_dir: str) -> RawInputs:
    return RawInputs.from_tables(raw.RawTables(spark, tables_dir))


def staged_warehouse(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    """The warehouse with staging of the full range at least, built once per application."""
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _staged:
        configure(spark)
        wh = W.Warehouse(spark, new_folder(spark, "warehouse"))
        _staged[key] = (wh.root, *W.write_staging(inputs_of(spark, tables_dir), wh, W.DEFAULT_START, W.DEFAULT_END))
    return W.Warehouse(spark, _staged[key][0])


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    """The warehouse after the full-range load of ``tables_dir``, built once per application."""
    key = (spark.sparkContext.applicationId, tables_dir)
    wh = staged_warehouse(spark, tables_dir)
    if key not in _loaded:
        W.load_stars(inputs_of(spark, tables_dir), wh, *_staged[key][1:])
        _loaded.add(key)
    return wh


def _star(spark, tables_dir):
    wh = loaded_warehouse(spark, tables_dir)
    dims = wh.dimensions()
    return wh.read("fact"), dims["location"], dims["event_class"], wh.read("calendar")


# ---- staging and loads ------------------------------------------------------------------

def build_staging(spark: SparkSession, tables_dir: str, year: int = SAMPLE_DAY.year,
                  month: int = SAMPLE_DAY.month, day: int = SAMPLE_DAY.day) -> DataFrame:
    """The daily staging job: one batch date's staging partition, written and read back."""
    configure(spark)
    d = dt.date(year, month, day)
    wh = W.Warehouse(spark, new_folder(spark, "staging-day"))
    W.load_staging(inputs_of(spark, tables_dir), wh, d, d + dt.timedelta(days=1))
    return wh.read_dates("staging", [d])


def backfill_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging for every batch date of the range, in one plan and one partitioned write."""
    return staged_warehouse(spark, tables_dir).read("staging")


def typed_fact_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staging fact of all staging rows."""
    return typed_fact_projection(staged_warehouse(spark, tables_dir).read("staging"))


def build_staging_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staged fact, as the gated staged-star load wrote it."""
    return loaded_warehouse(spark, tables_dir).read("staged_fact")


def build_production_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production fact after dimensions and calendar were extended and gated."""
    return loaded_warehouse(spark, tables_dir).read("fact")


def load_warehouse_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load for the range; returns the production fact."""
    return loaded_warehouse(spark, tables_dir).read("fact")


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension after the daily schedule: one load per batch date, in order."""
    configure(spark)
    wh = W.Warehouse(spark, new_folder(spark, "replay"))
    W.replay_daily_loads(inputs_of(spark, tables_dir), wh)
    return wh.read("location_dim")


def load_late_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production fact of a load of its own, with the mentions that came days after their event."""
    configure(spark)
    inputs, wh = inputs_of(spark, tables_dir), W.Warehouse(spark, new_folder(spark, "late-mentions"))
    W.load_warehouse_date_range(inputs, wh)
    W.load_late_mentions(inputs, wh)
    return wh.read("fact")


def reset_and_reload_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point all table names at new, empty tables and load the period without any earlier dimension.

    Files of the tables that had the names before are left to whoever owns them.
    """
    configure(spark)
    inputs, wh = inputs_of(spark, tables_dir), W.Warehouse(spark, new_folder(spark, "warehouse"))
    inputs.seed_dimensions = {}
    wh.name_tables()
    W.load_warehouse_date_range(inputs, wh)
    wh.name_tables()
    return spark.table("production.fact")


EVENTS_BY_RELIGION_AND_CLASS = """
SELECT c.relcat, e.envtclsdesc, COUNT(DISTINCT f.globaleventid) AS events, SUM(f.evnt_cnt) AS event_count
FROM production.fact f
JOIN production.category_dim c ON f.evntcat_key = c.evntcat_key
JOIN production.event_class_dim e ON f.evntcls_key = e.evntcls_key
GROUP BY c.relcat, e.envtclsdesc"""


def query_warehouse_by_name(spark: SparkSession, tables_dir: str,
                            sql: str = EVENTS_BY_RELIGION_AND_CLASS) -> DataFrame:
    """Rows of any SQL text over the warehouse's tables by name."""
    loaded_warehouse(spark, tables_dir).name_tables()
    return spark.sql(sql)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and lost per stage and batch date."""
    wh = loaded_warehouse(spark, tables_dir)
    return diagnostics.load_reconciliation(inputs_of(spark, tables_dir), wh.read("staging"),
                                           wh.read("fact"), W.DEFAULT_START, W.DEFAULT_END)


# ---- cleansing and joins ----------------------------------------------------------------

def coalesce_actor_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleansing.coalesce_actor_fields(raw.RawTables(spark, tables_dir).exports)
    return rows.select("globaleventid", "source_file", "cntrycd", "actorname", "actcd", "relcd")


def drop_null_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleansing.drop_null_country(cleansing.coalesce_actor_fields(raw.RawTables(spark, tables_dir).exports))
    return rows.select("globaleventid", "source_file", "cntrycd")


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return filled_rows(inputs_of(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.rename_columns(raw.RawTables(spark, tables_dir).country_codes,
                                    ["cntrycd", "continent", "region"], ["country_code", "continent_name"])


def join_event_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw same-day pairs, no cleaning, with both rows' file names."""
    configure(spark)
    t = raw.RawTables(spark, tables_dir)
    events = raw.readable_exports(t.exports).select(
        "globaleventid", schemas.BATCH_DATE, F.col("source_file").alias("export_file"))
    mentions = raw.readable_mentions(t.mentions).select(
        "globaleventid", schemas.BATCH_DATE, F.col("source_file").alias("mention_file"), "newsource", "evntname")
    return joins.join_event_mentions(events, mentions).select(
        "globaleventid", schemas.BATCH_DATE, "export_file", "mention_file", "newsource", "evntname")


def enrich_with_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return staging_rows(inputs_of(spark, tables_dir))


def resolve_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    return joins.resolve_surrogate_keys(typed_fact_projection(wh.read("staging")), wh.dimensions())


def resolve_date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    keyed = joins.resolve_surrogate_keys(typed_fact_projection(wh.read("staging")), wh.dimensions())
    return joins.resolve_date_key(keyed, wh.read("calendar"))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.star_rows(*_star(spark, tables_dir))


# ---- dimensions -------------------------------------------------------------------------

def _staged_locations(spark, tables_dir):
    staging = staged_warehouse(spark, tables_dir).read("staging")
    return dimensions.distinct_dimension_members(staging, model.LOCATION)


def distinct_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = staged_warehouse(spark, tables_dir).read("staging")
    return dimensions.distinct_dimension_members(staging, model.EVENT_CLASS)


def anti_join_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.anti_join_new_members(_staged_locations(spark, tables_dir),
                                            raw.RawTables(spark, tables_dir).location_dim, model.LOCATION)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    existing = raw.RawTables(spark, tables_dir).location_dim
    new = dimensions.anti_join_new_members(_staged_locations(spark, tables_dir), existing, model.LOCATION)
    return dimensions.assign_surrogate_keys(new, existing, model.LOCATION)


def insert_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    existing = raw.RawTables(spark, tables_dir).location_dim
    _, dim = dimensions.insert_new_members(_staged_locations(spark, tables_dir), existing, model.LOCATION)
    return dim


def dimension_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.dimension_attribute_drift(_staged_locations(spark, tables_dir),
                                                 raw.RawTables(spark, tables_dir).location_dim)


# ---- data quality -----------------------------------------------------------------------

def _all_table_checks(wh: W.Warehouse) -> list:
    staging = quality.TableCheck("staging", wh.read("staging"), ("relcd", "cntrycd", "actcd", "evntcd"))
    return [staging, *W.staged_table_checks(wh), *W.production_table_checks(wh)]


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every gated key column of the loaded warehouse."""
    return quality.null_key_report(_all_table_checks(loaded_warehouse(spark, tables_dir)))


def check_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every gated table of the loaded warehouse."""
    return quality.non_empty_report(_all_table_checks(loaded_warehouse(spark, tables_dir)))


def warehouse_value_checks(wh: W.Warehouse) -> list:
    """Scalar checks of a loaded warehouse, each expected to be 0."""
    staging = wh.read("staging")
    dims = wh.dimensions()
    fact = wh.read("fact")
    any_null_code = (F.col("relcd").isNull() | F.col("cntrycd").isNull()
                     | F.col("actcd").isNull() | F.col("evntcd").isNull())

    def duplicate_codes(dim: DataFrame, code: str) -> DataFrame:
        return dim.groupBy(code).count().where(F.col("count") > 1).agg(F.count(F.lit(1)))

    # Every key is looked up in its dimension in one pass over the fact.
    flagged, flags = fact, []
    lookups = [(d.key, dims[d.role].select(d.key)) for d in model.FACT_KEY_ORDER]
    lookups.append(("date_key", wh.read("calendar").select(F.col("datekey").alias("date_key"))))
    for key, members in lookups:
        flag = f"_has_{key}"
        flagged = flagged.join(members.distinct().withColumn(flag, F.lit(True)), [key], "left")
        flags.append(F.col(flag).isNull())
    unresolved = flagged.agg(F.count_if(reduce(lambda a, b: a | b, flags)))
    return [
        quality.ValueCheck("staging_null_codes", staging.agg(F.count_if(any_null_code)), 0),
        quality.ValueCheck("event_class_duplicate_codes", duplicate_codes(dims["event_class"], "evntcd"), 0),
        quality.ValueCheck("location_duplicate_codes", duplicate_codes(dims["location"], "cntrycd"), 0),
        quality.ValueCheck("fact_unresolved_keys", unresolved, 0),
        quality.ValueCheck("fact_rows_minus_evnt_cnt", fact.agg(
            F.count(F.lit(1)) - F.coalesce(F.sum("evnt_cnt"), F.lit(0))), 0),
    ]


def check_expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar checks of the loaded warehouse with their observed and expected values."""
    return quality.value_report(warehouse_value_checks(loaded_warehouse(spark, tables_dir)))


def require_expected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of :func:`check_expected_value`, but the job fails once, naming every failed check."""
    return quality.enforce(check_expected_value(spark, tables_dir), "check_name")


# ---- reports ----------------------------------------------------------------------------

def stability_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stability_by_continent(*_star(spark, tables_dir), REPORT_YEAR, REPORT_MONTH)


def event_types_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_types_by_country(*_star(spark, tables_dir), REPORT_CONTINENT)


def event_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_counts_by_period(*_star(spark, tables_dir))


def compare_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.compare_stability(*_star(spark, tables_dir), PERIOD_A, PERIOD_B)


def dominant_event_class_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dominant_event_class_by_country(*_star(spark, tables_dir))


def event_weighted_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_weighted_stability(*_star(spark, tables_dir))


def daily_stability_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_stability_trend(*_star(spark, tables_dir))


def stability_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stability_by_region_month(*_star(spark, tables_dir))


def stability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report for every month at once: average score and rows per month and continent."""
    return reports.stability_by_month(*_star(spark, tables_dir))


def stability_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, location, _, calendar = _star(spark, tables_dir)
    return reports.stability_by_country_month(fact, location, calendar)


def actor_type_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, location, _, calendar = _star(spark, tables_dir)
    actors = loaded_warehouse(spark, tables_dir).read("actor_class_dim")
    return reports.actor_type_stability(fact, actors, location, calendar, REPORT_YEAR, REPORT_MONTH)


def late_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_event_share(loaded_warehouse(spark, tables_dir).read("fact"))


def sharpest_stability_drop_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, location, _, calendar = _star(spark, tables_dir)
    return reports.sharpest_stability_drop_by_country(fact, location, calendar)


def outlet_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outlet_concentration(raw.RawTables(spark, tables_dir).mentions)


def approx_score_quantiles_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, location, _, calendar = _star(spark, tables_dir)
    return reports.approx_score_quantiles_by_continent(fact, location, calendar)


def top_covered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_covered_events(loaded_warehouse(spark, tables_dir).read("fact"))


def approx_distinct_sources_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.approx_distinct_sources_by_country(staged_warehouse(spark, tables_dir).read("staging"))


# ---- trends -----------------------------------------------------------------------------

def _placed_star(spark, tables_dir):
    fact, location, _, calendar = _star(spark, tables_dir)
    return fact, location, calendar


def event_counts_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.event_counts_by_level(*_placed_star(spark, tables_dir))


def rolling_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_stability(*_placed_star(spark, tables_dir))


def stability_by_place_at_the_time(spark: SparkSession, tables_dir: str,
                                   valid_from: dt.date = NEW_PLACES_FROM) -> DataFrame:
    """Record the current country lookup as valid from a day on, then report each month by the places of its time."""
    wh = loaded_warehouse(spark, tables_dir)
    trends.record_locations(wh, raw.RawTables(spark, tables_dir).country_codes, valid_from)
    return trends.stability_by_place_at_the_time(wh.read("fact"), trends.location_history(wh), wh.read("calendar"))


def coverage_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return trends.coverage_bursts(raw.RawTables(spark, tables_dir).mentions)


def outlet_reach_by_period(spark: SparkSession, tables_dir: str, periods: list = REACH_PERIODS) -> DataFrame:
    """Summarise every day's mentions once, then answer overlapping periods from the summaries."""
    wh = loaded_warehouse(spark, tables_dir)
    trends.summarise_outlet_days(wh, raw.RawTables(spark, tables_dir).mentions, days(W.DEFAULT_START, W.DEFAULT_END))
    return trends.outlet_reach_by_period(wh, periods)


def coverage_by_outlet_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.coverage_by_outlet_origin(staged_warehouse(spark, tables_dir).read("staging"),
                                            raw.read_table(spark, tables_dir, "news_outlets"))


def relations_between_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    tables = raw.RawTables(spark, tables_dir)
    return trends.relations_between_countries(tables.exports, tables.country_codes)


# ---- diagnostics ------------------------------------------------------------------------

def unmatched_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return diagnostics.unmatched_mentions(inputs_of(spark, tables_dir))


def duplicate_mention_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return diagnostics.duplicate_mention_rows(inputs_of(spark, tables_dir))


def unmatched_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return diagnostics.unmatched_code_report(inputs_of(spark, tables_dir))


# ---- sinks ------------------------------------------------------------------------------

def sink_tsv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append two days of staging to one TSV folder and read the folder back."""
    configure(spark)
    inputs = inputs_of(spark, tables_dir)
    folder = new_folder(spark, "staging-tsv")
    for d in (SAMPLE_DAY, SAMPLE_DAY + dt.timedelta(days=1)):
        rows = staging_rows(inputs, d, d + dt.timedelta(days=1)).select(*schemas.STAGING_FIELDS)
        write_tsv(rows, folder, mode="append")
    return read_tsv(spark, folder, schemas.STAGING_SCHEMA)


def sink_tsv_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export January's fact, then the full fact over it in overwrite mode; read it back typed."""
    fact = loaded_warehouse(spark, tables_dir).read("fact")
    folder = new_folder(spark, "fact-tsv")
    january = fact.where(F.col(schemas.BATCH_DATE) < F.lit("2025-02-01").cast("date"))
    write_tsv(january.select(*schemas.FACT_FIELDS), folder, mode="overwrite")
    write_tsv(fact.select(*schemas.FACT_FIELDS), folder, mode="overwrite")
    return read_tsv(spark, folder, schemas.FACT_SCHEMA)


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging as Parquet partitioned by year and month, replaced and read back."""
    staging = staged_warehouse(spark, tables_dir).read("staging")
    folder = new_folder(spark, "staging-by-month")
    table_sinks.write_partitioned_parquet(staging, folder, ["year", "month"])
    back = table_sinks.read_partitioned_parquet(spark, folder, W.TABLE_SCHEMAS["staging"])
    return back.select(*schemas.STAGING_FIELDS, schemas.BATCH_DATE)
