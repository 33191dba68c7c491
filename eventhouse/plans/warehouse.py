"""The warehouse: staging, the staged star and the production star as Parquet tables.

Every table lives in its own folder under one root. Staging, the staged fact and the
fact are partitioned by ``batch_date``; a load replaces only the partitions of the dates
it covers, so re-running a range, or resuming after a stop, leaves the tables as one
uninterrupted run would. Dimensions are insert-only and written before the fact, and
the fact is written only after every gate has passed.

Two tables read under one name are stored in parts, so that each load replaces only its own. The staged
dimensions are the distinct members of all days in ``staged_members``. The fact is the daily loads' rows and
those of mentions that came days later, ``late_fact``.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse import model, schemas
from eventhouse.operators import dimensions as D
from eventhouse.operators import joins
from eventhouse.operators.facts import generate_calendar, typed_fact_projection
from eventhouse.operators.quality import (CountedWrite, DataQualityError, TableCheck, TableProfile, profiles_of,
                                          require_good)
from eventhouse.plans.staging import RawInputs, check_days, late_staging_rows, staging_rows_by_day
from eventhouse.sources.files import days, matching_files, path_exists

BD = T.StructField(schemas.BATCH_DATE, T.DateType())


def _with_batch_date(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [BD])


def _dim_schema(dim: model.Dimension) -> T.StructType:
    return T.StructType([T.StructField(dim.key, T.LongType())]
                        + [T.StructField(f, T.StringType()) for f in dim.fields])


TABLE_SCHEMAS = {
    "staging": _with_batch_date(schemas.STAGING_SCHEMA),
    "staged_fact": _with_batch_date(schemas.STAGED_FACT_SCHEMA),
    "fact": _with_batch_date(schemas.FACT_SCHEMA),
    "calendar": schemas.CALENDAR_SCHEMA,
}
for _d in model.FACT_KEY_ORDER:
    TABLE_SCHEMAS[f"staged_{_d.role}"] = schemas.strings(list(_d.fields))
    TABLE_SCHEMAS[f"{_d.role}_dim"] = _dim_schema(_d)

LOOKUP_COLUMNS = [column for dim in model.FACT_KEY_ORDER for column in dim.fields]
CODES = tuple(dim.code for dim in model.FACT_KEY_ORDER)
TABLE_SCHEMAS["staged_members"] = _with_batch_date(schemas.strings(LOOKUP_COLUMNS))
TABLE_SCHEMAS["late_staging"] = TABLE_SCHEMAS["staging"]
TABLE_SCHEMAS["daily_fact"] = TABLE_SCHEMAS["late_fact"] = TABLE_SCHEMAS["fact"]
TABLE_SCHEMAS["journal"] = T.StructType([BD, T.StructField("stage", T.StringType())])
TABLE_SCHEMAS["location_versions"] = T.StructType([*_dim_schema(model.LOCATION), T.StructField("valid_from", T.DateType())])
TABLE_SCHEMAS["outlet_days"] = T.StructType([
    T.StructField("outlet", T.StringType()), T.StructField("mention_rows", T.LongType()),
    T.StructField("events", T.BinaryType()), BD])

TABLE_SCHEMAS["loaded_files"] = T.StructType([T.StructField("file", T.StringType()), BD])
TABLE_SCHEMAS["summarised"] = T.StructType([BD, T.StructField("version", T.StringType())])
TABLE_SCHEMAS["report_summary"] = T.StructType([
    T.StructField("date", T.DateType()),
    *schemas.strings(["continent", "region", "cntrycd", "cntry", "envtclsdesc", "evnttypdesc"]).fields,
    T.StructField("score_sum", T.DecimalType(13, 1)), T.StructField("event_count", T.LongType())])
TABLE_SCHEMAS["summary_parts"] = _with_batch_date(TABLE_SCHEMAS["report_summary"])

#: The partitioned tables, each by the column in the names of its folders.
PARTITIONED = dict.fromkeys(("staging", "staged_members", "staged_fact", "late_staging", "daily_fact", "late_fact",
                             "outlet_days", "summary_parts"), schemas.BATCH_DATE) | {"report_summary": "date"}

# The stored tables by the namespace under which SQL text names them; views give the tables made of parts.
NAMESPACES = {
    "staging": ["staging", "staged_members", "staged_fact", "late_staging"],
    "production": [*(f"{d.role}_dim" for d in model.FACT_KEY_ORDER), "calendar", "daily_fact", "late_fact", "journal",
                   "report_summary"],
}
VIEWS = {f"staging.staged_{d.role}": f"SELECT DISTINCT {', '.join(d.fields)} FROM staging.staged_members"
         for d in model.FACT_KEY_ORDER} | {
    "production.fact": "SELECT * FROM production.daily_fact UNION ALL SELECT * FROM production.late_fact"}

# Default spans of the shipped data: two months of batch dates, a calendar to early June.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 3, 1)
CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2025, 6, 3)


class Warehouse:
    """Table folders under ``root``; reads of absent tables return an empty typed frame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def seeded(self, name: str) -> bool:
        """Whether a whole-table write was committed; a stopped one leaves a folder without the mark."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        if name == "fact":
            daily = self.read("daily_fact")
            return daily.unionByName(self.read("late_fact")) if self.exists("late_fact") else daily
        for dim in model.FACT_KEY_ORDER:
            if name == f"staged_{dim.role}":
                return D.distinct_dimension_members(self.read("staged_members"), dim)
        schema = TABLE_SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def read_dates(self, name: str, batch_dates) -> DataFrame:
        """Only the given batch dates' partitions (pruned at the file listing)."""
        return self.read(name).where(F.col(schemas.BATCH_DATE).isin(list(batch_dates)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if name in PARTITIONED:
            df = df.hint("rebalance", PARTITIONED[name])
            writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
                .partitionBy(PARTITIONED[name])
        writer.parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, dealt: bool = False) -> None:
        """Replace only the partitions present in ``df``.

        Rows are rebalanced on the partition column first, so each date is written by a
        few right-sized tasks instead of every task writing a sliver of every date. ``dealt`` rows lie like that
        already, as those read from a table with the same partitions do, and are not moved again. Fact files are
        sorted by event date, so that reports on a month skip most of their row groups. Other rows are not
        sorted, since that holds all rows of a task in memory.
        """
        day = PARTITIONED[name]
        rows = df if dealt else df.hint("rebalance", day)
        if "date_key" in df.columns:
            rows = rows.sortWithinPartitions(day, "date_key")
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(day).parquet(self.path(name)))

    def date_files(self, name: str, batch_dates) -> dict:
        """The files of each date's partition, listed together."""
        found = {str(day): set() for day in batch_dates}
        folders = ",".join(f"{PARTITIONED[name]}={day}" for day in found)
        for file in matching_files(self.spark, f"{self.path(name)}/{{{folders}}}/*"):
            found[file.rsplit("/", 2)[-2].split("=")[1]].add(file)
        return found

    def replace_dates(self, name: str, df: DataFrame, batch_dates, dealt: bool = False) -> None:
        """Make ``df`` all there is of ``batch_dates``, also where it has no rows for a date."""
        before = self.date_files(name, batch_dates)
        self.overwrite_partitions(name, df, dealt)
        if not any(before.values()):
            return
        after = self.date_files(name, batch_dates)
        for day, files in before.items():
            if files & after[day]:
                # The date got no rows and kept its files; a static overwrite leaves its folder without any.
                empty = self.spark.createDataFrame([], TABLE_SCHEMAS[name]).drop(PARTITIONED[name])
                empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                    f"{self.path(name)}/{PARTITIONED[name]}={day}")

    def name_tables(self) -> None:
        """Let SQL text reach the tables as ``staging.X`` and ``production.X``, also those still empty.

        The names stay in the session's catalog; with a shared metastore, later sessions have them too. Names
        of an earlier warehouse then mean this one, whose files stay as they are.
        """
        for namespace, names in NAMESPACES.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/_{namespace}'")
            for name in names:
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)
                parts = f"PARTITIONED BY ({PARTITIONED[name]})" if name in PARTITIONED else ""
                self.spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
                self.spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet {parts} "
                               f"LOCATION '{self.path(name)}'")
        for name, query in VIEWS.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def dimensions(self) -> dict[str, DataFrame]:
        return {d.role: self.read(f"{d.role}_dim") for d in model.FACT_KEY_ORDER}


def write_staging(inputs: RawInputs, wh: Warehouse, start, end, skip_missing: bool = False,
                  checked_days: list | None = None) -> tuple[list, TableProfile]:
    """Write staging partitions for every batch date of ``[start, end)``; return the dates and the rows' counts.

    A day without export or mention files fails the run before anything is written,
    unless ``skip_missing`` is set. ``checked_days`` passes days already checked, and only those are written.
    """
    loaded = checked_days if checked_days is not None else check_days(inputs, start, end, skip_missing)
    rows = staging_rows_by_day(inputs, start, end)
    if skip_missing or checked_days is not None:
        rows = rows.where(F.col(schemas.BATCH_DATE).isin(loaded))
    counted = CountedWrite("staging", rows, CODES)
    wh.replace_dates("staging", counted.rows, loaded, dealt=True)
    return loaded, counted.profile(wh.read_dates("staging", loaded))


def load_staging(inputs: RawInputs, wh: Warehouse, start, end, skip_missing: bool = False) -> list:
    """:func:`write_staging` alone, without any gate; return the dates."""
    return write_staging(inputs, wh, start, end, skip_missing)[0]


def staged_table_checks(wh: Warehouse) -> list[TableCheck]:
    checks = [TableCheck(f"staged_{d.role}", wh.read(f"staged_{d.role}"), (d.code,))
              for d in model.FACT_KEY_ORDER]
    return checks + [TableCheck("staged_fact", wh.read("staged_fact"), ("globaleventid",))]


def members_by_day(staging: DataFrame) -> DataFrame:
    """Each day's members of all four dimensions, side by side in as many rows as the longest list has.

    The members of a row have nothing to do with each other: their combinations would be nearly as many as the
    staging rows. Shorter lists start again from their first member, so no member is missing or made up.
    """
    lists = staging.groupBy(schemas.BATCH_DATE).agg(
        *(F.collect_set(F.struct(*dim.fields)).alias(dim.role) for dim in model.FACT_KEY_ORDER))
    longest = F.greatest(*(F.size(dim.role) for dim in model.FACT_KEY_ORDER))

    def row(i):
        members = [(dim, F.get(dim.role, i % F.size(dim.role))) for dim in model.FACT_KEY_ORDER]
        return F.struct(*(member[field].alias(field) for dim, member in members for field in dim.fields))

    return lists.select(F.inline(F.transform(F.sequence(F.lit(0), longest - 1), row)), schemas.BATCH_DATE)


def load_staging_star(wh: Warehouse, batch_dates, staging_profile: TableProfile | None = None) -> None:
    """Gate staging, derive the staged dimensions' members and the typed staged fact of ``batch_dates``, gate them.

    Members and facts of other dates stay, so the staged dimensions always cover all of staging.
    """
    staging = wh.read_dates("staging", batch_dates)
    require_good([staging_profile] if staging_profile else profiles_of([TableCheck("staging", staging, CODES)]))
    members = CountedWrite("staged_members", members_by_day(staging), CODES)
    wh.replace_dates("staged_members", members.rows, batch_dates)
    fact = CountedWrite("staged_fact", typed_fact_projection(staging), ("globaleventid",))
    wh.replace_dates("staged_fact", fact.rows, batch_dates, dealt=True)
    require_good([members.profile(wh.read_dates("staged_members", batch_dates)),
                  fact.profile(wh.read_dates("staged_fact", batch_dates))])


def production_table_checks(wh: Warehouse) -> list[TableCheck]:
    checks = [TableCheck(f"{d.role}_dim", wh.read(f"{d.role}_dim"), (d.code,))
              for d in model.FACT_KEY_ORDER]
    return checks + [TableCheck("calendar", wh.read("calendar"), ("datekey",))]


def starting_dimension(wh: Warehouse, dim: model.Dimension, seeds: dict[str, DataFrame]) -> DataFrame:
    """The dimension as stored; one that doesn't exist yet starts from its seed, or empty."""
    name = f"{dim.role}_dim"
    seed = None if wh.seeded(name) else seeds.get(dim.role)
    if seed is None:
        return wh.read(name) if wh.seeded(name) else wh.spark.createDataFrame([], TABLE_SCHEMAS[name])
    return seed.select(*(F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields))


def extend_dimensions(wh: Warehouse, seeds: dict[str, DataFrame], members: DataFrame) -> None:
    """Insert-only load of the four dimensions from rows with all lookup columns, behind their gates.

    One job counts what is new and finds the largest keys. Then only dimensions that grow are written, side by
    side: by appending, or whole when they are new.
    """
    pairs = {}
    for dim in model.FACT_KEY_ORDER:
        existing = starting_dimension(wh, dim, seeds)
        pairs[dim.role] = (existing, D.anti_join_new_members(D.distinct_dimension_members(members, dim), existing, dim))
    growth = D.measure_growth(pairs, model.DIMENSIONS)
    require_good([TableProfile(f"{role}_dim", g.members + g.new, {model.DIMENSIONS[role].code: g.nulls})
                  for role, g in growth.items()])

    def write(role: str) -> None:
        (existing, new), dim, g, name = pairs[role], model.DIMENSIONS[role], growth[role], f"{role}_dim"
        keyed = D.number_rows_from(new, g.new, dim.order, g.max_key + 1, dim.key).select(*dim.columns)
        if not wh.seeded(name):
            wh.replace(name, existing.unionByName(keyed))
        elif g.new:
            wh.append(name, keyed)

    with ThreadPoolExecutor(len(pairs)) as pool:
        for done in [pool.submit(inheritable_thread_target(wh.spark)(write), role) for role in pairs]:
            done.result()


def load_calendar_if_empty(wh: Warehouse, start, end) -> bool:
    """Fill the calendar only when it has no rows, gate it, and return whether it was filled."""
    [profile] = profiles_of([TableCheck("calendar", wh.read("calendar"), ("datekey",))])
    if profile.rows:
        require_good([profile])
        return False
    calendar = CountedWrite("calendar", generate_calendar(wh.spark, start, end), ("datekey",))
    wh.replace("calendar", calendar.rows)
    require_good([calendar.profile(wh.read("calendar"))])
    return True


def keyed_fact(wh: Warehouse, staged_fact: DataFrame) -> DataFrame:
    """Staged fact rows keyed by the dimensions as written, dropping dates outside the calendar."""
    keyed = joins.resolve_surrogate_keys(staged_fact, wh.dimensions())
    return joins.resolve_date_key(keyed, wh.read("calendar"))


def load_production_star(wh: Warehouse, seeds: dict[str, DataFrame], batch_dates,
                         calendar_start=CALENDAR_START, calendar_end=CALENDAR_END,
                         start_write: Callable | None = None) -> None:
    """Extend dimensions, fill the calendar, gate them, then replace the fact rows of ``batch_dates``.

    ``start_write`` gets the writing of the fact as a function, to run it beside what follows.
    """
    extend_dimensions(wh, seeds, wh.read_dates("staged_members", batch_dates))
    load_calendar_if_empty(wh, calendar_start, calendar_end)
    fact = keyed_fact(wh, wh.read_dates("staged_fact", batch_dates))

    def write() -> None:
        wh.replace_dates("daily_fact", fact, batch_dates, dealt=True)

    if start_write:
        start_write(write)
    else:
        write()


def load_warehouse_date_range(inputs: RawInputs, wh: Warehouse, start=DEFAULT_START, end=DEFAULT_END,
                              calendar_start=CALENDAR_START, calendar_end=CALENDAR_END,
                              skip_missing: bool = False) -> list:
    """Raw files to staging, the staged star and the production star, each behind its gates.

    If a gate fails the run stops and the fact keeps its previous contents. Running the
    same range again changes no table.
    """
    loaded, profile = write_staging(inputs, wh, start, end, skip_missing)
    if loaded:
        load_stars(inputs, wh, loaded, profile, calendar_start, calendar_end)
    return loaded


def load_stars(inputs: RawInputs, wh: Warehouse, loaded: list, profile: TableProfile,
               calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> None:
    """The staged and the production star of the days that :func:`write_staging` has written."""
    load_staging_star(wh, loaded, profile)
    load_production_star(wh, inputs.seed_dimensions, loaded, calendar_start, calendar_end)


STAGED, LOADED = "staged", "loaded"

#: So many days' facts are written side by side, as one day alone keeps only a few cores busy.
FACTS_AT_ONCE = 4


def _note(wh: Warehouse, batch_dates: list, stage: str) -> None:
    noted = F.explode(F.array(*map(F.lit, batch_dates))).alias(schemas.BATCH_DATE)
    wh.append("journal", wh.spark.range(1, numPartitions=1).select(noted, F.lit(stage).alias("stage")))


def replay_daily_loads(inputs: RawInputs, wh: Warehouse, start=DEFAULT_START, end=DEFAULT_END,
                       calendar_start=CALENDAR_START, calendar_end=CALENDAR_END,
                       skip_missing: bool = False) -> list:
    """The daily schedule: one production load per batch date, in date order; return the dates loaded now.

    Dimensions grow day by day, so a member's key follows the day its code first reached staging. A journal
    keeps the finished days. After a stop, the days before it are complete, and the next run goes on with the
    first unfinished day and gives the same keys. Staging has nothing to carry from day to day, so all waiting
    days are staged together. Nor has the fact: a day's rows are written while the next days' dimensions grow, and
    days are noted as finished in their order. A day without staging rows stops the schedule there.
    """
    wanted = check_days(inputs, start, end, skip_missing)
    finished = {(r.batch_date, r.stage) for r in wh.read("journal").distinct().collect()}  # two rows a day
    waiting = [day for day in wanted if (day, LOADED) not in finished]
    unstaged = [day for day in waiting if (day, STAGED) not in finished]
    if unstaged:
        _, profile = write_staging(inputs, wh, unstaged[0], unstaged[-1] + dt.timedelta(days=1), checked_days=unstaged)
        load_staging_star(wh, unstaged, profile)
        _note(wh, unstaged, STAGED)
    staged = {r[0] for r in wh.read_dates("staged_members", waiting).select(schemas.BATCH_DATE).distinct().collect()}
    writes: deque = deque()

    def finish_first() -> None:
        day, write = writes.popleft()
        write.result()
        _note(wh, [day], LOADED)

    with ThreadPoolExecutor(FACTS_AT_ONCE) as pool:
        def start_write(write: Callable) -> None:
            writes.append((day, pool.submit(inheritable_thread_target(wh.spark)(write))))

        try:
            for day in waiting:
                if day not in staged:
                    raise DataQualityError(f"empty table: staging of {day}")
                load_production_star(wh, inputs.seed_dimensions, [day], calendar_start, calendar_end, start_write)
                if len(writes) == FACTS_AT_ONCE:
                    finish_first()
        finally:
            while writes:
                finish_first()
    return waiting


def reload_batch_date(inputs: RawInputs, wh: Warehouse, day,
                      calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> list:
    """Reprocess one batch date after a corrected delivery.

    Only that date's staging and fact partitions are replaced; dimensions stay
    insert-only, so members and keys of earlier loads stay even if now unused.
    """
    first = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return load_warehouse_date_range(inputs, wh, first, first + dt.timedelta(days=1),
                                     calendar_start, calendar_end)


def load_late_mentions(inputs: RawInputs, wh: Warehouse, start=DEFAULT_START, end=DEFAULT_END,
                       exported_since=None) -> None:
    """Add the mentions filed on ``[start, end)``, but on a later day than their event, to the fact.

    The daily load pairs events with mentions of the same day only. Late rows have partitions of their own, so a
    daily load that runs again keeps them, and running this again replaces them. ``exported_since`` is the first
    day whose exports count, by default ``start``: with it, a new day costs one day's mentions.
    """
    loaded = days(start, end)
    counted = CountedWrite("late_staging", late_staging_rows(inputs, start, end, exported_since), CODES)
    wh.replace_dates("late_staging", counted.rows, loaded, dealt=True)
    staging = wh.read_dates("late_staging", loaded)
    profile = counted.profile(staging)
    require_good([TableProfile(profile.role, 1, profile.nulls)])  # a period without late mentions is fine
    if profile.rows:
        extend_dimensions(wh, inputs.seed_dimensions, staging)
    wh.replace_dates("late_fact", keyed_fact(wh, typed_fact_projection(staging)), loaded, dealt=True)


def first_day_members(staging: DataFrame, seed: DataFrame, dim: model.Dimension) -> DataFrame:
    """The members a day-by-day insert-only load adds, with the batch date that adds them.

    On each day the load adds that day's distinct staged members whose code the dimension
    lacks. A code not in the seed is therefore added on the first day it reaches staging,
    with every variant staged that day, and never again; a null code matches nothing, so
    its members are added on every day they are staged.
    """
    bd = schemas.BATCH_DATE
    staged = staging.select(bd, *dim.fields).distinct()
    candidates = D.anti_join_new_members(staged, seed, dim)
    first = candidates.groupBy(dim.code).agg(F.min(bd).alias("_first"))
    coded = candidates.join(first, [dim.code]).where(F.col(bd) == F.col("_first")).drop("_first")
    return coded.unionByName(candidates.where(F.col(dim.code).isNull()))


def replay_daily_loads_in_one_pass(inputs: RawInputs, wh: Warehouse, start=DEFAULT_START, end=DEFAULT_END,
                                   calendar_start=CALENDAR_START, calendar_end=CALENDAR_END,
                                   skip_missing: bool = False) -> list:
    """The tables :func:`replay_daily_loads` leaves, computed set-wise in a few jobs.

    Staging is per-day by construction, so all days are staged in one job. Each code's
    members are keyed in the order of (day added, code, attributes), continuing after the
    seed's largest key, which is exactly the order in which the daily loads hand out keys.
    Because keys never change and later days never add variants of a known code, keying
    every day's fact rows with the final dimensions gives the fact the daily loads write;
    each day's fact partition is written once.
    """
    loaded, profile = write_staging(inputs, wh, start, end, skip_missing)
    if not loaded:
        return loaded
    load_staging_star(wh, loaded, profile)
    members = wh.read_dates("staged_members", loaded)
    for dim in model.FACT_KEY_ORDER:
        existing, name = starting_dimension(wh, dim, inputs.seed_dimensions), f"{dim.role}_dim"
        added = first_day_members(members, existing, dim)
        keyed = D.number_rows(added, [schemas.BATCH_DATE, *dim.order], existing, dim.key).select(*dim.columns)
        if wh.seeded(name):
            wh.append(name, keyed)
        else:
            wh.replace(name, existing.unionByName(keyed))
    load_calendar_if_empty(wh, calendar_start, calendar_end)
    require_good(profiles_of(production_table_checks(wh)))
    wh.replace_dates("daily_fact", keyed_fact(wh, wh.read_dates("staged_fact", loaded)), loaded, dealt=True)
    return loaded
