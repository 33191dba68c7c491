"""Reports over the production star.

Each report takes the fact and the dimensions it needs as DataFrames. Averages are the
exact mean of the one-decimal Goldstein scores, rounded once to two places half away
from zero (see :func:`eventhouse.functions.scalars.rounded_mean`); every fact row counts,
so averages and counts weight an event by its mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.functions.scalars import date_key_bounds_of_month, lower_host, rounded_mean, tenths
from eventhouse.operators.joins import star_join, star_rows
from eventhouse.sources import raw

# Buckets per group for the first round of a per-group top-k, so no single task ever
# ranks all events of a busy day.
TOP_K_BUCKETS = 64


def _score_aggs():
    return [F.sum(tenths("goldstein_scale")).alias("_t"), F.count(F.lit(1)).alias("event_count")]


def _finish_mean(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, rounded_mean("_t", "event_count").alias("avg_goldstein"), "event_count")


def stability_by_continent(fact: DataFrame, location: DataFrame, event_class: DataFrame,
                           calendar: DataFrame, year: int, month: int) -> DataFrame:
    """For one month, each continent's average score and its number of fact rows.

    The month filter is also stated on ``date_key`` itself, so the fact scan can skip
    row groups outside the month before the calendar join.
    """
    lo, hi = date_key_bounds_of_month(year, month)
    cal = calendar.where((F.col("calendaryear") == year) & (F.col("calendarmonth") == month))
    month_fact = fact.where(F.col("date_key").between(lo, hi))
    rows = star_rows(month_fact, location, event_class, cal)
    return _finish_mean(rows.groupBy("continent").agg(*_score_aggs()), "continent")


def event_types_by_country(fact: DataFrame, location: DataFrame, event_class: DataFrame,
                           calendar: DataFrame, continent: str) -> DataFrame:
    """For one continent, fact rows by country, event class and event type, sorted by those three."""
    loc = location.where(F.col("continent") == continent)
    rows = star_rows(fact, loc, event_class, calendar)
    keys = ["cntry", "envtclsdesc", "evnttypdesc"]
    return (rows.groupBy(*keys).agg(F.sum("evnt_cnt").cast("long").alias("event_count"))
            .orderBy(*(F.asc_nulls_last(k) for k in keys)))


def event_counts_by_period(fact, location, event_class, calendar) -> DataFrame:
    """Fact rows per calendar month and continent over the whole fact."""
    rows = star_rows(fact, location, event_class, calendar)
    return rows.groupBy("calendaryear", "calendarmonth", "continent").agg(
        F.sum("evnt_cnt").cast("long").alias("event_count"))


def compare_stability(fact, location, event_class, calendar, period_a: tuple, period_b: tuple) -> DataFrame:
    """Each continent's average score in two calendar months (``(year, month)`` each) side by side.

    One pass: both periods are aggregated together with conditional sums, then the
    rounded averages are compared.
    """
    (ya, ma), (yb, mb) = period_a, period_b
    a_lo, a_hi = date_key_bounds_of_month(ya, ma)
    b_lo, b_hi = date_key_bounds_of_month(yb, mb)
    either = F.col("date_key").between(a_lo, a_hi) | F.col("date_key").between(b_lo, b_hi)
    rows = star_rows(fact.where(either), location, event_class, calendar)
    in_a = (F.col("calendaryear") == ya) & (F.col("calendarmonth") == ma)
    in_b = (F.col("calendaryear") == yb) & (F.col("calendarmonth") == mb)
    t = tenths("goldstein_scale")
    agg = (rows.where(in_a | in_b).groupBy("continent").agg(
        F.sum(F.when(in_a, t)).alias("_ta"), F.count_if(in_a).alias("count_a"),
        F.sum(F.when(in_b, t)).alias("_tb"), F.count_if(in_b).alias("count_b")))
    out = agg.select(
        "continent",
        rounded_mean("_ta", "count_a").alias("avg_a"), F.col("count_a").cast("long").alias("count_a"),
        rounded_mean("_tb", "count_b").alias("avg_b"), F.col("count_b").cast("long").alias("count_b"))
    return out.withColumn("change", (F.col("avg_b") - F.col("avg_a")).cast("decimal(10,2)"))


def dominant_event_class_by_country(fact, location, event_class, calendar) -> DataFrame:
    """Per country code, the event type with the most fact rows and its share of the country's rows.

    Ties go to the smallest type name. Both steps are aggregations: the winner is the
    minimum of ``(-count, type)``, so no per-country window is needed.
    """
    per_type = (star_join(fact, location, event_class, calendar)
                .groupBy("cntrycd", "evnttypdesc")
                .agg(F.sum("evnt_cnt").cast("long").alias("event_count"), F.min("cntry").alias("cntry")))
    best = per_type.groupBy("cntrycd").agg(
        F.min(F.struct((-F.col("event_count")).alias("neg"), F.col("evnttypdesc").alias("t"))).alias("best"),
        F.sum("event_count").alias("_total"),
        F.min("cntry").alias("cntry"))
    return best.select(
        "cntrycd", "cntry", F.col("best.t").alias("evnttypdesc"),
        (-F.col("best.neg")).cast("long").alias("event_count"),
        ((-F.col("best.neg")) / F.col("_total")).cast("double").alias("share"))


def event_weighted_stability(fact, location, event_class, calendar) -> DataFrame:
    """Per continent and month, the mean over distinct (event, score) pairs and the distinct events.

    Repeated mentions and re-exported events count once. The distinct step is a partial
    aggregate, so a heavily mentioned event collapses before any shuffle.
    """
    rows = star_rows(fact, location, event_class, calendar)
    keys = ["calendaryear", "calendarmonth", "continent"]
    pairs = rows.select(*keys, "globaleventid", "goldstein_scale").distinct()
    agg = pairs.groupBy(*keys).agg(
        F.sum(tenths("goldstein_scale")).alias("_t"), F.count(F.lit(1)).alias("_n"),
        F.count_distinct("globaleventid").alias("event_count"))
    return agg.select(*keys, rounded_mean("_t", "_n").alias("avg_goldstein"),
                      F.col("event_count").cast("long").alias("event_count"))


def daily_stability_trend(fact, location, event_class, calendar) -> DataFrame:
    """Per calendar date (the event date) and continent, the average score and row count."""
    rows = star_rows(fact, location, event_class, calendar)
    return _finish_mean(rows.groupBy("date", "continent").agg(*_score_aggs()), "date", "continent")


def stability_by_region_month(fact, location, event_class, calendar) -> DataFrame:
    """Per month, continent and region, the average score and row count."""
    rows = star_rows(fact, location, event_class, calendar)
    keys = ["calendaryear", "calendarmonth", "continent", "region"]
    return _finish_mean(rows.groupBy(*keys).agg(*_score_aggs()), *keys)


def stability_by_month(fact, location, event_class, calendar) -> DataFrame:
    """Per month and continent, the average score and row count (the flagship report for all months)."""
    rows = star_rows(fact, location, event_class, calendar)
    keys = ["calendaryear", "calendarmonth", "continent"]
    return _finish_mean(rows.groupBy(*keys).agg(*_score_aggs()), *keys)


def approx_score_quantiles_by_continent(fact, location, calendar, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate 10th, 50th and 90th score percentiles per continent.

    ``percentile_approx`` returns actual scores with a rank error of at most ``n / accuracy``;
    its per-group sketch is merged across tasks, so a large continent never sits in one task.
    """
    loc = location.select("evntloc_key", "continent")
    cal = calendar.select(F.col("datekey").alias("date_key"))
    rows = fact.join(loc, ["evntloc_key"]).join(cal, ["date_key"])
    q = F.percentile_approx(F.col("goldstein_scale").cast("double"), [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("continent").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return agg.select("continent", F.col("row_count").cast("long"),
                      F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def top_k_per_group(counts: DataFrame, group: str, item: str, measure: str, k: int,
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` items with the largest measure per group, ties to the smaller item, ranked 1..k.

    Two rounds: the best ``k`` of each (group, hash bucket of item), then the best ``k``
    of those candidates per group. Exact, and no task ever holds more than one bucket's
    share of a group or ``k * buckets`` candidates.
    """
    order = [F.col(measure).desc(), F.col(item).asc()]
    bucketed = counts.withColumn("_b", F.pmod(F.hash(item), F.lit(buckets)))
    first = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_b", "_r"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("rank") <= k))


def top_covered_events(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per batch date, the ``k`` events with the most fact rows, ties to the smaller id."""
    counts = fact.groupBy("batch_date", "globaleventid").agg(F.count(F.lit(1)).alias("fact_rows"))
    top = top_k_per_group(counts, "batch_date", "globaleventid", "fact_rows", k)
    return top.select("batch_date", F.col("rank").cast("int"), "globaleventid",
                      F.col("fact_rows").cast("long"))


def _placed_and_dated(fact: DataFrame, location: DataFrame, calendar: DataFrame) -> DataFrame:
    return fact.join(location, ["evntloc_key"]).join(
        calendar.select(F.col("datekey").alias("date_key"), "date", "calendaryear", "calendarmonth"), ["date_key"])


def stability_by_country_month(fact, location, calendar) -> DataFrame:
    """Per month and country, the average score and row count.

    Countries are told apart by code, so two codes with one name stay two rows.
    """
    keys = ["calendaryear", "calendarmonth", "cntrycd", "cntry"]
    return _finish_mean(_placed_and_dated(fact, location, calendar).groupBy(*keys).agg(*_score_aggs()), *keys)


def actor_type_stability(fact, actor_class, location, calendar, year: int, month: int) -> DataFrame:
    """For one month, the average score and row count per type of actor and continent."""
    lo, hi = date_key_bounds_of_month(year, month)
    rows = (_placed_and_dated(fact.where(F.col("date_key").between(lo, hi)), location, calendar)
            .join(actor_class.select("actor_key", "acttypdesc"), ["actor_key"]))
    return _finish_mean(rows.groupBy("acttypdesc", "continent").agg(*_score_aggs()), "acttypdesc", "continent")


def late_event_share(fact: DataFrame) -> DataFrame:
    """Per batch date, the fact rows whose event happened before it: how much history a daily load rewrites."""
    day = schemas.BATCH_DATE
    late = F.col("date_key") < F.date_format(day, "yyyyMMdd").cast("int")
    counts = fact.groupBy(day).agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(late).alias("late_rows"))
    return counts.select("*", (F.col("late_rows") / F.col("fact_rows")).alias("late_share"))


def sharpest_stability_drop_by_country(fact, location, calendar) -> DataFrame:
    """For each country, the week (from Monday) whose average score fell most against the week before.

    A week without fact rows has no average, so nothing is compared with it. Of equal drops the
    earliest counts; a country whose average never fell is left out.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week_start")
    weekly = _finish_mean(_placed_and_dated(fact, location, calendar).groupBy("cntrycd", week).agg(*_score_aggs()),
                          "cntrycd", "week_start")
    by_week = Window.partitionBy("cntrycd").orderBy("week_start")  # one row a week
    before = F.lag(F.struct("week_start", "avg_goldstein", "event_count")).over(by_week)
    change = (F.col("avg_goldstein") - F.col("before.avg_goldstein")).cast("decimal(10,2)")
    drops = (weekly.withColumn("before", before)
             .where(F.col("before.week_start") == F.date_sub("week_start", 7))
             .withColumn("change", change).where("change < 0"))
    sharpest = drops.groupBy("cntrycd").agg(F.min(F.struct(
        "change", "week_start", F.col("before.avg_goldstein").alias("avg_before"),
        F.col("before.event_count").alias("rows_before"), F.col("avg_goldstein").alias("avg_after"),
        F.col("event_count").alias("rows_after"))).alias("drop"))
    return sharpest.select("cntrycd", *(f"drop.{c}" for c in [
        "week_start", "avg_before", "rows_before", "avg_after", "rows_after", "change"]))


def outlet_concentration(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Per batch date, the share of raw mention rows that the ``k`` busiest outlets of the day hold."""
    day = schemas.BATCH_DATE
    counts = (raw.readable_mentions(mentions).groupBy(day, lower_host("newsource").alias("outlet"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = counts.groupBy(day).agg(F.sum("n").alias("mention_rows"))
    top = top_k_per_group(counts, day, "outlet", "n", k).groupBy(day).agg(F.sum("n").alias("top10_rows"))
    return total.join(top, [day]).select(day, "mention_rows", "top10_rows",
                                         (F.col("top10_rows") / F.col("mention_rows")).alias("top10_share"))
