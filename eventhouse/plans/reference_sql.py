"""Reference SQL for the warehouse jobs, in DuckDB's dialect, over the input tables as views.

Each constant states in plain SQL what one job returns, from ``event_exports``,
``event_mentions``, the four code lookups and ``location_dim``. Tests run these
statements with DuckDB and compare the Spark jobs' rows with theirs. The statements
share one chain of common table expressions (:data:`WAREHOUSE_CTES`) that restates the
whole load for batch dates 2025-01-01 up to 2025-03-01 and a calendar to 2025-06-03.
"""

from __future__ import annotations

# Readable rows and their batch dates, the cleaned events, same-day pairs, staging, the
# typed staged fact, the four dimensions (location seeded from location_dim, keys after
# its maximum in code-then-attribute order; the others keyed from 0), the calendar, the
# production fact and its star join.
WAREHOUSE_CTES = r"""
WITH ex AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE) AS batch_date
  FROM event_exports WHERE regexp_full_match(source_file, '[0-9]{14}\.export\.csv')
), me AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE) AS batch_date
  FROM event_mentions WHERE regexp_full_match(source_file, '[0-9]{14}\.mentions\.csv')
), ev AS (
  SELECT globaleventid, day, right(month, 2) AS month, year, evntcd,
         coalesce(cntrycd, actor2countrycode) AS cntrycd,
         coalesce(actorname, actor2name) AS actorname,
         coalesce(actcd, actor2type1code) AS actcd,
         coalesce(relcd, actor2religion1code) AS relcd,
         goldsteinscale, nummentions, batch_date
  FROM ex
  WHERE coalesce(cntrycd, actor2countrycode) IS NOT NULL
    AND batch_date >= DATE '2025-01-01' AND batch_date < DATE '2025-03-01'
), filled AS (
  SELECT coalesce(ev.globaleventid, 'UNKWN') AS globaleventid, coalesce(ev.day, 'UNKWN') AS day,
         coalesce(ev.month, 'UNKWN') AS month, coalesce(ev.year, 'UNKWN') AS year,
         coalesce(me.evntname, 'UNKWN') AS evntname, coalesce(ev.evntcd, 'UNKWN') AS evntcd,
         coalesce(ev.actcd, 'UNKWN') AS actcd, coalesce(ev.actorname, 'UNKWN') AS actorname,
         coalesce(me.newsource, 'UNKWN') AS newsource, coalesce(ev.cntrycd, 'UNKWN') AS cntrycd,
         coalesce(ev.relcd, 'UNKWN') AS relcd, coalesce(ev.goldsteinscale, 'UNKWN') AS goldsteinscale,
         coalesce(ev.nummentions, 'UNKWN') AS nummentions, ev.batch_date
  FROM ev JOIN me ON ev.globaleventid = me.globaleventid AND ev.batch_date = me.batch_date
), staging AS (
  SELECT f.relcd, f.cntrycd, f.actcd, f.evntcd, f.globaleventid, f.day, f.month, f.year,
         f.evntname, f.actorname, f.newsource, f.goldsteinscale, f.nummentions,
         e.envtclscd, e.envtclsdesc, e.evntypcd, e.evnttypdesc, e.evntsubtypcd, e.evntsubtypdesc,
         e.evntdesc, a.actdesc, a.acttypcd, a.acttypdesc, c.continent, c.region, c.cntry,
         r.reldesc, r.relcat, f.batch_date
  FROM filled f
  JOIN event_codes e ON f.evntcd = e.evntcd
  JOIN actor_codes a ON f.actcd = a.actcd
  JOIN country_codes c ON f.cntrycd = c.cntrycd
  JOIN religion_codes r ON f.relcd = r.relcd
), staged_fact AS (
  SELECT CAST(globaleventid AS INTEGER) AS globaleventid,
         CAST(strptime(day, '%Y%m%d') AS DATE) AS event_date,
         actcd, evntcd, cntrycd, relcd, evntname, actorname,
         CAST(goldsteinscale AS DECIMAL(3, 1)) AS goldstein_scale,
         CAST(nummentions AS INTEGER) AS num_mentions, 1 AS evnt_cnt, batch_date
  FROM staging
), staged_location AS (
  SELECT DISTINCT cntrycd, continent, region, cntry FROM staging
), new_location AS (
  SELECT * FROM staged_location s
  WHERE NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.cntrycd = s.cntrycd)
), location_d AS (
  SELECT CAST(evntloc_key AS BIGINT) AS evntloc_key, cntrycd, continent, region, cntry FROM location_dim
  UNION ALL
  SELECT (SELECT coalesce(max(evntloc_key), -1) FROM location_dim)
         + row_number() OVER (ORDER BY cntrycd, continent, region, cntry), cntrycd, continent, region, cntry
  FROM new_location
), actor_d AS (
  SELECT row_number() OVER (ORDER BY actcd, actdesc, acttypcd, acttypdesc) - 1 AS actor_key, *
  FROM (SELECT DISTINCT actcd, actdesc, acttypcd, acttypdesc FROM staging)
), event_class_d AS (
  SELECT row_number() OVER (ORDER BY evntcd, envtclscd, envtclsdesc, evntypcd, evnttypdesc,
                                     evntsubtypcd, evntsubtypdesc, evntdesc) - 1 AS evntcls_key, *
  FROM (SELECT DISTINCT envtclscd, envtclsdesc, evntypcd, evnttypdesc, evntsubtypcd, evntsubtypdesc,
                        evntcd, evntdesc FROM staging)
), category_d AS (
  SELECT row_number() OVER (ORDER BY relcd, reldesc, relcat) - 1 AS evntcat_key, *
  FROM (SELECT DISTINCT relcd, reldesc, relcat FROM staging)
), calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey, CAST(d AS DATE) AS date,
         CAST(year(d) AS INTEGER) AS calendaryear, CAST(month(d) AS INTEGER) AS calendarmonth
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-03', INTERVAL 1 DAY) t(d)
), keyed AS (
  SELECT f.globaleventid, f.event_date, a.actor_key, e.evntcls_key, l.evntloc_key, c.evntcat_key,
         f.evntname, f.actorname, f.goldstein_scale, f.num_mentions, f.evnt_cnt, f.batch_date
  FROM staged_fact f
  JOIN actor_d a ON f.actcd = a.actcd
  JOIN event_class_d e ON f.evntcd = e.evntcd
  JOIN location_d l ON f.cntrycd = l.cntrycd
  JOIN category_d c ON f.relcd = c.relcd
), fact AS (
  SELECT k.globaleventid, cal.datekey AS date_key, k.actor_key, k.evntcls_key, k.evntloc_key,
         k.evntcat_key, k.evntname, k.actorname, k.goldstein_scale, k.num_mentions, k.evnt_cnt,
         k.batch_date
  FROM keyed k JOIN calendar cal ON k.event_date = cal.date
), star AS (
  SELECT f.globaleventid, cal.date, cal.calendaryear, cal.calendarmonth, l.cntrycd, l.continent,
         l.region, l.cntry, e.envtclsdesc, e.evnttypdesc, f.goldstein_scale, f.evnt_cnt, f.batch_date
  FROM fact f
  JOIN location_d l ON f.evntloc_key = l.evntloc_key
  JOIN event_class_d e ON f.evntcls_key = e.evntcls_key
  JOIN calendar cal ON f.date_key = cal.datekey
)
"""


def _mean(tenths: str, n: str) -> str:
    """Exact mean of tenths rounded once to two places, half away from zero, as DECIMAL(10,2)."""
    return (f"CAST(CAST(sign({tenths}) * ((abs({tenths}) * 20 + {n}) // (2 * {n})) AS DECIMAL(18, 0))"
            f" * 0.01 AS DECIMAL(10, 2))")


STAGING_SQL = WAREHOUSE_CTES + "SELECT * FROM staging"

TYPED_FACT_PROJECTION_SQL = WAREHOUSE_CTES + "SELECT * FROM staged_fact"

PRODUCTION_FACT_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"

STAR_JOIN_SQL = WAREHOUSE_CTES + """
SELECT globaleventid, date, calendaryear, calendarmonth, continent, region, cntry,
       envtclsdesc, evnttypdesc, goldstein_scale, evnt_cnt FROM star"""

FILL_UNKNOWN_SQL = WAREHOUSE_CTES.replace(
    "AND batch_date >= DATE '2025-01-01' AND batch_date < DATE '2025-03-01'", "") + "SELECT * FROM filled"

JOIN_EVENT_MENTIONS_SQL = WAREHOUSE_CTES + """
SELECT ex.globaleventid, ex.batch_date, ex.source_file AS export_file, me.source_file AS mention_file,
       me.newsource, me.evntname
FROM ex JOIN me ON ex.globaleventid = me.globaleventid AND ex.batch_date = me.batch_date"""

COALESCE_ACTOR_FIELDS_SQL = """
SELECT globaleventid, source_file, coalesce(cntrycd, actor2countrycode) AS cntrycd,
       coalesce(actorname, actor2name) AS actorname, coalesce(actcd, actor2type1code) AS actcd,
       coalesce(relcd, actor2religion1code) AS relcd
FROM event_exports"""

DROP_NULL_COUNTRY_SQL = """
SELECT globaleventid, source_file, coalesce(cntrycd, actor2countrycode) AS cntrycd
FROM event_exports WHERE coalesce(cntrycd, actor2countrycode) IS NOT NULL"""

RENAME_COLUMNS_SQL = """
SELECT cntrycd AS country_code, continent AS continent_name, region, cntry FROM country_codes"""

DISTINCT_EVENT_CLASS_MEMBERS_SQL = WAREHOUSE_CTES + """
SELECT DISTINCT envtclscd, envtclsdesc, evntypcd, evnttypdesc, evntsubtypcd, evntsubtypdesc, evntcd, evntdesc
FROM staging"""

NEW_LOCATION_MEMBERS_SQL = WAREHOUSE_CTES + "SELECT * FROM new_location"

NEW_LOCATION_KEYS_SQL = WAREHOUSE_CTES + """
SELECT * FROM location_d WHERE cntrycd IN (SELECT cntrycd FROM new_location)"""

LOCATION_DIMENSION_SQL = WAREHOUSE_CTES + "SELECT * FROM location_d"

LOCATION_ATTRIBUTE_DRIFT_SQL = WAREHOUSE_CTES + """
SELECT d.cntrycd, CAST(d.evntloc_key AS BIGINT) AS evntloc_key, d.continent AS dim_continent,
       d.region AS dim_region, d.cntry AS dim_cntry, s.continent AS staged_continent,
       s.region AS staged_region, s.cntry AS staged_cntry
FROM staged_location s JOIN location_dim d ON s.cntrycd = d.cntrycd
WHERE d.continent IS DISTINCT FROM s.continent OR d.region IS DISTINCT FROM s.region
   OR d.cntry IS DISTINCT FROM s.cntry"""

STABILITY_BY_CONTINENT_SQL = WAREHOUSE_CTES + f"""
SELECT continent, {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM star WHERE calendaryear = 2025 AND calendarmonth = 1 GROUP BY continent"""

EVENT_TYPES_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT cntry, envtclsdesc, evnttypdesc, CAST(sum(evnt_cnt) AS BIGINT) AS event_count
FROM star WHERE continent = 'Europe'
GROUP BY cntry, envtclsdesc, evnttypdesc
ORDER BY cntry NULLS LAST, envtclsdesc NULLS LAST, evnttypdesc NULLS LAST"""

EVENT_COUNTS_BY_PERIOD_SQL = WAREHOUSE_CTES + """
SELECT calendaryear, calendarmonth, continent, CAST(sum(evnt_cnt) AS BIGINT) AS event_count
FROM star GROUP BY calendaryear, calendarmonth, continent"""

COMPARE_STABILITY_SQL = WAREHOUSE_CTES + f"""
SELECT continent,
  {_mean("sum(CASE WHEN calendarmonth = 1 THEN CAST(goldstein_scale * 10 AS BIGINT) END)",
         "nullif(count(*) FILTER (WHERE calendarmonth = 1), 0)")} AS avg_a,
  count(*) FILTER (WHERE calendarmonth = 1) AS count_a,
  {_mean("sum(CASE WHEN calendarmonth = 2 THEN CAST(goldstein_scale * 10 AS BIGINT) END)",
         "nullif(count(*) FILTER (WHERE calendarmonth = 2), 0)")} AS avg_b,
  count(*) FILTER (WHERE calendarmonth = 2) AS count_b,
  CAST(avg_b - avg_a AS DECIMAL(10, 2)) AS change
FROM star WHERE calendaryear = 2025 AND calendarmonth IN (1, 2) GROUP BY continent"""

DOMINANT_EVENT_CLASS_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
, per_type AS (
  SELECT cntrycd, evnttypdesc, CAST(sum(evnt_cnt) AS BIGINT) AS event_count, min(cntry) AS cntry
  FROM star GROUP BY cntrycd, evnttypdesc
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cntrycd ORDER BY event_count DESC, evnttypdesc) AS rn,
         sum(event_count) OVER (PARTITION BY cntrycd) AS total, min(cntry) OVER (PARTITION BY cntrycd) AS name
  FROM per_type
)
SELECT cntrycd, name AS cntry, evnttypdesc, event_count, CAST(event_count AS DOUBLE) / total AS share
FROM ranked WHERE rn = 1"""

EVENT_WEIGHTED_STABILITY_SQL = WAREHOUSE_CTES + f"""
, pairs AS (SELECT DISTINCT calendaryear, calendarmonth, continent, globaleventid, goldstein_scale FROM star)
SELECT calendaryear, calendarmonth, continent,
       {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(DISTINCT globaleventid) AS event_count
FROM pairs GROUP BY calendaryear, calendarmonth, continent"""

DAILY_STABILITY_TREND_SQL = WAREHOUSE_CTES + f"""
SELECT date, continent, {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM star GROUP BY date, continent"""

STABILITY_BY_REGION_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT calendaryear, calendarmonth, continent, region,
       {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM star GROUP BY calendaryear, calendarmonth, continent, region"""

STABILITY_BY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT calendaryear, calendarmonth, continent,
       {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM star GROUP BY calendaryear, calendarmonth, continent"""

TOP_COVERED_EVENTS_SQL = WAREHOUSE_CTES + """
, counts AS (SELECT batch_date, globaleventid, count(*) AS fact_rows FROM fact GROUP BY batch_date, globaleventid)
SELECT batch_date, CAST(rank AS INTEGER) AS rank, globaleventid, fact_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY fact_rows DESC, globaleventid) AS rank
  FROM counts) WHERE rank <= 10"""

UNMATCHED_MENTIONS_SQL = WAREHOUSE_CTES + """
, first_export AS (SELECT globaleventid, min(batch_date) AS first_day FROM ex GROUP BY globaleventid)
, flagged AS (
  SELECT me.batch_date,
         EXISTS (SELECT 1 FROM ex WHERE ex.globaleventid = me.globaleventid AND ex.batch_date = me.batch_date) AS matched,
         fe.first_day < me.batch_date AS earlier
  FROM me LEFT JOIN first_export fe ON me.globaleventid = fe.globaleventid)
SELECT batch_date, count(*) AS mention_rows, count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE NOT matched AND coalesce(earlier, false)) AS earlier_rows,
       count(*) FILTER (WHERE NOT matched AND NOT coalesce(earlier, false)) AS other_rows
FROM flagged GROUP BY batch_date"""

DUPLICATE_MENTION_ROWS_SQL = WAREHOUSE_CTES + """
SELECT batch_date, count(*) AS mention_rows, count(DISTINCT (globaleventid, tbrmved1, tbrmved2, tbrmved3,
       newsource, evntname, source_file)) AS distinct_rows,
       count(*) - count(DISTINCT (globaleventid, tbrmved1, tbrmved2, tbrmved3, newsource, evntname,
       source_file)) AS repeated_rows
FROM me GROUP BY batch_date"""

UNMATCHED_CODE_REPORT_SQL = FILL_UNKNOWN_SQL.replace("SELECT * FROM filled", """
SELECT 'event' AS lookup, evntcd AS code, count(*) AS rows FROM filled
WHERE evntcd NOT IN (SELECT evntcd FROM event_codes) GROUP BY evntcd
UNION ALL
SELECT 'actor', actcd, count(*) FROM filled WHERE actcd NOT IN (SELECT actcd FROM actor_codes) GROUP BY actcd
UNION ALL
SELECT 'location', cntrycd, count(*) FROM filled
WHERE cntrycd NOT IN (SELECT cntrycd FROM country_codes) GROUP BY cntrycd
UNION ALL
SELECT 'religion', relcd, count(*) FROM filled WHERE relcd NOT IN (SELECT relcd FROM religion_codes) GROUP BY relcd""")

LOAD_RECONCILIATION_SQL = WAREHOUSE_CTES + """
, days AS (SELECT CAST(d AS DATE) AS batch_date
           FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-28', INTERVAL 1 DAY) t(d))
, kept AS (SELECT * FROM ex WHERE coalesce(cntrycd, actor2countrycode) IS NOT NULL)
SELECT days.batch_date,
  (SELECT count(*) FROM ex WHERE ex.batch_date = days.batch_date) AS export_rows,
  (SELECT count(*) FROM kept WHERE kept.batch_date = days.batch_date) AS kept_events,
  (SELECT count(*) FROM me WHERE me.batch_date = days.batch_date) AS mention_rows,
  (SELECT count(*) FROM kept JOIN me ON kept.globaleventid = me.globaleventid AND kept.batch_date = me.batch_date
   WHERE kept.batch_date = days.batch_date) AS joined_rows,
  (SELECT count(*) FROM staging WHERE staging.batch_date = days.batch_date) AS staging_rows,
  (SELECT count(*) FROM fact WHERE fact.batch_date = days.batch_date) AS fact_rows
FROM days"""

STABILITY_BY_COUNTRY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT calendaryear, calendarmonth, cntrycd, cntry, {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM star GROUP BY calendaryear, calendarmonth, cntrycd, cntry"""

ACTOR_TYPE_STABILITY_SQL = WAREHOUSE_CTES + f"""
SELECT a.acttypdesc, l.continent, {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein,
       count(*) AS event_count
FROM fact f JOIN actor_d a ON f.actor_key = a.actor_key JOIN location_d l ON f.evntloc_key = l.evntloc_key
WHERE f.date_key // 100 = 202501 GROUP BY a.acttypdesc, l.continent"""

LATE_EVENT_SHARE_SQL = WAREHOUSE_CTES + """
SELECT f.batch_date, count(*) AS fact_rows, count(*) FILTER (WHERE cal.date < f.batch_date) AS late_rows,
       count(*) FILTER (WHERE cal.date < f.batch_date) / count(*) AS late_share
FROM fact f JOIN calendar cal ON f.date_key = cal.datekey GROUP BY f.batch_date"""

SHARPEST_STABILITY_DROP_BY_COUNTRY_SQL = WAREHOUSE_CTES + f"""
, weekly AS (
  SELECT cntrycd, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n,
         {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS mean
  FROM star GROUP BY ALL
), changes AS (
  SELECT w.cntrycd, w.week_start, b.mean AS avg_before, b.n AS rows_before, w.mean AS avg_after,
         w.n AS rows_after, CAST(w.mean - b.mean AS DECIMAL(10, 2)) AS change
  FROM weekly w JOIN weekly b ON w.cntrycd = b.cntrycd AND b.week_start + 7 = w.week_start
)
SELECT * FROM changes WHERE change < 0
QUALIFY row_number() OVER (PARTITION BY cntrycd ORDER BY change, week_start) = 1"""

OUTLET_CONCENTRATION_SQL = WAREHOUSE_CTES + """
, outlets AS (SELECT batch_date, lower(newsource) AS outlet, count(*) AS n FROM me GROUP BY ALL)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY n DESC) AS place FROM outlets)
SELECT batch_date, CAST(sum(n) AS BIGINT) AS mention_rows,
       CAST(sum(n) FILTER (WHERE place <= 10) AS BIGINT) AS top10_rows,
       sum(n) FILTER (WHERE place <= 10) / sum(n) AS top10_share
FROM ranked GROUP BY batch_date"""

EVENTS_BY_RELIGION_AND_CLASS_SQL = WAREHOUSE_CTES + """
SELECT c.relcat, e.envtclsdesc, count(DISTINCT f.globaleventid) AS events, CAST(sum(f.evnt_cnt) AS BIGINT) AS event_count
FROM fact f JOIN category_d c ON f.evntcat_key = c.evntcat_key JOIN event_class_d e ON f.evntcls_key = e.evntcls_key
GROUP BY c.relcat, e.envtclsdesc"""

# Without location_dim, locations too are numbered from 0.
FRESH_FACT_SQL = (WAREHOUSE_CTES.replace("WITH ex AS", "WITH no_dim AS (SELECT * FROM location_dim WHERE false), ex AS")
                  .replace("FROM location_dim d", "FROM no_dim d").replace("FROM location_dim\n", "FROM no_dim\n")
                  .replace("FROM location_dim)", "FROM no_dim)") + "SELECT * FROM fact")

EVENT_COUNTS_BY_LEVEL_SQL = WAREHOUSE_CTES + """
, dated AS (
  SELECT *, date_trunc('month', date)::DATE AS month, date_trunc('year', date)::DATE AS year FROM star
)
SELECT CASE WHEN grouping(date) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'year' END AS period_level,
       coalesce(date, month, year) AS period_start,
       CASE WHEN grouping(cntrycd) = 0 THEN 'country' WHEN grouping(region) = 0 THEN 'region'
            WHEN grouping(continent) = 0 THEN 'continent' ELSE 'world' END AS place_level,
       continent, region, cntrycd, CAST(sum(evnt_cnt) AS BIGINT) AS event_count, count(DISTINCT globaleventid) AS events
FROM dated GROUP BY GROUPING SETS (
  (date, continent, region, cntrycd), (date, continent, region), (date, continent), (date),
  (month, continent, region, cntrycd), (month, continent, region), (month, continent), (month),
  (year, continent, region, cntrycd), (year, continent, region), (year, continent), (year))"""

ROLLING_STABILITY_SQL = WAREHOUSE_CTES + f"""
, dates AS (
  SELECT cntrycd, unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
  FROM star GROUP BY cntrycd
)
SELECT d.cntrycd, d.date,
       {_mean("sum(CAST(s.goldstein_scale * 10 AS BIGINT)) FILTER (WHERE s.date > d.date - 7)",
              "nullif(count(s.date) FILTER (WHERE s.date > d.date - 7), 0)")} AS avg_7d,
       count(s.date) FILTER (WHERE s.date > d.date - 7) AS rows_7d,
       {_mean("sum(CAST(s.goldstein_scale * 10 AS BIGINT))", "nullif(count(s.date), 0)")} AS avg_28d, count(s.date) AS rows_28d
FROM dates d LEFT JOIN star s ON s.cntrycd = d.cntrycd AND s.date <= d.date AND s.date > d.date - 28
GROUP BY d.cntrycd, d.date"""

STABILITY_BY_PLACE_AT_THE_TIME_SQL = WAREHOUSE_CTES + f"""
, placed AS (
  SELECT s.calendaryear, s.calendarmonth, s.goldstein_scale,
         CASE WHEN s.date < DATE '2025-02-01' THEN s.continent ELSE c.continent END AS continent,
         CASE WHEN s.date < DATE '2025-02-01' THEN s.region ELSE c.region END AS region
  FROM star s JOIN country_codes c ON s.cntrycd = c.cntrycd
)
SELECT calendaryear, calendarmonth, continent, region,
       {_mean("sum(CAST(goldstein_scale * 10 AS BIGINT))", "count(*)")} AS avg_goldstein, count(*) AS event_count
FROM placed GROUP BY ALL"""

COVERAGE_BURSTS_SQL = WAREHOUSE_CTES + """
, timed AS (
  SELECT globaleventid, lower(newsource) AS outlet, try_strptime(substr(source_file, 1, 14), '%Y%m%d%H%M%S') AS time
  FROM me WHERE batch_date IS NOT NULL
), marked AS (
  SELECT *, time > lag(time) OVER (PARTITION BY globaleventid ORDER BY time) + INTERVAL 6 HOUR AS later
  FROM timed WHERE time IS NOT NULL
), numbered AS (
  SELECT *, sum(coalesce(later, false)::INT) OVER (PARTITION BY globaleventid ORDER BY time
                                                   RANGE UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT globaleventid, min(time) AS burst_start, max(time) AS burst_end, count(*) AS mention_rows,
       count(DISTINCT outlet) AS outlets
FROM numbered GROUP BY globaleventid, burst"""

COVERAGE_BY_OUTLET_ORIGIN_SQL = WAREHOUSE_CTES + f"""
SELECT s.cntrycd, coalesce(o.outlet_cntrycd, 'UNKWN') AS outlet_cntrycd, coalesce(o.outlet_lang, 'UNKWN') AS outlet_lang,
       count(*) AS mention_rows, count(DISTINCT s.globaleventid) AS events,
       {_mean("sum(CAST(CAST(s.goldsteinscale AS DECIMAL(3, 1)) * 10 AS BIGINT))", "count(*)")} AS avg_goldstein
FROM staging s LEFT JOIN news_outlets o ON lower(s.newsource) = o.outlet GROUP BY ALL"""

RELATIONS_BETWEEN_COUNTRIES_SQL = WAREHOUSE_CTES + f"""
, pairs AS (
  SELECT DISTINCT month, cntrycd AS actor_cntrycd, actor2countrycode AS target_cntrycd, globaleventid,
         CAST(CAST(goldsteinscale AS DECIMAL(3, 1)) * 10 AS BIGINT) AS tenths
  FROM ex WHERE batch_date IS NOT NULL AND cntrycd <> actor2countrycode
    AND cntrycd IN (SELECT cntrycd FROM country_codes) AND actor2countrycode IN (SELECT cntrycd FROM country_codes)
)
SELECT month, actor_cntrycd, target_cntrycd, count(DISTINCT globaleventid) AS events,
       {_mean("sum(tenths)", "count(*)")} AS avg_goldstein
FROM pairs GROUP BY ALL"""
