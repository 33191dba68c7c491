import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from eventhouse import jobs
from eventhouse.plans import reference_sql as R

TABLES = ["event_exports", "event_mentions", "event_codes", "actor_codes", "country_codes", "religion_codes",
          "location_dim", "news_outlets"]

PAIRS = {
    "backfill_date_range": R.STAGING_SQL,
    "typed_fact_projection_job": R.TYPED_FACT_PROJECTION_SQL,
    "build_production_star": R.PRODUCTION_FACT_SQL,
    "resolve_date_key": R.PRODUCTION_FACT_SQL,
    "star_join": R.STAR_JOIN_SQL,
    "fill_unknown": R.FILL_UNKNOWN_SQL,
    "join_event_mentions": R.JOIN_EVENT_MENTIONS_SQL,
    "coalesce_actor_fields": R.COALESCE_ACTOR_FIELDS_SQL,
    "drop_null_country": R.DROP_NULL_COUNTRY_SQL,
    "rename_columns": R.RENAME_COLUMNS_SQL,
    "distinct_dimension_members": R.DISTINCT_EVENT_CLASS_MEMBERS_SQL,
    "anti_join_new_members": R.NEW_LOCATION_MEMBERS_SQL,
    "assign_surrogate_keys": R.NEW_LOCATION_KEYS_SQL,
    "insert_new_members": R.LOCATION_DIMENSION_SQL,
    "dimension_attribute_drift": R.LOCATION_ATTRIBUTE_DRIFT_SQL,
    "stability_by_continent": R.STABILITY_BY_CONTINENT_SQL,
    "event_counts_by_period": R.EVENT_COUNTS_BY_PERIOD_SQL,
    "compare_stability": R.COMPARE_STABILITY_SQL,
    "dominant_event_class_by_country": R.DOMINANT_EVENT_CLASS_BY_COUNTRY_SQL,
    "event_weighted_stability": R.EVENT_WEIGHTED_STABILITY_SQL,
    "daily_stability_trend": R.DAILY_STABILITY_TREND_SQL,
    "stability_by_region_month": R.STABILITY_BY_REGION_MONTH_SQL,
    "stability_by_month": R.STABILITY_BY_MONTH_SQL,
    "top_covered_events": R.TOP_COVERED_EVENTS_SQL,
    "unmatched_mentions": R.UNMATCHED_MENTIONS_SQL,
    "duplicate_mention_rows": R.DUPLICATE_MENTION_ROWS_SQL,
    "unmatched_code_report": R.UNMATCHED_CODE_REPORT_SQL,
    "load_reconciliation": R.LOAD_RECONCILIATION_SQL,
    "stability_by_country_month": R.STABILITY_BY_COUNTRY_MONTH_SQL,
    "actor_type_stability": R.ACTOR_TYPE_STABILITY_SQL,
    "late_event_share": R.LATE_EVENT_SHARE_SQL,
    "sharpest_stability_drop_by_country": R.SHARPEST_STABILITY_DROP_BY_COUNTRY_SQL,
    "outlet_concentration": R.OUTLET_CONCENTRATION_SQL,
    "query_warehouse_by_name": R.EVENTS_BY_RELIGION_AND_CLASS_SQL,
    "reset_and_reload_warehouse": R.FRESH_FACT_SQL,
    "event_counts_by_level": R.EVENT_COUNTS_BY_LEVEL_SQL,
    "rolling_stability": R.ROLLING_STABILITY_SQL,
    "stability_by_place_at_the_time": R.STABILITY_BY_PLACE_AT_THE_TIME_SQL,
    "coverage_bursts": R.COVERAGE_BURSTS_SQL,
    "coverage_by_outlet_origin": R.COVERAGE_BY_OUTLET_ORIGIN_SQL,
    "relations_between_countries": R.RELATIONS_BETWEEN_COUNTRIES_SQL,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job", sorted(PAIRS))
def test_job_equals_reference_sql(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.001")
    got = Counter(tuple(map(_norm, r)) for r in getattr(jobs, job)(spark, folder).collect())
    want = Counter(tuple(map(_norm, r)) for r in _duck(folder, PAIRS[job]))
    assert got == want


def test_report_order_is_part_of_the_result(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in jobs.event_types_by_country(spark, folder).collect()]
    want = [tuple(r) for r in _duck(folder, R.EVENT_TYPES_BY_COUNTRY_SQL)]
    assert got == want


def test_approximate_answers_are_within_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    staging = jobs.backfill_date_range(spark, folder)
    exact = {r[0]: r[1] for r in _duck(folder, R.WAREHOUSE_CTES + """
        SELECT cntrycd, count(DISTINCT lower(newsource)) FROM staging GROUP BY cntrycd""")}
    for r in jobs.approx_distinct_sources_by_country(spark, folder).collect():
        assert abs(r.approx_outlets - exact[r.cntrycd]) <= 0.05 * exact[r.cntrycd]
    assert staging.count() == sum(r.staging_rows for r in jobs.approx_distinct_sources_by_country(spark, folder)
                                  .collect())
    scores = {}
    for cont, score in _duck(folder, R.WAREHOUSE_CTES + "SELECT continent, goldstein_scale FROM star"):
        scores.setdefault(cont, []).append(float(score))
    for r in jobs.approx_score_quantiles_by_continent(spark, folder).collect():
        vals = scores[r.continent]
        n = len(vals)
        assert r.row_count == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
