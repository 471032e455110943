"""Every library query against its reference SQL on tables with nulls and repeated keys."""

import os

import duckdb
import pytest

from quarry.plans import attendance as A
from quarry.plans import census as C
from quarry.plans import libraries as L
from quarry.plans import meetings as M
from quarry.plans import purchases as P
from quarry.plans import restaurants as R
from quarry.plans import shipments as S
from quarry.plans import states as SS
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (P.order_statistics_query, P.ORDER_STATISTICS_SQL),
    (P.loyalty_points_query, P.LOYALTY_POINTS_SQL),
    (P.points_floor_aggregate_query, P.POINTS_FLOOR_AGGREGATE_SQL),
    (P.top_customers_by_revenue_query, P.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (P.purchases_state_totals_query, P.PURCHASES_STATE_TOTALS_SQL),
    (P.customer_retention_query, P.CUSTOMER_RETENTION_SQL),
    (M.meetings_history_query, M.MEETINGS_HISTORY_SQL),
    (M.title_keyword_match_query, M.TITLE_KEYWORD_MATCH_SQL),
    (M.meetings_geocoded_rate_query, M.MEETINGS_GEOCODED_RATE_SQL),
    (M.epoch_timestamps_query, M.EPOCH_TIMESTAMPS_SQL),
    (M.top_meeting_authors_query, M.TOP_MEETING_AUTHORS_SQL),
    (M.meetings_daily_counts_query, M.MEETINGS_DAILY_COUNTS_SQL),
    (M.distinct_meetings_query, M.DISTINCT_MEETINGS_SQL),
    (M.validate_meetings_query, M.VALIDATE_MEETINGS_SQL),
    (R.normalize_restaurant_exports_query, R.NORMALIZE_RESTAURANT_EXPORTS_SQL),
    (R.normalize_restaurant_feed_query, R.NORMALIZE_RESTAURANT_FEED_SQL),
    (R.restaurants_per_city_query, R.RESTAURANTS_PER_CITY_SQL),
    (R.conform_restaurant_records_query, R.CONFORM_RESTAURANT_RECORDS_SQL),
    (R.restaurant_inspection_summary_query, R.RESTAURANT_INSPECTION_SUMMARY_SQL),
    (R.coordinate_pair_sums_query, R.COORDINATE_PAIR_SUMS_SQL),
    (R.flatten_restaurant_feed_query, R.FLATTEN_RESTAURANT_FEED_SQL),
    (C.county_growth_query, C.COUNTY_GROWTH_SQL),
    (C.institutions_by_county_query, C.INSTITUTIONS_BY_COUNTY_SQL),
    (C.institutions_per_county_counts_query, C.INSTITUTIONS_PER_COUNTY_COUNTS_SQL),
    (C.zip_crosswalk_conflicts_query, C.ZIP_CROSSWALK_CONFLICTS_SQL),
    (SS.state_summary_query, SS.STATE_SUMMARY_SQL),
    (SS.state_size_rankings_query, SS.STATE_SIZE_RANKINGS_SQL),
    (SS.state_per_capita_rates_query, SS.STATE_PER_CAPITA_RATES_SQL),
    (SS.state_per_area_rates_query, SS.STATE_PER_AREA_RATES_SQL),
    (A.attendance_by_school_year_query, A.ATTENDANCE_BY_SCHOOL_YEAR_SQL),
    (A.attendance_daily_rate_query, A.ATTENDANCE_DAILY_RATE_SQL),
    (A.attendance_balance_check_query, A.ATTENDANCE_BALANCE_CHECK_SQL),
    (A.absenteeism_ranking_query, A.ABSENTEEISM_RANKING_SQL),
    (S.shipment_totals_per_supplier_query, S.SHIPMENT_TOTALS_PER_SUPPLIER_SQL),
    (S.title_sales_curve_query, S.TITLE_SALES_CURVE_SQL),
    (L.libraries_open_at_query, L.LIBRARIES_OPEN_AT_SQL),
    (L.library_open_counts_query, L.LIBRARY_OPEN_COUNTS_SQL),
    (R.restaurant_fact_sheets_query, R.RESTAURANT_FACT_SHEETS_SQL),
    (C.campus_root_institution_query, C.CAMPUS_ROOT_INSTITUTION_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(odd_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, f)}')")
    yield con
    con.close()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_dir, odd_duck, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables_without_ansi(spark, odd_dir, odd_duck, query, sql):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(query(spark, odd_dir), odd_duck, sql)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
