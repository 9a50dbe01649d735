"""Approximate counts and medians stay within their stated error; the fit is least squares."""

import math

from pyspark.sql import functions as F

from cropwise import jobs
from cropwise.operators.estimates import production_trend_fit
from cropwise.operators.profiling import reporting_countries_by_category_year
from tests.fixtures import records


def test_distinct_estimate_within_ten_percent(spark, data_dir):
    exact = jobs.reporting_countries_by_category_year(spark, data_dir)
    approx = jobs.approx_reporting_countries(spark, data_dir)
    joined = exact.join(approx, ["category", "year"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["areas"] is not None and r["areas_estimate"] is not None
        assert r["areas_estimate"] > 0
        assert abs(r["areas_estimate"] - r["areas"]) <= math.ceil(0.1 * r["areas"])


def test_median_estimate_rank_within_one_percent(spark, data_dir):
    from cropwise.operators.cleaning import clean_typed, is_production
    from cropwise.sources.tables import read_crop_records, read_exclusion_labels

    typed = clean_typed(read_crop_records(spark, data_dir), read_exclusion_labels(spark, data_dir)).where(is_production())
    values = typed.groupBy("category", "year").agg(F.sort_array(F.collect_list("value")).alias("vs"))
    approx = jobs.approx_median_production(spark, data_dir)
    for r in values.join(approx, ["category", "year"]).collect():
        vs, n = r["vs"], len(r["vs"])
        assert r["rows"] == n
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vs) if v == r["median_estimate"]]
        assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_trend_fit_is_least_squares(spark):
    rows = [("A", 51, "Production Quantity", y, "t", 10 + 3 * (y - 2000), None, "c") for y in range(2000, 2010)]
    rows += [("B", 51, "Production Quantity", 2001, "t", 5, None, "c"), ("B", 51, "Production Quantity", 2001, "t", 7, None, "c")]
    fit = {r["country_or_area"]: r for r in production_trend_fit(records(spark, rows)).collect()}
    assert set(fit) == {"A"}
    assert fit["A"]["points"] == 10
    assert abs(fit["A"]["slope"] - 3.0) < 1e-9
    assert abs(fit["A"]["level_2016"] - 58.0) < 1e-6
    areas = {r["year"]: r["areas"] for r in reporting_countries_by_category_year(records(spark, rows)).collect()}
    assert areas[2001] == 2 and areas[2000] == 1 and len(areas) == 10
