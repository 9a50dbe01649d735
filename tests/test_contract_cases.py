"""Hand-written cases with their expected results: labels, streams, files in splits, exact means, gaps and repeats."""

import pytest

from cropwise import jobs
from cropwise.functions.text import integer_text
from cropwise.operators import cleaning, estimates, grouped, profiling, statistics
from cropwise.sources.sinks import ReportExistsError
from cropwise.streaming.totals import records_stream
from tests.fixtures import UNIT_ROWS, records

PRODUCTION = "Production Quantity"


def crop(area, year, value, category="figs", element=PRODUCTION, footnote="F"):
    return (area, 51, element, year, "tonnes", value, footnote, category)


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("count", [1, 10_500])
def test_long_label_lists_work_alike_in_tables_and_streams(spark, tmp_path, count):
    rows = records(spark, [crop("Foo", 2001, 5), crop("World", 2001, 70), crop(None, 2001, 1)])
    labels = spark.createDataFrame([("Foo",)] + [(f"label {i}",) for i in range(count)], "label string")
    assert {r.country_or_area for r in cleaning.clean_typed(rows, labels).collect()} == {"World", "blank"}
    rows.write.parquet(str(tmp_path / "landing"))
    stream = cleaning.clean_typed(records_stream(spark, str(tmp_path / "landing")), labels)
    query = stream.writeStream.format("memory").queryName(f"labels{count}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.country_or_area for r in spark.table(f"labels{count}").collect()} == {"World", "blank"}


def test_truncated_mean_is_exact(spark):
    untyped = cleaning.clean_untyped(records(spark, [crop("A", 1, 2**53 + 1), crop("B", 1, -3), crop("B", 1, -4), crop("C", 1, None)]), [])
    mean = lambda area: statistics.stats_all_elements(untyped, "figs", area).first().Average_Production
    assert (mean("A"), mean("B"), mean("C"), mean("D")) == (2**53 + 1, -3, None, None)
    assert {r.Country: r.Average_Production for r in grouped.all_elements_stats_by_country(untyped).collect()} == {"A": 2**53 + 1, "B": -3, "C": None}


def test_year_text_with_a_line_break_is_refused(spark):
    texts = spark.createDataFrame([("2001",), ("2001\n",), ("-5",), ("",)], "t string")
    assert [r[0] for r in texts.select(integer_text("t")).collect()] == [True, False, True, False]
    with pytest.raises(ValueError):
        statistics.year_argument("2001\n")


def test_growth_skips_no_decade(spark):
    rows = records(spark, [crop("A", 1965, 5), crop("A", 1971, 8), crop("A", 1999, 20), crop("A", None, 9)])
    assert values(grouped.production_growth_by_decade(cleaning.clean_typed(rows, []))) == [
        ("figs", 1960, 5, None, None), ("figs", 1970, 8, 5, 3), ("figs", 1990, 20, None, None)
    ]


def test_duplicate_keys_and_repeated_rows(spark):
    rows = records(spark, [crop("A", 1, 5)] * 3 + [crop("B", 1, 5), crop("B", 1, 7), crop("B", 1, 7)] + [crop("C", 1, 1), crop(None, None, None, None)] * 2)
    cleaned = cleaning.clean_typed(rows, [])
    assert values(profiling.duplicate_keys(cleaned)) == sorted(
        [("A", "figs", PRODUCTION, 1, 3, 1, 5, 5), ("B", "figs", PRODUCTION, 1, 3, 2, 5, 7), ("C", "figs", PRODUCTION, 1, 2, 1, 1, 1), ("blank", None, PRODUCTION, 0, 2, 1, 0, 0)], key=repr
    )
    assert sorted(r.copies for r in profiling.repeated_rows(rows).collect()) == [2, 2, 2, 3]


def test_subtotals_against_their_areas(spark):
    rows = records(spark, [crop("North ", 1, 100), crop("A", 1, 40), crop("A", 1, 30), crop("B\t", 1, 50), crop("North", 2, 9), crop("C", 2, 1)])
    regions = spark.createDataFrame([("North", "A"), ("North", "B"), ("North", "Z"), ("South", "C")], "region string, area string")
    assert values(profiling.subtotal_reconciliation(rows, regions)) == [("North", "figs", 1, 100, 2, 90, 10), ("North", "figs", 2, 9, 0, None, None)]


def test_estimated_areas_are_close(spark):
    rows = records(spark, [crop(f"area {i % 900}", 2001, i) for i in range(1800)])
    assert abs(estimates.approx_reporting_countries(rows).first().areas_estimate - 900) <= 90


def test_jobs_write_their_reports_once(spark, tmp_path):
    records(spark, UNIT_ROWS).write.parquet(str(tmp_path / "crop_records.parquet"))
    spark.createDataFrame([("World", "global")], "label string, label_group string").write.parquet(str(tmp_path / "exclusion_labels.parquet"))
    target = tmp_path / "report.tsv"
    lines = jobs.production_report(spark, str(tmp_path), "figs", 2001, "Eastvale", report_path=str(target))
    assert lines.count() == 4 + 6 and target.read_text().endswith("Total_Production\n1300\n\n")
    with pytest.raises(ReportExistsError):
        jobs.all_elements_report(spark, str(tmp_path), "figs", "2001", "Eastvale", report_path=str(target))
