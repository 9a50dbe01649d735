"""Table-level jobs: each reads a dataset folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)`` and reads the parquet tables of that
folder (``crop_records``, ``exclusion_labels``, ``report_requests``,
``crop_csv_lines``). Single-crop jobs accept keyword arguments and default to
the package's example arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.operators import cleaning, estimates, figures, forecasts, grouped, misspellings, periods, profiling, span_summaries, statistics
from cropwise.schema import DEFAULT_CATEGORY, DEFAULT_COUNTRY, DEFAULT_YEAR
from cropwise.session import scratch_path
from cropwise.sources.crop_table import read_by_crop, store_by_crop
from cropwise.sources.sinks import write_table_once
from cropwise.sources.tables import read_crop_records, read_exclusion_labels, read_report_requests, read_table


def _typed(spark: SparkSession, tables_dir: str, year: int | str | None = None) -> DataFrame:
    """Typed cleaned rows, of one year or of all."""
    records = read_crop_records(spark, tables_dir)
    if year is not None:
        records = cleaning.stored_in_year(records, statistics.year_argument(year))
    return cleaning.clean_typed(records, read_exclusion_labels(spark, tables_dir))


def _untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_untyped(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


# Loaders ---------------------------------------------------------------------


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it from there."""
    write_table_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crop_clean_typed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed cleaned rows to ``path``, by default in the session's scratch folder, and return that table."""
    return _stored(_typed(spark, tables_dir), path or scratch_path(spark, "cleaned-typed"))


def crop_clean_untyped(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the untyped cleaned rows to ``path``, by default in the session's scratch folder, and return that table."""
    return _stored(_untyped(spark, tables_dir), path or scratch_path(spark, "cleaned-untyped"))


def crop_table_by_crop(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the typed cleaned rows divided by crop at ``path``, by default in the session's scratch folder, and return that table."""
    path = path or scratch_path(spark, "by-crop")
    store_by_crop(_typed(spark, tables_dir), path)
    return read_by_crop(spark, path)


def exclude_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.exclude_regions(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


# One crop, one year or area ----------------------------------------------------


def total_production(spark, tables_dir, category=DEFAULT_CATEGORY, year=DEFAULT_YEAR):
    return statistics.total_production(_typed(spark, tables_dir, year), category, year)


def production_stats(spark, tables_dir, category=DEFAULT_CATEGORY, country=DEFAULT_COUNTRY):
    return statistics.production_stats(_typed(spark, tables_dir), category, country)


def rank_producers(spark, tables_dir, category=DEFAULT_CATEGORY, year=DEFAULT_YEAR):
    return statistics.rank_producers(_typed(spark, tables_dir, year), category, year)


def rank_years(spark, tables_dir, category=DEFAULT_CATEGORY, country=DEFAULT_COUNTRY):
    return statistics.rank_years(_typed(spark, tables_dir), category, country)


def top_producers(spark, tables_dir, category=DEFAULT_CATEGORY, year=DEFAULT_YEAR):
    return statistics.top_producers(_typed(spark, tables_dir, year), category, year)


def top_year(spark, tables_dir, category=DEFAULT_CATEGORY, country=DEFAULT_COUNTRY):
    return statistics.top_year(_typed(spark, tables_dir), category, country)


def total_all_elements(spark, tables_dir, category=DEFAULT_CATEGORY, year=str(DEFAULT_YEAR)):
    return statistics.total_all_elements(_untyped(spark, tables_dir), category, year)


def stats_all_elements(spark, tables_dir, category=DEFAULT_CATEGORY, country=DEFAULT_COUNTRY):
    return statistics.stats_all_elements(_untyped(spark, tables_dir), category, country)


def top_producers_all_elements(spark, tables_dir, category=DEFAULT_CATEGORY, year=str(DEFAULT_YEAR)):
    return statistics.top_producers_all_elements(_untyped(spark, tables_dir), category, year)


def top_year_all_elements(spark, tables_dir, category=DEFAULT_CATEGORY, country=DEFAULT_COUNTRY):
    return statistics.top_year_all_elements(_untyped(spark, tables_dir), category, country)


# Every crop at once ------------------------------------------------------------


def production_totals_by_category_year(spark, tables_dir):
    return grouped.production_totals_by_category_year(_typed(spark, tables_dir))


def production_stats_by_country(spark, tables_dir):
    return grouped.production_stats_by_country(_typed(spark, tables_dir))


def top_producers_by_category_year(spark, tables_dir):
    return grouped.top_producers_by_category_year(_typed(spark, tables_dir))


def best_year_by_country(spark, tables_dir):
    return grouped.best_year_by_country(_typed(spark, tables_dir))


def producer_ranks_by_category_year(spark, tables_dir):
    return grouped.producer_ranks_by_category_year(_typed(spark, tables_dir))


def year_ranks_by_country(spark, tables_dir):
    return grouped.year_ranks_by_country(_typed(spark, tables_dir))


def all_elements_totals_by_category_year(spark, tables_dir):
    return grouped.all_elements_totals_by_category_year(_untyped(spark, tables_dir))


def all_elements_stats_by_country(spark, tables_dir):
    return grouped.all_elements_stats_by_country(_untyped(spark, tables_dir))


def all_elements_top_producers_by_category_year(spark, tables_dir):
    return grouped.all_elements_top_producers_by_category_year(_untyped(spark, tables_dir))


def all_elements_best_year_by_country(spark, tables_dir):
    return grouped.all_elements_best_year_by_country(_untyped(spark, tables_dir))


def element_totals_by_category_year(spark, tables_dir):
    return grouped.element_totals_by_category_year(_typed(spark, tables_dir))


def profile_gap_by_category_year(spark, tables_dir):
    return grouped.profile_gap_by_category_year(
        read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir)
    )


def production_share_of_top10(spark, tables_dir):
    return grouped.production_share_of_top10(_typed(spark, tables_dir))


def production_growth_by_decade(spark, tables_dir):
    return grouped.production_growth_by_decade(_typed(spark, tables_dir))


def statistics_export_tsv(spark, tables_dir, folder=None):
    """Export the statistics of every crop, area and year to ``folder``, by default a scratch folder, and return its data lines."""
    from cropwise.plans import statistics_export

    folder = folder or scratch_path(spark, "statistics")
    statistics_export.export_statistics(_typed(spark, tables_dir), folder)
    return statistics_export.read_statistics(spark, folder)


# Profiles of the crop table ----------------------------------------------------


def exclusion_audit(spark, tables_dir):
    return profiling.exclusion_audit(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


def duplicate_keys(spark, tables_dir):
    return profiling.duplicate_keys(_typed(spark, tables_dir))


def repeated_rows(spark, tables_dir):
    return profiling.repeated_rows(read_crop_records(spark, tables_dir))


def column_null_profile(spark, tables_dir):
    return profiling.column_null_profile(read_crop_records(spark, tables_dir))


def category_catalog(spark, tables_dir):
    return profiling.category_catalog(_typed(spark, tables_dir))


def area_catalog(spark, tables_dir):
    return profiling.area_catalog(_typed(spark, tables_dir))


def reporting_countries_by_category_year(spark, tables_dir):
    return profiling.reporting_countries_by_category_year(_typed(spark, tables_dir))


def unlisted_subtotal_detection(spark, tables_dir):
    return profiling.unlisted_subtotal_detection(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


def element_unit_combinations(spark, tables_dir):
    return profiling.element_unit_combinations(read_crop_records(spark, tables_dir))


def category_spelling_variants(spark, tables_dir):
    return profiling.category_spelling_variants(read_crop_records(spark, tables_dir))


def area_spelling_variants(spark, tables_dir):
    return profiling.area_spelling_variants(_typed(spark, tables_dir))


def misspelt_area_names(spark, tables_dir, max_distance=misspellings.MAX_DISTANCE):
    """Unknown area names with the known names that were probably meant."""
    regions, labels = read_table(spark, tables_dir, "area_regions"), read_exclusion_labels(spark, tables_dir)
    return misspellings.misspelt_area_names(read_crop_records(spark, tables_dir), regions, labels, max_distance)


def yield_consistency_check(spark, tables_dir):
    known = read_crop_records(spark, tables_dir).where("year IS NOT NULL AND value IS NOT NULL")
    return profiling.yield_consistency_check(cleaning.clean_typed(known, read_exclusion_labels(spark, tables_dir)))


def subtotal_reconciliation(spark, tables_dir):
    return profiling.subtotal_reconciliation(read_crop_records(spark, tables_dir), read_table(spark, tables_dir, "area_regions"))


def crop_figures_side_by_side(spark, tables_dir):
    return figures.crop_figures_side_by_side(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


def production_periods(spark, tables_dir):
    return periods.production_periods(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir))


def implausible_production(spark, tables_dir, factor=figures.IMPLAUSIBLE_FACTOR):
    return figures.implausible_production(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir), factor)


# Reports -----------------------------------------------------------------------


def production_report(spark, tables_dir, category=DEFAULT_CATEGORY, year=DEFAULT_YEAR, country=DEFAULT_COUNTRY, report_path=None):
    """Write the typed report to ``report_path``, by default in the session's scratch folder, and return its lines."""
    from cropwise.plans import report

    lines = report.production_report(
        read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir), category, year, country
    )
    return report.publish_report(lines, report_path or scratch_path(spark, "report.tsv"))


def all_elements_report(spark, tables_dir, category=DEFAULT_CATEGORY, year=str(DEFAULT_YEAR), country=DEFAULT_COUNTRY, report_path=None):
    """Write the all-elements report to ``report_path``, by default in the session's scratch folder, and return its lines."""
    from cropwise.plans import report

    lines = report.all_elements_report(
        read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir), category, year, country
    )
    return report.publish_report(lines, report_path or scratch_path(spark, "report.tsv"))


# Report requests ---------------------------------------------------------------


def report_paths(requests, output):
    """(request_id, report_path) with the paths that requests name moved below ``output``/reports."""
    below = F.concat(F.lit(f"{output}/reports/"), F.regexp_replace("report_path", "^([a-z0-9]+:)?/*", ""))
    return requests.select("request_id", below.alias("report_path")).distinct()


def batch_reports(spark, tables_dir, output=None):
    """Answer the whole queue under ``output``, by default a scratch folder, and return the lines of all reports.

    Files keep the path that the request names, below ``output``/reports.
    """
    from cropwise.plans import batch

    output = output or scratch_path(spark, "batch-reports")
    requests = read_report_requests(spark, tables_dir)
    tables = read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir)
    return batch.serve_batch_reports(requests, *tables, output, report_paths(requests, output))


def report_request_rejections(spark, tables_dir):
    from cropwise.plans import batch

    return batch.report_request_rejections(read_report_requests(spark, tables_dir))


# Estimates and fits ------------------------------------------------------------


def approx_reporting_countries(spark, tables_dir):
    return estimates.approx_reporting_countries(_typed(spark, tables_dir))


def approx_median_production(spark, tables_dir):
    return estimates.approx_median_production(_typed(spark, tables_dir))


def production_estimates_by_span(spark, tables_dir, spans=span_summaries.SPANS, path=None):
    """Store one summary per crop and year at ``path``, by default in the session's scratch folder, and answer all spans from that table."""
    summaries = _stored(span_summaries.summarise_years(_typed(spark, tables_dir)), path or scratch_path(spark, "year-summaries"))
    return span_summaries.estimates_by_span(summaries, spans)


def production_forecast(spark, tables_dir, last_year=forecasts.LAST_YEAR):
    return forecasts.production_forecast(read_crop_records(spark, tables_dir), read_exclusion_labels(spark, tables_dir), last_year)


def production_trend_fit(spark, tables_dir):
    return estimates.production_trend_fit(_typed(spark, tables_dir))
