"""The running top ten while releases restate figures. All rows are made up."""

import pytest

from cropwise.operators.cleaning import clean_typed
from cropwise.operators.grouped import top_producers_by_category_year
from cropwise.streaming.ingest import export_lines_stream
from cropwise.streaming.restated_producers import _floors, _reaching, read_restated_producers, start_restated_producers
from tests.fixtures import records

HEADER = "country_or_area,element_code,element,year,unit,value,value_footnotes,category"


def row(area, year, value, category="figs"):
    return (area, 51, "Production Quantity", year, "tonnes", value, "F", category)


# Fourteen areas, one of them twice; a crop that no release states; rows without area or year; a subtotal.
TABLE = [row(f"Area {i:02}", 2001, 100 - i) for i in range(14)] + [row("Area 03", 2001, 97), row("Ava", 2001, 3, "dates")]
TABLE += [row(None, 2001, 95), row("Bel", None, 5), row("Cor", None, 6), row("World", 2001, 9999)]
FILES = {
    # The first place falls free, a subtotal is restated, and one line has a bad number.
    "r1.csv": ["Area 00,51,Production Quantity,2001,tonnes,1,F,figs", "World,51,Production Quantity,2001,tonnes,1,F,figs", "Area 01,51,Production Quantity,2001,tonnes,x,F,figs"],
    # A figure that was low before, one without value, one that held two places, a new year, and year 0, where rows without year stand.
    "r2.csv": [
        "Area 00,51,Production Quantity,2001,tonnes,98,F,figs", "Area 02,51,Production Quantity,2001,tonnes,,F,figs", " Area 03,51,Production Quantity,2001,tonnes,2,F,figs",
        "Dun,51,Production Quantity,2002,tonnes,2,F,figs", "Bel,51,Production Quantity,0,tonnes,1,F,figs", "blank,51,Production Quantity,2001,tonnes,4,F,figs",
    ],
    "r3.csv": ["Area 13,51,Production Quantity,2001,tonnes,500,F,figs", "Dun,51,Production Quantity,2002,tonnes,7,F,figs", "Area 09,51,Yield,2001,Hg/Ha,7,F,figs"],
}


def test_repeated_batches_change_nothing(spark, tmp_path):
    """A stream that lost its progress reads all files again; batches that are complete are skipped."""
    rows = [("r1.csv", i, line) for i, line in enumerate([HEADER, *FILES["r1.csv"]], 1)]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(landing)
    found = []
    for run in ("one", "two"):
        start_restated_producers(export_lines_stream(spark, landing), records(spark, TABLE), ["World"], state, str(tmp_path / run)).awaitTermination()
        found.append(sorted(map(tuple, read_restated_producers(spark, state).collect())))
    assert found[0] == found[1]


def test_few_rows_of_a_large_crop_are_ranked(spark):
    """Rows that cannot be among the ten are left out before ranking; small crops and missing values keep all of theirs."""
    large = [row(f"Area {i}", 2001, (i * 7919) % 5000) for i in range(5000)]
    small = [row("Ava", None, None, "dates"), row("Bel", None, 3, "dates"), row("World", 2001, 9999)]
    table = records(spark, large + small)
    leading = _reaching(table, _floors(clean_typed(table, ["World"])))
    assert leading.where("category = 'dates'").count() == 2
    assert leading.count() < 100
    found, expected = (top_producers_by_category_year(clean_typed(rows, ["World"])).collect() for rows in (leading, table))
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
