"""Small crop tables built by the tests."""

from cropwise.schema import RECORD_SCHEMA

# Made-up rows: unsorted, two areas tied in 2001, an area-harvested row that matches every other filter, another crop.
UNIT_ROWS = [
    ("Southmark", 51, "Production Quantity", 2001, "tonnes", 300, "F", "figs"),
    ("Eastvale", 31, "Area Harvested", 2001, "Ha", 900, "F", "figs"),
    ("Eastvale", 51, "Production Quantity", 1999, "tonnes", 120, "F", "figs"),
    ("Northby", 51, "Production Quantity", 2001, "tonnes", 500, "*", "figs"),
    ("Eastvale", 51, "Production Quantity", 2001, "tonnes", 500, "F", "figs"),
    ("Eastvale", 51, "Production Quantity", 2001, "tonnes", 70, "F", "dates"),
]

# Edge cases: padding, nulls, subtotals (listed and unlisted), a tab, a missing year.
EDGE_CSV = (
    "country_or_area,element_code,element,year,unit,value,value_footnotes,category\n"
    "Peru,51,Production Quantity,2001,tonnes,100,F,figs\n"
    " Peru ,51,Production Quantity,2002,tonnes,201,,figs\n"
    "Peru,51,Production Quantity,2003,tonnes,,,figs\n"
    "Peru,31,Area Harvested,2001,Ha,901,F,figs\n"
    "World ,51,Production Quantity,2001,tonnes,9999,A,figs\n"
    "South Africa,51,Production Quantity,2001,tonnes,70,,figs\n"
    "Asia,51,Production Quantity,2001,tonnes,500,A,figs\n"
    ",,Production Quantity,2001,tonnes,7,,figs\n"
    '"Korea, Republic of",51,Production Quantity,2001,tonnes,100,,figs\n'
    "Europe\t,51,Production Quantity,2001,tonnes,300,A,figs\n"
    "Chile,51,Production Quantity,,tonnes,40,,figs\n"
)


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def edge_lines(spark):
    lines = EDGE_CSV.rstrip("\n").split("\n")
    return spark.createDataFrame([("edge.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
