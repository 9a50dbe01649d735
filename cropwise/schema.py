"""Record layout, cleaning defaults, subtotal labels and rank orders."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The fixed eight-column layout of a crop export, all columns nullable.
RECORD_SCHEMA = StructType(
    [
        StructField("country_or_area", StringType(), True),
        StructField("element_code", IntegerType(), True),
        StructField("element", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("unit", StringType(), True),
        StructField("value", LongType(), True),
        StructField("value_footnotes", StringType(), True),
        StructField("category", StringType(), True),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# The untyped profile keeps four columns under these names.
UNTYPED_COLUMNS = ("Country", "Year", "Value", "Category")

# Values the typed loader puts in place of nulls; element, unit and category stay null.
FILL_DEFAULTS = {
    "country_or_area": "blank",
    "element_code": 0,
    "year": 0,
    "value": 0,
    "value_footnotes": "blank",
}

# The element text that marks a production row.
PRODUCTION_ELEMENT = "Production Quantity"

# The default subtotal labels removed from area names, matched exactly and
# case-sensitively. The list keeps two real countries (South Africa, Western
# Sahara) and lacks some regions (Asia, Africa, Oceania, Caribbean); that is
# the established default, so it is kept and every query accepts another list.
DEFAULT_EXCLUSION_LABELS = (
    "World", "Central America", "Central Asia", "Americas", "Eastern Africa", "Eastern Asia",
    "Eastern Europe", "European Union", "Europe", "Australia and New Zealand", "Middle Africa",
    "Net Food Importing Developing Countries", "Small Island Developing States",
    "Least Developed Countries", "countries", "Low Income Food Deficit Countries",
    "Northern Africa", "Northern America", "Northern Europe", "South Africa", "South America",
    "South-Eastern Asia", "Southern Africa", "Southern Asia", "Southern Europe", "Western Africa",
    "Western Asia", "Western Europe", "Western Sahara",
)

# Rank order of typed rows: value descending, then these ascending, nulls last.
TYPED_TIE_BREAKERS = ("country_or_area", "year", "element_code", "element", "unit", "value_footnotes")

# Example arguments used by the table-level jobs when none are given.
DEFAULT_CATEGORY = "maize"
DEFAULT_YEAR = 2001
DEFAULT_COUNTRY = "Homebuba Islands"

# Raw export lines: one row per physical line of a file.
LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)
