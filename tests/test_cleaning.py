"""Loader rules and the subtotal exclusion."""


from cropwise.functions.text import trim_control, trim_spaces, trim_whitespace
from cropwise.operators.cleaning import clean_typed, clean_untyped, exclude_regions
from tests.fixtures import records

# Made-up areas with the kinds of padding found in exports.
PADDED = [
    ("World", 51, "Production Quantity", 2001, "tonnes", 1, None, "x"),
    (" World", 51, "Production Quantity", 2001, "tonnes", 2, None, "x"),
    ("world", 51, "Production Quantity", 2001, "tonnes", 3, None, "x"),
    ("Europe\t", 51, "Production Quantity", 2001, "tonnes", 4, None, "x"),
    (" World", 51, "Production Quantity", 2001, "tonnes", 5, None, "x"),
    (None, None, None, None, None, None, None, None),
    ("Chad\r", 51, "Production Quantity", None, "tonnes", None, None, "x"),
]


def test_exclude_regions_keeps_nulls_and_exact_only(spark):
    out = exclude_regions(records(spark, PADDED), ["World"])
    assert sorted(r[0] or "" for r in out.select("country_or_area").collect()) == sorted(
        ["", " World", "world", "Europe\t", " World", "Chad\r"]
    )
    assert exclude_regions(records(spark, PADDED), []).count() == len(PADDED)


def test_typed_fills_trims_and_drops(spark):
    out = clean_typed(records(spark, PADDED), ["World", "Europe"]).collect()
    areas = sorted(r["country_or_area"] for r in out)
    assert areas == sorted(["world", " World", "blank", "Chad"])
    chad = [r for r in out if r["country_or_area"] == "Chad"][0]
    assert (chad["year"], chad["value"], chad["value_footnotes"]) == (0, 0, "blank")
    blank = [r for r in out if r["country_or_area"] == "blank"][0]
    assert blank["element"] is None and blank["category"] is None and blank["element_code"] == 0


def test_untyped_trims_spaces_only(spark):
    out = clean_untyped(records(spark, PADDED), ["World", "Europe"]).collect()
    countries = sorted((r["Country"] or "<null>") for r in out)
    assert countries == sorted(["world", "Europe\t", " World", "<null>", "Chad\r"])
    assert [r for r in out if r["Country"] is None][0]["Value"] is None


def test_trim_functions(spark):
    df = spark.createDataFrame([("\t\r a b \x00",), (" c ",), (None,)], "s string")
    got = df.select(trim_control("s"), trim_spaces("s"), trim_whitespace(trim_control("s"))).collect()
    assert tuple(got[0]) == ("a b", "\t\r a b \x00", "a b")
    assert tuple(got[1]) == (" c ", " c ", "c")
    assert tuple(got[2]) == (None, None, None)


def test_filters_reach_the_scan(spark, data_dir):
    from cropwise.operators.statistics import total_production
    from cropwise.sources.tables import read_crop_records

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        q = total_production(clean_typed(read_crop_records(spark, data_dir)), "maize", 2001)
        plan = q._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(element,Production Quantity)" in plan
    assert "EqualTo(category,maize)" in plan
    assert "ReadSchema: struct<country_or_area:string,element:string,year:int,value:bigint,category:string>" in plan
