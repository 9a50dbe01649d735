"""Profiles checked on small made-up tables."""

from cropwise.operators.cleaning import clean_typed
from cropwise.operators.profiling import unlisted_subtotal_detection, yield_consistency_check
from tests.fixtures import records


def _row(area, element, value, year=2001, footnote=None, category="wheat"):
    code = {"Production Quantity": 51, "Area Harvested": 31, "Yield": 41}[element]
    unit = {"Production Quantity": "tonnes", "Area Harvested": "Ha", "Yield": "Hg/Ha"}[element]
    return (area, code, element, year, unit, value, footnote, category)


def test_yield_consistency(spark):
    rows = [
        _row("Good", "Production Quantity", 100), _row("Good", "Area Harvested", 40), _row("Good", "Yield", 25000),
        _row("Bad", "Production Quantity", 100), _row("Bad", "Area Harvested", 40), _row("Bad", "Yield", 30000),
        _row("Restated", "Production Quantity", 100), _row("Restated", "Production Quantity", 120),
        _row("Restated", "Area Harvested", 40), _row("Restated", "Yield", 1),
        _row("NoArea", "Production Quantity", 100), _row("NoArea", "Area Harvested", 0), _row("NoArea", "Yield", 1),
    ]
    out = yield_consistency_check(clean_typed(records(spark, rows), [])).collect()
    assert [(r["country_or_area"], r["computed_yield"], r["gap"]) for r in out] == [("Bad", 25000.0, 5000.0)]


def test_unlisted_subtotals(spark):
    labels = spark.createDataFrame([("World", "global")], "label string, label_group string")
    rows = [
        _row("Asia", "Production Quantity", 900, footnote="A"),
        _row("Asia", "Production Quantity", 950, year=2002, footnote="A"),
        _row(" World", "Production Quantity", 990, footnote="A"),
        _row("World", "Production Quantity", 999, footnote="A"),
        _row("Chad", "Production Quantity", 10),
        _row("Chad", "Production Quantity", 11, year=2002, footnote="F"),
    ]
    found = {r["country_or_area"]: r for r in unlisted_subtotal_detection(records(spark, rows), labels).collect()}
    assert set(found) == {"Asia", " World"}
    assert found["Asia"]["aggregate_rows"] == 2 and found["Asia"]["name_match"]
    assert found[" World"]["hidden_label"] and not found["Asia"]["hidden_label"]
