"""The table divided by crop. All rows are made up."""

from cropwise.sources.crop_table import read_by_crop, store_by_crop
from tests.fixtures import records


def test_names_survive_and_other_crops_stay_unread(spark, tmp_path):
    names = ["maize", "Maize", " maize", "maize ", "a/b%20c=d", "", None, "null", "007", "é" * 500, "__HIVE_DEFAULT_PARTITION__"]
    rows = [("Eastvale", 51, "Production Quantity", 2001, "tonnes", i, "F", name) for i, name in enumerate(names)] * 2
    crops, path = records(spark, rows), str(tmp_path / "crops")
    assert store_by_crop(crops, path) is True and store_by_crop(crops, path) is False
    found = [tuple(r) for r in read_by_crop(spark, path).collect()]
    assert sorted(found, key=repr) == sorted(rows, key=repr)
    for i, name in enumerate(names):
        if name is not None:
            assert {tuple(r) for r in read_by_crop(spark, path, name).collect()} == {rows[i]}
    one = read_by_crop(spark, path, "maize")
    scan = next(line for line in one._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "crop_key" in scan.partition("PartitionFilters: ")[2].partition("PushedFilters")[0]
