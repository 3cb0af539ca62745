import pytest
from tests.oracle import assert_same

EMPTY_OK = {"bom_cycle_check"}


def test_colour_export_round_trip(spark, data_root, scratch):
    from orderlens.plans.baskets import EXPORT_COLOR_QUARTER_TOTALS_SQL, export_color_quarter_totals
    from orderlens.sources.documents import read_exported_documents

    d = f"{data_root}/sf0.01"
    out = f"{scratch}/export"
    from_csv = export_color_quarter_totals(spark, d, out_dir=out)
    assert_same(from_csv, EXPORT_COLOR_QUARTER_TOTALS_SQL, d)
    header = open(next(__import__("glob").iglob(f"{out}/csv/*.csv"))).readline().strip()
    assert header == "Color,Quarter,Sold Quantity"
    from_docs = read_exported_documents(spark, out)
    assert sorted(map(tuple, from_docs.collect())) == sorted(map(tuple, from_csv.collect()))
