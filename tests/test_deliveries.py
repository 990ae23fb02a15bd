"""CSV deliveries keep every value and set unreadable rows aside whole."""

from __future__ import annotations

import pytest

from basketry.plans import outputs
from basketry.plans.refresh import load_deliveries
from basketry.sources.deliveries import read_delivery
from basketry.sources.tables import REQUIRED_COLUMNS, SOURCE_TABLES, SourceSchemaError

# Rows made up for the test: outer spaces, quotes, line breaks, empty text, NULL.
PRODUCTS = '''PRODUCT_ID,DEPARTMENT,BRAND,COMMODITY_DESC,MANUFACTURER,NOTE
1, Café ,"a ""b"", c","two
lines",7,x
1, Café ,"a ""b"", c","two
lines",7,x
2,"",,"carriage\r\nreturn",,
three,"kept, whole",,,1,
4,short
'''
LINES = '''household_key,BASKET_ID,DAY,PRODUCT_ID,SALES_VALUE,WEEK_NO,STORE_ID,RETAIL_DISC,COUPON_DISC,ingested_at
1,5,3,9,-0.0,1,1,0,0,2025-01-01T10:00:00.123456Z
1,5,3,9,0.0,1,1,0,0,2025-01-01T10:00:00.123457Z
1,5,n/a,9,1.5,1,1,0,0,2025-01-01T10:00:00Z
'''


@pytest.fixture()
def folder(tmp_path):
    texts = {name: ",".join(REQUIRED_COLUMNS[name]) + "\n" for name in SOURCE_TABLES}
    for name, text in (texts | {"product": PRODUCTS, "transaction_data": LINES}).items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return tmp_path


def test_values_survive_and_misfits_keep_their_text(spark, folder):
    out = str(folder / "typed")
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in load_deliveries(spark, str(folder), out).collect()}
    loaded = [tuple(r) for r in outputs.read_committed(spark, out, "product").collect()]
    repeated = (1, " Café ", 'a "b", c', "two\nlines", 7, "x")
    assert sorted(loaded) == [repeated, repeated, (2, "", None, "carriage\r\nreturn", None, None)]
    rejected = outputs.read_committed(spark, out, "product_rejected").collect()
    assert {r["original_text"] for r in rejected} == {'three,"kept, whole",,,1,', "4,short"}
    assert report["product", "BRAND"] == (3, 2, 1, 1)
    assert report["transaction_data", "SALES_VALUE"] == (2, 1, 0, 1)
    assert report["transaction_data", "ingested_at"] == (2, 1, 0, 2)
    assert report["coupon", "COUPON_UPC"] == (0, 0, 0, 0)
    times = outputs.read_committed(spark, out, "transaction_data").selectExpr("unix_micros(ingested_at) % 1000000").collect()
    assert sorted(t[0] for t in times) == [123456, 123457]


def test_a_missing_file_or_column_is_named(spark, folder):
    with pytest.raises(SourceSchemaError, match="causal_data"):
        read_delivery(spark, str(folder / "typed"), "causal_data")
    (folder / "other").mkdir()
    (folder / "other" / "coupon.csv").write_text("COUPON_UPC,CAMPAIGN\n1,2\n")
    with pytest.raises(SourceSchemaError, match="coupon: DESCRIPTION"):
        read_delivery(spark, str(folder / "other"), "coupon")
