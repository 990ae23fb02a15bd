"""The feature table on a small shop whose values can be worked out by hand."""

from __future__ import annotations

import pytest

from basketry.plans.features import household_features
from basketry.sources.tables import DEMOGRAPHIC_COLUMNS

HOUSEHOLDS = range(1, 41)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """40 households buy products 101-103 once a week for three weeks, each in a basket of its own."""
    folder = tmp_path_factory.mktemp("shop")
    lines = [(h, week, p) for week in (1, 2, 3) for h in HOUSEHOLDS for p in (101, 102, 103)]
    tables = {
        "transaction_data": (
            [(h, k, week, p, 10.0 + h + p % 5, float(p % 3), float(h % 2), week, 1) for k, (h, week, p) in enumerate(lines)],
            "household_key bigint, BASKET_ID bigint, DAY int, PRODUCT_ID bigint, SALES_VALUE double, RETAIL_DISC double, "
            "COUPON_DISC double, WEEK_NO int, STORE_ID bigint"),
        "product": ([(p, "GROCERY" if p % 2 else "DRUG", "b", "c") for p in range(101, 111)],
                    "PRODUCT_ID bigint, DEPARTMENT string, BRAND string, COMMODITY_DESC string"),
        "hh_demographic": ([(h, *(f"Value{(h + c) % 3}" for c in range(7))) for h in HOUSEHOLDS],
                           "household_key bigint, " + ", ".join(f"{c} string" for c in DEMOGRAPHIC_COLUMNS)),
        "campaign_table": ([(h, 1 if h % 2 else 2) for h in HOUSEHOLDS], "household_key bigint, CAMPAIGN int"),
        "coupon_redempt": ([(h, 2, 1001) for h in range(1, 21)], "household_key bigint, DAY int, COUPON_UPC bigint"),
        "causal_data": ([(p, 1, w, str(int(p % 2 == 0)), str(int(p % 3 == 0))) for p in range(101, 111) for w in (1, 2, 3)],
                        "PRODUCT_ID bigint, STORE_ID bigint, WEEK_NO int, DISPLAY string, MAILER string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_features_equal_the_hand_worked_values(spark, shop):
    found = {r["household_key"]: r.asDict() for r in household_features(spark, shop).collect()}
    assert sorted(found) == list(HOUSEHOLDS)
    for h, row in found.items():
        total, discount = 108 + 9 * h, 18 if h % 2 else 9
        coupons = int(h <= 20)
        expected = {
            "total_spend": total, "n_baskets": 9, "n_trips": 3, "avg_basket_size": 1, "n_unique_products": 3,
            "tenure_weeks": 3, "recency": 0, "frequency": 1, "monetary": total / 3, "price_sensitivity": discount / total,
            "campaign_count": 1, "coupon_redemption_count": coupons, "promo_responsiveness": coupons,
            "display_exposure_rate": 1 / 3, "mailer_exposure_rate": 1 / 3,
            "dept_grocery_pct": 2 / 3, "dept_drug_pct": 1 / 3}
        assert {k: row[k] for k in expected} == pytest.approx(expected)
        flags = [v for k, v in row.items() if "Value" in k]
        assert len(flags) == 21 and sum(flags) == 7
