import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import cleaning as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_ts12_midnight_noon_and_bad(spark):
    assert one(spark, C.parse_ts12, "01/31/2016 12:15:00 AM") == dt.datetime(2016, 1, 31, 0, 15)
    assert one(spark, C.parse_ts12, "01/31/2016 12:15:00 PM") == dt.datetime(2016, 1, 31, 12, 15)
    assert one(spark, C.parse_ts12, "01/31/2016 11:45:00 PM") == dt.datetime(2016, 1, 31, 23, 45)
    assert one(spark, C.parse_ts12, "02/30/2016 01:00:00 AM") is None
    assert one(spark, C.parse_ts12, "13/01/2016 01:00:00 AM") is None


def test_ts24_rejects_impossible_times(spark):
    assert one(spark, C.parse_ts24, "2015-02-28 23:59:59") == dt.datetime(2015, 2, 28, 23, 59, 59)
    assert one(spark, C.parse_ts24, "2015-02-30 25:61:00") is None
    assert one(spark, C.parse_ts24, "abc") is None
    assert one(spark, C.parse_ts24, "2015-12-31 23:59:60") == dt.datetime(2016, 1, 1)
    assert one(spark, C.parse_ts24, "2015-12-31 23:60:60") is None
    assert one(spark, C.parse_ts24, "2015-12-31 23:59:61") is None


def test_money(spark):
    assert one(spark, C.parse_money, "$12.25") == Decimal("12.25")
    assert one(spark, C.parse_money, "$1,000.50") is None
    assert one(spark, C.parse_money, "") is None
    assert one(spark, C.parse_money, "$0.005") == Decimal("0.01")


def test_payment_rules_first_match_wins(spark):
    cases = {"1": "credit", "CRD": "credit", "Credit": "credit", "2": "cash", "CSH": "cash",
             "Cash": "cash", "No Charge": "no charge", "NOC": "no charge", "3": "no charge",
             "Dispute": "dispute", "Dis": "dispute", "4": "dispute", "5": None, "UNK": None,
             "Unknown": "no charge"}
    for raw, want in cases.items():
        assert one(spark, C.payment_category, raw) == want, raw


def test_vendor_codes(spark):
    for raw, want in {"CMT": 1, "VTS": 2, "DDS": 3, "2": 2, "12": None, "XYZ": None,
                      "cmt": None}.items():
        assert one(spark, C.vendor_id, raw) == want, raw


def test_outward_postcode_and_decode(spark):
    assert one(spark, C.outward_postcode, "DE1 8NO") == "DE1"
    assert one(spark, C.outward_postcode, "DE18NO") is None
    assert one(spark, C.percent_decode_keep_plus, "ADDR%20BNFT") == "ADDR BNFT"
    assert one(spark, C.percent_decode_keep_plus, "ADDR+BNFT") == "ADDR+BNFT"
