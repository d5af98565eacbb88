"""Column expressions: amounts, exact rounding, document numbers, code tables, name folding."""

from decimal import Decimal

from pyspark.sql import functions as F

from migralake.functions.amounts import parse_br_amount, rounded_ratio
from migralake.functions.codes import ASSET_ORIGIN, recode
from migralake.functions.text import document_number, fold_name, pad_number


def test_brazilian_amounts(spark):
    cases = {"1.234,56": Decimal("1234.56"), "10,5": Decimal("10.5"), "1.5": Decimal("15"), " 7 ": Decimal("7"),
             "abc": None, "": None, "12,3,4": None, "R$ 10,00": None, "-3,25": Decimal("-3.25")}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_br_amount("t").alias("v")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rows = [("7639056.2308", "1613.68", "4733.94"), ("100", "3", "33.33"), ("-1", "8", "-0.13"),
            ("1", "-8", "-0.13"), ("5", "0", None), (None, "2", None)]
    df = spark.createDataFrame(rows, "t string, d string, want string")
    out = df.select(rounded_ratio(F.col("t").cast("decimal(38,4)"), F.col("d").cast("decimal(18,4)"), 2).alias("r"),
                    "want").collect()
    for r in out:
        assert (r["r"] is None and r["want"] is None) or r["r"] == Decimal(r["want"])


def test_document_numbers_widen_rather_than_cut(spark):
    df = spark.createDataFrame([(42, 2024), (42, 2005), (42, 1998), (123456, 2024), (None, 2024)], "n long, y int")
    got = [r["d"] for r in df.select(document_number("n", "y", 5).alias("d")).collect()]
    assert got == ["00042/24", "00042/5", "00042/1998", "123456/24", None]
    assert [r["p"] for r in df.select(pad_number("n", 6).alias("p")).collect()][:4] == \
        ["000042", "000042", "000042", "123456"]


def test_recode_defaults(spark):
    df = spark.createDataFrame([(1,), (6,), (9,), (None,)], "op int")
    assert [r["o"] for r in df.select(recode("op", ASSET_ORIGIN).alias("o")).collect()] == ["C", "I", None, None]


def test_name_folding_laws(spark):
    # Made-up names for the test: the same name in different case, accent form and spacing.
    names = ["José  da Silva", "JOSE DA SILVA", "  jose da silva ", "José da Silva", "   ", None, "Maria"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["f"] for r in df.select(fold_name("n").alias("f")).collect()]
    assert got[:4] == ["JOSE DA SILVA"] * 4
    assert got[4:] == [None, None, "MARIA"]
