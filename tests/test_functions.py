"""Number parsing, fixed-decimal formatting and the seeded hash."""

from pyspark.sql import functions as F

from tallfit.functions import finite_decimal, format_fixed4


def test_finite_decimal_accepts_only_plain_decimals(spark):
    cases = [
        ("1.5", 1.5), ("-12", -12.0), ("+3.25", 3.25), ("1.5E-4", 1.5e-4), ("7.000E0", 7.0),
        ("NaN", None), ("Infinity", None), ("n/a", None), ("1.2.3", None), ("0,5", None),
        ("7e", None), ("0x1p3", None), ("1e400", None), ("1d", None), (".5", None), ("", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r["v"] for r in df.select(finite_decimal(F.col("s")).alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_format_fixed4_rounds_half_even_from_the_exact_double(spark):
    df = spark.createDataFrame([([0.03125, 0.99996, -1.23455, 2.0],)], "v array<double>")
    assert df.select(format_fixed4(F.col("v"))).first()[0] == "0.0312,1.0000,-1.2346,2.0000"
