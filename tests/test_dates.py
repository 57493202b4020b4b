"""Week-key parsing agrees with Python's calendar on arbitrary integers."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sevpanel.functions.dates import parse_date_key, valid_date_key, year_month_label


def python_date(key):
    if key is None or not 10_000_000 <= key <= 99_999_999:
        return None
    try:
        return datetime.date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return None


keys = st.one_of(
    st.none(),
    st.integers(min_value=-2**31, max_value=2**31 - 1),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(keys, min_size=1, max_size=40))
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k int")
    got = df.select(parse_date_key(F.col("k")).alias("d"),
                    valid_date_key(F.col("k")).alias("ok")).collect()
    for v, row in zip(values, got):
        want = python_date(v)
        assert row["d"] == want, v
        if v is not None:
            assert row["ok"] == (want is not None), v


def test_year_month_label(spark):
    df = spark.createDataFrame([(2011, 3), (2011, 12), (None, 5)], "y int, m int")
    got = [r[0] for r in df.select(year_month_label(F.col("y"), F.col("m"))).collect()]
    assert got == ["2011-03", "2011-12", None]


def test_keys_in_another_format(spark):
    keys = spark.createDataFrame([(20113112,), (20111231,)], "k int")
    assert [r[0] for r in keys.select(parse_date_key(F.col("k"), "yyyyddMM")).collect()] == [datetime.date(2011, 12, 31), None]


def test_keys_are_not_read_as_text(spark):
    plan = spark.range(1).select(parse_date_key(F.col("id").cast("int")), valid_date_key(F.col("id").cast("int")))
    assert "string" not in plan._jdf.queryExecution().optimizedPlan().toString()
