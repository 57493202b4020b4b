"""Distributed positions and running totals equal their single-machine versions."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sevpanel.functions.ordering import top_n, with_position, with_running_total


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 0.0, 1.5, 2.0, rng.random()])) for i in range(500)]
    return rows, spark.createDataFrame(rows, "id long, v double")


def expected_positions(rows):
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    return {r[0]: i + 1 for i, r in enumerate(ordered)}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_do_not_depend_on_partitioning(values, parts):
    rows, df = values
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_position(df.repartition(7), order, num_partitions=parts).collect()}
    assert got == expected_positions(rows)


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, v double")
    assert with_position(df, [F.col("id")]).collect() == []


def test_top_n(values):
    rows, df = values
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    want = expected_positions(rows)
    got = {r["id"]: r["position"] for r in top_n(df, order, 5).collect()}
    assert got == {k: v for k, v in want.items() if v <= 5}


@pytest.mark.parametrize("parts", [1, 4])
def test_running_totals(spark, parts):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 20)), rng.randint(1, 5)) for g in ("a", "b", "c") for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    df = df.groupBy("g", "v").agg(F.sum("c").alias("c"))
    out = with_running_total(df, [F.col("g").asc(), F.col("v").asc()], "c", num_partitions=parts).collect()
    ordered = sorted(out, key=lambda r: (r["g"], r["v"]))
    running = 0
    for r in ordered:
        assert r["cum_before"] == running
        running += r["c"]
        assert r["cum_through"] == running


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5]), st.floats(-5, 5)), max_size=60),
       st.integers(1, 9))
def test_positions_property(spark, values, parts):
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id long, v double")
    order = [F.col("v").asc_nulls_last(), F.col("id").desc()]
    got = {r["id"]: r["position"] for r in with_position(df, order, num_partitions=parts).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0.0, -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}
