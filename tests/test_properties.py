"""Properties: partitioning does not change results; laws between queries hold."""

import math
import random

from pyspark.sql import functions as F

from sevpanel.operators import cleaning, evaluation, severity, summaries
from sevpanel.plans import queries as q
from tests.conftest import assert_same_rows, rows_of, sf_dir


def test_results_do_not_depend_on_partitioning(spark):
    raw = q.raw(spark, sf_dir("odd"))
    a = cleaning.clean_panel(raw.repartition(2))
    b = cleaning.clean_panel(raw.repartition(13, "map_date"))
    assert_same_rows(rows_of(severity.monthly_severity_index(a)), rows_of(severity.monthly_severity_index(b)))
    ra = summaries.rank_entities(cleaning.drop_baseline(a)).select("area_id", "position")
    rb = summaries.rank_entities(cleaning.drop_baseline(b)).select("area_id", "position")
    assert_same_rows(rows_of(ra), rows_of(rb))


def test_monthly_values_add_up_to_annual(spark):
    folder = sf_dir("odd")
    monthly = q.monthly_severity_index(spark, folder)
    summed = monthly.groupBy("area_id", "year").agg(F.sum("severity_index").alias("s"))
    annual = q.annual_severity_index(spark, folder)
    cond = (summed["area_id"] == annual["area_id"]) & summed["year"].eqNullSafe(annual["year"])
    both = summed.join(annual, cond, "full_outer").collect()
    for r in both:
        if r["s"] is None or r["severity_index"] is None:
            assert r["s"] is None and r["severity_index"] is None
        else:
            assert math.isclose(r["s"], r["severity_index"], rel_tol=1e-9, abs_tol=1e-9)


def test_normalized_index_stays_on_scale_for_complete_weeks(spark):
    folder = sf_dir("sf0.01")
    # Keep (area, week) pairs with exactly one row per level and shares adding up to 100.
    clean = q.clean(spark, folder).filter(F.col("obs_date").isNotNull())
    ok = (clean.groupBy("area_id", "obs_date")
          .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("drought_lvl").alias("k"),
               F.sum("area_pct").alias("s"),
               F.count_if(~F.col("drought_lvl").isin("None", "D0", "D1", "D2", "D3", "D4")).alias("bad"))
          .filter("n = 6 AND k = 6 AND bad = 0 AND abs(s - 100) < 1e-6"))
    complete = clean.join(ok.select("area_id", "obs_date"), ["area_id", "obs_date"], "left_semi")
    idx = severity.monthly_severity_index(complete, normalize=True)
    assert idx.filter("severity_index < 0 OR severity_index > 5 + 1e-9").count() == 0


def test_agreement_ignores_cluster_renumbering(spark):
    rng = random.Random(11)
    a = [rng.randrange(4) for _ in range(40)]
    b = [rng.randrange(3) for _ in range(40)]
    perm = {0: 2, 1: 0, 2: 1}
    rows = [("x", i, c) for i, c in enumerate(a)] + [("y", i, c) for i, c in enumerate(b)]
    renamed = [("x", i, c) for i, c in enumerate(a)] + [("y", i, perm[c]) for i, c in enumerate(b)]
    df1 = spark.createDataFrame(rows, "run string, id int, cluster int")
    df2 = spark.createDataFrame(renamed, "run string, id int, cluster int")
    r1 = evaluation.adjusted_rand_index(df1, ["run"], "id").collect()[0]["ari"]
    r2 = evaluation.adjusted_rand_index(df2, ["run"], "id").collect()[0]["ari"]
    assert math.isclose(r1, r2, abs_tol=1e-12)
