"""Writing jobs, samples and approximate results."""

import math
import os

import duckdb

from sevpanel.plans import jobs
from sevpanel.plans import queries as q
from sevpanel.plans import reference_sql as sql
from tests.conftest import assert_same_rows, compare_with_sql, duck, rows_of, sf_dir


def test_ingest_rerun_replaces(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    first = jobs.ingest_clean_panel(spark, folder, scratch_dir).count()
    second = jobs.ingest_clean_panel(spark, folder, scratch_dir)
    assert second.count() == first
    compare_with_sql(second, sql.INGEST_CLEAN_PANEL, folder)


def test_quarantine_splits_every_row(spark, scratch_dir):
    folder = sf_dir("odd")
    bad = jobs.quarantine_invalid_rows(spark, folder, scratch_dir)
    compare_with_sql(bad, sql.QUARANTINE_INVALID_ROWS, folder)
    raw = q.raw(spark, folder)
    from sevpanel.operators import cleaning
    valid, invalid = cleaning.split_invalid(raw)
    assert valid.count() + invalid.count() == raw.count()
    assert set(r["reason"] for r in bad.collect()) <= {"bad_date", "bad_level", "null_area_pct",
                                                         "area_pct_range"}


def test_monthly_export_is_partitioned_and_matches(spark, scratch_dir):
    folder = sf_dir("odd")
    out = jobs.monthly_index_export(spark, folder, scratch_dir)
    compare_with_sql(out, sql.MONTHLY_SEVERITY_INDEX, folder)
    parts = os.listdir(os.path.join(scratch_dir, "monthly_severity_index"))
    assert any(p.startswith("year=2001") for p in parts)
    assert any(p == "year=__HIVE_DEFAULT_PARTITION__" for p in parts)


def test_revision_merge_is_idempotent(spark, scratch_dir):
    folder = sf_dir("odd")
    table = os.path.join(scratch_dir, "clean_panel")
    once = rows_of(jobs.revision_merge(spark, folder, table))
    twice = rows_of(jobs.revision_merge(spark, folder, table))
    assert_same_rows(twice, once)
    con = duck(folder)
    assert_same_rows(once, [tuple(r) for r in con.execute(sql.REVISION_MERGE).fetchall()])


def test_raw_panel_audit(spark, scratch_dir):
    folder = sf_dir("odd")
    report = {r["check"]: r["value"] for r in jobs.raw_panel_audit(spark, folder, scratch_dir).collect()}
    assert len(report) == 23
    con = duck(folder)
    n, pairs, areas = con.execute(sql.COUNT_KEYS).fetchall()[0]
    assert (report["rows"], report["area_weeks"], report["areas"], report["columns"]) == (n, pairs, areas, 11)
    dup = con.execute(sql.DUPLICATE_REPORT).fetchall()[0]
    assert report["duplicates_removed"] == dup[2]
    bad = con.execute("SELECT count(*) FROM (" + sql.QUARANTINE_INVALID_ROWS + ") WHERE reason = 'bad_date'")
    assert report["bad_dates"] == bad.fetchall()[0][0]
    first, last, dates = con.execute(f"""
        SELECT min(k), max(k), count(DISTINCT k) FROM (
          SELECT CASE WHEN try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') IS NOT NULL
                       AND map_date BETWEEN 10000000 AND 99999999 THEN map_date END AS k
          FROM drought_long)""").fetchall()[0]
    assert (report["first_date"], report["last_date"], report["dates"]) == (first, last, dates)


def test_full_run_manifest_counts(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    manifest = {r["result"]: r["n_rows"] for r in jobs.full_analysis(spark, folder, scratch_dir).collect()}
    assert list(manifest) and set(manifest) == set(jobs.FULL_RUN_RESULTS)
    con = duck(folder)
    for name, text in [("mean_by_date", sql.MEAN_BY_DATE), ("box_stats", sql.BOX_STATS),
                       ("severity_frames", sql.SEVERITY_FRAMES), ("period_change", sql.PERIOD_CHANGE),
                       ("ingest_clean_panel", sql.INGEST_CLEAN_PANEL)]:
        assert manifest[name] == len(con.execute(text).fetchall()), name
    assert manifest["cluster_profiles_all_levels"] == manifest["cluster_profiles_no_d0"] == 20
    assert os.path.isdir(os.path.join(scratch_dir, "cluster_profiles_all_levels", "all_levels", "model"))


def test_samples_within_bounds(spark):
    folder = sf_dir("sf0.01")
    base = q.non_baseline(spark, folder)
    n = base.count()
    s = q.sample_rows(spark, folder)
    k = s.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert s.exceptAll(base).count() == 0  # every sampled row is an input row, none twice
    strat = q.stratified_sample(spark, folder)
    sizes = {r["drought_lvl"]: r["count"] for r in strat.groupBy("drought_lvl").count().collect()}
    totals = {r["drought_lvl"]: r["count"] for r in q.drought_rows(spark, folder).groupBy("drought_lvl")
              .count().collect()}
    assert set(sizes) <= {"D0", "D1", "D2", "D3", "D4"}
    for lvl, total in totals.items():
        assert abs(sizes.get(lvl, 0) - 0.1 * total) <= 4 * math.sqrt(0.09 * total) + 1


def test_box_stats_approx_within_rank_tolerance(spark):
    folder = sf_dir("sf0.01")
    approx = {r["drought_lvl"]: r for r in q.box_stats_approx(spark, folder).collect()}
    con = duck(folder)
    values = {}
    for lvl, x in con.execute(sql._with_rows(
            "SELECT drought_lvl, area_pct FROM rows WHERE area_pct IS NOT NULL", sql.DROUGHT_ROWS)).fetchall():
        values.setdefault(lvl, []).append(x)
    for lvl, xs in values.items():
        xs.sort()
        n = len(xs)
        row = approx[lvl]
        assert row["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = [i + 1 for i, v in enumerate(xs) if v == row[name]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1
        lo, hi = row["q1"] - 1.5 * row["iqr"], row["q3"] + 1.5 * row["iqr"]
        assert row["n_outliers"] == sum(1 for v in xs if v < lo or v > hi)
        assert row["lower_whisker"] == min(v for v in xs if v >= lo)


def test_approx_area_count_within_ten_percent(spark):
    folder = sf_dir("sf0.1")
    got = {r["state_abb"]: r for r in q.approx_area_count(spark, folder).collect()}
    exact = duckdb.connect().execute(
        f"SELECT state_abb, count(*), count(DISTINCT area_id) FROM "
        f"'{os.path.join(folder, 'drought_long.parquet')}' GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for state, n, areas in exact:
        assert got[state]["n_rows"] == n
        assert got[state]["approx_areas"] >= 1 and abs(got[state]["approx_areas"] - areas) <= 0.1 * areas


def test_sample_does_not_depend_on_partitioning(spark):
    base = q.non_baseline(spark, sf_dir("sf0.001"))
    from sevpanel.operators import cleaning
    a = cleaning.sample_rows(base.repartition(3), 0.1, 42)
    b = cleaning.sample_rows(base.repartition(11), 0.1, 42)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = cleaning.sample_rows(base, 0.1, 7)
    assert c.exceptAll(a).count() > 0


def test_csv_source_and_result_round_trip(spark, scratch_dir):
    from sevpanel.sources import read_panel, read_result, write_result
    folder = sf_dir("sf0.001")
    raw = q.raw(spark, folder)
    csv_path = write_result(raw, os.path.join(scratch_dir, "raw_csv"), fmt="csv")
    back = read_panel(spark, csv_path, fmt="csv")
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert back.filter("drought_lvl = 'None'").count() == raw.filter("drought_lvl = 'None'").count()
    out = write_result(q.monthly_severity_index(spark, folder), os.path.join(scratch_dir, "monthly"))
    assert_same_rows(rows_of(read_result(spark, out)), rows_of(q.monthly_severity_index(spark, folder)))


def test_read_companions_splits_by_measure(spark):
    from sevpanel.sources import read_companions
    folder = sf_dir("sf0.001")
    parts = read_companions(spark, os.path.join(folder, "drought_wide.parquet"))
    con = duck(folder)
    for m, df in parts.items():
        n = con.execute(f"SELECT count(*) FROM drought_wide WHERE measure = '{m}'").fetchall()[0][0]
        assert df.count() == n


def test_counts_read_off_the_audit_match_direct_counts(spark, scratch_dir):
    from sevpanel.operators import profiling
    folder = sf_dir("odd")
    audit = jobs.raw_panel_audit(spark, folder, scratch_dir)
    assert_same_rows(rows_of(profiling.null_counts_from_audit(audit)), rows_of(q.null_counts(spark, folder)))
    assert_same_rows(rows_of(profiling.duplicate_report_from_audit(audit)),
                     rows_of(q.duplicate_report(spark, folder)))


def test_command_line_runs_a_job(spark, scratch_dir, capsys):
    from sevpanel.__main__ import main
    assert main(["period-change", "--data", sf_dir("sf0.001"), "--out", scratch_dir]) == 0
    assert "period-change: 20 rows" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(scratch_dir, "period_change"))


def test_stored_clean_panel_follows_its_input(spark, scratch_dir):
    import shutil

    import pyarrow.parquet as pq

    from sevpanel.sources.clean_store import input_fingerprint
    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ("drought_long", "areas"):
        shutil.copyfile(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    path = os.path.join(folder, "drought_long.parquet")
    before = input_fingerprint(spark, path)
    first = rows_of(q.clean(spark, folder))
    assert_same_rows(rows_of(q.clean(spark, folder)), first)
    compare_with_sql(q.clean(spark, folder), sql.INGEST_CLEAN_PANEL, folder)
    # Replace the input with a smaller one: the stored copy must not be reused.
    table = pq.read_table(path)
    pq.write_table(table.slice(0, 600), path)
    assert input_fingerprint(spark, path) != before
    compare_with_sql(q.clean(spark, folder), sql.INGEST_CLEAN_PANEL, folder)


def test_concurrent_first_users_share_one_stored_panel(spark, scratch_dir):
    import shutil
    from concurrent.futures import ThreadPoolExecutor

    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf_dir("sf0.001"), "drought_long.parquet"), folder)
    with ThreadPoolExecutor(max_workers=3) as pool:
        frames = list(pool.map(lambda _: q.clean(spark, folder), range(3)))
    tables = {os.path.dirname(f.split("/year=")[0]) for df in frames for f in df.inputFiles()}
    used = {f.split("/year=")[0] for df in frames for f in df.inputFiles()}
    assert len(used) == 1 and len(tables) == 1
    base = next(iter(tables)).replace("file:", "")
    assert sorted(os.listdir(base)) == sorted(["CURRENT", ".CURRENT.crc", os.path.basename(next(iter(used)))])
    compare_with_sql(frames[0], sql.INGEST_CLEAN_PANEL, folder)
