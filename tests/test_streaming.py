"""Streams give the batch result in any batching, across a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest

from sevpanel.plans import queries as q
from sevpanel.plans.jobs import write_partitioned_clean_panel
from sevpanel.sources import read_areas
from sevpanel.streaming.ingest import weekly_ingest
from sevpanel.streaming.monthly_index import streaming_monthly_index
from sevpanel.streaming.revisions import revision_stream_upsert
from tests.conftest import assert_same_rows, rows_of, sf_dir


def split_into_files(table, folder, parts, extra_copies=True):
    """Write a table as several files: later files hold older rows and copies of earlier rows."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (-(i % 7), i))  # arrival order unrelated to week order
    chunks = [order[k::parts] for k in range(parts)]
    paths = []
    for k, idx in enumerate(chunks):
        rows = table.take(sorted(idx))
        if extra_copies and k > 0:
            import pyarrow as pa
            copies = table.take(sorted(chunks[k - 1])[: max(1, len(chunks[k - 1]) // 10)])
            rows = pa.concat_tables([rows, copies])
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(rows, path)
        paths.append(path)
    return paths


def stage(src_paths, folder, upto):
    """Make the first ``upto`` files visible in the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for p in src_paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_weekly_ingest_stream_restart(spark, scratch_dir, sf):
    table = pq.read_table(os.path.join(sf_dir(sf), "drought_long.parquet"))
    files = split_into_files(table, os.path.join(scratch_dir, "all"), 4)
    source = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "clean")
    progress = os.path.join(scratch_dir, "progress")
    stage(files, source, 2)
    weekly_ingest(spark, source, out, progress, max_files_per_trigger=1)
    stage(files, source, 4)
    got = weekly_ingest(spark, source, out, progress, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(q.clean(spark, sf_dir(sf))))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_streaming_monthly_index_restart(spark, scratch_dir, sf):
    folder = sf_dir(sf)
    table = pq.read_table(os.path.join(folder, "drought_long.parquet"))
    files = split_into_files(table, os.path.join(scratch_dir, "all"), 3)
    source = os.path.join(scratch_dir, "source")
    args = (os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "index"),
            os.path.join(scratch_dir, "progress"))
    stage(files, source, 1)
    streaming_monthly_index(spark, source, *args, max_files_per_trigger=1)
    stage(files, source, 3)
    got = streaming_monthly_index(spark, source, *args, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(q.monthly_severity_index(spark, folder)))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_revision_stream_matches_batch_merge(spark, scratch_dir, sf):
    folder = sf_dir(sf)
    revs = pq.read_table(os.path.join(folder, "drought_revisions.parquet"))
    files = split_into_files(revs, os.path.join(scratch_dir, "all"), 4)
    source = os.path.join(scratch_dir, "source")
    panel = os.path.join(scratch_dir, "panel")
    write_partitioned_clean_panel(spark, folder, panel)
    areas = read_areas(spark, os.path.join(folder, "areas.parquet"))
    args = (panel, os.path.join(scratch_dir, "winners"), areas, os.path.join(scratch_dir, "progress"))
    stage(files, source, 3)
    revision_stream_upsert(spark, source, *args, max_files_per_trigger=1)
    stage(files, source, 4)
    got = revision_stream_upsert(spark, source, *args, max_files_per_trigger=2)
    assert_same_rows(rows_of(got), rows_of(q.revised_panel(spark, folder)))


class Crash(RuntimeError):
    """Raised on purpose to stop a stream in the middle of a micro-batch."""


def crash_once(monkeypatch, module, name, after_calls):
    real = getattr(module, name)
    calls = {"n": 0}

    def flaky(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == after_calls:
            raise Crash("stopped in the middle of a micro-batch")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, flaky)


def test_monthly_index_survives_a_crash_between_its_two_tables(spark, scratch_dir, monkeypatch):
    from sevpanel.sources import partitioned as tables
    folder = sf_dir("sf0.001")
    table = pq.read_table(os.path.join(folder, "drought_long.parquet"))
    files = split_into_files(table, os.path.join(scratch_dir, "all"), 3)
    source = os.path.join(scratch_dir, "source")
    args = (os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "index"),
            os.path.join(scratch_dir, "progress"))
    stage(files, source, 3)
    # The second batch appends its clean rows, then fails before the index is replaced.
    crash_once(monkeypatch, tables, "replace_years", 2)
    with pytest.raises(Exception):
        streaming_monthly_index(spark, source, *args, max_files_per_trigger=1)
    monkeypatch.undo()
    got = streaming_monthly_index(spark, source, *args, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(q.monthly_severity_index(spark, folder)))


def test_revision_stream_survives_a_crash_between_panel_and_winners(spark, scratch_dir, monkeypatch):
    from sevpanel.sources import partitioned as tables
    folder = sf_dir("odd")
    revs = pq.read_table(os.path.join(folder, "drought_revisions.parquet"))
    files = split_into_files(revs, os.path.join(scratch_dir, "all"), 3)
    source = os.path.join(scratch_dir, "source")
    panel = os.path.join(scratch_dir, "panel")
    write_partitioned_clean_panel(spark, folder, panel)
    areas = read_areas(spark, os.path.join(folder, "areas.parquet"))
    args = (panel, os.path.join(scratch_dir, "winners"), areas, os.path.join(scratch_dir, "progress"))
    stage(files, source, 3)
    # Calls alternate panel, winners: the fourth call is the second batch's winners update.
    crash_once(monkeypatch, tables, "replace_years", 4)
    with pytest.raises(Exception):
        revision_stream_upsert(spark, source, *args, max_files_per_trigger=1)
    monkeypatch.undo()
    got = revision_stream_upsert(spark, source, *args, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(q.revised_panel(spark, folder)))
