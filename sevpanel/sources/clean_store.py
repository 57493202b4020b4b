"""The stored clean panel: written once per input version, read by many queries.

Cleaning ends in a whole-row deduplication, the one full shuffle of the raw
panel, and every analysis starts from its result. The named queries therefore
share one stored copy per application: the first query that needs it cleans
the raw panel and writes it, year-partitioned, under the session's shared
work folder, and later queries read that table. The folder name is a fingerprint
of the raw files (path, size and modification time of each) and of the panel
spec, so a changed input is cleaned again rather than served stale.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.session import work_root
from sevpanel.sources import partitioned
from sevpanel.sources.partitioned import YEAR
from sevpanel.sources.schemas import CLEAN_SCHEMA
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


_PUBLISHING = threading.Lock()


def write_clean_panel(clean: DataFrame, table: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write a clean panel as a year-partitioned table, replacing it; returns the table.

    Readers filtering on years read only those folders, and jobs that change
    some weeks (corrections, streams) rewrite only their years. Rows are
    sorted by week inside each file, so a filter on weeks skips row groups.
    """
    dated = partitioned.sorted_by(clean.withColumn(YEAR, F.year(spec.date).cast("int")), spec.date)
    dated.write.mode("overwrite").partitionBy(YEAR).parquet(table)
    return read_clean_panel(clean.sparkSession, table)


def read_clean_panel(spark: SparkSession, table: str) -> DataFrame:
    """A year-partitioned clean panel table, with the clean panel's columns."""
    return partitioned.read_years(spark, table, CLEAN_SCHEMA).select(*CLEAN_SCHEMA.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> str:
    """A digest of every file under ``path`` (name, size, modification time) and the spec."""
    hpath, fs = _fs(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(entries) + [repr(spec)]).encode())
    return digest.hexdigest()[:32]


def _read_pointer(fs, pointer) -> str:
    stream = fs.open(pointer)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _published(spark: SparkSession, draft, pointer) -> bool:
    """Rename ``draft`` to ``pointer`` in one step; False if another builder was first."""
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    with _PUBLISHING:  # local file systems check and rename in two steps
        try:
            context.rename(draft, pointer, options)
        except Py4JJavaError as failed:
            if "FileAlreadyExistsException" not in str(failed.java_exception):
                raise
            return False
    return True


def stored_clean_panel(spark: SparkSession, raw_path: str, build: Callable[[], DataFrame],
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel of ``raw_path``, built with ``build`` only if not yet stored.

    A builder writes the table into a folder of its own and then publishes it
    by renaming a finished file that names that folder to ``CURRENT``. The
    rename never replaces a file, so concurrent first users agree on one table,
    and a builder that stops midway leaves nothing that readers look at. A builder that loses the race removes the
    folder it wrote and reads the published one. Readers never see a
    half-written table.
    """
    root = work_root(spark).rstrip("/")
    base = f"{root}/sevpanel/clean_panel/{input_fingerprint(spark, raw_path, spec)}"
    jvm = spark.sparkContext._jvm
    pointer, fs = _fs(spark, f"{base}/CURRENT")
    if not fs.exists(pointer):
        staging = f"{base}/table-{uuid.uuid4().hex}"
        write_clean_panel(build(), staging, spec)
        draft, _ = _fs(spark, f"{staging}.name")
        out = fs.create(draft, True)
        try:
            out.writeUTF(staging)
        finally:
            out.close()
        if not _published(spark, draft, pointer):
            fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
            fs.delete(draft, False)
    return read_clean_panel(spark, _read_pointer(fs, pointer))
