"""Command-line entry point for the writing jobs.

    python -m sevpanel full-run --data /tables --out /results/run-1
    python -m sevpanel ingest --data /tables --out /tables/clean

With ``spark-submit``, ship the package with ``--py-files`` and submit a
one-line script that calls :func:`main`.

The Spark session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); nothing here overrides its configuration.
"""

from __future__ import annotations

import argparse
import sys

JOBS = {
    "full-run": "full_analysis",
    "ingest": "ingest_clean_panel",
    "quarantine": "quarantine_invalid_rows",
    "audit": "raw_panel_audit",
    "monthly-export": "monthly_index_export",
    "period-change": "period_change_report",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sevpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "revision-merge", "clusters"]))
    parser.add_argument("--data", required=True, help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", required=True, help="output folder (a table folder for revision-merge)")
    parser.add_argument("--variant", default="all_levels", choices=["all_levels", "no_d0"],
                        help="feature set for the clusters job")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from sevpanel.plans import jobs

    spark = SparkSession.builder.appName(f"sevpanel-{args.job}").getOrCreate()
    if args.job == "revision-merge":
        result = jobs.revision_merge(spark, args.data, args.out)
    elif args.job == "clusters":
        result = jobs.cluster_profiles_variant(spark, args.data, args.out, args.variant)
    else:
        result = getattr(jobs, JOBS[args.job])(spark, args.data, args.out)
    print(f"{args.job}: {result.count()} rows written under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
