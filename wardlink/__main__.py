"""Command line: build the release, or run one job and write its result.

    python -m wardlink release TABLES_DIR OUT_DIR
    python -m wardlink job releases.ward_population_release TABLES_DIR OUT_PATH [--format parquet|csv]

Run it with spark-submit (or plain python for a local session); the session
takes its settings from the submit command, plus the defaults in
`wardlink.session.DEFAULT_CONF`.
"""

from __future__ import annotations

import argparse
import importlib

from wardlink.session import build_session
from wardlink.sources.publish import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardlink")
    sub = parser.add_subparsers(dest="command", required=True)
    rel = sub.add_parser("release", help="build the two boundary GeoJSON and three census CSV outputs")
    rel.add_argument("tables_dir")
    rel.add_argument("out_dir")
    job = sub.add_parser("job", help="run one job of wardlink.plans and write its rows")
    job.add_argument("name", help="module.function in wardlink.plans, e.g. analytics.ward_density_rank")
    job.add_argument("tables_dir")
    job.add_argument("out_path")
    job.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "release":
        from wardlink.plans.full_release import run_release

        run_release(spark, args.tables_dir, args.out_dir).show(truncate=False)
        return
    module_name, _, function_name = args.name.partition(".")
    fn = getattr(importlib.import_module(f"wardlink.plans.{module_name}"), function_name)
    df = fn(spark, args.tables_dir)
    if args.format == "csv":
        write_csv(df, args.out_path)
    else:
        df.write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
