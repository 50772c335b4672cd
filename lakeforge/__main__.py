"""Run one job from the command line.

    python -m lakeforge plans.racing_reports.dominant_drivers /data/raw --arg min_results=50
    python -m lakeforge plans.clickstream.user_event_pivot /data/raw --out /data/reports/pivot

The job is ``lakeforge.<module>.<function>(spark, data_dir, **args)``.  Without ``--out`` the first
rows are shown; with it the result is written as Parquet to a new folder.  ``--checkpoint-dir``
sets ``spark.checkpoint.dir`` when the session has none (jobs that write tables need it).
"""

from __future__ import annotations

import argparse
import ast
import importlib

from lakeforge.session import apply_runtime_conf, local_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeforge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under lakeforge, e.g. plans.clickstream.item_sales")
    parser.add_argument("data_dir", help="folder holding one <name>.parquet table per feed")
    parser.add_argument("--arg", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for tables and checkpoints, if the session has none")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"lakeforge.{module_name}"), func_name)
    params = dict(a.split("=", 1) for a in args.arg)

    spark = local_session()
    apply_runtime_conf(spark)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
