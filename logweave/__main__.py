"""Run one job and write its result: ``python -m logweave <module.job> <folder> <output>``.

``module.job`` names a function of :mod:`logweave.plans` (for example
``dashboard.top_hosts``); ``folder`` holds the landing tables; the result is
written as Parquet to ``output`` (replaced if it exists). Under
``spark-submit`` the cluster's session and settings are used as they are.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. dashboard.top_hosts")
    parser.add_argument("folder", help="folder of landing tables (<name>.parquet)")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"logweave.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"logweave {args.job}").getOrCreate()
    job(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
