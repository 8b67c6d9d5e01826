"""Run the whole fault study on a folder of tables from the command line.

    python -m faultline DATA_DIR [OUTPUT_DIR]

Writes every intermediate report and both leaderboards below OUTPUT_DIR
(default: a new folder below ``spark.checkpoint.dir``) and prints the
leaderboards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from faultline.plans.report import fault_study_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faultline", description="Run the meter fault study on a folder of tables.")
    parser.add_argument("data_dir", help="folder with readings.parquet, faults.parquet and fault_types.parquet")
    parser.add_argument("output", nargs="?", default=None, help="folder for the reports (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("faultline").getOrCreate()
    fault_study_report(spark, args.data_dir, output=args.output).show(truncate=False)


if __name__ == "__main__":
    main()
