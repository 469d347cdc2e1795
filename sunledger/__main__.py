"""Run one product from the command line and store it as Parquet.

    python -m sunledger executive_summary /data/energy/tables /data/energy/out/executive_summary
    python -m sunledger full_refresh /data/energy/tables

The product name is any job of the modules below. Without an output folder the result is shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from .plans import guarded, products, reading_history, refresh
from .session import build_session
from .streaming import jobs as streaming
from .streaming import stored_state

MODULES = (products, refresh, reading_history, guarded, streaming, stored_state)


def find_job(name: str):
    """The job called ``name``: a public function of the job modules from (spark, tables_dir) to a DataFrame."""
    for module in MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(job)
            takes_tables = list(signature.parameters)[:2] == ["spark", "tables_dir"]
            if takes_tables and signature.return_annotation in ("DataFrame", DataFrame):
                return job
    raise SystemExit(f"unknown product {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sunledger", description="Build one energy data product with Spark.")
    parser.add_argument("product", help="product name, e.g. rollup_daily or full_refresh")
    parser.add_argument("tables_dir", help="folder with power_readings, meters, electricity_rates, emission_factors")
    parser.add_argument("output", nargs="?", help="folder to write the result to as Parquet (replaced)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    job = find_job(args.product)
    spark = build_session(master=args.master)
    df = job(spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
