"""Command line: run one job on a folder of feeds and print or store its result.

    spark-submit --py-files shopflow.zip shopflow/__main__.py refresh_all s3://bucket/landing/2024
    python -m shopflow report_top_products /data/landing --show 20
    python -m shopflow gold_daily_sales_summary /data/landing --as-of "2025-01-01 00:00:00"

Jobs are the functions of ``shopflow.plans.retail``, ``shopflow.plans.samples``
and ``shopflow.plans.generate`` that take a session and a feed folder.
``--output`` writes the result as Parquet to a path instead of showing it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import generate, retail, samples


def jobs() -> dict:
    """Job name -> function, for every job that takes a session and a feed folder."""
    out = {}
    for module in (retail, samples, generate):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, show or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the raw feeds")
    parser.add_argument("--as-of", dest="as_of", help="run time, e.g. '2025-01-01 00:00:00' (UTC)")
    parser.add_argument("--namespace", help="catalog namespace for stored tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.namespace and "namespace" in params:
        kwargs["namespace"] = args.namespace
    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
