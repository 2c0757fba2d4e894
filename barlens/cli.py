"""Run a named job from the command line (for ``spark-submit``).

    spark-submit --py-files barlens.zip barlens/cli.py publish_candlestick \\
        --root hdfs:///tables --param ticker=AAA --param as_of=2026-12-31

Every job of ``barlens.plans`` over a folder of tables can be named, as can
those over landed files: ``run_daily_summary``, ``land_bar_files`` and
``follow_increments``, which take their folders as ``--param`` instead of
``--root``. ``--param`` passes keyword arguments as text; ``--output`` writes
the returned rows (Parquet unless ``--format`` says otherwise).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from barlens.plans import analytics, charts, indicators, ingest, maintenance, quality, summary
from barlens.streaming import increments

_MODULES = [charts, analytics, indicators, quality, ingest, maintenance, summary]
_FILE_JOBS = [
    summary.run_daily_summary, ingest.land_bar_files, ingest.rebuild_raw_bar_files, charts.refresh_chart_datasets, increments.follow_increments,
]


def jobs() -> dict:
    """Name -> job function for every job over tables, taking (spark, root, ...), or over landed files."""
    found = {fn.__name__: fn for fn in _FILE_JOBS}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    if text.lstrip("-").isdigit():
        return int(text)
    return text


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a barlens job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="key=value keyword argument")
    parser.add_argument("--output", help="write the returned rows here")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.root is not None:
        kwargs["root"] = args.root
    try:
        inspect.signature(available[args.job]).bind(None, **kwargs)
    except TypeError as problem:
        parser.error(f"{args.job}: {problem}")
    spark = SparkSession.builder.appName(f"barlens-{args.job}").getOrCreate()
    result = available[args.job](spark, **kwargs)
    if isinstance(result, tuple):
        result = result[0]
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
