"""Run a job from the command line, as ``python -m fareframe JOB ROOT``.

ROOT is the folder holding the raw trip files and the zone lookup. The job's
result is shown, or written as Parquet with ``--output``. The session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, checkpoint folder, warehouse) apply.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareframe.plans.model import TripSource, earlier_zone_path, trip_paths, zone_path
from fareframe.plans import audit, cube, deliveries, demand, dictionary, estimates, fares, marts, profiles, publishing, reports, sampling, streams, suite, zones

_MODULES = (marts, suite, reports, deliveries, zones, demand, cube, dictionary, fares, profiles, audit, sampling, estimates, publishing, streams)
_HIDDEN = {"build", "delivery_tables", "fact_from_files", "publish_by_month", "write_samples", "trip_suite", "run_trip_checks"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``job(spark, root)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name in _HIDDEN or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "root"):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m fareframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder with yellow_tripdata*.parquet and taxi_zone_lookup.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (a new path) instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--trips", help="path or glob of the trip files, if they do not lie in ROOT")
    parser.add_argument("--zones", help="path of the zone lookup, CSV or Parquet, if it does not lie in ROOT")
    parser.add_argument("--earlier-zones", help="path of the zone lookup before its last revision, if it does not lie in ROOT")
    args = parser.parse_args(argv)
    root = args.root
    if args.trips or args.zones or args.earlier_zones:
        root = TripSource(args.trips or trip_paths(root), args.zones or zone_path(root), args.earlier_zones or earlier_zone_path(root))
    spark = SparkSession.builder.appName(f"fareframe-{args.job}").getOrCreate()
    result = registry[args.job](spark, root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
