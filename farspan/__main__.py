"""CLI for the jobs that read text files: ``python -m farspan JOB SOURCE TARGET``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from farspan.jobs.areas import run_dense_areas
from farspan.jobs.class_count import run_class_count
from farspan.jobs.diameter import (
    run_diameter_report,
    run_hull_diameter,
    run_isolated_points,
)
from farspan.jobs.diversity import run_diversity
from farspan.jobs.loading import load_points, load_records

_OPTIONS = {
    "--parts": {
        "dest": "n_parts",
        "type": int,
        "required": True,
        "help": "number of parts",
    },
    "--buckets": {
        "dest": "n_buckets",
        "type": int,
        "required": True,
        "help": "number of buckets",
    },
    "-k": {"type": int, "required": True, "help": "number of points to choose"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "seed of the random draws (default: 0)",
    },
    "--dim": {
        "type": int,
        "help": "coordinates per point (default: the most common number)",
    },
    "--distance": {
        "dest": "max_dist",
        "type": float,
        "required": True,
        "help": "neighbour range",
    },
    "--neighbours": {
        "dest": "min_neighbours",
        "type": int,
        "required": True,
        "help": "neighbours that a point needs to be kept, or to be the core of an area",
    },
    "--strict": {"action": "store_true", "help": "fail on bad input"},
}

_JOBS = {
    "class-count": (run_class_count, "count labels", ["--parts"]),
    "diameter": (
        run_diameter_report,
        "exact, sampled and k-center diameter",
        ["-k", "--seed", "--dim", "--strict"],
    ),
    "hull-diameter": (
        run_hull_diameter,
        "exact planar diameter by convex hull",
        ["--strict"],
    ),
    "isolated-points": (
        run_isolated_points,
        "set aside planar points with few neighbours",
        ["--distance", "--neighbours", "--strict"],
    ),
    "dense-areas": (
        run_dense_areas,
        "find dense areas of any shape among planar points",
        ["--distance", "--neighbours", "--strict"],
    ),
    "diversity": (
        run_diversity,
        "choose k widely spread points",
        ["-k", "--buckets", "--dim", "--strict"],
    ),
    "load-records": (load_records, "store labelled text as a table", ["--strict"]),
    "load-points": (load_points, "store point files as a table", ["--dim", "--strict"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session (or a new one) and show the first result rows."""
    parser = argparse.ArgumentParser(prog="farspan")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, (job, summary, options) in _JOBS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help="a text file or a folder of them")
        subparser.add_argument("target", help="the folder for the job's tables")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    args = vars(parser.parse_args(argv))

    job = args.pop("job")
    spark = SparkSession.builder.appName("farspan").getOrCreate()
    try:
        job(spark, **args).show(truncate=60)
    except (AnalysisException, FileExistsError, ValueError) as error:
        parser.exit(1, f"farspan: {error}\n")


if __name__ == "__main__":
    main()
