"""Run one of the library's analyses on a folder of report tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.geo import Projection
from roadsignal.plans import (
    classification,
    evaluation,
    exploration,
    features,
    followups,
    hotspots,
    monitoring,
    neighbors,
    preparation,
    streams,
    study,
)
from roadsignal.plans.inputs import WithPrepared
from roadsignal.session import build_session
from roadsignal.sources.tables import write_and_reload

_MODULES = (
    study,
    preparation,
    exploration,
    features,
    classification,
    evaluation,
    monitoring,
    neighbors,
    hotspots,
    followups,
    streams,
)

# Optional parameters that only some analyses accept, mapped to (flag, type, help text).
_OPTIONS = {
    "seed": ("--seed", int, "seed of all random draws"),
    "model_path": ("--model", str, "a saved model to use instead of fitting one"),
    "export_path": (
        "--export",
        str,
        "CSV files to read instead of the export_lines table",
    ),
    "json_path": (
        "--places",
        str,
        "JSON array files to read instead of the gazetteer table",
    ),
}


def radius(text: str) -> float | None:
    return None if text == "auto" else float(text)


def origin(text: str) -> Projection:
    return Projection(*map(float, text.split(",")))


# Fields of an analysis' clustering settings, mapped to (flag, type, help text).
_CLUSTERING_OPTIONS = {
    "radius_m": (
        "--radius",
        radius,
        "clustering radius in metres, or 'auto' to read it from the k-distance curve",
    ),
    "min_reports": (
        "--min-reports",
        int,
        "reports within the radius that make a point a core",
    ),
    "origin": ("--origin", origin, "latitude,longitude of the map projection's origin"),
    "labels_path": (
        "--labels",
        str,
        "stored cluster labels to use instead of clustering",
    ),
}


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the plan modules that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    analyses = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function, eval_str=True)
                if (
                    list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    analyses[name] = function
    return analyses


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadsignal", description=__doc__)
    subparsers = parser.add_subparsers(
        dest="analysis", metavar="analysis", required=True
    )
    for name, function in discover_analyses().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--prepared",
            help="a stored prepared table to read instead of preparing again",
        )
        subparser.add_argument("--output", help="folder to store the results in")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default 20)",
        )
        for parameter in (
            inspect.signature(function).parameters.keys() & _OPTIONS.keys()
        ):
            flag, arg_type, help_text = _OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, type=arg_type, help=help_text)
        if "clustering" in inspect.signature(function).parameters:
            for field, (flag, arg_type, help_text) in _CLUSTERING_OPTIONS.items():
                subparser.add_argument(
                    flag,
                    dest=field,
                    type=arg_type,
                    help=help_text,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    function = discover_analyses()[options.analysis]
    spark = spark or build_session(options.master)
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in _OPTIONS and value is not None
    }
    parameters = inspect.signature(function).parameters
    if overrides := {
        name: value
        for name, value in vars(options).items()
        if name in _CLUSTERING_OPTIONS
    }:
        kwargs["clustering"] = replace(parameters["clustering"].default, **overrides)
    source = (
        WithPrepared(options.data, options.prepared)
        if options.prepared
        else options.data
    )
    if "output_dir" in parameters:
        result_df = function(spark, source, output_dir=options.output, **kwargs)
    else:
        result_df = function(spark, source, **kwargs)
        if options.output:
            result_df = write_and_reload(
                result_df, f"{options.output}/{options.analysis}"
            )
    if options.show:
        result_df.show(options.show, truncate=40)
