"""Run one job from the command line.

    python -m demandcast JOB DATA_DIR [--output FOLDER] [--model FOLDER] [--set NAME=VALUE ...] [--show N] [--master URL]

JOB is the name of a job function in ``demandcast.plans`` or
``demandcast.streaming.incremental`` (for example ``feature_table`` or
``forecast_job``).  Without ``--output`` the first rows are printed; with it
the result is written as Parquet to a folder that must not exist yet.  The
forecast jobs replace an earlier forecast in ``--output``, and read the model
saved in ``--model`` instead of the training job's latest.

``--set`` changes a date, limit or model setting of the training and forecast
jobs, by its name in ``demandcast.spec``: ``--set pair_limit=1000``,
``--set horizon_start=2023-02-06``, ``--set model.trials=10``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from dataclasses import replace
from datetime import date

from demandcast import plans
from demandcast.spec import DEFAULT_SPEC, ForecastSpec

JOB_MODULES = [f"demandcast.plans.{module.name}" for module in pkgutil.iter_modules(plans.__path__)]
JOB_MODULES += ["demandcast.streaming.incremental"]


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module_name:
            return job
    raise SystemExit(f"no job named {name!r}")


def changed_spec(settings: list[str], spec: ForecastSpec = DEFAULT_SPEC) -> ForecastSpec:
    """``spec`` with ``NAME=VALUE`` settings; values are read like the ones they replace, lists with commas."""

    def like(old, text: str):
        if isinstance(old, tuple):
            return tuple(like(old[0], part) for part in text.split(","))
        return date.fromisoformat(text) if isinstance(old, date) else type(old)(text)

    for setting in settings:
        name, _, text = setting.partition("=")
        owner, field = (spec.model, name.removeprefix("model.")) if name.startswith("model.") else (spec, name)
        if field == "model" or not text or getattr(owner, field, None) is None:
            raise SystemExit(f"no setting to change by {setting!r}")
        change = {field: like(getattr(owner, field), text)}
        spec = spec.with_model(**change) if owner is spec.model else replace(spec, **change)
    return spec


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m demandcast", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--model", help="folder of a saved model, for the forecast jobs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="change a date, limit or model setting")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    job = find_job(args.job)
    takes = inspect.signature(job).parameters
    options = {"model": args.model, "spec": changed_spec(args.set) if args.set else None}
    options = {name: value for name, value in options.items() if value is not None}
    if not options.keys() <= takes.keys():
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(options.keys() - takes.keys()))}")
    writes = "output" in takes
    if writes:
        options["output"] = args.output

    from demandcast.session import build_session

    spark = build_session(master=args.master) if args.master else build_session_from_cluster()
    result = job(spark, args.data_dir, **options)
    if args.output and not writes:
        result.write.parquet(args.output)
        logging.getLogger("demandcast").info("wrote %s to %s", args.job, args.output)
    else:
        result.show(args.show, truncate=False)


def build_session_from_cluster():
    """The session spark-submit configured, with the job defaults applied."""
    from pyspark.sql import SparkSession

    from demandcast.session import apply_defaults

    spark = SparkSession.builder.getOrCreate()
    apply_defaults(spark)
    return spark


if __name__ == "__main__":
    main()
