"""Command-line interface: one subcommand per job, with an option for each supported parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from shelfprice.clock import DateRange
from shelfprice.errors import JobError
from shelfprice.models.boosting import Boosting
from shelfprice.plans import (
    decisions,
    erp,
    evaluation,
    features,
    ingest,
    landing,
    learning,
    ledger,
    markdowns,
    models,
    reports,
    signals,
    store_models,
    stores,
    streams,
    uploads,
)
from shelfprice.session import build_session

_MODULES = (
    ingest,
    ledger,
    markdowns,
    uploads,
    stores,
    decisions,
    erp,
    features,
    signals,
    models,
    store_models,
    evaluation,
    learning,
    reports,
    streams,
    landing,
)

JOBS: dict[str, Callable[..., Any]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Write its result if ``--save`` is given; otherwise show the first rows."""
    options = vars(build_parser(datetime.now(timezone.utc)).parse_args(argv))
    job = JOBS[options.pop("job")]
    input_dir = options.pop("folder")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfprice").setLevel(logging.INFO)

    try:
        result = job(build_session(), input_dir, **options)
    except JobError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=40)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, deriving date and time defaults from ``now``."""
    option_specs = _get_option_specs(now)
    parser = argparse.ArgumentParser(
        "shelfprice", description="Markdown pricing on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("folder", help="the folder that the job reads")
        subparser.add_argument(
            "--save", metavar="DIR", help="a new folder for the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in option_specs:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    **{"default": argparse.SUPPRESS, **option_specs[parameter.name]},
                )
    return parser


def _get_option_specs(now: datetime) -> dict[str, dict[str, Any]]:
    return {
        "output_dir": {"help": "the folder of the stored tables"},
        "model_dir": {"help": "the folder of the saved models"},
        "tables_dir": {"help": "build on the tables stored in this output folder"},
        "as_of": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "an ISO instant",
        },
        "dates": {
            "type": date_range,
            "default": DateRange.ending(now.date(), 7),
            "help": "FIRST..LAST, both included",
        },
        "day": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "the date to price",
        },
        "training_days": {
            "type": int,
            "help": "the number of earlier mornings to learn from",
        },
        "since": {
            "type": date.fromisoformat,
            "help": "only the requests from this date on",
        },
        "nights": {"nargs": "+", "help": "the batch dates to load"},
        "store_id": {"help": "only this store"},
        "every": {
            "help": "keep running, with a batch every such interval, such as '30 seconds'"
        },
        "disorder": {"help": "how late a row may arrive, such as '10 minutes'"},
        "files_per_batch": {
            "type": int,
            "help": "the most files of a feed in one micro-batch",
        },
        "boosting": {
            "type": boosting,
            "help": "model settings, such as trees=80,partitions=500",
        },
        "current_state": {
            "action": "store_true",
            "help": "use only each key's newest change",
        },
        "true_labels": {
            "action": "store_true",
            "help": "fit on the real expiry labels",
        },
        "horizon_hours": {
            "type": int,
            "help": "price what expires within this many hours",
        },
        "fold_count": {"type": int, "help": "the number of folds"},
        "test_days": {"type": int, "help": "the number of days to hold out"},
    }


def date_range(text: str) -> DateRange:
    """Parse ``FIRST..LAST`` or a single date into an inclusive date range."""
    first, _, last = text.partition("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last or first))


def boosting(text: str) -> Boosting:
    """Parse comma-separated ``NAME=NUMBER`` pairs into a boosting config."""
    settings = (setting.split("=") for setting in text.split(","))
    return Boosting(**{name: json.loads(value) for name, value in settings})
