"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfprice.llm import jobs
from shelfprice.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "shelfprice.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        subparser = subparsers.add_parser(name, help=getattr(jobs, name).__doc__)
        subparser.add_argument("corpus", help="the folder with documents.parquet")
        subparser.add_argument("result", help="a new folder for the result")
    options = parser.parse_args(argv)
    getattr(jobs, options.job)(build_session(), options.corpus).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
