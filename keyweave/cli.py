"""The command line: ``python -m keyweave <job> ...``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import keyweave
from keyweave.jobs import exports, friends, loads, people, prices, stores, text
from keyweave.queries import catalog
from keyweave.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """One command per job. Options carry the names of the job's parameters and leave its defaults alone."""
    parser = argparse.ArgumentParser(prog="keyweave", description=keyweave.__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            default=None,
            help="write the rows, in no order, as Parquet",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="without --save, print this many rows (default 20)",
        )
        return command

    def add_file_job(
        job: Callable[..., DataFrame], screened: bool = True
    ) -> argparse.ArgumentParser:
        command = add_job(job)
        command.add_argument("pattern", help="an input file, folder or glob")
        if screened:
            command.add_argument(
                "--quarantine", metavar="TABLE", help="store the malformed lines here"
            )
            command.add_argument(
                "--strict", action="store_true", help="fail on any malformed line"
            )
        return command

    def add_export(
        job: Callable[..., DataFrame], source: str
    ) -> argparse.ArgumentParser:
        command = add_job(job)
        command.add_argument(source, help="a Parquet file, folder or glob")
        command.add_argument("output", help="a new folder for the sorted files")
        return command

    def add_store_job(
        job: Callable[..., DataFrame], kinds: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = add_job(job)
        command.add_argument("kind", choices=kinds)
        command.add_argument("store", help="the folder of the stored result")
        return command

    command = add_file_job(people.secondary_sort)
    command.add_argument("output", help="a new folder for the sorted text files")
    command.add_argument(
        "--files", type=int, help="the most files to write (default 10)"
    )
    command.add_argument(
        "--split-groups",
        action="store_true",
        help="let a large group run over consecutive files",
    )
    for job in (people.top_n, people.bottom_n_distinct):
        add_file_job(job).add_argument(
            "-n", type=int, help="how many to report (default 10)"
        )
    add_file_job(prices.moving_average).add_argument(
        "--size", type=int, help="prices per mean (default 2)"
    )
    add_file_job(text.relative_frequency, screened=False)
    for job in (
        friends.common_friends,
        friends.suggest_friends,
        friends.suggestions_by_user,
    ):
        add_file_job(job).add_argument(
            "--directed", action="store_true", help="do not mirror one-sided listings"
        )
    add_file_job(friends.friend_circles)

    add_export(exports.total_order_sort, "people")
    add_export(exports.word_index, "lines")
    command = add_export(exports.series_sort, "quotes")
    command.add_argument(
        "--split-groups",
        action="store_true",
        help="let a large history run over consecutive files",
    )

    command = add_file_job(loads.load)
    command.add_argument("table", help="the folder of the typed table")
    command.add_argument(
        "--format", dest="line_format", choices=list(loads.READERS), required=True
    )
    add_job(loads.show).add_argument("table", help="the folder of the table")

    add_store_job(stores.start, stores.KINDS_WITH_INITIAL_STATE).add_argument(
        "edges", help="Parquet friend records"
    )
    command = add_store_job(stores.apply, list(stores.STORE_SPECS))
    command.add_argument("batch", help="a Parquet file, folder or glob")
    command.add_argument(
        "--batch-id",
        required=True,
        help="a name that no other batch of this result has",
    )
    command = add_job(stores.count_files)
    command.add_argument("store", help="the folder of the stored pair counts")
    command.add_argument(
        "batch",
        help="a Parquet file, folder or glob of text lines with their file names",
    )
    command = add_store_job(stores.stream, list(stores.STORE_SPECS))
    command.add_argument("inbox", help="the folder in which Parquet files arrive")
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    add_store_job(stores.read, list(stores.STORE_SPECS))

    command = add_job(catalog.query)
    command.add_argument(
        "name",
        choices=list(catalog.all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument("tables", help="the folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save = options.pop("save")
    rows = options.pop("rows")
    try:
        result = job(spark or build_session(f"keyweave {job.__name__}"), **options)
        if save:
            result.write.parquet(save)
        elif rows:
            result.show(rows, truncate=False)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as refusal:
        print(f"keyweave: {refusal}", file=sys.stderr)
        return 1
    return 0
