"""Run a week, a season or a query from the command line."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence

from leaguetally.jobs.file_leagues import FileLeagues
from leaguetally.jobs.live_season import LiveSeason
from leaguetally.jobs.season import Season
from leaguetally.jobs.weeks import check_week
from leaguetally.queries import QUERIES
from leaguetally.session import build_session
from leaguetally.storage.league_folders import FileNames


def week_number(text: str) -> int:
    """Parse and validate a week number argument."""
    try:
        check_week(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    names_parser = argparse.ArgumentParser(add_help=False)
    for field in dataclasses.fields(FileNames):
        flag = f"--{field.name.replace('_', '-')}"
        names_parser.add_argument(
            flag, default=field.default, metavar="NAME", help="default: %(default)s"
        )

    parser = argparse.ArgumentParser(prog="leaguetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    files = subparsers.add_parser(
        "files",
        parents=[names_parser],
        help="run a week for the leagues in a storage folder",
    )
    files.add_argument("storage")
    files.add_argument(
        "week", type=week_number, nargs="?", help="default: each league's next week"
    )
    files.set_defaults(run=_run_files)

    live = subparsers.add_parser(
        "live",
        parents=[names_parser],
        help="the same from a stored history, in any order",
    )
    live.add_argument("storage")
    live.add_argument("week", type=week_number)
    live.set_defaults(run=_run_live)

    hosted = subparsers.add_parser(
        "hosted",
        parents=[names_parser],
        help="run a week for the leagues in a folder of tables",
    )
    hosted.add_argument("data_dir")
    hosted.add_argument("storage")
    hosted.add_argument(
        "week",
        type=week_number,
        nargs="?",
        help="default: every unfinished week of the season",
    )
    hosted.set_defaults(run=_run_hosted)

    query = subparsers.add_parser("query", help="run one query on a folder of tables")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--storage", help="where a query that writes keeps its files and its state"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _file_names_from_args(arguments: argparse.Namespace) -> FileNames:
    return FileNames(
        **{
            field.name: getattr(arguments, field.name)
            for field in dataclasses.fields(FileNames)
        }
    )


def _run_files(arguments: argparse.Namespace) -> None:
    job = FileLeagues(
        build_session(), arguments.storage, _file_names_from_args(arguments)
    )
    report = (
        job.run_next_week() if arguments.week is None else job.run_week(arguments.week)
    )
    print(f"Leagues published: {report.select('league_id').distinct().count()}")


def _run_live(arguments: argparse.Namespace) -> None:
    processed = LiveSeason(
        build_session(), arguments.storage, _file_names_from_args(arguments)
    ).run_week(arguments.week)
    print(f"Leagues published: {processed.count()}")


def _run_hosted(arguments: argparse.Namespace) -> None:
    season = Season(
        build_session(),
        arguments.data_dir,
        arguments.storage,
        _file_names_from_args(arguments),
    )
    if arguments.week is None:
        season.run()
    else:
        season.run_week(arguments.week)
    print(f"Weeks published: {', '.join(map(str, season.published_weeks()))}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {"storage": arguments.storage} if arguments.storage else {}
    if options and "storage" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} writes nothing and takes no --storage")
    result = query(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
