"""Apply one corpus operator to the tables of a data folder."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from farelake.llm import queries
from farelake.runtime.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.archived_pages,
        queries.url_verdicts,
        queries.main_texts,
        queries.quality_verdicts,
        queries.co_trained_quality,
        queries.near_duplicates,
        queries.texts_without_repeats,
        queries.benchmark_contamination,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in `argv`, which defaults to the command-line arguments."""
    parser = ArgumentParser(
        prog="farelake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=REPORTS, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    REPORTS[args.name](build_session(), args.data).write.parquet(args.output)
