"""Run one corpus query on a data folder and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallymill.llm import queries
from tallymill.session import start_session
from tallymill.sources.files import SAVE_MODES, write_files

QUERIES = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.source_mix,
    queries.token_lengths,
    queries.packed_pieces,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in the session configured by `spark-submit`, or in a local session."""
    parser = ArgumentParser(prog="python -m tallymill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.add_argument(
            "--mode", choices=SAVE_MODES, default="error", help="if the output exists"
        )
        if query is queries.secret_findings:
            subparser.add_argument(
                "--ledger", help="a folder that remembers the scans of earlier runs"
            )
    options = vars(parser.parse_args(argv))
    query, output, mode = (options.pop(name) for name in ("query", "output", "mode"))
    write_files(query(start_session(), **options), output, mode=mode)


if __name__ == "__main__":
    main()
