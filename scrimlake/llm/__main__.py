"""Command-line entry point: `python -m scrimlake.llm QUERY FOLDER [--output FOLDER]`."""

import argparse
from collections.abc import Sequence

from scrimlake.llm import queries
from scrimlake.session import build_session

_QUERIES = (
    queries.secret_scan,
    queries.line_dedup,
    queries.source_mix,
    queries.sentencepiece_tokens,
    queries.quality_rules,
    queries.exact_dedup,
    queries.toxicity,
    queries.suffix_dedup,
    queries.language_id,
    queries.simhash_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scrimlake.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus_dir")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.corpus_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
