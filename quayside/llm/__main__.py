"""Run a corpus query and write its result: ``python -m quayside.llm QUERY TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.session import build_session

_QUERIES = (
    queries.identify_languages,
    queries.fingerprint_corpus,
    queries.find_licences,
    queries.find_personal_data,
    queries.rank_quality,
    queries.pack_corpus,
    queries.encode_and_decode,
    queries.nearest_embeddings,
    queries.score_toxicity,
    queries.group_near_duplicates,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified in ``argv`` and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m quayside.llm",
        description="Apply a corpus operator to a whole table.",
    )
    subparsers = parser.add_subparsers(required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables",
            help="the folder with documents.parquet, labels.parquet and embeddings.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.query.__name__), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
