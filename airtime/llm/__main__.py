"""Run a corpus operator on a data folder: ``python -m airtime.llm OPERATOR DATA OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from airtime.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    personal_data,
    secret_scan,
    substring_dedup,
    token_store,
    toxicity,
)
from airtime.session import get_session

REPORTS = {
    "secret-scan": secret_scan.run_secret_scan,
    "personal-data": personal_data.run_personal_data,
    "toxicity": toxicity.run_toxicity,
    "decontamination": decontamination.run_decontamination,
    "exact-dedup": exact_dedup.run_exact_dedup,
    "line-dedup": line_dedup.run_line_dedup,
    "substring-dedup": substring_dedup.run_substring_dedup,
    "jaccard-join": jaccard_join.run_jaccard_join,
    "bpe": bpe.run_bpe_round_trip,
    "token-store": token_store.run_token_store,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator and write its report as Parquet, with one row per document."""
    parser = ArgumentParser(prog="airtime.llm", description="Reports on a text corpus.")
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=report.__doc__.replace("%", "%%"))
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir", help="folder with documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args(argv)
    options.report(get_session("airtime.llm"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
