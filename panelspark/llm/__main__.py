"""Run the corpus jobs from the command line: ``python -m panelspark.llm run JOB DATA_DIR``."""

from collections.abc import Sequence

from panelspark.catalog import discover_jobs
from panelspark.command_line import run_command
from panelspark.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "panelspark.llm",
        "Prepare a text corpus for language-model training.",
        discover_jobs(jobs),
        argv,
    )


if __name__ == "__main__":
    main()
