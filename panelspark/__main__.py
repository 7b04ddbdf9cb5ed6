"""Run the jobs from the command line: ``python -m panelspark run JOB DATA_DIR``."""

from collections.abc import Sequence

from panelspark.catalog import get_all_jobs
from panelspark.command_line import run_command


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "panelspark", "Spending analytics for many funds at once.", get_all_jobs(), argv
    )


if __name__ == "__main__":
    main()
