"""Jobs that inspect and load the funds' CSV datasets.

Each job reads the ``dataset_files`` table, or the files under ``csv_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import TOTAL
from panelspark.runtime import cached
from panelspark.sources import csv_datasets
from panelspark.sources.csv_datasets import (
    parse_files,
    read_aliases,
    read_dataset_files,
)
from panelspark.sources.outputs import OutputFolder

FIELDS = (
    TOTAL,
    "insured",
    "beneficiaries",
    "population",
    "gdp_growth",
    "inflation",
    "employed",
    "pensioners_fund",
)


def normalize_headers(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Report the normalized form of each header, and which headers collide after normalization."""
    return csv_datasets.normalized_headers(read_dataset_files(spark, data_dir, csv_dir))


def detect_column_roles(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Map the columns of each file to the fields that the analyses require."""
    return csv_datasets.column_roles(
        read_dataset_files(spark, data_dir, csv_dir), read_aliases(spark, data_dir)
    )


def dataset_column_profile(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Infer the type of each column in each file, and whether it is a measure or a spending category."""
    return csv_datasets.column_profile(
        parse_files(read_dataset_files(spark, data_dir, csv_dir))
    )


def coerce_category_values(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Sum each file's spending categories, and count the values that could not be parsed as numbers."""
    return csv_datasets.category_amounts(
        parse_files(read_dataset_files(spark, data_dir, csv_dir))
    )


def load_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None
) -> DataFrame:
    """Load files with differing headers into one typed yearly table.

    Writes ``dataset`` and ``rejected_files``.
    """
    aliases = read_aliases(spark, data_dir)
    with cached(parse_files(read_dataset_files(spark, data_dir, csv_dir))) as parsed:
        written = OutputFolder(spark, output_dir).write_all(
            dataset=csv_datasets.typed_rows(
                parsed, {field: aliases.get(field, []) for field in FIELDS}
            ),
            rejected_files=csv_datasets.rejected(parsed),
        )
    return written["dataset"].drop("received_at")
