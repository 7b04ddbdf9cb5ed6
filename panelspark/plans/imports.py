"""Jobs that ingest the funds' files into the ``fund_years`` and ``ledger_lines`` tables used by the analyses.

Tables are written as ``<name>.parquet``, so the output directory can serve as another job's ``data_dir``.
``fund_years`` uses only each fund's latest file that yields rows; those files are listed in ``imported_files``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.domain import CATEGORY_TO_COLUMN, DRIVER_HEADERS, MEASURES, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators.index import BlockedIndex
from panelspark.operators.panel import latest_deliveries
from panelspark.plans import inputs
from panelspark.runtime import cached, computed_once, finely_split, scratch_table
from panelspark.sources import csv_datasets, csv_ledgers, workbooks
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.tables import SCHEMAS

_TABLE = "fund_years.parquet"
_LEDGER = "ledger_lines.parquet"
_DEFAULT_HEADERS = {
    **DRIVER_HEADERS,
    **{
        name: csv_datasets.CATEGORY_PREFIX + category
        for category, name in CATEGORY_TO_COLUMN.items()
    },
    TOTAL: csv_datasets.TOTAL_HEADER,
}
# A row's position in its file is a positive int, so it fits in 31 bits.
_ROW_POSITION_BITS = 31


def measure_headers(aliases: csv_datasets.Aliases) -> csv_datasets.Aliases:
    """Map each measure to its accepted CSV headers: its aliases, followed by its default header."""
    return {
        name: [*aliases.get(name, []), default_header]
        for name, default_header in _DEFAULT_HEADERS.items()
    }


def cast_measures(measures: Sequence[str] = MEASURES) -> dict[str, Column]:
    """Return expressions that cast each measure to its type in the ``fund_years`` schema, rounding head counts."""
    schema = StructType.fromDDL(SCHEMAS["fund_years"])
    count_cols = [
        name for name in measures if schema[name].dataType.typeName() == "long"
    ]
    return {
        name: (
            F.round(name).try_cast("long")
            if name in count_cols
            else F.col(name).cast("double")
        )
        for name in measures
    }


def _write_import(
    output: OutputFolder,
    rows: DataFrame,
    files: DataFrame,
    file_id_col: str,
    position_col: str,
    **extra_outputs: DataFrame
) -> DataFrame:
    """Write ``fund_years`` from each fund's latest file, along with ``imported_files`` and ``extra_outputs``.

    ``row_id`` packs the file's rank by id into the high bits and the row's position in the file into the low bits.
    """
    latest_rows = latest_deliveries(rows, ["fund_id"], "received_at", file_id_col)
    file_ranks = BlockedIndex().with_value_rank(
        latest_rows.select(file_id_col).distinct(), file_id_col, "file_rank", "n_files"
    )
    row_id = (
        F.col("file_rank") * 2**_ROW_POSITION_BITS + F.col(position_col).cast("int")
    ).alias("row_id")
    fund_years = latest_rows.join(file_ranks, file_id_col).select(
        row_id, "fund_id", "year", *alias_columns(**cast_measures())
    )
    imported_files = files.join(file_ranks, file_id_col, "left_semi")
    return output.write_all(
        **{_TABLE: fund_years}, imported_files=imported_files, **extra_outputs
    )[_TABLE]


def csv_to_fund_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None
) -> DataFrame:
    """Import CSV datasets into ``fund_years``. Measures are matched by alias, falling back to the default header.

    Writes ``fund_years.parquet``, ``imported_files``, ``rejected_files``, and ``unused_columns``, which lists
    the columns that match no standard measure. Use ``csv_own_column_analysis`` to analyze those as well.
    """
    output = OutputFolder(spark, output_dir)
    headers = measure_headers(csv_datasets.read_aliases(spark, data_dir))
    with cached(
        csv_datasets.parse_files(
            csv_datasets.read_dataset_files(spark, data_dir, csv_dir)
        )
    ) as parsed:
        rows = csv_datasets.typed_rows(parsed, headers)
        files = csv_datasets.file_list(parsed)
        rejected = csv_datasets.rejected(parsed)
        unused = csv_datasets.unused_columns(parsed, headers)
        return _write_import(
            output,
            rows,
            files,
            "file_id",
            "record_number",
            rejected_files=rejected,
            unused_columns=unused,
        )


def workbooks_to_fund_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbook_dir: str | None = None
) -> DataFrame:
    """Import workbooks that follow the standard template into ``fund_years``.

    Writes ``fund_years.parquet``, ``imported_files`` and ``rejected_workbooks``.
    """
    output = OutputFolder(spark, output_dir)
    with cached(inputs.load_workbooks(spark, data_dir, workbook_dir)) as workbooks_df:
        rows = workbooks.wide_dataset(workbooks_df)
        rejected = workbooks.rejected(workbooks_df, workbooks.template_error())
        return _write_import(
            output,
            rows,
            workbooks_df.drop("sheets"),
            "workbook_id",
            "sheet_row",
            rejected_workbooks=rejected,
        )


def csv_to_ledger_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    skip_copies: bool = False
) -> DataFrame:
    """Load CSV ledgers of any size from ``data_dir``, accounting for every record.

    Each file has its own header, with at least a year, a category and an amount; ``csv_ledgers.HEADERS``
    lists the accepted names. Large files are read in parallel, even if they contain multiline notes.
    Duplicate lines may be legitimate, so all files are loaded by default. ``skip_copies`` skips files whose
    records exactly duplicate those of an earlier file.

    Writes, as one version: ``ledger_lines.parquet``, with each line's source file and record number;
    ``rejected_records``, with the rejection reason and the raw fields; and ``files``, with each file's control
    totals or the reason it was not loaded, and the file it duplicates in ``copy_of``.
    """
    with finely_split(spark):
        parsed = csv_datasets.parse_files(
            csv_datasets.read_dataset_files(spark, data_dir, data_dir)
        )
        validated = computed_once(csv_ledgers.judged_records(parsed), scratch_table)
    control_totals = csv_ledgers.compute_control_totals(parsed, validated)
    if skip_copies:
        validated, control_totals = csv_ledgers.deduplicate_files(
            validated, control_totals
        )
    return OutputFolder(spark, output_dir).write_all(
        **{_LEDGER: csv_ledgers.lines(validated)},
        rejected_records=csv_ledgers.rejected_records(validated),
        files=control_totals,
    )[_LEDGER]
