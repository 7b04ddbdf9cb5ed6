"""Jobs that ingest the funds' XLSX workbooks into tables.

Each job reads the ``workbooks`` table, or the files under ``workbook_dir`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import CATEGORY_COLUMNS, DRIVERS, KEY_DRIVERS, TOTAL
from panelspark.plans import inputs
from panelspark.runtime import cached
from panelspark.sources import workbooks
from panelspark.sources.outputs import Csv, OutputFolder


def workbook_drivers(
    spark: SparkSession, data_dir: str, *, workbook_dir: str | None = None
) -> DataFrame:
    """Return the cells of each workbook's drivers sheet, with normalized headers and numeric values."""
    return workbooks.driver_cells(inputs.load_workbooks(spark, data_dir, workbook_dir))


def workbook_ledger(
    spark: SparkSession, data_dir: str, *, workbook_dir: str | None = None
) -> DataFrame:
    """Combine the spending sheets of all workbooks into a single ledger."""
    return workbooks.ledger(inputs.load_workbooks(spark, data_dir, workbook_dir))


def workbook_intake_audit(
    spark: SparkSession, data_dir: str, *, workbook_dir: str | None = None
) -> DataFrame:
    """Report what ingestion keeps and drops from each workbook, so that no data is lost silently."""
    return workbooks.audit_intake(inputs.load_workbooks(spark, data_dir, workbook_dir))


def workbooks_to_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbook_dir: str | None = None
) -> DataFrame:
    """Build each workbook's yearly dataset of drivers and total spending.

    Writes ``dataset`` (CSV) and ``rejected_workbooks``.
    """
    with cached(inputs.load_workbooks(spark, data_dir, workbook_dir)) as workbooks_df:
        outputs = OutputFolder(spark, output_dir).write_all(
            dataset=Csv(
                workbooks.build_yearly_dataset(workbooks_df).select(
                    "workbook_id", "fund_id", "year", *DRIVERS, TOTAL
                )
            ),
            rejected_workbooks=workbooks.rejected(
                workbooks_df, workbooks.intake_error()
            ),
        )
    return outputs["dataset"].select(
        "workbook_id", "fund_id", "year", *KEY_DRIVERS, TOTAL
    )


def workbooks_to_wide_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbook_dir: str | None = None
) -> DataFrame:
    """Build a yearly dataset with one column per category from the workbooks that follow the standard template.

    Writes ``wide_dataset`` and ``rejected_workbooks``.
    """
    with cached(inputs.load_workbooks(spark, data_dir, workbook_dir)) as workbooks_df:
        outputs = OutputFolder(spark, output_dir).write_all(
            wide_dataset=workbooks.wide_dataset(workbooks_df),
            rejected_workbooks=workbooks.rejected(
                workbooks_df, workbooks.template_error()
            ),
        )
    return outputs["wide_dataset"].select(
        "workbook_id",
        "sheet_row",
        "fund_id",
        "year",
        "insured",
        *CATEGORY_COLUMNS,
        TOTAL
    )
