"""Parse XLSX workbooks into driver rows, a spending ledger and yearly datasets.

``parse_workbooks`` parses each file once into nested string data. The downstream functions take its result
and use Spark expressions to resolve columns, parse numbers and validate, none of which needs a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    CATEGORIES,
    CATEGORY_COLUMNS,
    DRIVER_HEADERS,
    DRIVER_SHEET,
    TOTAL,
)
from panelspark.functions.names import column, with_pushdown_barrier, alias_columns
from panelspark.functions.numeric import all_not_null
from panelspark.functions.text import (
    normalize_header,
    parse_numbers_at,
    parse_number,
    parse_whole_number,
    find_header,
    find_header_ignore_case,
    trim_blanks,
)
from panelspark.kernels import xlsx
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import join_totals, pivot_categories
from panelspark.runtime import estimated_bytes, task_count
from panelspark.sources.files import with_file_metadata, list_files
from panelspark.sources.tables import read_table

# Headers that identify the year column and (case-insensitively) the amount column of a spending sheet.
YEAR_HEADER = "Ano"
AMOUNT_HEADERS = ("valor", "despesa", "total", "montante")
# Headers of the spending sheets in the standard template.
TEMPLATE_YEAR_HEADER = "ANO"
TEMPLATE_AMOUNT_HEADER = "Despesas"

WORKBOOK_YEAR_INDEX = PanelIndex(("workbook_id",))
_ID_COLUMNS = ("workbook_id", "fund_id")
# Target stored size of each group of workbooks passed to the Python worker. Does not affect results.
_GROUP_BYTES = 64 << 10


def read_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the ``workbooks`` table, or the ``.xlsx`` files under ``folder`` if one is given."""
    if folder:
        return with_file_metadata(
            list_files(spark, folder, "*.[xX][lL][sS][xX]"), "workbook_id"
        )
    return read_table(spark, data_dir, "workbooks")


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Replace ``content`` with the parsed ``sheets``, which is null for a file that is not a valid workbook.

    Files are hash-partitioned across tasks in small groups, as a regular Arrow batch would hold thousands of them.
    """
    num_tasks = task_count(workbooks.sparkSession)
    num_groups = 16 * num_tasks + min(
        estimated_bytes(workbooks) // _GROUP_BYTES, 1 << 30
    )
    keyed_df = workbooks.withColumn(
        "_group", F.pmod(F.xxhash64(*map(column, workbooks.columns)), F.lit(num_groups))
    )
    schema = (
        keyed_df.drop("content")
        .withColumn("sheets", F.lit(None).cast(xlsx.SHEETS_SCHEMA))
        .schema
    )
    grouped = keyed_df.repartition(num_tasks, "_group").groupBy("_group")
    return grouped.applyInArrow(xlsx.unpack_workbooks, schema).drop("_group")


def _cell(position: Column | str) -> Column:
    return F.try_element_at("cells", position)


def _year_column(headers: Column) -> Column:
    return F.coalesce(find_header(headers, YEAR_HEADER), F.lit(1))


def _missing_categories(sheet_names: Column) -> Column:
    """Return the standard categories missing from ``sheet_names``, sorted."""
    return F.array_except(F.lit(sorted(CATEGORIES)), sheet_names)


def intake_error() -> Column:
    """Return the reason a workbook cannot produce a dataset, or null if it can."""
    has_drivers = F.array_contains("sheets.name", DRIVER_SHEET)
    return F.when(F.col("sheets").isNull(), "unreadable").when(
        ~has_drivers, "no_driver_sheet"
    )


def _driver_sheet() -> Column:
    return F.get(F.filter("sheets", lambda sheet: sheet["name"] == DRIVER_SHEET), 0)


def template_error() -> Column:
    """Return the reason a workbook does not match the standard template, or null if it does."""
    required_headers = F.lit([TEMPLATE_YEAR_HEADER, TEMPLATE_AMOUNT_HEADER])
    valid_sheets = F.filter(
        "sheets",
        lambda sheet: F.size(F.array_except(required_headers, sheet["headers"])) == 0,
    )
    missing = _missing_categories(F.col("sheets.name"))
    invalid = _missing_categories(valid_sheets["name"])
    return (
        intake_error()
        .when(
            trim_blanks(F.get(_driver_sheet()["headers"], 0)) != "",
            "year_header_not_blank",
        )
        .when(F.size(missing) > 0, F.concat_ws(" ", F.lit("missing_sheets:"), missing))
        .when(F.size(invalid) > 0, F.concat_ws(" ", F.lit("missing_headers:"), invalid))
    )


def rejected(parsed_df: DataFrame, error: Column) -> DataFrame:
    """Return the workbooks for which ``error`` is not null, with its value in the ``reason`` column."""
    return (
        parsed_df.withColumn("reason", error)
        .where(F.col("reason").isNotNull())
        .drop("sheets")
    )


def _select_driver_sheets(
    parsed_df: DataFrame, clean_header: Callable[[Column], Column]
) -> DataFrame:
    sheet = _driver_sheet()
    return parsed_df.select(
        *_ID_COLUMNS,
        "received_at",
        *alias_columns(
            headers=F.transform(sheet["headers"], clean_header), rows=sheet["rows"]
        )
    )


def driver_cells(parsed_df: DataFrame) -> DataFrame:
    """Unpivot the driver sheet to one row per data cell, excluding the year column and columns without a header."""
    sheets = _select_driver_sheets(parsed_df, normalize_header).withColumn(
        "year_column", _year_column(F.col("headers"))
    )
    rows = sheets.select("*", F.inline("rows")).withColumn(
        "year", parse_whole_number(_cell("year_column"))
    )
    cells = rows.select("*", F.posexplode("headers").alias("offset", "header"))
    column_number = F.col("offset") + 1
    return cells.where(
        (column_number != F.col("year_column")) & (F.col("header") != "")
    ).select(
        "workbook_id",
        "sheet_row",
        column_number.alias("column_number"),
        "fund_id",
        "year",
        "header",
        parse_number(_cell(column_number)).alias("value"),
    )


def _parse_driver_rows(sheets: DataFrame, year_column: Column) -> DataFrame:
    """Return one row per data row, with a column for each driver. A driver is null if its header is missing."""
    positions = F.transform(
        F.lit(list(DRIVER_HEADERS.values())),
        lambda header: find_header(F.col("headers"), header),
    )
    rows = sheets.withColumns(
        {"columns": positions, "year_column": year_column}
    ).select("*", F.inline("rows"))
    rows = rows.withColumn("values", parse_numbers_at(F.col("cells"), F.col("columns")))
    year = parse_whole_number(_cell("year_column")).alias("year")
    driver_cols = [
        F.col("values")[i].alias(name) for i, name in enumerate(DRIVER_HEADERS)
    ]
    return rows.select(*_ID_COLUMNS, "received_at", "sheet_row", year, *driver_cols)


def _spending_sheets() -> Column:
    """Return every sheet except the driver sheet, with the positions of its year and amount columns.

    The amount column is matched by a known header, falling back to the last column.
    """

    def resolve_columns(sheet: Column) -> Column:
        headers = F.transform(sheet["headers"], trim_blanks)
        year_pos = _year_column(headers)
        amount_pos = F.coalesce(
            find_header_ignore_case(headers, AMOUNT_HEADERS), F.size(sheet["headers"])
        )
        return F.struct(
            *alias_columns(
                category=sheet["name"],
                rows=sheet["rows"],
                year_column=year_pos,
                amount_column=amount_pos,
            )
        )

    return F.transform(
        F.filter("sheets", lambda sheet: F.upper(sheet["name"]) != DRIVER_SHEET),
        resolve_columns,
    )


def _year_and_amount() -> list[Column]:
    amount_column = F.when(
        F.col("amount_column") != F.col("year_column"), F.col("amount_column")
    )
    return alias_columns(
        year=parse_whole_number(_cell("year_column")),
        amount=parse_number(_cell(amount_column)),
    )


def _extract_ledger_lines(sheets: DataFrame) -> DataFrame:
    rows = sheets.select("*", F.inline("rows"))
    lines = rows.select(
        "workbook_id",
        "category",
        "sheet_row",
        "fund_id",
        with_pushdown_barrier(*_year_and_amount()),
    )
    return lines.where(F.col("year").isNotNull() & F.col("amount").isNotNull())


def ledger(parsed_df: DataFrame) -> DataFrame:
    """Flatten all spending sheets into one ledger line per row that has an integer year and a numeric amount."""
    return _extract_ledger_lines(
        parsed_df.select(*_ID_COLUMNS, F.inline(_spending_sheets()))
    )


def audit_intake(parsed_df: DataFrame) -> DataFrame:
    """Report each workbook's status, missing sheets, and the number of spending rows ``ledger`` keeps and drops."""
    audit_cols = {
        "status": intake_error().otherwise("ok"),
        "n_sheets": F.array_size("sheets"),
        "missing_sheets": _missing_categories(F.col("sheets.name")),
    }
    sheets = parsed_df.withColumns(audit_cols).select(
        *_ID_COLUMNS, *audit_cols, F.inline_outer(_spending_sheets())
    )
    rows = sheets.select("*", F.inline_outer("rows")).select(
        *_ID_COLUMNS, *audit_cols, "sheet_row", *_year_and_amount()
    )
    n_read = F.count("sheet_row")
    n_with_year = F.count("year")
    n_valid = F.count_if(all_not_null(["year", "amount"]))
    counts = {
        "rows_read": n_read,
        "rows_kept": n_valid,
        "rows_bad_year": n_read - n_with_year,
        "rows_bad_amount": n_with_year - n_valid,
    }
    return rows.groupBy(*_ID_COLUMNS, *audit_cols).agg(
        *[
            F.when(F.col("n_sheets").isNotNull(), count).alias(name)
            for name, count in counts.items()
        ]
    )


def build_yearly_dataset(parsed_df: DataFrame) -> DataFrame:
    """Join each driver row to its year's total across all spending sheets. Years without spending are dropped."""
    drivers = _parse_driver_rows(
        _select_driver_sheets(parsed_df, normalize_header),
        _year_column(F.col("headers")),
    )
    return join_totals(drivers, ledger(parsed_df), WORKBOOK_YEAR_INDEX, TOTAL)


def wide_dataset(parsed_df: DataFrame) -> DataFrame:
    """Return every driver row with a column per standard category and their total, for workbooks matching the template."""
    valid_df = parsed_df.where(template_error().isNull())
    sheets = valid_df.select(*_ID_COLUMNS, F.inline("sheets")).where(
        F.col("name").isin(*CATEGORIES)
    )
    sheets = sheets.withColumns(
        {
            "category": F.col("name"),
            "year_column": find_header(F.col("headers"), TEMPLATE_YEAR_HEADER),
            "amount_column": find_header(F.col("headers"), TEMPLATE_AMOUNT_HEADER),
        }
    )
    drivers = _parse_driver_rows(_select_driver_sheets(valid_df, trim_blanks), F.lit(1))
    category_to_column = dict(zip(CATEGORIES, CATEGORY_COLUMNS))
    return pivot_categories(
        drivers,
        _extract_ledger_lines(sheets),
        WORKBOOK_YEAR_INDEX,
        category_to_column,
        TOTAL,
    )
