"""Consolidate all funds into one yearly dataset, regardless of their reporting route."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import DRIVERS, GDP_INDICATOR, KEY_DRIVERS, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators.columns import null_non_finite
from panelspark.operators.panel import join_totals, latest_deliveries
from panelspark.operators.precedence import Source, select_by_precedence
from panelspark.plans import imports, inputs
from panelspark.plans.indicator_intake import gdp_series, with_gdp
from panelspark.plans.inputs import COVERAGE_VERSION, FUND_ROWS, FUND_SERIES
from panelspark.runtime import cached
from panelspark.sources import csv_datasets, workbooks
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.tables import read_table

VALUES = (*DRIVERS, TOTAL)


def _build_source(
    route: str, rows: DataFrame, source_id_col: str, *version_cols: str
) -> Source:
    cleaned = null_non_finite(
        rows.withColumns({name: F.col(name).cast("double") for name in VALUES})
    )
    return Source(
        route, cleaned.withColumn("source_id", F.col(source_id_col)), version_cols
    )


def _ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = inputs.coverage(spark, data_dir)
    return join_totals(
        drivers, inputs.ledger(spark, data_dir), FUND_ROWS.suited_to(drivers), TOTAL
    )


def _with_file_metadata(
    route: str, files: DataFrame, file_id_col: str, rows: DataFrame
) -> DataFrame:
    """Add each file's ``route``, its ``n_rows``, and ``is_latest``, which flags a fund's latest file with rows."""
    row_counts = rows.groupBy(file_id_col, "fund_id", "received_at").agg(
        F.count("*").alias("n_rows")
    )
    latest = latest_deliveries(
        row_counts, ["fund_id"], "received_at", file_id_col
    ).withColumn("is_latest", F.lit(True))
    for metadata in (
        row_counts.select(file_id_col, "n_rows"),
        latest.select(file_id_col, "is_latest"),
    ):
        files = files.join(metadata, file_id_col, "left")
    return files.withColumnRenamed(file_id_col, "source_id").withColumn(
        "route", F.lit(route)
    )


def _file_status_columns() -> list[Column]:
    is_rejected = F.col("n_rows") == 0
    is_used = F.col("n_used") > 0
    superseded_reason = F.when(F.col("is_latest"), "preferred_route").otherwise(
        "later_file"
    )
    return alias_columns(
        status=F.when(is_used, "used")
        .when(is_rejected, "rejected")
        .otherwise("superseded"),
        reason=F.when(is_rejected, F.coalesce("problem", F.lit("no_rows"))).when(
            ~is_used, superseded_reason
        ),
    )


def _build_file_audit(files: DataFrame, dataset: DataFrame) -> DataFrame:
    used_counts = dataset.groupBy("route", "source_id").agg(
        F.count("*").alias("n_used")
    )
    audit = files.join(used_counts, ["route", "source_id"], "left").fillna(
        {"n_rows": 0, "n_used": 0}
    )
    return audit.select(
        "route",
        "source_id",
        "fund_id",
        "received_at",
        "file_name",
        *_file_status_columns(),
        "n_rows",
        "n_used",
    )


def _funds_without_rows(
    spark: SparkSession, data_dir: str, files: DataFrame, dataset: DataFrame
) -> DataFrame:
    """Return the funds that appear in an input table but not in ``dataset``, listing those tables in ``seen_in``."""
    tables = ("funds", "fund_years", "ledger_lines", "coverage_rows")
    fund_ids_by_table = [
        read_table(spark, data_dir, name).select("fund_id", F.lit(name))
        for name in tables
    ]
    source_table = (
        F.when(F.col("route") == "csv", "dataset_files")
        .otherwise("workbooks")
        .alias("place")
    )
    fund_sources = reduce(
        DataFrame.union, fund_ids_by_table, files.select("fund_id", source_table)
    ).distinct()
    funds = fund_sources.groupBy("fund_id").agg(
        F.sort_array(F.collect_list("place")).alias("seen_in")
    )
    return funds.join(dataset, "fund_id", "left_anti")


def consolidate_reporting_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Merge prepared dataset rows, CSV files, workbooks and ledgers into one row per fund and year, with lineage.

    Routes take precedence in that order, and only a fund's latest file that yields rows is considered.
    Within a route, the last row for each year is kept. Values are never mixed across rows, so each
    output row is internally consistent. ``source_id`` identifies the source row, file or workbook, and
    ``n_candidates`` counts the candidate rows, including the selected one. Files are read from their
    tables, or from ``csv_dir`` and ``workbook_dir`` if given.

    Writes, as one version: ``dataset``, with all drivers and the country's GDP; ``files``, which marks each
    file as used, superseded or rejected, with the reason; and ``funds_without_rows``.
    """
    headers = imports.measure_headers(csv_datasets.read_aliases(spark, data_dir))
    gdp = gdp_series(inputs.load_responses(spark, data_dir, GDP_INDICATOR))
    with (
        cached(
            csv_datasets.parse_files(
                csv_datasets.read_dataset_files(spark, data_dir, csv_dir)
            )
        ) as parsed,
        cached(inputs.load_workbooks(spark, data_dir, workbook_dir)) as workbooks_df,
        cached(
            csv_datasets.typed_rows(parsed, {name: headers[name] for name in VALUES})
        ) as records,
        cached(workbooks.build_yearly_dataset(workbooks_df)) as sheet_rows,
    ):
        latest_records = latest_deliveries(
            records, ["fund_id"], "received_at", "file_id"
        )
        latest_sheet_rows = latest_deliveries(
            sheet_rows, ["fund_id"], "received_at", "workbook_id"
        )
        sources = [
            _build_source(
                "dataset",
                inputs.load_dated_rows(spark, data_dir, VALUES),
                "row_id",
                "row_id",
            ),
            _build_source(
                "csv",
                latest_records.withColumns(imports.cast_measures(VALUES)),
                "file_id",
                "record_number",
            ),
            _build_source("workbook", latest_sheet_rows, "workbook_id", "sheet_row"),
            _build_source(
                "ledger", _ledger_rows(spark, data_dir), "row_id", *COVERAGE_VERSION
            ),
        ]
        selected_rows = select_by_precedence(
            sources, FUND_SERIES.columns, ("source_id", *VALUES), "route"
        )
        csv_files = csv_datasets.file_list(parsed, problem=csv_datasets.load_problem())
        workbook_files = workbooks_df.withColumn(
            "problem", workbooks.intake_error()
        ).drop("sheets")
        files = _with_file_metadata(
            "workbook", workbook_files, "workbook_id", sheet_rows
        )
        files = files.unionByName(
            _with_file_metadata("csv", csv_files, "file_id", records),
            allowMissingColumns=True,
        )
        with cached(
            with_gdp(selected_rows, inputs.fund_countries(spark, data_dir), gdp)
        ) as dataset:
            written = OutputFolder(spark, output_dir).write_all(
                dataset=dataset,
                files=_build_file_audit(files, dataset),
                funds_without_rows=_funds_without_rows(spark, data_dir, files, dataset),
            )
    lineage_cols = ("route", "source_id", "n_candidates")
    return written["dataset"].select(
        *FUND_SERIES.columns, *lineage_cols, "country", *KEY_DRIVERS, TOTAL, "gdp_usd"
    )
