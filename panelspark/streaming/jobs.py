"""Jobs that stream an input table into a stored table, stop once all available data is processed, and return it.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. ``batches`` is the number
of micro-batches over which the input is spread.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import DRIVERS
from panelspark.operators.columns import null_non_finite
from panelspark.plans.inputs import FUND_SERIES
from panelspark.sources.outputs import OutputFolder
from panelspark.streaming import live_tables, repeats
from panelspark.streaming.feeds import read_table_stream

BATCHES = 3


def stream_category_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Aggregate incoming ledger lines into each fund's yearly spending by category, including all late data."""
    output = OutputFolder(spark, output_dir)
    lines = read_table_stream(spark, data_dir, "ledger_lines", output, batches)
    return live_tables.category_totals(lines, output).catch_up()


def stream_latest_workbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Replace a fund's yearly totals whenever a newer readable workbook arrives for that fund."""
    output = OutputFolder(spark, output_dir)
    workbooks = read_table_stream(spark, data_dir, "workbooks", output, batches)
    return live_tables.workbook_totals(workbooks, output).catch_up()


def stream_indicator_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Upsert incoming indicator responses, keeping the most recently fetched value for each year."""
    output = OutputFolder(spark, output_dir)
    responses = read_table_stream(
        spark, data_dir, "indicator_responses", output, batches
    )
    return live_tables.indicator_values(responses, output).catch_up()


def stream_dataset_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Join the spending and driver streams, flagging the years for which one side has not arrived yet."""
    output = OutputFolder(spark, output_dir)
    lines = read_table_stream(spark, data_dir, "ledger_lines", output, batches)
    coverage = read_table_stream(spark, data_dir, "coverage_rows", output, batches)
    return live_tables.joined_dataset(lines, coverage, output).catch_up()


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Alert on gaps, outliers and drift in each fund's totals, and retract alerts that late data resolves."""
    output = OutputFolder(spark, output_dir)
    lines = read_table_stream(spark, data_dir, "ledger_lines", output, batches)
    return live_tables.quality_alerts(lines, output).catch_up()


def stream_arrival_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Count incomplete, late and duplicate ledger lines by arrival month."""
    output = OutputFolder(spark, output_dir)
    lines = read_table_stream(spark, data_dir, "ledger_lines", output, batches)
    return live_tables.arrival_quality(lines, output).catch_up()


def stream_duplicate_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Count incoming driver rows with a duplicate fund and year, distinguishing unchanged resends from revisions.

    The first four columns match those of ``duplicate_years``. Non-finite driver values are treated as null.
    """
    output = OutputFolder(spark, output_dir)
    coverage = null_non_finite(
        read_table_stream(spark, data_dir, "coverage_rows", output, batches)
    )
    counts = repeats.repeated_periods(coverage, FUND_SERIES, DRIVERS, output).catch_up()
    return counts.withColumnsRenamed(
        {"repeated_periods": "repeated_years", "revised_periods": "revised_years"}
    )
