"""Tables maintained incrementally from streams. Any streaming source with the input table's schema can be used."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelspark.domain import TOTAL
from panelspark.functions.names import alias_columns
from panelspark.functions.numeric import all_not_null, ordinal
from panelspark.operators import quality
from panelspark.operators.columns import complete_cases
from panelspark.operators.panel import latest_versions, total_by_period
from panelspark.plans.inputs import CATEGORY_SERIES, FUND_SERIES, clean_lines
from panelspark.runtime import cached, run_concurrently, repartition_small_scan
from panelspark.sources import indicators, workbooks
from panelspark.sources.keyed_table import KeyedTable, date_hash_position
from panelspark.sources.outputs import OutputFolder, write_parquet
from panelspark.streaming.feeds import (
    LiveTable,
    append_writer,
    batch_writer,
    open_keyed_table,
)


def _apply_updates(table: KeyedTable, updates: DataFrame, batch: int) -> None:
    if table.has_applied(batch):
        # Spark commits aggregation state only when the rows are consumed, so a replayed batch must still be read.
        updates.write.format("noop").mode("append").save()
    else:
        table.upsert(updates, batch)


def _materialize_aggregate(
    aggregate_df: DataFrame,
    keys: tuple[str, ...],
    output: OutputFolder,
    name: str,
    *extra_writers: DataStreamWriter,
) -> LiveTable:
    """Upsert the rows of a streaming aggregation as they change."""
    table = open_keyed_table(output, name, keys, aggregate_df.schema)
    upsert_writer = batch_writer(
        aggregate_df, output, name, partial(_apply_updates, table)
    )
    return LiveTable(output.spark, [upsert_writer, *extra_writers], table.read)


def _write_with_rejects(
    table: KeyedTable,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    quarantine_dir: str,
    batch: int,
) -> None:
    writes = [
        partial(table.upsert, valid_df, batch),
        partial(write_parquet, rejected_df, f"{quarantine_dir}/batch={batch}"),
    ]
    run_concurrently(valid_df.sparkSession, writes)


def category_totals(lines: DataFrame, output: OutputFolder) -> LiveTable:
    """Maintain spending per fund, year and category. Lines with a null year or amount go to ``rejected_lines``."""
    keys = ("fund_id", "year", "category")
    totals = total_by_period(clean_lines(lines), CATEGORY_SERIES, "amount").select(
        *keys, "amount", "n_lines"
    )
    reason = F.when(F.col("year").isNull(), "no_year").otherwise("no_amount")
    rejected_df = lines.where(~all_not_null(["year", "amount"])).withColumn(
        "reason", reason
    )
    return _materialize_aggregate(
        totals,
        keys,
        output,
        "totals",
        append_writer(rejected_df, output, "rejected_lines"),
    )


def indicator_values(responses: DataFrame, output: OutputFolder) -> LiveTable:
    """Maintain the latest value per country, indicator and year. Invalid responses go to ``rejected_responses``.

    A single batch handler writes both tables, so each payload is parsed only once.
    """
    schema = indicators.observations(indicators.parse_responses(responses)).schema
    table = open_keyed_table(output, "values", indicators.SERIES_KEYS, schema)

    def merge_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(
            indicators.parse_responses(repartition_small_scan(batch_df))
        ) as parsed_df:
            incoming_df = indicators.observations(parsed_df)
            latest_df = indicators.get_latest_observations(
                incoming_df.unionByName(table.read(matching=incoming_df))
            )
            _write_with_rejects(
                table,
                latest_df,
                indicators.rejected(parsed_df),
                output.path("rejected_responses"),
                batch,
            )

    def read_current() -> DataFrame:
        return table.read().select(*indicators.SERIES_KEYS, "value", "response_id")

    return LiveTable(
        output.spark,
        [batch_writer(responses, output, "values", merge_batch)],
        read_current,
    )


def joined_dataset(
    lines: DataFrame, coverage: DataFrame, output: OutputFolder
) -> LiveTable:
    """Maintain spending and the latest drivers per fund and year, with the join status in ``state``.

    A stream-stream join would keep every line in state indefinitely, as the two sides may arrive years apart.
    Aggregating their union keeps only one state row per fund and year.
    """
    keys = ("fund_id", "year")
    driver_cols = ("row_id", "insured", "beneficiaries")
    received_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col("received_at")
    )
    version = ordinal(received_micros, F.col("row_id")).alias("version")
    drivers = complete_cases(coverage, ["year"]).select(*keys, *driver_cols, version)
    union_df = (
        clean_lines(lines)
        .select(*keys, "amount")
        .unionByName(drivers, allowMissingColumns=True)
    )
    merged_df = union_df.groupBy(*keys).agg(
        F.sum("amount").alias(TOTAL),
        *[F.max_by(name, "version").alias(name) for name in driver_cols],
    )
    unmatched_state = F.when(F.col("row_id").isNull(), "no_drivers").when(
        F.col(TOTAL).isNull(), "no_spending"
    )
    dataset = merged_df.select(
        *keys, unmatched_state.otherwise("joined").alias("state"), TOTAL, *driver_cols
    )
    return _materialize_aggregate(dataset, keys, output, "dataset")


def quality_alerts(lines: DataFrame, output: OutputFolder) -> LiveTable:
    """Maintain the active alerts for each fund. Each micro-batch re-evaluates only the funds it updates."""
    updates = total_by_period(lines, FUND_SERIES, TOTAL)
    totals_table = open_keyed_table(
        output, "totals", FUND_SERIES.columns, updates.schema
    )
    schema = StructType.fromDDL("fund_id bigint, alerts map<string, double>")
    alerts_table = open_keyed_table(output, "alerts", FUND_SERIES.keys, schema)

    def update_alerts(batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            _apply_updates(totals_table, batch_df, batch)
            series = totals_table.read(matching=batch_df.select("fund_id"))
            alerts_table.upsert(quality.alerts(series, FUND_SERIES, TOTAL), batch)

    def read_active_alerts() -> DataFrame:
        return alerts_table.read().select(
            "fund_id", F.explode("alerts").alias("alert", "value")
        )

    return LiveTable(
        output.spark,
        [batch_writer(updates, output, "alerts", update_alerts)],
        read_active_alerts,
    )


def workbook_totals(workbook_stream: DataFrame, output: OutputFolder) -> LiveTable:
    """Maintain yearly totals from each fund's latest readable workbook. Unreadable ones go to ``rejected_workbooks``.

    All of a fund's rows are replaced together, which deletes years present only in older versions. A
    workbook with no totals is stored as a row with a null year, so it still supersedes older ones.
    """
    schema = StructType.fromDDL(
        "fund_id bigint, year int, workbook_id bigint, spend_total double, n_lines bigint, received_at timestamp_ntz"
    )
    table = open_keyed_table(output, "totals", FUND_SERIES.keys, schema)
    version_cols = ["received_at", "workbook_id"]

    def merge_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(workbooks.parse_workbooks(batch_df)) as parsed_df:
            is_readable = F.col("sheets").isNotNull()
            incoming_df = parsed_df.where(is_readable).select(
                "fund_id", *version_cols, F.lit(False).alias("stored")
            )
            stored_df = table.read(matching=incoming_df).select(
                "fund_id", *version_cols, F.lit(True).alias("stored")
            )
            newer_df = latest_versions(
                incoming_df.unionByName(stored_df), ["fund_id"], version_cols
            ).where(~F.col("stored"))
            totals = total_by_period(
                workbooks.ledger(parsed_df), workbooks.WORKBOOK_YEAR_INDEX, TOTAL
            )
            rejected_df = workbooks.rejected(
                parsed_df.where(~is_readable), workbooks.intake_error()
            )
            upserts_df = newer_df.join(totals, "workbook_id", "left")
            _write_with_rejects(
                table, upserts_df, rejected_df, output.path("rejected_workbooks"), batch
            )

    def read_current() -> DataFrame:
        return complete_cases(table.read(), ["year"]).drop("received_at")

    return LiveTable(
        output.spark,
        [batch_writer(workbook_stream, output, "totals", merge_batch)],
        read_current,
    )


def _monthly_counts(lines: DataFrame) -> DataFrame:
    """Count lines by ``arrival_month``. ``n_repeats`` counts every line; the caller subtracts first occurrences."""
    return lines.groupBy("arrival_month").agg(
        *alias_columns(
            n_lines=F.count("*"),
            n_no_year=F.count_if(F.col("year").isNull()),
            n_no_amount=F.count_if(F.col("amount").isNull()),
            n_late=F.count_if(F.year("received_at") - 1 > F.col("year")),
            n_repeats=F.count("*"),
        )
    )


def arrival_quality(lines: DataFrame, output: OutputFolder) -> LiveTable:
    """Maintain counts of total, incomplete, late and duplicate lines per arrival month.

    Exact duplicate detection requires tracking every distinct line, which is too much for the executor state
    store. The lines are stored in the ``seen_lines`` table instead, with notes as SHA-256 digests. That table is
    clustered by arrival date and then by line hash, so one day's lines are spread across all tasks and a
    batch reads only the files whose range overlaps its arrival dates.
    """
    month = F.date_format("received_at", "yyyy-MM").alias("arrival_month")
    line_struct = F.struct(
        *lines.drop("received_at", "note").columns,
        F.unhex(F.sha2("note", 256)).alias("note"),
    )
    dedup_cols = alias_columns(
        arrival_date=F.col("received_at").cast("date"),
        line_hash=F.xxhash64(
            "received_at", "fund_id", "year", "month", "category", "amount", "note"
        ),
        received_at=F.col("received_at"),
        line=line_struct,
    )
    seen_schema = lines.select(*dedup_cols).schema
    counts_schema = _monthly_counts(lines.select("*", month)).schema
    position = date_hash_position("arrival_date", "line_hash")
    # Files are sorted by these keys and compress best with the hash last.
    keys = ("received_at", "line", "arrival_date", "line_hash")
    seen_table = open_keyed_table(
        output, "seen_lines", keys, seen_schema, position=position
    )
    table = open_keyed_table(
        output, "monthly_counts", ["arrival_month"], counts_schema, buckets=1
    )

    def update_counts(batch_df: DataFrame, batch: int) -> None:
        if table.has_applied(batch):
            return
        first_seen_df = seen_table.add(batch_df.select(*dedup_cols), batch)
        counts = table.read().unionByName(_monthly_counts(batch_df.select("*", month)))
        counts = counts.unionByName(
            first_seen_df.select(month, F.lit(-1).alias("n_repeats")),
            allowMissingColumns=True,
        )
        sum_exprs = [F.sum(name).alias(name) for name in counts_schema.names[1:]]
        table.replace(counts.groupBy("arrival_month").agg(*sum_exprs), batch)

    return LiveTable(
        output.spark,
        [batch_writer(lines, output, "monthly_counts", update_counts)],
        table.read,
    )
