"""Incremental yearly refresh that upserts newly received ledger lines and drivers into a stored dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import KEY_DRIVERS, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators.columns import complete_cases
from panelspark.operators.panel import total_by_period
from panelspark.plans import inputs
from panelspark.plans.inputs import COVERAGE_VERSION, FUND_SERIES
from panelspark.runtime import cached, computed_once
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.outputs import OutputFolder

_KEYS = ("fund_id", "year")
# Each write to the stored table has the ID: batch year * _MAX_REVISIONS + revision of that batch.
_MAX_REVISIONS = 1_000_000


def _received_after(year: int) -> Column:
    return F.col("received_at") >= F.lit(f"{year + 1:04d}-01-01").cast("timestamp_ntz")


def _build_batch_updates(
    lines: DataFrame, coverage: DataFrame, first_batch: int
) -> DataFrame:
    """Build each batch's updates per fund and year, in the stored table's schema."""
    batch = F.greatest(F.year("received_at"), F.lit(first_batch))
    spending = total_by_period(
        lines.withColumn("last_batch", batch), FUND_SERIES.by("last_batch"), TOTAL
    )
    drivers = coverage.select(
        *_KEYS,
        *alias_columns(
            last_batch=batch, coverage=F.struct(*COVERAGE_VERSION, *KEY_DRIVERS)
        ),
    )
    return spending.unionByName(drivers, allowMissingColumns=True)


def _merge_updates(rows: DataFrame) -> DataFrame:
    """Sum amounts and keep the latest driver row, as a whole, for each fund and year."""
    return rows.groupBy(*_KEYS).agg(
        F.sum(TOTAL).cast(rows.schema[TOTAL].dataType).alias(TOTAL),
        *alias_columns(
            n_lines=F.sum("n_lines"),
            coverage=F.max("coverage"),
            last_batch=F.max("last_batch"),
        ),
    )


def _upsert_batch(dataset: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Merge all of a batch's updates into the pre-batch state. A revision writes only the changed rows."""
    first_write_id = batch * _MAX_REVISIONS
    merged = _merge_updates(
        updates.unionByName(dataset.read(matching=updates, before=first_write_id))
    ).select(*dataset.schema.names)
    if not dataset.has_applied(first_write_id):
        dataset.upsert(merged, first_write_id)
        return
    with cached(merged.subtract(dataset.read(matching=updates))) as changed:
        if not changed.isEmpty():
            dataset.upsert(changed, dataset.last_batch() + 1)


def refresh_dataset_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_batch: int = 2023,
    through_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the stored dataset, with one batch per year of ``received_at``.

    Batch ``first_batch`` loads everything received up to the end of that year, and each later year is a
    separate batch, up to ``through_batch`` if given. The latest batch stays open: a rerun rebuilds it from
    the pre-batch state and all of its rows, without reading older input. Writes ``dataset``, which also
    stores years that so far have only spending or only drivers; the result includes only years with both.
    """
    if through_batch is not None and through_batch < first_batch:
        raise ValueError(
            f"through_batch {through_batch} comes before first_batch {first_batch}."
        )
    lines = inputs.ledger(spark, data_dir)
    coverage = complete_cases(inputs.coverage(spark, data_dir), ["year"])
    path = OutputFolder(spark, output_dir).path("dataset")
    dataset = KeyedTable(
        spark, path, _KEYS, _build_batch_updates(lines, coverage, first_batch).schema
    )

    open_batch = (dataset.last_batch() or 0) // _MAX_REVISIONS
    is_pending = (
        _received_after(open_batch - 1) if open_batch > first_batch else F.lit(True)
    )
    if through_batch is not None:
        is_pending &= ~_received_after(through_batch)
    updates = computed_once(
        _build_batch_updates(
            lines.where(is_pending), coverage.where(is_pending), first_batch
        )
    )
    for batch in sorted(updates.agg(F.collect_set("last_batch")).first()[0]):
        _upsert_batch(dataset, updates.where(F.col("last_batch") == batch), batch)

    return complete_cases(dataset.read(), [TOTAL, "coverage"]).select(
        *_KEYS,
        TOTAL,
        "n_lines",
        *[f"coverage.{name}" for name in ("row_id", *KEY_DRIVERS)],
        "last_batch",
    )
