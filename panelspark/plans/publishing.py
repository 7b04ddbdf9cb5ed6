"""Immutable yearly releases of fund spending, so published figures can be cited and their revisions tracked."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators.panel import total_by_period
from panelspark.operators.reports import quality_findings
from panelspark.plans import inputs
from panelspark.plans.data_quality import yearly_reports
from panelspark.plans.inputs import FUND_SERIES
from panelspark.runtime import cached, computed_once
from panelspark.sources.outputs import Csv
from panelspark.sources.releases import Releases

_MONEY_TYPE = "decimal(28,2)"
_SUMMARY_COLUMNS = (
    "fund_id",
    "n_years",
    TOTAL,
    "n_new",
    "n_revised",
    "revision",
    "outlier_count",
    "drift",
    "report",
)


def _join_current_release(totals: DataFrame, releases: Releases) -> DataFrame:
    """Add the current release's total for each fund and year as ``old_total``."""
    published = (
        totals.limit(0) if releases.current() is None else releases.table("totals")
    )
    old_totals = published.withColumnRenamed(TOTAL, "old_total")
    return FUND_SERIES.colocate(
        totals.join(old_totals, list(FUND_SERIES.columns), "left")
    )


def _publish(releases: Releases, year: int, increments: DataFrame) -> None:
    received = increments.where(F.col("release_year") <= year)
    totals = received.groupBy(*FUND_SERIES.columns).agg(
        F.sum(TOTAL).cast(_MONEY_TYPE).alias(TOTAL)
    )
    change = (F.col(TOTAL) - F.col("old_total")).cast(_MONEY_TYPE)
    release_aggs = alias_columns(
        **{TOTAL: F.sum(TOTAL).cast(_MONEY_TYPE)},
        n_new=F.count_if(change.isNull()),
        n_revised=F.count_if(change != 0),
        revision=F.zeroifnull(F.sum(change)).cast(_MONEY_TYPE),
    )
    with cached(_join_current_release(totals, releases)) as rows:
        findings = quality_findings(rows, FUND_SERIES, TOTAL, also=release_aggs)
        revised = (
            rows.where(change != 0)
            .withColumn("change", change)
            .withColumnRenamed(TOTAL, "new_total")
        )
        releases.publish(
            year,
            totals=Csv(rows.drop("old_total")),
            reports=yearly_reports(findings, FUND_SERIES).withColumnRenamed(
                "n_rows", "n_years"
            ),
            revisions=revised.select(
                *FUND_SERIES.columns, "old_total", "new_total", "change"
            ),
        )


def publish_yearly_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_release: int = 2023,
    through_release: int | None = None,
) -> DataFrame:
    """Publish yearly releases of each fund's totals and quality report, and summarize each release's revisions.

    A release covers all ledger lines received up to the end of its year. One is created for ``first_release``
    and for each later year in which lines were received, up to ``through_release``. Set ``through_release``
    to the last completed year, because releases are immutable: late-arriving lines appear as revisions
    in the next release. A rerun publishes only the releases after the current one.

    Writes ``releases``, each with ``totals`` (CSV), ``reports`` and ``revisions``; read them with ``Releases``.
    """
    if through_release is not None and through_release < first_release:
        raise ValueError(
            f"through_release {through_release} comes before first_release {first_release}."
        )
    releases = Releases(spark, output_dir)
    release_year = F.greatest(F.year("received_at"), F.lit(first_release))
    lines = inputs.ledger(spark, data_dir).withColumn("release_year", release_year)
    if through_release is not None:
        lines = lines.where(release_year <= through_release)
    increments = computed_once(
        total_by_period(lines, FUND_SERIES.by("release_year"), TOTAL)
    )
    current_release = releases.current()
    for year in sorted(
        {first_release, *increments.agg(F.collect_set("release_year")).first()[0]}
    ):
        if current_release is None or year > current_release:
            _publish(releases, year, increments)

    def read_summary(year: int, is_current: bool) -> DataFrame:
        rows = releases.table("reports", year).select(
            F.lit(year).alias("release_year"), *_SUMMARY_COLUMNS
        )
        return rows.withColumn("is_current", F.lit(is_current))

    years = releases.numbers()
    return reduce(
        DataFrame.union, [read_summary(year, year == years[-1]) for year in years]
    )
