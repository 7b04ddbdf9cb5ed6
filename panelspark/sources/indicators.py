"""Parse stored statistics API responses: ``[{metadata}, [{"date": "2020", "value": 1.5}, ...]]``.

The array mixes types, and numbers must be distinguished from numeric strings, so payloads are parsed as
Spark variants before a schema is applied to their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import with_pushdown_barrier, alias_columns
from panelspark.functions.text import parse_number
from panelspark.operators.panel import latest_versions

ROWS_SCHEMA = "array<struct<date: variant, value: variant>>"
SERIES_KEYS = ("country", "indicator", "year")
OK = "ok"
_ROWS_PATH = "$[0][1]"


def _parse_observation(row: Column, offset: Column) -> Column:
    """Return a row's position, year and value, or null if it has no date. An invalid date yields a null year."""
    date = F.to_json(row["date"])
    value = parse_number(F.to_json(row["value"]))
    year = F.regexp_extract(date, r'\A"?([0-9]{1,4})"?\z', 1).try_cast("int")
    return F.when(
        date != "null",
        F.struct(*alias_columns(position=offset + 1, year=year, value=value)),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``status`` and, for valid responses, an ``observations`` array.

    The status is the first match among http_error, not_json, bad_shape and bad_date, or else ok. If a JSON
    object has duplicate keys, the last value is used. This requires ``spark.sql.variant.allowDuplicateKeys``,
    which this function enables on the session as a side effect.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark's parser ignores anything after the first JSON value. To verify that the whole payload was consumed,
    # wrap it in an array that must end with a sentinel, the payload's own hash.
    sentinel = F.xxhash64("payload")
    rows = F.col("_rows")
    parsed_rows = F.col("_found")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    empty_if_null = F.when(
        F.is_variant_null(F.try_variant_get("_sealed", _ROWS_PATH, "variant")),
        F.array(),
    )
    status = (
        F.when(
            F.col("http_status").isNull() | (F.col("http_status") >= 400), "http_error"
        )
        .when(
            ~F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel),
            "not_json",
        )
        .when(rows.isNull() | F.exists(rows, lambda row: row.isNull()), "bad_shape")
        .when(
            F.exists(parsed_rows, lambda observation: observation["year"].isNull()),
            "bad_date",
        )
        .otherwise(OK)
    )
    parsed_df = (
        responses_df.withColumn("_sealed", wrapped_json)
        .withColumn(
            "_rows",
            F.coalesce(
                F.try_variant_get("_sealed", _ROWS_PATH, ROWS_SCHEMA), empty_if_null
            ),
        )
        .withColumn("_found", F.array_compact(F.transform(rows, _parse_observation)))
    )
    result_cols = with_pushdown_barrier(
        *alias_columns(status=status, observations=F.when(status == OK, parsed_rows))
    )
    return parsed_df.select(
        *[name for name in responses_df.columns if name != "payload"], result_cols
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid responses, with ``status`` renamed to ``reason``."""
    return (
        parsed_df.where(F.col("status") != OK)
        .drop("observations")
        .withColumnRenamed("status", "reason")
        .distinct()
    )


def observations(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per dated observation, keeping null values and duplicate years."""
    return parsed_df.select(
        "response_id", "country", "indicator", "fetched_at", F.inline("observations")
    )


def get_latest_observations(observations_df: DataFrame) -> DataFrame:
    """Return the most recently fetched observation per country, indicator and year, even if its value is null."""
    return latest_versions(
        observations_df, SERIES_KEYS, ["fetched_at", "response_id", "position"]
    )


def latest_values(parsed_df: DataFrame) -> DataFrame:
    return get_latest_observations(observations(parsed_df)).select(
        *SERIES_KEYS, "value", "response_id"
    )


def indicator_series(
    parsed_df: DataFrame, indicator: str, first_year: int, last_year: int, alias: str
) -> DataFrame:
    """Return each country's ``latest_values`` for one indicator and year range, in a column named ``alias``."""
    if first_year > last_year:
        raise ValueError(
            f"The range of years from {first_year} to {last_year} is empty."
        )
    latest_df = latest_values(parsed_df.where(F.col("indicator") == indicator))
    return latest_df.where(F.col("year").between(first_year, last_year)).select(
        "country", "year", F.col("value").alias(alias), "response_id"
    )


def audit_responses(parsed_df: DataFrame) -> DataFrame:
    """Report each response's number of occurrences, status and count of requested years without a value."""
    start_year = F.col("start_year")
    end_year = F.col("end_year")
    parsed_rows = F.col("observations")
    non_null_rows = F.filter(
        parsed_rows, lambda observation: observation["value"].isNotNull()
    )
    covered_years = F.array_distinct(
        F.filter(non_null_rows["year"], lambda year: year.between(start_year, end_year))
    )
    n_requested_years = F.greatest(end_year.cast("long") - start_year + 1, F.lit(0))
    counts = {
        "n_observations": F.array_size(parsed_rows),
        "n_null_values": F.array_size(parsed_rows) - F.array_size(non_null_rows),
        "years_lacking": (n_requested_years - F.array_size(covered_years)).try_cast(
            "int"
        ),
    }
    audit_df = (
        parsed_df.withColumns(counts)
        .groupBy("response_id", "status", *counts)
        .agg(F.count("*").alias("n_copies"))
    )
    return audit_df.select("response_id", "n_copies", "status", *counts)
