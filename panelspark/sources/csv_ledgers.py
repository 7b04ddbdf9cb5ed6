"""Ingest ledgers exported by accounting systems: CSV files of any size, each with its own header.

A yearly dataset is small, so a single error rejects the whole file. A ledger export may span years, so records are
validated individually, and invalid ones are quarantined with their record number and raw fields.

Ledger lines have no id, so a resubmitted file would silently double-count spending. Duplicate files are detected by
a 128-bit digest that XORs the hashes of the numbered records, so it is computed with the parallelism of the scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.functions.text import (
    is_blank,
    parse_id,
    parse_money,
    parse_time,
    parse_whole_number,
    find_preferred_header,
)
from panelspark.operators.skew import lookup_join
from panelspark.runtime import computed_once
from panelspark.sources.csv_datasets import file_list, numbered_records
from panelspark.sources.csv_pieces import ENDLESS_WIDTH

# Accepted header aliases for each ledger column, case-insensitive and in order of preference.
HEADERS = {
    "fund_id": ("fund_id", "fundo"),
    "year": ("year", "ano"),
    "month": ("month", "mês", "mes"),
    "category": ("category", "tipo", "rubrica"),
    "amount": ("amount", "valor", "despesa", "despesas", "montante", "total"),
    "received_at": ("received_at", "recebido_em"),
    "note": ("note", "nota"),
}
REQUIRED_COLUMNS = ("year", "category", "amount")
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def _header_positions() -> dict[str, Column]:
    headers = F.transform("headers", F.lower)
    return {
        name: find_preferred_header(headers, aliases)
        for name, aliases in HEADERS.items()
    }


def _first_failure_reason(checks: dict[str, Column]) -> Column:
    return reduce(
        lambda acc, reason: acc.when(checks[reason], reason),
        checks,
        F.when(F.lit(False), ""),
    )


def file_rejection_reason() -> Column:
    """Return the reason for rejecting an entire parsed file, or null if the file is readable."""
    column_checks = {
        f"no_{name}_column": _header_positions()[name].isNull()
        for name in REQUIRED_COLUMNS
    }
    is_unclosed = F.col("width") == ENDLESS_WIDTH
    return _first_failure_reason(
        {
            "empty": F.col("headers").isNull(),
            "unclosed_quote": is_unclosed,
            **column_checks,
        }
    )


def _values(texts: Column) -> dict[str, Column]:
    """Parse each typed field from its raw text. Blank or unparseable text yields null."""
    return {
        "fund_id": parse_id(texts["fund_id"]),
        "year": parse_whole_number(texts["year"]),
        "month": parse_whole_number(texts["month"]),
        "amount": parse_money(texts["amount"]),
        "received_at": parse_time(texts["received_at"]),
    }


def _record_rejection_reason(texts: Column, values: Column) -> Column:
    checks = {
        "overlong_record": F.size("record") > F.col("n_headers"),
        "short_record": F.size("record") < F.col("n_headers"),
        **{
            f"bad_{name}": values[name].isNull() & ~is_blank(texts[name])
            for name in _values(texts)
        },
        "no_category": is_blank(texts["category"]),
    }
    checks["bad_month"] |= ~values["month"].between(1, 12)
    return _first_failure_reason(checks)


def judged_records(parsed: DataFrame) -> DataFrame:
    """Validate every record of the readable files, returning ``file_id``, ``record_number`` and the ledger columns.

    Invalid records have a ``reason`` and retain their raw ``fields``. Amounts are never rounded, and a record
    with too few fields is treated as truncated. A blank year, month or amount and an empty note become null.
    A missing ``fund_id`` or ``received_at`` defaults to the file's value.
    """
    header_cols = {
        "places": F.struct(*alias_columns(**_header_positions())),
        "n_headers": F.size("headers"),
    }
    files_df = (
        parsed.where(file_rejection_reason().isNull())
        .withColumns(header_cols)
        .drop("headers")
    )
    texts = F.col("texts")
    values = F.col("values")
    reason = F.col("reason")
    raw_fields = {
        name: F.try_element_at("record", F.col("places")[name]) for name in HEADERS
    }
    records_df = numbered_records(files_df).withColumn(
        "texts", F.struct(*alias_columns(**raw_fields))
    )
    records_df = records_df.withColumn(
        "values", F.struct(*alias_columns(**_values(texts)))
    )
    ledger_cols = {name: values[name] for name in _values(texts)}
    ledger_cols |= {
        name: F.coalesce(values[name], name) for name in ("fund_id", "received_at")
    }
    ledger_cols |= {
        "category": texts["category"],
        "note": F.nullif(texts["note"], F.lit("")),
    }
    # xxhash64 skips nulls, so use position 0 for missing columns.
    positions = [F.zeroifnull(F.col("places")[name]) for name in HEADERS]
    hash_inputs = [
        ledger_cols["fund_id"],
        F.col("record_number").cast("long"),
        *positions,
        "n_headers",
        "record",
    ]
    return records_df.withColumn(
        "reason", _record_rejection_reason(texts, values)
    ).select(
        *[ledger_cols[name].alias(name) for name in HEADERS],
        "file_id",
        F.col("record_number").cast("long"),
        *alias_columns(
            reason=reason, fields=F.when(reason.isNotNull(), F.col("record"))
        ),
        *[
            F.xxhash64(F.lit(digest_col), *hash_inputs).alias(digest_col)
            for digest_col in _DIGEST_COLUMNS
        ],
    )


def lines(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("reason").isNull()).drop(
        "reason", "fields", *_DIGEST_COLUMNS
    )


def rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("reason").isNotNull()).select(
        "file_id", "record_number", "reason", "fields"
    )


def compute_control_totals(parsed: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's control totals (``n_lines``, their ``amount``, ``n_rejected``) or its rejection ``reason``.

    Files are duplicates if they have the same records in the same order, with the same column mapping and funds,
    regardless of quoting and line endings. The original is the earliest received, with ties broken by file name,
    and the others reference its id in ``copy_of``. A file without records is never a duplicate.
    """
    is_valid = F.col("reason").isNull()
    totals_df = records_df.groupBy("file_id").agg(
        *alias_columns(n_lines=F.count_if(is_valid), n_rejected=F.count("reason")),
        F.sum(F.when(is_valid, F.col("amount"))).alias("amount"),
        F.struct(
            *[F.bit_xor(digest_col).alias(digest_col) for digest_col in _DIGEST_COLUMNS]
        ).alias("digest"),
    )
    files_df = computed_once(
        file_list(parsed, reason=file_rejection_reason()).join(
            totals_df, "file_id", "left"
        )
    )
    original_id = F.min_by("file_id", F.struct("received_at", "file_name")).alias(
        "copy_of"
    )
    originals_df = (
        files_df.where(F.col("digest").isNotNull()).groupBy("digest").agg(original_id)
    )
    joined_df = lookup_join(files_df, originals_df, ["digest"], "left").drop("digest")
    return joined_df.withColumn("copy_of", F.nullif("copy_of", "file_id")).fillna(
        0, ["n_lines", "n_rejected"]
    )


def deduplicate_files(
    records_df: DataFrame, totals_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records of non-duplicate files, and the control totals with duplicates cleared and marked "copy"."""
    is_duplicate = F.col("copy_of").isNotNull()
    overrides = {"reason": "copy", "n_lines": 0, "n_rejected": 0, "amount": None}
    updates = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    duplicates_df = totals_df.where(is_duplicate).select("file_id")
    return lookup_join(records_df, duplicates_df, ["file_id"], "left_anti").select(
        *records_df.columns
    ), totals_df.withColumns(updates)
