"""Schemas and readers for the input tables. Each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import CATEGORY_COLUMNS, TOTAL

_DRIVER_COLUMNS_DDL = """population double, labour_force double, employed double, insured bigint, pensioners_fund bigint,
    pensioners_state bigint, pensioners_total bigint, mean_wage bigint, cover_employed double,
    cover_resident double, beneficiaries bigint, gdp_growth double, inflation double, gdp_nominal double"""
_SPENDING_COLUMNS_DDL = ", ".join(
    f"{name} double" for name in (*CATEGORY_COLUMNS, TOTAL)
)

SCHEMAS = {
    "funds": "fund_id bigint, fund_name string, country string",
    "ledger_lines": """fund_id bigint, year int, month int, category string, amount decimal(18,2),
        received_at timestamp_ntz, note string""",
    "coverage_rows": f"row_id bigint, fund_id bigint, year int, {_DRIVER_COLUMNS_DDL}, received_at timestamp_ntz",
    "fund_years": f"row_id bigint, fund_id bigint, year int, {_DRIVER_COLUMNS_DDL}, {_SPENDING_COLUMNS_DDL}",
    "workbooks": "workbook_id bigint, fund_id bigint, received_at timestamp_ntz, file_name string, content binary",
    "dataset_files": "file_id bigint, fund_id bigint, received_at timestamp_ntz, content string",
    "indicator_responses": """response_id bigint, country string, indicator string, start_year int, end_year int,
        fetched_at timestamp_ntz, http_status int, payload string""",
    "header_aliases": "header string, field string, priority int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
