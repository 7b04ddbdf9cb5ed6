"""Column cleaning helpers. They inspect only the schema, so they need no extra pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from panelspark.functions.names import quote_identifier
from panelspark.functions.numeric import all_not_null


def is_decimal(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DecimalType)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that the operators recognize."""
    # Infinity times 0 is NaN. This generates less code than a conditional, which matters on wide tables.
    templates = {
        "double": "nanvl({0} + {0} * 0, NULL) AS {0}",
        "float": "nanvl({0} + {0} * 0F, NULL) AS {0}",
    }
    return df.selectExpr(
        *[
            templates.get(dtype, "{0}").format(quote_identifier(name))
            for name, dtype in df.dtypes
        ]
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that have a null in any of ``columns``."""
    return df.where(all_not_null(columns))
