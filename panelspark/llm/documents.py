"""Shared helpers for corpus operators: word patterns, document keys, and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.operators.skew import lookup_join
from panelspark.runtime import scratch_table
from panelspark.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def get_id_type(docs: DataFrame, id_column: str) -> str:
    return docs.select(column(id_column)).dtypes[0][1]


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key from a document's id and content hash, so null and duplicate ids are handled safely."""
    hash_inputs = [
        expr
        for name in content_columns
        for expr in (column(name), column(name).isNull())
    ]
    return F.struct(
        *alias_columns(id=column(id_column), content=F.xxhash64(*hash_inputs))
    )


def nest_row(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``extra_columns`` and nest all columns of ``docs`` in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *alias_columns(**extra_columns, row=F.struct(*map(column, docs.columns)))
    )


def unnest_row(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any fields with the same name."""
    fields = {
        name: F.col("row").getField(name) for name in df.schema["row"].dataType.names
    }
    columns_by_name = {
        name.lower(): value.alias(name)
        for name, value in (*fields.items(), *results.items())
    }
    return df.select(*columns_by_name.values())


def join_document_results(
    df: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join at most one row of ``results`` to each ``document``. Texts are scanned once unless an id is a hot key."""
    return lookup_join(df, results, ["document"], how, cheap_part=F.col("document.id"))


def filter_documents(docs: DataFrame, key: Column, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has one row of ``document`` and ``kept`` per input row.

    At most one row is kept per key. Only dropped or duplicated keys are joined to the documents,
    which avoids shuffling the texts when there are few such keys.
    """
    key_stats = keep_flags.groupBy("document").agg(
        *alias_columns(kept=F.bool_or("kept"), rows=F.count("*"))
    )
    dropped_or_duplicated = scratch_table(
        key_stats.where(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    flagged = join_document_results(nest_row(docs, document=key), dropped_or_duplicated)
    retained = flagged.where(F.col("kept").isNull())
    if not dropped_or_duplicated.where("kept").isEmpty():
        retained = retained.unionByName(
            flagged.where("kept").dropDuplicates(["document"])
        )
    return unnest_row(retained, {})
