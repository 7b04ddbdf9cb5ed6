"""Deduplicate passages across a corpus by detecting repeated windows of consecutive lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.llm.documents import (
    document_key,
    nest_row,
    unnest_row,
    join_document_results,
)
from panelspark.llm.groups import compute_salt

_INLINE_WHITESPACE = " \t\v\f\r"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def _hash_line_windows(
    docs: DataFrame, key: Column, text_column: str, window_lines: int
) -> DataFrame:
    """Return each window's ``document``, line range (``start`` inclusive, ``stop`` exclusive) and 128-bit hash."""
    lines = F.transform(
        F.split(column(text_column), "\n"),
        lambda line, number: F.struct(
            *alias_columns(
                number=number, content=F.btrim(line, F.lit(_INLINE_WHITESPACE))
            )
        ),
    )
    non_blank_df = docs.select(
        *alias_columns(
            document=key, lines=F.filter(lines, lambda line: line.content != "")
        )
    )
    num_windows = F.greatest(F.size("lines") - (window_lines - 1), F.lit(0))
    line_columns = [f"line_{offset}" for offset in range(window_lines)]
    shifted = [
        F.slice("lines", offset + 1, num_windows).alias(name)
        for offset, name in enumerate(line_columns)
    ]
    contents = [F.col(f"{name}.content") for name in line_columns]
    return non_blank_df.select("document", F.inline(F.arrays_zip(*shifted))).select(
        "document",
        *alias_columns(
            start=F.col(f"{line_columns[0]}.number"),
            stop=F.col(f"{line_columns[-1]}.number") + 1,
        ),
        *alias_columns(
            high=F.xxhash64(*contents), low=F.xxhash64(F.lit(1), *reversed(contents))
        ),
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return all windows except the first occurrence of each content hash.

    To avoid skew, occurrences are ranked within salt buckets first, and only the top-ranked rows are
    compared across buckets. A window that appears in every document is still spread across all tasks.
    """
    order = [F.col("document.id").asc_nulls_last(), "document.content", "start"]
    rank_window = Window.partitionBy("high", "low", "part").orderBy(*order)
    salted_df = windows_df.withColumn(
        "part", compute_salt(windows_df, "document", "start")
    )
    regrouped_df = salted_df.withColumn(
        "part", F.when(F.rank().over(rank_window) > 1, F.col("part"))
    )
    ranked_df = regrouped_df.withColumn("rank", F.rank().over(rank_window))
    return ranked_df.where(F.col("part").isNotNull() | (F.col("rank") > 1)).select(
        "document", "start", "stop"
    )


def _merge_spans(windows_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into a sorted array of line ``spans`` per document."""
    doc_window = Window.partitionBy("document").orderBy("start")
    is_span_start = F.coalesce(
        F.col("start") > F.lag("stop").over(doc_window), F.lit(True)
    )
    numbered_df = windows_df.withColumn("opens", is_span_start).withColumn(
        "span", F.count_if("opens").over(doc_window)
    )
    spans_df = numbered_df.groupBy("document", "span").agg(
        *alias_columns(start=F.min("start"), stop=F.max("stop"))
    )
    return spans_df.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def drop_lines(lines: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda variable so that the text is split once instead of once per span.
    return F.array_join(F.transform(F.array(F.split(text, "\n")), drop_lines)[0], "\n")


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = 3,
) -> DataFrame:
    """Remove every window of ``window_lines`` consecutive lines that occurred earlier in the corpus.

    Occurrences are ordered by document id (nulls last), then by position in the document. Lines are split
    on line feeds and compared with leading and trailing whitespace trimmed. Blank lines do not count towards
    a window and are removed only if they fall inside a removed window. All other text is left unchanged.

    Every row is returned with ``removed_spans`` (zero-based line ranges, ``start`` inclusive and ``stop``
    exclusive) and ``lines_removed``, replacing existing columns of the same names. A null text stays
    null, a text with too few lines is unchanged, and a fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Texts are never truncated.
    Empty input returns no rows.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive.")
    key = document_key(id_column, text_column)
    removals_df = _merge_spans(
        _find_duplicate_windows(
            _hash_line_windows(docs, key, text_column, window_lines)
        )
    )
    joined_df = join_document_results(nest_row(docs, document=key), removals_df)
    text = F.col("row").getField(text_column)
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    output_columns = {
        text_column: F.when(F.col("spans").isNull(), text).otherwise(
            _remove_spans(text, F.col("spans"))
        ),
        "removed_spans": spans,
        "lines_removed": F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        ),
    }
    return unnest_row(joined_df, output_columns)
