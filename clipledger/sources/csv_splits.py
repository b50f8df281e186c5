"""Reassemble CSV records from lines read in parallel, for files too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.csv_text import ends_inside_quotes, split_cells
from clipledger.functions.values import or_default
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import (
    previous_non_null,
    running_sum,
    with_window_measures,
)
from clipledger.plans.scratch import materialize
from clipledger.sources.text_lines import LINE_ORDER, with_line_keys

_BOM_BYTES = len("\ufeff".encode())


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group lines into CSV records and return the files (``path``, ``is_open``) and their records.

    Each record has ``path``, ``record_no`` (0 for the header) and ``cells``. Files with an unclosed quote
    (``is_open``) produce no records, because the rest of the file would become a single record.
    """
    lines_df = materialize(with_line_keys(lines_df))
    numbered_df = materialize(_assign_record_numbers(lines_df))
    # Line sizes plus one LF per line add up to the file size, excluding any BOM, unless the trailing LF is missing.
    lacks_trailing_lf = ~(F.max("file_size") - F.sum(F.col("line_size") + 1)).isin(
        0, _BOM_BYTES
    )
    files_df = numbered_df.groupBy("path").agg(
        F.max_by("ends_open", F.struct(*LINE_ORDER)).alias("is_open"),
        F.when(lacks_trailing_lf, F.max(F.struct(*LINE_ORDER))["line_key"]).alias(
            "unended_line"
        ),
    )

    # A CR terminates a record only as part of CRLF. At the end of a file it is data, even on a line of its own.
    is_unterminated = F.col("line_key").eqNullSafe(F.col("unended_line"))
    record_no = F.col("record_no") + (~F.col("in_record")).cast("int")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*LINE_ORDER, "line")))["line"], "\n"
    )
    record = F.when(F.bool_or("is_unended"), text).otherwise(
        F.regexp_replace(text, r"\r\z", "")
    )
    records_df = (
        spread_join(numbered_df, files_df.where(~F.col("is_open")), "path")
        .where(F.col("in_record") | (is_unterminated & (F.col("line_size") > 0)))
        .select(
            "line_key",
            record_no.alias("record_no"),
            is_unterminated.alias("is_unended"),
        )
        .join(lines_df, "line_key")
        .groupBy("path", "record_no")
        .agg(split_cells(record).alias("cells"))
    )
    return files_df.drop("unended_line"), materialize(records_df)


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign a record number to each line without scanning the file sequentially.

    Each line is evaluated as starting both outside and inside a quoted cell. If both cases end in the same
    quote state, the line resets the state to that value. Otherwise it preserves or toggles it. The state at
    the start of a line therefore follows from the last reset and the parity of the toggles since then.
    """
    line = F.col("line")
    transitions_df = lines_df.select(
        "path",
        *LINE_ORDER,
        "file_size",
        F.octet_length(line).alias("line_size"),
        line.isin("", "\r").alias("is_blank"),
        ends_inside_quotes(line).alias("open_from_outside"),
        ends_inside_quotes(F.concat(F.lit('"'), line)).alias("open_from_inside"),
    )
    open_from_outside = F.col("open_from_outside")
    open_from_inside = F.col("open_from_inside")
    toggle = (open_from_outside & ~open_from_inside).cast("int")
    transitions_df = with_window_measures(
        transitions_df, ["path"], LINE_ORDER, flips=running_sum(toggle)
    )
    parity_offset = F.when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + F.col("flips"),
    )
    transitions_df = with_window_measures(
        transitions_df, ["path"], LINE_ORDER, settled=previous_non_null(parity_offset)
    )

    starts_in_quotes = (or_default("settled", 0) + F.col("flips") - toggle) % 2 == 1
    states_df = transitions_df.select(
        "path",
        *LINE_ORDER,
        "file_size",
        "line_size",
        (starts_in_quotes | ~F.col("is_blank")).alias("in_record"),
        (~starts_in_quotes & ~F.col("is_blank")).cast("int").alias("starts_record"),
        F.when(starts_in_quotes, open_from_inside)
        .otherwise(open_from_outside)
        .alias("ends_open"),
    )
    states_df = with_window_measures(
        states_df, ["path"], LINE_ORDER, started=running_sum("starts_record")
    )
    return states_df.withColumn("record_no", F.col("started") - 1)
