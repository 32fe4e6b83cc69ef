"""Split CSV files into records, each paired with its file's header.

Quoted fields may contain newlines, so Spark reads a multiline CSV file in a single task. This module
reads only small files whole. Large files are read in parallel blocks and their records reassembled.
Both paths use the same grammar: a quote opens a field only at the field's start, and only if it is later closed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    get,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from quayside.functions.csv_text import (
    ends_inside_quotes,
    fields_of,
    has_closing_quote,
    records_of,
    strip_bom,
)
from quayside.operators.lookup import null_safe_join
from quayside.operators.sizing import estimated_bytes
from quayside.storage.scratch import materialize

MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024


def read_records(
    spark: SparkSession, path: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the CSV records at ``path`` as ``file``, ``header`` and ``record``, plus any partition columns.

    Every non-empty file produces at least one row. Placeholder rows, which only identify their file,
    have a null record.
    """
    file = col("_metadata.file_path")
    is_small = col("_metadata.file_size") <= max_whole_file_bytes
    files = spark.read.text(path, wholetext=True)
    records = split_records(files.filter(is_small).withColumn("file", file), "value")
    if estimated_bytes(files) <= max_whole_file_bytes:
        return records
    lines = spark.read.text(path, lineSep="\n").filter(~is_small)
    position_columns = {
        "file": file,
        "block": col("_metadata.file_block_start"),
        "line": monotonically_increasing_id(),
    }
    return records.unionByName(_assemble_records(lines.withColumns(position_columns)))


def extract_records_from_blocks(
    blocks: DataFrame, has_multi_block_files: bool
) -> DataFrame:
    """Like :func:`read_records`, for line-aligned blocks with ``file``, 0-based ``block``, ``is_last`` and ``value``."""
    is_first = col("block") == 0
    is_whole_file = is_first & col("is_last")
    records = split_records(
        blocks.filter(is_whole_file).drop("block", "is_last"), "value"
    )
    if not has_multi_block_files:
        return records
    text = when(is_first, strip_bom(col("value"))).otherwise(col("value"))
    lines = posexplode(split(regexp_replace(text, r"\n\z", ""), "\n")).alias(
        "line", "value"
    )
    return records.unionByName(
        _assemble_records(
            blocks.filter(~is_whole_file).select(
                *blocks.drop("is_last", "value").columns, lines
            )
        )
    )


def split_records(files: DataFrame, text_column: str) -> DataFrame:
    """Explode ``text_column`` into one row per ``record``, along with its file's ``header``.

    A file without records produces one row with a null record.
    """
    other_columns = [name for name in files.columns if name != text_column]
    records = col("_records")
    return (
        files.select(
            *other_columns, records_of(strip_bom(col(text_column))).alias("_records")
        )
        .withColumn("header", fields_of(get(records, 0)))
        .select(
            *other_columns,
            "header",
            explode_outer(F.slice(records, 2, size(records))).alias("record")
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble records from rows of ``block``, ``line`` and ``value``. No window spans more than one block's lines."""
    file_columns = [
        name for name in lines.columns if name not in ("value", "block", "line")
    ]
    lines = _mark_continuations(lines)
    is_single_line = ~col("continues") & ~col("is_continued")
    multiline_records = _join_lines(lines.filter(~is_single_line), file_columns)
    raw_records = (
        lines.filter(is_single_line)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    record = explode(records_of(concat("value", lit("\n"))))
    records = raw_records.select(*file_columns, "is_header", record.alias("record"))
    headers = records.filter("is_header").select(
        "file", fields_of(col("record")).alias("header")
    )
    return null_safe_join(
        records, materialize(headers, "csv-headers"), ["file"]
    ).select(
        *file_columns, "header", when(~col("is_header"), col("record")).alias("record")
    )


def _mark_continuations(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``continues`` a record, ``is_continued`` on the next line, and ``is_header``.

    Each block is evaluated for both possible initial states, outside and inside quotes. The end
    states, aggregated to one row per block, then determine each block's actual initial state.
    """
    value = col("value")
    position = struct("block", "line")
    block_window = Window.partitionBy("file", "block").orderBy("line")
    transitions = {
        "if_outside": ends_inside_quotes(value, False),
        "if_inside": ends_inside_quotes(value, True),
    }
    line_states = lines.withColumns(transitions).withColumn(
        "after", _running_quote_states(block_window)
    )
    line_states = line_states.withColumn(
        "before", coalesce(lag("after").over(block_window), lit([False, True]))
    )
    line_states = materialize(line_states.drop("if_outside", "if_inside"), "csv-lines")

    file_window = Window.partitionBy("file")
    end_states = max_by("after", "line")
    ordered_file_window = file_window.orderBy("block")
    block_states = line_states.groupBy("file", "block").agg(
        end_states[0].alias("if_outside"),
        end_states[1].alias("if_inside"),
        F.min(when(~value.isin("", "\r"), position)).alias("first_text"),
        F.max(when(has_closing_quote(value), position)).alias("last_closing"),
    )
    block_states = block_states.withColumn(
        "after", _running_quote_states(ordered_file_window)
    ).select(
        "file",
        "block",
        lag(col("after")[0], default=False)
        .over(ordered_file_window)
        .cast("int")
        .alias("entered"),
        F.min("first_text").over(file_window).alias("first_text"),
        F.max("last_closing").over(file_window).alias("last_closing"),
    )

    def is_inside_quotes(states_column: str, is_closed_later: Column) -> Column:
        return coalesce(
            get(states_column, col("entered")) & is_closed_later, lit(False)
        )

    return null_safe_join(
        line_states, materialize(block_states, "csv-blocks"), ["file", "block"]
    ).withColumns(
        {
            "continues": is_inside_quotes("before", position <= col("last_closing")),
            "is_continued": is_inside_quotes("after", position < col("last_closing")),
            "is_header": position.eqNullSafe(col("first_text")),
        }
    )


def _running_quote_states(ordered_window: WindowSpec) -> Column:
    """Return whether a quote is open after each row, for both initial states: outside and inside quotes.

    ``if_outside`` and ``if_inside`` define a row's transition, which preserves, toggles or sets the
    state. The running state is therefore the last value set, inverted once for each toggle since.
    """
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggle_parity = count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
    base_state = last(
        when(if_outside == if_inside, if_outside != toggle_parity), ignorenulls=True
    ).over(running_window)
    return array(
        *[
            coalesce(base_state, lit(initial_state)) != toggle_parity
            for initial_state in (False, True)
        ]
    )


def _join_lines(lines: DataFrame, file_columns: list[str]) -> DataFrame:
    """Concatenate lines within each block, then merge fragments that cross block boundaries (at most two per block)."""

    def merge_fragments(df: DataFrame, *partition_columns: str) -> DataFrame:
        record_number = count_if(~col("continues")).over(
            Window.partitionBy("file", *partition_columns).orderBy("place")
        )
        sorted_fragments = sort_array(collect_list(struct("place", "value")))
        return (
            df.withColumn("number", record_number)
            .groupBy(*file_columns, *partition_columns, "number")
            .agg(
                F.min("place").alias("place"),
                bool_or("is_header").alias("is_header"),
                array_join(sorted_fragments["value"], "\n").alias("value"),
                bool_and("continues").alias("continues"),
                bool_and("is_continued").alias("is_continued"),
            )
        )

    fragments = merge_fragments(
        lines.withColumn("place", struct("block", "line")), "block"
    )
    spans_blocks = col("continues") | col("is_continued")
    records = (
        fragments.filter(~spans_blocks)
        .drop("block")
        .union(merge_fragments(fragments.filter(spans_blocks)))
    )
    return records.select(*file_columns, "is_header", "value")
