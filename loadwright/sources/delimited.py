"""Read delimited files as records of file_path, file_name, line_no and raw_line, skipping headers and empty lines.

Ordinary files use Spark's built-in sources. A small file is read as one binaryFile row, and its line numbers come
from array positions. A large file is split by the text source, and each split's line numbers are offset by the line
count of the preceding splits. Files that Spark cannot read or split fall back to Python tasks, which return the same
two schemas and therefore the same records.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    posexplode,
    raise_error,
    regexp_count,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loadwright.functions.delimited import Dialect, has_unclosed_quote, split_records
from loadwright.functions.encodings import (
    can_decode,
    codec_name,
    decode_file,
    decode_line,
)
from loadwright.functions.text import base_name, literal_pattern
from loadwright.sources import text_ranges
from loadwright.sources.files import (
    FileListing,
    flat_map_rows,
    list_files,
    with_storage_columns,
)
from loadwright.storage.scratch import materialize

BLOCK_BYTES = 8 << 20
# Quote state for multiline records is tracked in blocks of at most this many lines.
LINES_PER_CHUNK = 1 << 16


def read_records(
    spark: SparkSession,
    root: str,
    pattern: str,
    dialect: Dialect,
    block_bytes: int = BLOCK_BYTES,
    recursive: bool = False,
) -> DataFrame:
    """Read the records of all files under ``root`` that match a glob such as ``east/*.txt``.

    line_no is the line on which a record starts, counting record terminators inside quoted fields too. An unclosed
    quote consumes the rest of its file, excluding any trailing record terminators.
    """
    listing = list_files(spark, root, pattern, recursive)
    is_small = expr(f"size <= {block_bytes} AND codec IS NULL")
    text_df = _read_whole_files(listing, is_small, dialect)
    lines_df = text_df.select(
        "file_path",
        posexplode(_split_records_by_line(col("text"), dialect)).alias(
            "at", "raw_line"
        ),
    )
    lines_df = lines_df.selectExpr("file_path", "at + 1L AS line_no", "raw_line")
    if listing.largest > block_bytes or listing.has_compressed:
        lines_df = lines_df.union(
            _add_line_numbers(
                _read_split_lines(listing, ~is_small, dialect, block_bytes), dialect
            )
        )
    if dialect.multiline:
        trimmed = rtrim("raw_line", lit(dialect.record_end))
        is_unclosed = (
            octet_length(trimmed) < octet_length("raw_line")
        ) & has_unclosed_quote(trimmed, dialect.separator)
        lines_df = lines_df.withColumn(
            "raw_line", when(is_unclosed, trimmed).otherwise(col("raw_line"))
        )
    return filter_data_records(lines_df, dialect.header).withColumn(
        "file_name", base_name(col("file_path"))
    )


def filter_data_records(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Drop empty lines and the header from numbered lines. A header repeated later in the file is kept as data."""
    return lines_df.filter((col("raw_line") != "") & (col("line_no") != int(header)))


def _read_whole_files(
    listing: FileListing, file_filter: Column, dialect: Dialect
) -> DataFrame:
    """Read each matching file as one row of file_path and text."""
    use_spark_reader = can_decode(dialect.encoding)
    dfs = []
    if use_spark_reader:
        text = decode_file(col("content"), dialect.encoding).alias("text")
        dfs.append(
            listing.scan("binaryFile")
            .filter(file_filter)
            .select("file_path", text)
            .coalesce(listing.tasks)
        )
    if listing.has_odd_names or not use_spark_reader:
        fallback_df = listing.files.filter(
            file_filter & (col("size") > 0) & ~(col("is_ordinary") & use_spark_reader)
        )
        read_fn = partial(
            text_ranges.read_text,
            record_end=dialect.record_end,
            encoding=dialect.encoding,
        )
        dfs.append(
            with_storage_columns(
                listing.deal(fallback_df), "text string", read_fn
            ).select("file_path", "text")
        )
    return reduce(DataFrame.union, dfs)


def _split_records_by_line(text: Column, dialect: Dialect) -> Column:
    """Return one array element per line: the record that starts there, or an empty string for a continuation line."""

    def pad_record(record: Column) -> Column:
        num_line_breaks = regexp_count(record, lit(literal_pattern(dialect.record_end)))
        return array_prepend(array_repeat(lit(""), num_line_breaks), record)

    records = split_records(text, dialect)
    return flatten(transform(records, pad_record)) if dialect.multiline else records


def _read_split_lines(
    listing: FileListing, file_filter: Column, dialect: Dialect, block_bytes: int
) -> DataFrame:
    """Return file_path, start (the split offset) and raw_line. Each split's lines stay in one task, in order."""
    is_byte_oriented = can_decode(dialect.encoding) and not codec_name(
        dialect.encoding
    ).startswith("utf-16")
    use_spark_reader = (
        is_byte_oriented and dialect.is_splittable and dialect.record_end.isascii()
    )
    dfs = []
    if use_spark_reader:
        scanned_df = listing.scan("text", lineSep=dialect.record_end).filter(
            file_filter
        )
        line = decode_line(col("value").cast("binary"), dialect.encoding)
        dfs.append(scanned_df.select("file_path", "start", line.alias("raw_line")))
    if listing.has_odd_names or not use_spark_reader:
        fallback_df = listing.files.filter(
            file_filter & (col("size") > 0) & ~(col("is_ordinary") & use_spark_reader)
        )
        split_bytes = when(
            isnull("codec") & dialect.is_splittable, block_bytes
        ).otherwise(col("size"))
        splits_df = fallback_df.withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, split_bytes))
        )
        splits_df = listing.deal(
            splits_df.withColumn("end", col("start") + split_bytes)
        )
        read_fn = partial(
            text_ranges.line_chunks,
            record_end=dialect.record_end,
            encoding=dialect.encoding,
        )
        chunks_df = flat_map_rows(
            splits_df, read_fn, "file_path string, start bigint, text string"
        )
        line = explode(split("text", literal_pattern(dialect.record_end)))
        dfs.append(chunks_df.select("file_path", "start", line.alias("raw_line")))
    return reduce(DataFrame.union, dfs)


def _add_line_numbers(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return file_path, line_no and raw_line. Lines are materialized because file splits may differ between scans."""
    chunk_id = expr(f"place DIV {LINES_PER_CHUNK}") if dialect.multiline else lit(0)
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id()).withColumn(
        "block", struct("start", chunk_id)
    )
    agg_exprs = [count("*").alias("lines"), F.min("place").alias("first")]
    if dialect.multiline:
        indexed_df = indexed_df.withColumns(_line_quote_transitions(dialect))
        agg_exprs = agg_exprs + _block_quote_transitions()
    materialized_df = materialize(indexed_df)
    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks_df = materialized_df.groupBy("file_path", "block").agg(*agg_exprs)
    blocks_df = blocks_df.withColumn(
        "shift", F.sum("lines").over(file_window) - col("lines") + 1 - col("first")
    )
    if dialect.multiline:
        return _join_multiline_records(materialized_df, blocks_df, dialect)
    joined_df = materialized_df.join(materialize(blocks_df), ["file_path", "block"])
    return joined_df.selectExpr("file_path", "place + shift AS line_no", "raw_line")


def _line_quote_transitions(dialect: Dialect) -> dict[str, Column]:
    """Flag whether a line ends inside a quoted field when it starts outside one (opens) or inside one (stays_open)."""
    line = col("raw_line")
    return {
        "opens": line.contains('"') & has_unclosed_quote(line, dialect.separator),
        "stays_open": ~line.contains('"')
        | has_unclosed_quote(concat(lit('"'), line), dialect.separator),
    }


def _block_quote_transitions() -> list[Column]:
    """Aggregate line-level quote transitions per block, and find the first line that would close an open field."""
    transitions = "sort_array(collect_list(if(opens OR NOT stays_open, struct(place, opens, stays_open), NULL)))"
    merge_fn = "(inside, line) -> if(inside, line.stays_open, line.opens)"
    return [
        expr(f"aggregate({transitions}, false, {merge_fn}) AS opens"),
        expr(f"aggregate({transitions}, true, {merge_fn}) AS stays_open"),
        expr("bool_or(opens) AS has_opening"),
        expr("min(if(stays_open, NULL, place)) AS first_closing"),
    ]


def _with_quote_state(
    df: DataFrame, window: WindowSpec, begins_inside: Column
) -> DataFrame:
    """Add ends_inside, which is true when a line or block ends inside a quoted field.

    A row whose end state is independent of its start state resets the state. After the latest reset, each row with
    ``opens`` set toggles it.
    """
    reset_offset = F.max(
        expr("if(opens = stays_open, toggles - int(opens), NULL)")
    ).over(window)
    toggles_df = df.withColumn("toggles", count_if("opens").over(window))
    return toggles_df.withColumn(
        "ends_inside",
        (col("toggles") - nvl(reset_offset, -begins_inside.cast("int"))) % 2 == 1,
    )


def _join_multiline_records(
    materialized_df: DataFrame, blocks_df: DataFrame, dialect: Dialect
) -> DataFrame:
    """Reassemble records by grouping on their last line number. Only blocks with multiline fields are shuffled."""
    file_window = Window.partitionBy("file_path")
    block_window = Window.partitionBy("file_path", "block")
    later_blocks_window = file_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    states_df = _with_quote_state(
        blocks_df, file_window.orderBy("block"), lit(False)
    ).select(
        "file_path",
        "block",
        "shift",
        "has_opening",
        lag("ends_inside", 1, False)
        .over(file_window.orderBy("block"))
        .alias("begins_inside"),
        F.min(expr("first_closing + shift"))
        .over(later_blocks_window)
        .alias("later_closing"),
    )
    lines_df = materialized_df.join(
        materialize(states_df), ["file_path", "block"]
    ).withColumn("line_no", expr("place + shift"))
    has_multiline_field = expr("begins_inside OR has_opening")
    closing_line = F.min(expr("if(stays_open, NULL, line_no)"))
    next_closing_line = closing_line.over(
        block_window.orderBy(desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    )
    record_bytes = F.sum(octet_length("raw_line") + 1).over(
        Window.partitionBy("file_path", "last_line")
    )
    size_error = raise_error(concat("file_path", lit(text_ranges.overlong_record())))
    validated_line = when(
        record_bytes > text_ranges.LONGEST_RECORD_BYTES, size_error
    ).otherwise(col("raw_line"))
    sorted_lines = sort_array(collect_list(struct("line_no", "raw_line")))["raw_line"]
    records_df = (
        _with_quote_state(
            lines_df.filter(has_multiline_field),
            block_window.orderBy("place"),
            col("begins_inside"),
        )
        .withColumn("closing", coalesce(next_closing_line, "later_closing"))
        .withColumn("last_line", expr("if(ends_inside, closing, line_no)"))
        .withColumn("raw_line", validated_line)
        .groupBy("file_path", "last_line")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, dialect.record_end).alias("raw_line"),
        )
        .drop("last_line")
    )
    return (
        lines_df.filter(~has_multiline_field)
        .select(records_df.columns)
        .union(records_df)
    )
