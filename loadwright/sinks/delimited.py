"""Write delimited text files that round-trip losslessly."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from loadwright.functions.delimited import Dialect, join_fields
from loadwright.functions.encodings import codec_name, encode_text
from loadwright.functions.typed import to_text
from loadwright.schema import named
from loadwright.storage.files import FileSystem

TAB_SEPARATED = Dialect(separator="\t", multiline=True)
REJECT_FILE_DIALECT = Dialect(separator="\t", header=False, multiline=True)
REJECT_FIELDS = [
    "source",
    "line_no",
    "reason",
    "error_column",
    "error_count",
    "raw_text",
]


def _format_record(df: DataFrame, column_names: list[str], dialect: Dialect) -> Column:
    return join_fields(
        [to_text(named(name), df.schema[name].dataType) for name in column_names],
        dialect,
    )


def write_delimited(
    df: DataFrame, folder: str, dialect: Dialect = TAB_SEPARATED
) -> int:
    """Write one file per partition, each with a header if the dialect has one, and return the row count.

    UTF-16 without an explicit byte order is written as little-endian, with a byte order mark (BOM) in each file.
    """
    encoding = codec_name(dialect.encoding)
    observation = Observation()
    codec = "utf-16-le" if encoding == "utf-16" else encoding.removesuffix("-sig")
    file_prefix = lit("\N{BYTE ORDER MARK}" if codec != encoding else "")
    if dialect.header:
        file_prefix = concat(
            file_prefix,
            join_fields(list(map(lit, df.columns)), dialect),
            lit(dialect.record_end),
        )
    # A null in single-column output would produce a blank line, which is not read as a record.
    line = _format_record(df, df.columns, dialect)
    line = regexp_replace(line, r"\A\z", '""') if len(df.columns) == 1 else line
    # The low 33 bits of monotonically_increasing_id() are the row index within the partition.
    line = concat_ws(
        "", when(monotonically_increasing_id() % (1 << 33) == 0, file_prefix), line
    )
    # The text sink writes string bytes unchanged and applies its encoding only to the line separator.
    line = line if codec == "utf-8" else encode_text(line, codec).cast("string")
    line_separator = dialect.record_end.encode(codec).decode("latin-1")
    lines_df = df.observe(observation, count("*").alias("rows")).select(line)
    lines_df.write.options(maxRecordsPerFile=0, encoding="ISO-8859-1").text(
        folder, lineSep=line_separator
    )

    def encode_file_prefix() -> bytes:
        return (
            df.sparkSession.sql("VALUES (0)")
            .select(file_prefix)
            .first()[0]
            .encode(codec)
        )

    # Spark writes a file for the first partition even when it is empty, so add any BOM and header to that file.
    FileSystem(df.sparkSession, folder).fill_empty(
        folder, "part-00000-*", encode_file_prefix
    )
    return observation.get["rows"]


def write_reject_files(rejects_df: DataFrame, folder: str) -> None:
    """Write the ``REJECT_FIELDS`` of a run's rejects as headerless TSV files, partitioned by ``flow``."""
    lines_df = rejects_df.select(
        "flow", _format_record(rejects_df, REJECT_FIELDS, REJECT_FILE_DIALECT)
    )
    lines_df.hint("rebalance", "flow").write.partitionBy("flow").text(
        folder, lineSep=REJECT_FILE_DIALECT.record_end
    )
