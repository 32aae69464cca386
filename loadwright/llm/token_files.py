"""Flat binary files of fixed-width token ids, with a separator id terminating each document.

These files have no index. :func:`count_tokens` rebuilds one by scanning blocks independently, so a file of any
size can be processed in parallel across the cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    posexplode,
    size,
)

from loadwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    text_bytes,
    iter_text_chunks,
)
from loadwright.llm.tokens import broadcast_encoder
from loadwright.sources.files import list_files, with_storage_columns
from loadwright.storage.files import FileSystem
from loadwright.storage.scratch import materialize
from loadwright.storage.task_files import open_whole, resolve_filesystem

BLOCKS_PER_SPAN = 4096


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    separator: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Write one ``.bin`` file per task to a new directory and return (file_path, doc_no, doc_id) for each row.

    Special tokens that appear literally in a text are encoded as plain text, so they cannot be mistaken for a
    separator. Null and empty texts are written as just a separator, and long texts are not truncated. Duplicate rows
    and rows with a null id are all written. Other columns are ignored, and empty input writes no documents.
    """
    fs = FileSystem(docs.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    output_dir, get_encoder = fs.qualified(output_dir), broadcast_encoder(
        docs.sparkSession, tokenizer_path, special_as_text=True
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        docs_written = 0
        with open_whole(output_dir, file_name) as stream:
            for batch, texts in iter_text_chunks(batches, 2 << 20):
                stream.write(
                    get_encoder()
                    .encode(texts, separator)[0]
                    .astype(dtype, casting="safe")
                    .tobytes()
                )
                yield pa.repeat(file_name, len(texts)), docs_written + np.arange(
                    len(texts)
                ), batch["doc_id"]
                docs_written += len(texts)

    manifest_df = map_batches(
        docs.select("doc_id", text_bytes()),
        write_partition,
        "file_path string, doc_no bigint, doc_id bigint",
    )
    materialized_df = materialize(manifest_df)
    fs.create(f"{output_dir}/_SUCCESS", b"")
    return materialized_df


def _find_document_ends(
    block: dict, separator: int, dtype: np.dtype, block_tokens: int
) -> dict:
    """Find the document end offsets in a block: after each separator, and at the end of the file."""
    (fs, path), start = resolve_filesystem(block["location"]), block["first"]
    file_tokens, trailing_bytes = divmod(block["size"], dtype.itemsize)
    if trailing_bytes:
        raise ValueError(f"{block['file_path']} ends within an id")
    with fs.open_input_file(path) as file:
        content = file.read_at(
            min(block_tokens, file_tokens - start) * dtype.itemsize,
            start * dtype.itemsize,
        )
    ids = np.frombuffer(content, dtype)
    ends = np.flatnonzero(ids == separator) + (start + 1)
    if is_unterminated := bool(
        start + len(ids) == file_tokens and ids[-1] != separator
    ):
        ends = np.append(ends, file_tokens)
    return {
        "docs": len(ends),
        "last_end": ends.max(initial=0),
        "open_end": is_unterminated,
        "ends": ends,
    }


def _scan_prefixes(
    totals_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Compute an exclusive prefix scan: the number of documents ending before each row and their last end offset."""
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals_df.select(
        *partition_cols,
        order_col,
        coalesce(F.sum("docs").over(preceding_rows), lit(0)).alias(
            f"docs_before_{order_col}"
        ),
        coalesce(F.max("last_end").over(preceding_rows), lit(0)).alias(
            f"end_before_{order_col}"
        ),
    )


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document: file_path, doc_no and start (both zero-based per file), n_tokens and terminated.

    n_tokens excludes the separator, so two consecutive separators delimit a document of 0 tokens. Ids after a
    file's last separator form an unterminated document. An empty file has no documents, and a file truncated in
    the middle of an id raises an error.

    Each block is scanned for document ends. A two-level prefix scan, over the blocks of a span and the spans of a
    file, then gives each block its preceding document count and its first document's start, however far back that is.
    """
    listing = list_files(spark, input_dir, pattern, recursive=True)
    id_dtype = np.dtype(dtype)
    block_starts = expr(
        f"explode(sequence(0, (size - 1) DIV {id_dtype.itemsize}, {block_tokens}L))"
    )
    blocks_df = listing.files.filter("size > 0").select(
        "file_path", "location", "size", block_starts.alias("first")
    )
    scan_block = partial(
        _find_document_ends,
        separator=separator,
        dtype=id_dtype,
        block_tokens=block_tokens,
    )
    summary_schema = (
        "docs bigint, last_end bigint, open_end boolean, ends array<bigint>"
    )
    summaries_df = materialize(
        with_storage_columns(listing.deal(blocks_df), summary_schema, scan_block)
    )
    summaries_df = summaries_df.withColumn(
        "span", expr(f"first DIV {block_tokens * BLOCKS_PER_SPAN}")
    )
    spans_df = summaries_df.groupBy("file_path", "span").agg(
        F.sum("docs").alias("docs"), F.max("last_end").alias("last_end")
    )
    prefixes_df = _scan_prefixes(summaries_df, ["file_path", "span"], "first").join(
        _scan_prefixes(spans_df, ["file_path"], "span"), ["file_path", "span"]
    )
    doc_starts = F.slice(
        concat(array(greatest("end_before_span", "end_before_first")), "ends"),
        1,
        size("ends"),
    )
    doc_ranges = arrays_zip(doc_starts.alias("start"), col("ends").alias("end"))
    return (
        summaries_df.join(prefixes_df, ["file_path", "span", "first"])
        .select("*", posexplode(doc_ranges).alias("place", "doc"))
        .withColumn("terminated", ~col("open_end") | (col("doc.end") < col("last_end")))
        .selectExpr(
            "file_path",
            "docs_before_span + docs_before_first + place AS doc_no",
            "doc.start",
            "doc.end - doc.start - int(terminated) AS n_tokens",
            "terminated",
        )
    )
