"""Prepare file uploads to a document library, where files are keyed by base name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, length, lit, sha2, struct, when

from loadwright.functions.list_fields import item_path
from loadwright.functions.text import base_name
from loadwright.operators.joins import lookup_join


def add_file_metadata(files: DataFrame, library: str) -> DataFrame:
    """Add library_path, byte_count and content_sha256."""
    return files.withColumns(
        {
            "library_path": concat(lit(f"{library}/"), base_name(col("file_path"))),
            "byte_count": length("file_bytes").cast("bigint"),
            "content_sha256": sha2("file_bytes", 256),
        }
    )


def upload_outcomes(
    files_with_metadata: DataFrame, items: DataFrame, library: str
) -> DataFrame:
    """Classify each file as created, replaced or superseded. The latest file with a base name supersedes the others.

    Only names and timestamps are compared, so file contents are never shuffled.
    """
    latest_files = files_with_metadata.groupBy("library_path").agg(
        F.max(struct("modified_at", "file_path"))["file_path"].alias("winner")
    )
    existing_paths = (
        items.filter(col("list_name") == library)
        .select(item_path().alias("library_path"))
        .distinct()
    )
    files = files_with_metadata.select(
        "file_path", "library_path", "byte_count", "content_sha256"
    )
    joined_df = lookup_join(files, latest_files, ["library_path"])
    joined_df = lookup_join(
        joined_df,
        existing_paths.withColumn("is_stored", lit(True)),
        ["library_path"],
        "left",
    )
    outcome = when(expr("file_path <> winner"), "superseded").when(
        col("is_stored"), "replaced"
    )
    return joined_df.select(
        *files.columns, outcome.otherwise("created").alias("outcome")
    )
