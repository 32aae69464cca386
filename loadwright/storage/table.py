"""A versioned Parquet table with a declared schema. Spark handles partition layout, discovery and pruning."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loadwright.errors import LoadError, SchemaError
from loadwright.schema import as_schema, is_wider, named
from loadwright.sizing import estimated_bytes
from loadwright.storage.adoption import (
    infer_merged_schema,
    has_undiscovered_files,
    discover_partition_columns,
    find_replaceable_parts,
)
from loadwright.storage.files import FileSystem, read_parquet
from loadwright.storage.layout import UNPARTITIONED, WRITE_ID_COLUMN, Layout
from loadwright.storage.publication import PendingVersion, Publication

Transform = Callable[[DataFrame], DataFrame]

FOLDER_COLUMN = "_folder"
MOST_WRITES = 16
_PARENT_FOLDER_EXPR = "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name) - 1)"


def layout_of(change: PendingVersion | Publication) -> Layout:
    return Layout(**change.properties.get("layout", {}))


class Table(Publication):
    """A copy-on-write table: updates and deletes rewrite the affected folders in full and leave the rest untouched."""

    folder_prefix = f"{WRITE_ID_COLUMN}="
    layout = property(layout_of)

    def ensure(
        self,
        schema: StructType | str | None = None,
        *,
        adopt: str | None = None,
        layout: Layout | None = None,
    ) -> Self:
        """Create the table if it does not exist.

        :param adopt: a Parquet file, flat folder or partitioned folder with the initial data, which is never modified.
            Schema and partitioning are inferred from it unless declared. Rows move to the layout when rewritten.
        """
        if self.exists():
            return self
        if adopt and has_undiscovered_files(self.spark, adopt):
            raise LoadError(
                f"{adopt} is neither flat nor partitioned throughout, so some of its rows would be lost"
            )
        schema = as_schema(schema) if schema else infer_merged_schema(self.spark, adopt)
        if adopt:
            adopt = FileSystem(self.spark, adopt).qualified(adopt)
            layout = layout or Layout(
                discover_partition_columns(self.spark, adopt, schema.names)
            )
            if layout.grows:
                layout = layout.sized_for(
                    estimated_bytes(read_parquet(self.spark, schema, [adopt]))
                )
        layout = layout or UNPARTITIONED
        layout.check(self.spark, schema)
        with self.change() as change:
            change.properties |= {
                "schema": schema.jsonValue(),
                "layout": asdict(layout),
                "adopted": adopt,
            }
            change.kept += [adopt] if adopt else []
        return self

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.properties["schema"])

    def alter(self, schema: StructType | str) -> None:
        """Evolve the schema without a rewrite: change widths, ranges or defaults, widen numbers, or append columns.

        Spark widens stored values on read and returns null for columns that are missing from a file.
        """
        schema = as_schema(schema)
        with self.change() as change:
            current_schema, layout = self.schema, self.layout
            if schema.names[: len(current_schema)] != current_schema.names:
                raise SchemaError(
                    f"the columns have to start with {', '.join(current_schema.names)}, or need a migration"
                )
            for old, new in zip(current_schema, schema):
                old_type, new_type = (
                    old.dataType.simpleString(),
                    new.dataType.simpleString(),
                )
                if old_type != new_type and (
                    layout.places_by(old.name)
                    or not is_wider(new.dataType, old.dataType)
                ):
                    raise SchemaError(
                        f"changing {old.name} from {old_type} to {new_type} needs a migration"
                    )
            layout.check(self.spark, schema)
            change.properties["schema"] = schema.jsonValue()

    def scan(self, parts: list[str] | None = None, located: bool = False) -> DataFrame:
        """Return the rows with their computed partition columns. ``located`` adds the folder URL as ``FOLDER_COLUMN``."""
        parts, layout = self.parts if parts is None else parts, self.layout
        computed_fields = [StructField(name, IntegerType()) for name in layout.computed]
        adopted_root = self.properties.get("adopted")
        storage_schema = StructType([*self.schema, *computed_fields])
        managed_parts = [
            part for part in parts if not f"{part}/".startswith(f"{adopted_root}/")
        ]
        location_cols = (
            {FOLDER_COLUMN: F.expr(_PARENT_FOLDER_EXPR if parts else "''")}
            if located
            else {}
        )
        scans = []
        if adopted_parts := sorted(set(parts) - set(managed_parts)):
            computed_cols = {
                name: expr
                for name, expr in layout.values().items()
                if name in layout.computed
            }
            base_path = None if adopted_parts == [adopted_root] else adopted_root
            scans.append(
                read_parquet(
                    self.spark, self.schema, adopted_parts, base_path
                ).withColumns(computed_cols | location_cols)
            )
        if managed_parts or not adopted_parts:
            base_path = f"{self.path}/data" if layout.columns else None
            scans.append(
                read_parquet(
                    self.spark, storage_schema, managed_parts, base_path
                ).withColumns(location_cols)
            )
        output_schema = StructType(
            [
                *storage_schema,
                *(StructField(name, StringType()) for name in location_cols),
            ]
        ).toNullable()
        return reduce(DataFrame.union, (df.to(output_schema) for df in scans))

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned DataFrame."""
        return self.scan(parts).drop(*self.layout.computed)

    @contextmanager
    def change(self) -> Iterator[PendingVersion]:
        """Stage and commit a change, rehashing the table into more groups once it needs at least four times as many."""
        with super().change() as change:
            yield change
            if change.added and (layout := layout_of(change)).grows:
                df = self.read(change.kept + change.added)
                if (
                    resized_layout := layout.sized_for(estimated_bytes(df))
                ).groups >= 4 * layout.groups:
                    change.kept, change.added, change.properties["layout"] = (
                        [],
                        [],
                        asdict(resized_layout),
                    )
                    self.stage(change, df)

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""
        with self.change() as change:
            return self.stage(change, df)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written. Passing the table's own rows compacts it."""
        with self.change() as change:
            change.clear()
            return self.stage(change, df)

    def rewrite(
        self, transform: Transform, select_affected: Transform | None = None
    ) -> None:
        """Commit a row-level update or delete. ``select_affected`` selects the rows that it would change."""
        with self.change() as change:
            self.restage(
                change,
                transform,
                self.parts_holding(select_affected) if select_affected else self.parts,
            )

    def stage(self, change: PendingVersion, df: DataFrame) -> int:
        """Write rows to a pending change and return their count. The first write to a new table sets its schema."""
        schema = StructType.fromJson(
            change.properties.setdefault("schema", df.schema.toNullable().jsonValue())
        )
        df = df.select(*map(named, schema.names))
        if df.schema.simpleString() != schema.simpleString():
            raise SchemaError(
                f"the table holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        folder, row_count, _ = layout_of(change).write(df, change.new_folder())
        if row_count:
            change.added.append(folder)
        return row_count

    def restage(
        self, change: PendingVersion, transform: Transform, folders: list[str]
    ) -> None:
        """Replace existing folders with their transformed rows in a pending change."""
        if folders:
            change.leave_out(folders)
            self.stage(change, transform(self.scan(folders)))

    def is_one_folder(self) -> bool:
        """Return whether the table has at most one leaf folder, in which case there is nothing to prune."""
        folders = self.parts
        while len(folders) == 1:
            folders = FileSystem(self.spark, folders[0]).partitions(folders[0])
        return not folders

    def parts_holding(self, select_rows: Transform) -> list[str]:
        """Return the folders that contain a selected row. ``select_rows`` must preserve ``FOLDER_COLUMN``."""
        if self.is_one_folder():
            return self.parts
        folder_rows = (
            select_rows(self.scan(located=True))
            .select(FOLDER_COLUMN)
            .distinct()
            .collect()
        )
        folders = {self.files.spelled(unquote(url)) for (url,) in folder_rows}
        adopted_root = self.properties.get("adopted")
        return sorted(
            find_replaceable_parts(self.spark, adopted_root, folders)
            if adopted_root
            else folders
        )


def compact_writes(
    table: Table, change: PendingVersion, merge: Transform = lambda df: df
) -> None:
    """Compact a small, frequently appended table into a single write once it has ``MOST_WRITES`` managed parts."""
    managed_parts = [part for part in change.kept if part.startswith(f"{table.path}/")]
    if len(managed_parts) >= MOST_WRITES:
        table.restage(change, merge, managed_parts)
