"""Codes stored in the control tables, and their display names."""

from enum import IntEnum
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# How a target's existing rows are handled before a load. Names are case-insensitive.
LOAD_MODES = ["None", "Truncate", "Delete"]

# Source and target types supported in process definitions.
SOURCE_TYPES = [
    "Table",
    "SELECTSQL",
    "FlatFile",
    "Folder",
    "Excel",
    "TableStorage",
    "SPList",
]
TARGET_TYPES = ["Table", "FlatFile", "Excel", "TableStorage", "SPList"]

# Variables that every run derives from its request: year, month, and period (yyyyMM).
PERIOD_VARIABLES = ["Year", "Month", "Period"]


class Code(IntEnum):
    """An integer code whose display name is its member name in PascalCase."""

    @property
    def label(self) -> str:
        return self.name.title().replace("_", "")

    @classmethod
    def named(cls, label: str) -> Self:
        """Look up a member by display name (case-insensitive)."""
        for member in cls:
            if member.label.lower() == label.lower():
                return member
        raise ValueError(
            f"{label!r} is not one of {', '.join(member.label for member in cls)}"
        )

    @classmethod
    def label_of(cls, code: Column) -> Column:
        """Map a column of codes to display names. Unknown codes map to null."""
        return coalesce(*(when(code == member.value, member.label) for member in cls))


class Status(Code):
    QUEUED = 0
    STARTED = 1
    FINISHED = 2
    STOPPED = 3
    FAILED = 4


class Stage(Code):
    STAGING = 1
    WAREHOUSE = 2
    REPORT_MART = 3


class DocType(Code):
    PROCESS = 0
    GLOBAL_CONFIG = 1
    XSD = 2

    @property
    def label(self) -> str:
        return self.name if self is DocType.XSD else super().label


def is_open(status: Column) -> Column:
    """Check whether a run is still queued or running."""
    return status.isin(Status.QUEUED, Status.STARTED)
