"""Reads of stored tables that may not have been written yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def unless_missing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table, or None when its path does not exist; every other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
