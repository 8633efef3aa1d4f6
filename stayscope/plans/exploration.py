"""Data exploration job."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stayscope.operators.profiling import first_rows, profile
from stayscope.sources.tables import overwrite_table


class ExplorationResult(NamedTuple):
    preview: DataFrame
    profile: DataFrame


def explore(customers: DataFrame, folder: str) -> ExplorationResult:
    """Write the first five rows of a raw table and a profile of every column except ``row_key``."""
    return ExplorationResult(
        preview=overwrite_table(first_rows(customers), f"{folder}/preview"),
        profile=overwrite_table(
            profile(customers.drop("row_key")), f"{folder}/profile"
        ),
    )
