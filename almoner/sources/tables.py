"""The table bundle that every operator reads from.

A :class:`Tables` holds one DataFrame per table. Tables are read lazily from a
folder of Parquet files (``<folder>/<name>.parquet``), so an operator only scans
the tables and columns its plan uses; Catalyst prunes the columns and pushes
filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from almoner.schema import DONATION_INTAKE_SCHEMA, EVENT_PLANS_SCHEMA, SIGNUP_REQUESTS_SCHEMA, SPECS

TABLE_NAMES = (
    "ngo", "staff", "volunteer", "donor", "projects", "donation", "ngo_events",
    "event_tasks", "event_volunteers", "expenses", "donation_intake", "signup_requests", "event_plans",
)

DECLARED = {name: spec.struct() for name, spec in SPECS.items()}
DECLARED["donation_intake"] = DONATION_INTAKE_SCHEMA
DECLARED["signup_requests"] = SIGNUP_REQUESTS_SCHEMA
DECLARED["event_plans"] = EVENT_PLANS_SCHEMA


class Tables:
    """Named DataFrames, read on first use.

    Build one from a folder with :func:`read_tables`, or from DataFrames with
    ``Tables.of(spark, ngo=df, ...)``. ``replace`` returns a bundle with some
    tables swapped, which is how edits hand a new table to later reports;
    ``with_shared`` one that carries precomputed aggregates.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 shared: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._shared: dict[str, DataFrame] = dict(shared or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            reader = self.spark.read
            schema = DECLARED.get(name)
            if schema is not None:
                # A declared schema: no footer reads to infer it, and a type drift fails loudly.
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped. Shared aggregates are dropped:
        they were computed from the tables as they were."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    def with_shared(self, **aggregates: DataFrame) -> "Tables":
        """A bundle that hands these precomputed aggregates (by the name of the
        function that builds them) to every operator, so a run of many reports
        aggregates each fact table once."""
        return Tables(self.spark, self.folder, self._frames, {**self._shared, **aggregates})

    def shared(self, name: str) -> DataFrame | None:
        """The precomputed aggregate ``name``, if this bundle carries one."""
        return self._shared.get(name)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Bundle of the tables stored as Parquet under ``folder``."""
    return Tables(spark, folder)
