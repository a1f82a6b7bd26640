"""Manage the catalog databases and tables of the raw and curated layers."""

import re
import uuid
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from seclog.schemas import (
    DATED_EVENTS,
    LANDING,
    NUMBER,
    TEXT,
    VARIANT_LANDING,
    build_schema,
)
from seclog.sources.folders import SharedPath, output_folder
from seclog.sources.load_tables import STORED_EVENTS, EventTable, LandingTable
from seclog.sources.tables import Table

# Catalog comment that marks a database or table as managed by this library.
_LAYER_MARKER = "seclog layer"
_UNPARTITIONED_OPTIONS = "OPTIONS (recursiveFileLookup true)"

AnyTable = TypeVar("AnyTable", bound=Table)


@dataclass(frozen=True)
class Layers:
    """The raw and curated layers, stored under ``root``.

    Accessing a table creates it and its layer if needed and registers any existing files, so a
    session without a persistent catalog resumes where the last one stopped. Tables are available
    in SQL as ``<layer>.<table>``.

    Documents are stored as VARIANT so that queries skip parsing. With ``variant=False``, a new
    landing table stores JSON text instead, preserving the original formatting. An existing table
    keeps its format.
    """

    spark: SparkSession
    root: str
    raw: str = "seclog_raw"
    curated: str = "seclog_curated"
    variant: bool = True
    # Reuse one writer per report so that each overwrite can delete the version it last wrote.
    _writers: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        _validate_identifiers(self.raw, self.curated)

    @classmethod
    def fresh(cls, spark: SparkSession, variant: bool = True) -> "Layers":
        """Return empty, uniquely named layers in a new directory on shared storage."""
        root = output_folder(spark, "layers")
        prefix = f"seclog_{uuid.uuid4().hex[:12]}"
        return cls(spark, root, f"{prefix}_raw", f"{prefix}_curated", variant)

    @property
    def load_name(self) -> str:
        """The name of the streaming query that loads these layers."""
        return f"{self.raw}_standing_load"

    def landing(self) -> LandingTable:
        """Return the table of raw documents with their file, position and ingestion time."""
        folder = self._folder(self.raw) / "landed_events"
        if self.variant and not folder.exists():
            (folder / "holds-variants").try_write_text("")
        schema = VARIANT_LANDING if (folder / "holds-variants").exists() else LANDING
        return self._attach(self.raw, "landed_events", LandingTable, schema)

    def rejected_files(self) -> Table:
        """Return the table of documents from files rejected by an all-or-nothing load."""
        schema = build_schema(
            *LANDING, malformed_text=TEXT, first_bad_row=NUMBER, piece=NUMBER
        )
        return self.table(self.raw, "rejected_files", schema)

    def events(self) -> EventTable:
        """Return the table of all typed 14-column events, partitioned by ``event_date``."""
        return self._attach(
            self.curated,
            "events",
            EventTable,
            STORED_EVENTS,
            "event_date",
            shown=DATED_EVENTS,
        )

    def quarantine(self) -> Table:
        """Return the table of landing rows rejected by strict curation, with the reasons."""
        schema = build_schema(*LANDING[:-1], reasons=TEXT, raw=TEXT)
        return self.table(self.curated, "quarantine", schema)

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        """Get or create a table in the given layer."""
        table = self._attach(layer, name, Table, schema)
        return self._writers.setdefault(table.name, table)

    def create(self) -> None:
        """Create any missing layers."""
        self._create_layer(self.raw)
        self._create_layer(self.curated)

    def drop(self) -> None:
        """Stop the streaming load, then drop the curated layer followed by the raw layer.

        Their files, including the load's progress state, are archived in ``<root>/_retired``.
        Missing objects are ignored. Nothing is dropped if either database, or any table in them,
        is not managed by these layers.
        """
        layers = (self.curated, self.raw)
        tables = [table for layer in layers for table in self._own_tables(layer)]
        for query in self.spark.streams.active:
            if query.name == self.load_name:
                query.stop()
        self._writers.clear()
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        for layer in layers:
            # Dropping a database deletes its directory, so archive the directory first.
            if self._folder(layer).exists():
                self._folder(layer).retire()
            self.spark.sql(f"DROP DATABASE IF EXISTS {layer} RESTRICT")

    def replace(self) -> None:
        """Drop both layers and recreate them empty."""
        self.drop()
        self.create()

    def _attach(
        self,
        layer: str,
        name: str,
        table_cls: type[AnyTable],
        schema: StructType,
        partition_col: str | None = None,
        shown: StructType | None = None,
    ) -> AnyTable:
        """Return a table, registering it if needed with the ``shown`` columns (default: all)."""
        _validate_identifiers(layer, name)
        self._create_layer(layer)
        path = str(self._folder(layer) / name)
        table = table_cls(self.spark, path, schema, partition_col, f"{layer}.{name}")
        if not self.spark.catalog.tableExists(table.name):
            column_defs = (
                f"`{c.name}` {c.dataType.simpleString()}" for c in shown or schema
            )
            layout_clause = (
                f"PARTITIONED BY ({partition_col})"
                if partition_col
                else _UNPARTITIONED_OPTIONS
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table.name} ({', '.join(column_defs)}) USING parquet "
                f"{layout_clause} COMMENT :comment LOCATION :folder",
                args={"comment": _LAYER_MARKER, "folder": str(table.data)},
            )
            if table.data.names():
                table.update_catalog()
        return table

    def _folder(self, layer: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{layer}.layer")

    def _comment(self, layer: str) -> str:
        return f"{_LAYER_MARKER} at {self._folder(layer)}"

    def _create_layer(self, layer: str) -> None:
        if not self.spark.catalog.databaseExists(layer):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT :comment LOCATION :folder",
                args={
                    "comment": self._comment(layer),
                    "folder": str(self._folder(layer)),
                },
            )
        self._check_ownership(layer)

    def _check_ownership(self, layer: str) -> None:
        if self.spark.catalog.getDatabase(layer).description != self._comment(layer):
            raise ValueError(
                f"database {layer} exists and is not the {self._comment(layer)}"
            )

    def _own_tables(self, layer: str) -> list[str]:
        if not self.spark.catalog.databaseExists(layer):
            return []
        self._check_ownership(layer)
        table_rows = self.spark.sql(f"SHOW TABLES IN {layer}").collect()
        names = (
            f"{layer}.`{row.tableName}`" for row in table_rows if not row.isTemporary
        )
        tables = [*map(self.spark.catalog.getTable, names)]
        unowned_tables = [
            table.name for table in tables if table.description != _LAYER_MARKER
        ]
        if unowned_tables:
            raise ValueError(
                f"layer {layer} holds tables of others: {', '.join(unowned_tables)}"
            )
        return [f"{layer}.{table.name}" for table in tables]


def _validate_identifiers(*names: str) -> None:
    for name in names:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a lower-case identifier")
