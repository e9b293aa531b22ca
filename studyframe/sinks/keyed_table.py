"""Atomic upserts on plain Parquet, which does not support MERGE."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyframe.functions.quoting import identifier
from studyframe.operators.frames import aggregate, lookup_join
from studyframe.sinks.files import write_parquet
from studyframe.workspace import (
    list_folder,
    is_write_complete,
    create_empty_df,
    size_in_bytes,
)


class _Layer(NamedTuple):
    """A folder holding the merged result of the writes numbered ``first`` through ``last``."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of numbered Parquet layers, where newer rows supersede older rows with the same key.

    A layer is visible only after Spark commits it, so readers never see a partial write. An upsert
    writes only the incoming rows. Concurrent writers are not supported, and keys must not be null.
    A row that fails the ``present`` predicate is a tombstone that deletes its key.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    max_layers: int = 16
    present: str = "TRUE"

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._layers())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, unaffected by later writes."""
        return self._combined(self._layers()).where(self.present)

    def greatest(self, key: str) -> int | None:
        """Return the maximum value of an integer key column, including deleted keys.

        The latest layer is scanned first so its maximum can prune nearly all older rows via Parquet statistics.
        """
        scans = [self._scan(layer) for layer in self._layers()]
        max_key = None
        for group in filter(None, (scans[-1:], scans[:-1])):
            df = reduce(DataFrame.union, group).where(
                "TRUE" if max_key is None else f"{identifier(key)} > {max_key}"
            )
            group_max = (
                aggregate(df, [], higher=f"max({identifier(key)})").first().higher
            )
            max_key = max_key if group_max is None else group_max
        return max_key

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, _Layer(0, _next_layer_number(self._layers())))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key, and return the written rows."""
        existing_layers = self._layers()
        layer_number = _next_layer_number(existing_layers)
        written_df = self._write(df, _Layer(layer_number, layer_number))
        if len(existing_layers) >= self.max_layers:
            self._compact()
        return written_df

    def superseded_folders(self) -> list[str]:
        """Return the obsolete layer folders that a retention policy can delete."""
        active_layers = self._layers()
        candidate_layers = (
            layer
            for layer in self._listed()
            if layer.last < _next_layer_number(active_layers)
        )
        return [
            self._folder(layer)
            for layer in candidate_layers
            if layer not in active_layers
        ]

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(identifier, self._struct.names))

    def _folder(self, layer: _Layer) -> str:
        return f"{self.path}/{layer.first:08d}-{layer.last:08d}"

    def _listed(self) -> list[_Layer]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in list_folder(self.spark, self.path)
        )
        return [_Layer(int(match[1]), int(match[2])) for match in matches if match]

    def _layers(self) -> list[_Layer]:
        """Return the committed layers that no later layer supersedes, oldest first."""
        active: list[_Layer] = []
        for layer in sorted(self._listed(), key=lambda candidate: -candidate.last):
            if (not active or layer.last < active[0].first) and is_write_complete(
                self.spark, self._folder(layer)
            ):
                active.insert(0, layer)
        return active

    def _scan(self, layer: _Layer) -> DataFrame:
        return self._in_table_order(
            self.spark.read.schema(self.schema).parquet(self._folder(layer))
        )

    def _write(self, df: DataFrame, layer: _Layer) -> DataFrame:
        write_parquet(self._in_table_order(df), self._folder(layer), self.partition_by)
        return self._scan(layer)

    def _combined(self, layers: Sequence[_Layer]) -> DataFrame:
        scans = [self._scan(layer) for layer in layers]
        if len(scans) < 2:
            return scans[0] if scans else create_empty_df(self.spark, self._struct)
        indexed_scans = [
            scan.selectExpr("*", f"{i} AS _layer") for i, scan in enumerate(scans)
        ]
        latest_layer_per_key = aggregate(
            reduce(DataFrame.union, indexed_scans[1:]), self.keys, _newest="max(_layer)"
        )
        older_df = lookup_join(
            reduce(DataFrame.union, indexed_scans[:-1]), latest_layer_per_key, self.keys
        )
        return self._in_table_order(
            older_df.where("_newest IS NULL OR _newest = _layer")
        ).union(scans[-1])

    def _compact(self) -> None:
        """Merge layers from the first one no larger than all newer layers combined, or else the last two."""
        layers = self._layers()
        sizes = [size_in_bytes(self.spark, self._folder(layer)) for layer in layers]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(layers) - 2,
        )
        self._write(
            self._combined(layers[start:]),
            _Layer(layers[start].first, _next_layer_number(layers)),
        )


def _next_layer_number(layers: Sequence[_Layer]) -> int:
    return layers[-1].last + 1 if layers else 0
