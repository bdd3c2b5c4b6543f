"""Partition, bucket and key pruning that limits a table scan to the rows a batch can match."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from realyield.session import materialize
from realyield.sinks.layout import NUM_HASH_SLOTS, PartitionSpec

# Maximum number of keys pushed down to a Parquet scan. A longer list would skip very little data.
MAX_PUSHDOWN_KEYS = 512


def _partition_aggregates(partition_spec: PartitionSpec) -> list[Column]:
    """Aggregate the distinct ``days`` and ``slots`` as strings, which an Observation can also return to Python."""
    partition_exprs = {"days": partition_spec.day, "slots": partition_spec.bucket()}
    return [
        F.expr(f"array_join(collect_set({expr})::ARRAY<STRING>, ' ') AS {name}")
        for name, expr in partition_exprs.items()
    ]


@dataclass(frozen=True)
class PruningFilter:
    """The distinct days, hash slots and keys of `rows`, each computed lazily.

    All three are bounded: by the calendar, `NUM_HASH_SLOTS` and `MAX_PUSHDOWN_KEYS` respectively. A pruned scan may
    still return non-matching rows, so it must be followed by a join.
    """

    rows: DataFrame
    placement: PartitionSpec
    observed: Observation | None = None

    @classmethod
    def of_written(
        cls, df: DataFrame, partition_spec: PartitionSpec, name: str
    ) -> PruningFilter:
        """Materialize `df` to scratch storage and return its filter, collecting days and slots during the write."""
        observation = Observation()
        return cls(
            materialize(
                df.observe(observation, *_partition_aggregates(partition_spec)), name
            ),
            partition_spec,
            observation,
        )

    @cached_property
    def _days_and_slots(self) -> Mapping[str, str]:
        if self.observed is None:
            return (
                self.rows.agg(*_partition_aggregates(self.placement)).first().asDict()
            )
        return self.observed.get

    @property
    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._days_and_slots["days"].split()))

    @property
    def slots(self) -> set[int]:
        return set(map(int, self._days_and_slots["slots"].split()))

    @cached_property
    def key_filter(self) -> Column | None:
        """A key predicate that lets Parquet skip row groups and pages, or None if there are too many keys."""
        key = self.placement.key
        if key is None or len(self.slots) == NUM_HASH_SLOTS:
            return None
        # Hex encoding round-trips each key byte for byte and prevents SQL injection through the literal.
        hex_keys = (
            self.rows.select(F.hex(F.col(key).cast("string")))
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        )
        if len(hex_keys) > MAX_PUSHDOWN_KEYS:
            return None
        key_type = self.rows.schema[key].dataType.simpleString()
        literals = [
            f"CAST(CAST(X'{value}' AS STRING) AS {key_type})"
            for (value,) in hex_keys
            if value is not None
        ]
        in_predicate = (
            F.expr(f"`{key}` IN ({', '.join(literals)})") if literals else F.lit(False)
        )
        return (
            in_predicate | F.isnull(key)
            if len(literals) < len(hex_keys)
            else in_predicate
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return df if self.key_filter is None else df.where(self.key_filter)
