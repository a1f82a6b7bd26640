"""Pseudorandom values hashed from a row key, deterministic across retries and repartitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator based on a row's ``key``. Different names give independent samples."""

    key: Column
    seed: int

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        hash_value = xxhash64(lit(self.seed), lit(name), self.key)
        return low + pmod(hash_value, lit(high - low + 1))

    def choice(self, name: str, values: Sequence | Mapping[object, int]) -> Column:
        """Sample a value uniformly from a sequence, or by integer weight from a mapping."""
        if isinstance(values, Mapping):
            values = [value for value, weight in values.items() for _ in range(weight)]
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )
