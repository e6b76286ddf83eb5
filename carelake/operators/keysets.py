"""Sets of whole-number keys packed 64 to a row, small enough to be sent to every task.

Keys that are numbered through, as those of registers are, take little more than
a bit each. Rows are then checked against them where they are, and need not be
moved to the task that holds their key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most 64-bit words of a set that is sent to every task (128 MB).
MAX_WORDS = 2**24


@dataclass(frozen=True)
class KeySet:
    """Packed keys; with ``times``, each key has the first of these (in microseconds) at which it was there.

    ``packed`` has one row per 64 neighbouring keys. ``_bits`` tells which of
    them are there, ``_time_<i>`` holds bit i of each key's position in ``times``.
    """

    packed: DataFrame
    times: Sequence[int] = ()

    def mark(self, rows: DataFrame, column: str, flag: str) -> DataFrame:
        """Add boolean ``flag``: the key in ``column`` is there, with ``times`` not after the row's ``extracted_at``."""
        added = {c: f"{c}_{flag}" for c in self.packed.columns}
        packed = self.packed.withColumnsRenamed(added)
        joined = rows.join(F.broadcast(packed), _block(rows[column]) == packed[added["_block"]], "left")
        slot = _slot(F.col(column))
        found = F.getbit(added["_bits"], slot) == 1
        if self.times:
            position = F.lit(1)
            for i in range(_digits(self.times)):
                position = position + F.getbit(added[f"_time_{i}"], slot).cast("int") * 2**i
            since = F.element_at(F.array(*[F.lit(t).cast("long") for t in self.times]), position)
            found = found & (since <= F.unix_micros("extracted_at"))
        return joined.withColumn(flag, F.coalesce(found, F.lit(False))).drop(*added.values())


def _block(key: Column) -> Column:
    return F.shiftright(key, 6)


def _slot(key: Column) -> Column:
    return key.bitwiseAND(F.lit(63)).cast("int")


def _digits(times: Sequence[int]) -> int:
    return (len(times) - 1).bit_length()


def words(blocks: int, times: Sequence[int] = ()) -> int:
    """64-bit words that so many rows of a packed set take."""
    return blocks * (2 + (_digits(times) if times else 0))


def pack_keys(keys: DataFrame, key: str, since: str | None = None, times: Sequence[int] = ()) -> DataFrame:
    """The ``packed`` rows of a ``KeySet``; ``since`` names the column with a key's time, the earliest of which counts."""
    split = keys.where(F.col(key).isNotNull()).select(_block(F.col(key)).alias("_block"), _slot(F.col(key)).alias("_slot"), *([since] if since else []))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_slot"))
    present = F.bit_or(bit).alias("_bits")
    if since is None:
        return split.groupBy("_block").agg(present)
    # Dealt by block, the keys are where both groupings need them.
    first = split.repartition("_block").groupBy("_block", "_slot").agg(F.min(F.unix_micros(since)).alias("_since"))
    position = F.array_position(F.array(*[F.lit(t).cast("long") for t in times]), F.col("_since")) - 1
    first = first.where(F.col("_since").isNotNull()).withColumn("_position", position)
    digits = [
        F.bit_or(F.when(F.getbit("_position", F.lit(i)) == 1, bit).otherwise(F.lit(0).cast("long"))).alias(f"_time_{i}")
        for i in range(_digits(times))
    ]
    return first.groupBy("_block").agg(present, *digits)
