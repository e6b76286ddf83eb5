"""Rule lists, first-failure reasons, parent checks and first-row-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.keysets import KeySet


def first_failure(rules: Sequence[tuple[Column, Column | str]]) -> Column:
    """Reason of the first rule whose failure condition is true, else NULL.

    A rule whose condition evaluates to NULL does not fail, so each condition
    must state explicitly whether a NULL input fails it.
    """
    expr = None
    for cond, reason in rules:
        msg = F.lit(reason) if isinstance(reason, str) else reason
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


# Column of a stored parent holding the extract run in which its key was stored.
STORED_RUN = "_run"

# Buckets over which child rows without a key are spread in a shuffled join.
NULL_KEY_SPREAD = 1024


def _zero_from(key: str) -> Column:
    """0 for every parent key, computed from the key so that the optimizer keeps
    the salt as a join key (a literal 0 would be folded into a filter and the
    shuffle would partition by the key alone)."""
    return F.pmod(F.col(key), F.lit(1)).cast("long")


def _null_salt(child: DataFrame, child_col: str) -> Column:
    """0 for rows with a key; a bucket from the source position for rows without one.

    Joining on (key, salt) keeps every keyed row's match, while rows whose key
    is NULL (they can never match) no longer all hash to the same partition.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in ("src_file", "src_line") if c in child.columns]), F.lit(NULL_KEY_SPREAD))
    return F.when(F.col(child_col).isNull(), spread).otherwise(F.lit(0))


def mark_parent(
    child: DataFrame, child_col: str, parent_keys: DataFrame | KeySet, parent_col: str, flag: str
) -> DataFrame:
    """Add boolean ``flag``: the child's ``child_col`` is a key of ``parent_keys``.

    A left join to the distinct parent keys; a NULL child value is not found
    (and is spread over many tasks rather than hashed to one).
    When the parent carries ``_run`` (the extract run that stored it), the
    parent counts only if it was stored in the child's run or earlier, which
    is what a run-by-run load would have seen. Spark sizes the parent at run
    time and broadcasts it when it is small, or shuffles both sides and splits
    skewed child partitions otherwise. Against a ``KeySet``, children stay where
    they are.
    """
    if isinstance(parent_keys, KeySet):
        return parent_keys.mark(child, child_col, flag)
    pk, prun, salt = f"_pk_{flag}", f"_prun_{flag}", f"_salt_{flag}"
    salted = child.withColumn(salt, _null_salt(child, child_col))
    # Grouped by both columns of the join, the parent keys are shuffled once for the two.
    keys = parent_keys.withColumn(pk, F.col(parent_col)).withColumn(f"{salt}_p", _zero_from(pk))
    if STORED_RUN in parent_keys.columns:
        keys = keys.groupBy(pk, f"{salt}_p").agg(F.min(STORED_RUN).alias(prun))
        cond = (salted[child_col] == keys[pk]) & (salted[salt] == keys[f"{salt}_p"])
        joined = salted.join(keys, cond, "left")
        found = F.col(prun).isNotNull() & (F.col(prun) <= F.col("extracted_at"))
        return joined.withColumn(flag, F.coalesce(found, F.lit(False))).drop(pk, prun, salt, f"{salt}_p")
    keys = keys.select(pk, f"{salt}_p").distinct().withColumn(flag, F.lit(True))
    cond = (salted[child_col] == keys[pk]) & (salted[salt] == keys[f"{salt}_p"])
    joined = salted.join(keys, cond, "left")
    return joined.drop(pk, salt, f"{salt}_p").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_by_order(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The row with the smallest ``order`` per ``key``, keeping ``values``.

    Implemented as ``min(struct(order..., values...))`` per key: an aggregate
    with a map-side partial step, so a key repeated across a third of the input
    is reduced before the shuffle instead of landing in one task.
    """
    extra = [c for c in values if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in extra])
    out = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return out.select(
        F.col(key), *[F.col(f"_first.{c}").alias(c) for c in values if c != key]
    ).select(*values)


def insert_if_absent(new_rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet in ``existing`` (stored rows never change)."""
    if existing is None:
        return new_rows
    return new_rows.join(existing.select(key), key, "left_anti")
