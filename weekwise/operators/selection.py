"""Multi-select filters and domain (allowed value) checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "ALL"


def normalize_selection(selection: Iterable[str] | str | None) -> list[str] | None:
    """None when the selection adds no condition (None, empty, or containing 'ALL')."""
    if selection is None:
        return None
    if isinstance(selection, str):
        selection = [selection]
    values = list(selection)
    if not values or ALL in values:
        return None
    return values


def apply_selection(df: DataFrame, selections: dict[str, Iterable[str] | str | None], require_present: bool = True) -> DataFrame:
    """Keep rows whose columns are in the chosen lists.

    With ``require_present`` rows null in any selectable column are dropped
    even when the selection is 'all', as a menu built from the data never
    offers null.
    """
    cond: Column | None = None
    for col, sel in selections.items():
        parts = []
        if require_present:
            parts.append(F.col(col).isNotNull())
        values = normalize_selection(sel)
        if values is not None:
            parts.append(F.col(col).isin(values))
        for p in parts:
            cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)


def in_domain(col: str, allowed: list[str], allow_null: bool = True) -> Column:
    c = F.col(col)
    ok = c.isin(allowed)
    return (c.isNull() | ok) if allow_null else F.coalesce(ok, F.lit(False))


def domain_violations(df: DataFrame, id_col: str, domains: dict[str, list[str]], id_name: str = "ID") -> DataFrame:
    """One row per (input row, column) whose non-null value is outside its domain."""
    cells = F.inline(
        F.array(
            *[
                F.struct(F.lit(col).alias("COLUMN"), F.col(col).cast("string").alias("VALUE"), (~in_domain(col, allowed)).alias("_bad"))
                for col, allowed in domains.items()
            ]
        )
    )
    return df.select(F.col(id_col).alias(id_name), cells).where("_bad").drop("_bad")


def all_in_domain(domains: dict[str, list[str]]) -> Column:
    cond = None
    for col, allowed in domains.items():
        ok = in_domain(col, allowed)
        cond = ok if cond is None else cond & ok
    return cond
