"""Pivot, unpivot and record views.

Data stays long inside plans; pivots happen only at the output edge and are
always given their value list, so Spark does not run a separate job to
discover the distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot(
    df: DataFrame,
    index: list[str],
    on: str,
    values: list,
    agg: Column,
    names: Callable[[object], str] | None = None,
) -> DataFrame:
    """One row per index, one column per listed value of ``on`` holding ``agg``.

    Cells without rows are null.  ``names`` renames the generated columns.
    """
    out = df.groupBy(*index).pivot(on, values).agg(agg)
    if names:
        out = out.withColumnsRenamed({str(v): names(v) for v in values})
    return out


def unpivot_columns(
    df: DataFrame, ids: list[str], columns: list[str], name_col: str, value_col: str, drop_nulls: bool = False
) -> DataFrame:
    """Long rows (ids, column name, value) from several columns of one type."""
    out = df.unpivot(ids, columns, name_col, value_col)
    return out.where(F.col(value_col).isNotNull()) if drop_nulls else out


def labelled_unpivot(
    df: DataFrame, ids: list[str], pairs: list[tuple[object, str]], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot where each column carries an explicit typed label (e.g. a year)."""
    cells = F.inline(F.array(*[F.struct(F.lit(label).alias(label_col), F.col(c).alias(value_col)) for label, c in pairs]))
    return df.select(*ids, cells)


def record_view(df: DataFrame, item_col: str = "ITEM", value_col: str = "VALUE", position_col: str = "POSITION") -> DataFrame:
    """Each row as (position, column name, value as text) rows, in column order.

    Doubles are shown in their shortest round-trip decimal form (Spark's
    cast to string); nulls stay null.
    """
    cells = F.inline(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias(position_col), F.lit(c).alias(item_col), F.col(c).cast("string").alias(value_col))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return df.select(cells)


def transpose(
    df: DataFrame, id_col: str, *, by: list[str] | None = None, names: list[str] | None = None, item_col: str = "ITEM", max_columns: int = 1000
) -> DataFrame:
    """Rows become columns named by ``id_col``, and columns become rows named in ``item_col``.

    With ``by`` every such group is turned on its own.  Cells keep their type
    if all columns share one, else they become text.  Without ``names`` the
    new columns are the values of ``id_col`` in ascending order; a table with
    more than ``max_columns`` of them, with a null or with the same one twice
    (in a group) is an error, since its rows can't all become columns.
    """
    by = by or []
    columns = [c for c in df.columns if c != id_col and c not in by]
    if names is None:
        found = df.groupBy(id_col).count().orderBy(id_col).limit(max_columns + 1).collect()
        if len(found) > max_columns:
            raise ValueError(f"{id_col} has more than {max_columns} values, too many for columns")
        if any(row[0] is None for row in found) or (not by and any(row[1] > 1 for row in found)):
            raise ValueError(f"{id_col} has null or repeated values and can't name columns")
        names = [row[0] for row in found]
    alike = len({df.schema[c].dataType for c in columns}) == 1
    cells = [(c, c if alike else f"_text_{c}") for c in columns]
    texts = {} if alike else {f"_text_{c}": F.col(c).cast("string") for c in columns}
    long = labelled_unpivot(df.withColumns(texts), [*by, id_col], cells, item_col, "_value")
    once = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit(f"{id_col} repeats a value within a group"))).otherwise(F.first("_value"))
    return pivot(long, [*by, item_col], id_col, names, once)
