"""Column -> Column text helpers (all JVM-side expressions, no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwise.functions.util import as_col

# Letters and digits of any script form words; every other character separates.
_WORD = r"[\p{L}\p{N}]"


def title_case(col: Column | str, separators: str | None = None) -> Column:
    """First letter of each word upper case, the rest lower case.

    By default a word is a run of letters/digits, so hyphens, apostrophes and
    spaces all start a new word ('drink-soft-energy' -> 'Drink-Soft-Energy').
    ``separators`` (a regex character class body such as ``' \\t'``) restricts
    word boundaries to those characters only.  ``initcap`` is not used because
    it only splits on spaces.
    """
    c = F.lower(as_col(col))
    if separators is None:
        pattern = f"({_WORD}+|[^\\p{{L}}\\p{{N}}]+)"
    else:
        pattern = f"([^{separators}]+|[{separators}]+)"
    pieces = F.regexp_extract_all(c, F.lit(pattern), 1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only drops spaces)."""
    return F.regexp_replace(as_col(col), r"^\s+|\s+$", "")


def replace_first(col: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first regex match (Spark's regexp_replace replaces all)."""
    return F.regexp_replace(as_col(col), f"(?s)^(.*?){pattern}", f"$1{replacement}")


def remove_first_literal(col: Column | str, text: str) -> Column:
    """Remove the first occurrence of a literal substring."""
    return replace_first(col, "\\Q" + text + "\\E", "")


def recode(col: Column | str, mapping: dict[str, str], keep_other: bool = True) -> Column:
    """Whole-value recode through a literal map; unmapped values stay (or become null)."""
    c = as_col(col)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.element_at(lookup, c) if mapping else F.lit(None).cast("string")
    return F.coalesce(mapped, c) if keep_other else mapped


def recode_by_prefix(col: Column | str, prefixes: list[tuple[str, str]], default: Column | None = None) -> Column:
    """Map a value to the label of the first prefix it starts with."""
    c = as_col(col)
    expr = None
    for prefix, label in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return default if default is not None else c
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def parse_number(col: Column | str, strip: str = r"[,\s$£€%<>]", scale: float | None = None) -> Column:
    """Number from decorated text ('1,234.5', '£4.99', '85%', '<5.2'); null for anything but a plain decimal."""
    cleaned = F.regexp_replace(as_col(col), strip, "")
    value = F.when(cleaned.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), cleaned).try_cast("double")
    return value * F.lit(scale) if scale is not None else value


def last_token(col: Column | str, sep: str = " ") -> Column:
    """Last piece after splitting on a literal separator."""
    return F.substring_index(as_col(col), sep, -1)


def before_first(col: Column | str, sep: str) -> Column:
    """Text up to (not including) the first literal separator; whole text when absent."""
    return F.substring_index(as_col(col), sep, 1)


def first_match(col: Column | str, pattern: str, group: int = 1) -> Column:
    """First regex capture, null (not '') when nothing matches."""
    c = as_col(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def point_coordinates(col: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) from WKT 'POINT (lon lat)' text; null when absent."""
    pattern = r"POINT\s*\(\s*(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\s+(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\s*\)"
    c = as_col(col)
    lon = first_match(c, pattern, 1).try_cast("double")
    lat = first_match(c, pattern, 2).try_cast("double")
    return lon, lat


def first_words(col: Column | str, n: int) -> Column:
    """The first n space-separated words."""
    return F.array_join(F.slice(F.split(as_col(col), " "), 1, n), " ")


def snake_name(name: str) -> str:
    """Column-name style used for pivoted labels: lower case, spaces to underscores."""
    return re.sub(r"\s+", "_", name.strip().lower())
