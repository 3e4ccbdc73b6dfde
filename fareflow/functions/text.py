"""String helpers with explicit NULL and matching rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, leaving out NULL parts; never NULL (all-NULL parts give '')."""
    return F.concat_ws("", *cols)


def concat_strict(*cols: Column) -> Column:
    """Concatenate; any NULL part makes the result NULL."""
    return F.concat(*cols)


def starts_with_literal(c: Column, prefix: str) -> Column:
    """Case-sensitive prefix test; '%', '_' and backslash in ``prefix`` are ordinary."""
    return c.startswith(F.lit(prefix))


def contains_literal(c: Column, text: str) -> Column:
    """Case-sensitive substring test; wildcard characters in ``text`` are ordinary."""
    return c.contains(F.lit(text))


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (a no-break space stays)."""
    return F.btrim(c, F.lit(" "))


def prefix_chars(c: Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(c, 1, n)
