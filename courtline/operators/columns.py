"""Column steps: positional renames, conforming to a layout, suffixes, ordering, completeness.

Each is one projection or filter, so Catalyst folds it into the
neighbouring stage; none adds a shuffle except :func:`sort_by_date`, which
is meant for output only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the column names by ``names``, in position order (scraped headers such as 'FG%')."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def conform(df: DataFrame, layout: StructType) -> DataFrame:
    """Project ``df`` onto ``layout``: its columns in order and types; an absent one is null."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in layout.fields])


def suffix_columns(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Add ``suffix`` to the names of ``columns`` (for example before a join that shares names)."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in columns})


def place_after(df: DataFrame, placements: Mapping[str, Sequence[str]]) -> DataFrame:
    """Move each list of columns to just after its anchor column, in one projection."""
    moved = {c for cols in placements.values() for c in cols}
    order = []
    for c in df.columns:
        if c in moved:
            continue
        order.append(c)
        order.extend(placements.get(c, []))
    missing = moved - set(order)
    if missing:
        raise ValueError(f"anchors not found for {sorted(missing)}")
    return df.select(*order)


def drop_missing(df: DataFrame, required: Sequence[str] = (), subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``required``, then rows with a null in ``subset`` (default: any column).

    Floating NaN counts as missing, as in ``na.drop``.
    """
    if required:
        df = df.na.drop(how="any", subset=list(required))
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def sort_by_date(df: DataFrame, date: str = "game_date", then: Sequence[str] = ("team",)) -> DataFrame:
    """Games in date order, ties by ``then``: a total order for output files and reports."""
    return df.orderBy(date, *then)
