"""Index-level expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.scale import INDEX_BOUNDARIES, LEVEL_COLORS, LEVEL_NAMES


def level_on_scale(value: Column, indicator_id: Column,
                   scale: Mapping[int, Sequence[float]] = INDEX_BOUNDARIES) -> Column:
    """1 + the number of the indicator's boundaries at or below `value`.

    NULL for a NULL value or an indicator off the scale. Written as a CASE chain so it stays
    inside generated code; Spark orders NaN above every number, so NaN is the top level.
    """
    per_indicator = None
    for ind, bounds in sorted(scale.items()):
        # Highest boundary first, so the first boundary reached is the level.
        chain = None
        for position, bound in reversed(list(enumerate(bounds, start=2))):
            cond = value >= F.lit(float(bound))
            chain = F.when(cond, F.lit(position)) if chain is None else chain.when(cond, F.lit(position))
        level = chain.otherwise(F.lit(1)) if chain is not None else F.lit(1)
        cond = indicator_id == F.lit(ind)
        per_indicator = F.when(cond, level) if per_indicator is None else per_indicator.when(cond, level)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        per_indicator.otherwise(F.lit(None).cast("int"))
    ).cast("int")


def level_from_boundaries(value: Column, boundaries: Column) -> Column:
    """1 + the number of boundaries b <= value; an empty or missing list gives 1, NULL gives NULL."""
    bounds = F.coalesce(boundaries, F.array().cast("array<double>"))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        (F.lit(1) + F.size(F.filter(bounds, lambda b: b <= value))).cast("int")
    )


def level_name(level: Column) -> Column:
    names = F.array(*[F.lit(n) for n in LEVEL_NAMES])
    return F.when(level.between(1, len(LEVEL_NAMES)), F.element_at(names, level.cast("int")))


def level_color(level: Column) -> Column:
    colors = F.array(*[F.lit(c) for c in LEVEL_COLORS])
    return F.when(level.between(1, len(LEVEL_COLORS)), F.element_at(colors, level.cast("int")))


def level_label(level: Column) -> Column:
    """'<level> <name>', such as '3 moderate'; NULL off the scale."""
    return F.concat(level.cast("string"), F.lit(" "), level_name(level))
