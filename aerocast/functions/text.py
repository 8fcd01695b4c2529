"""Text-cell parsing and display-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TOKEN = r"^[+-]?[0-9]+$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_value(text: Column) -> Column:
    """The number a text spells, else NULL. A bare cast would also read '12d' as 12."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _strip_brackets(t: Column) -> Column:
    return F.when(
        t.startswith("[") & t.endswith("]"),
        F.substring(t, F.lit(2), F.greatest(F.length(t) - F.lit(2), F.lit(0))),
    ).otherwise(t)


def indicator_list_tokens(text: Column) -> Column:
    """Trimmed, non-empty tokens of a list cell; NULL, blank and 'nan' give an empty array."""
    t = F.trim(text)
    empty = t.isNull() | (t == F.lit("")) | (F.lower(t) == F.lit("nan"))
    tokens = F.filter(
        F.transform(F.split(_strip_brackets(t), ","), lambda x: F.trim(x)),
        lambda x: x != F.lit(""),
    )
    return F.when(empty, F.array().cast("array<string>")).otherwise(tokens)


def tokens_are_integers(tokens: Column) -> Column:
    return F.forall(tokens, lambda x: x.rlike(_INT_TOKEN) & x.try_cast("bigint").isNotNull())


def tokens_to_ids(tokens: Column) -> Column:
    return F.transform(tokens, lambda x: x.try_cast("bigint"))


def coordinate_pair(text: Column) -> tuple[Column, Column]:
    """(lon, lat) from '[lon, lat]' JSON text; both NULL unless it holds exactly two numbers."""
    arr = F.from_json(text, "array<double>")
    ok = F.coalesce(F.size(arr) == F.lit(2), F.lit(False)) & F.forall(arr, lambda x: x.isNotNull())
    return (F.when(ok, F.get(arr, 0)), F.when(ok, F.get(arr, 1)))


def strip_sub_markup(text: Column) -> Column:
    """Remove '<sub>' and '</sub>' and nothing else."""
    return F.regexp_replace(text, r"</?sub>", "")


def station_label(name: Column, code: Column) -> Column:
    return F.concat(name, F.lit(" ("), code, F.lit(")"))


def indicator_label(name: Column, formula: Column) -> Column:
    return F.concat(name, F.lit(" ("), strip_sub_markup(formula), F.lit(")"))
