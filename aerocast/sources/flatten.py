"""Catalogue documents of any shape as flat records, without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.json_text import array_items, object_members, plain_text

#: Objects nested deeper than this stay one cell.
NESTED_OBJECTS = 5


def document_records(docs: DataFrame) -> DataFrame:
    """doc_id, position (from 0) and record text of every record of every document.

    An array holds a record in each item. An object's first list holds them; an object without lists is
    one record. Anything else, text that is no JSON included, holds none.
    """
    lists = F.filter(object_members(F.col("body")), lambda m: m["value"].startswith("["))
    of_object = F.when(F.size(lists) > 0, array_items(F.get(lists, 0)["value"])).otherwise(F.array("body"))
    records = F.when(F.json_array_length("body").isNotNull(), array_items(F.col("body"))) \
        .when(F.json_object_keys("body").isNotNull(), of_object)
    return docs.select("doc_id", F.posexplode(records).alias("position", "record"))


def _cells(record: Column) -> Column:
    """path and text of every cell of a record; nested objects are opened, arrays are not."""
    cells = object_members(record)
    for _ in range(NESTED_OBJECTS):
        cells = F.flatten(F.transform(cells, lambda c: F.when(c["value"].startswith("{"), F.transform(
            object_members(c["value"]), lambda m: F.struct(F.concat(c["key"], F.lit("_"), m["key"]).alias("key"), m["value"].alias("value")),
        )).otherwise(F.array(c))))
    return F.transform(cells, lambda c: F.struct(c["key"].alias("key"), plain_text(c["value"]).alias("value")))


def flatten_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: doc_id, position, and a text column for every path found in any record.

    Paths are keys joined by underscores, in the order in which the documents first have them; columns
    names those wanted instead. Strings are kept exactly, numbers as written, arrays as JSON text
    without white space between its parts. A missing field and null both give null.
    """
    cells = document_records(docs).select("doc_id", F.col("position").cast("int").alias("position"), _cells(F.col("record")).alias("cells"))
    if columns is None:
        places = cells.select("doc_id", "position", F.posexplode("cells").alias("place", "cell"))
        first = places.groupBy("cell.key").agg(F.min(F.struct("doc_id", "position", "place")).alias("first"))
        columns = [r.key for r in first.orderBy("first").collect()]  # names only
    named = lambda name: F.get(F.filter("cells", lambda c: c["key"] == name), 0)["value"]
    return cells.select("doc_id", "position", *[named(name).alias(name) for name in columns])
