"""Station (GeoJSON) and indicator (record array) catalogue documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aerocast import schemas
from aerocast.scale import DEFAULT_INDICATOR_IDS, FORECAST_CODES


def station_features(docs: DataFrame) -> DataFrame:
    """One row per GeoJSON feature of every snapshot, with the snapshot's time and the position.

    `valid` is false for a feature with fewer than two coordinates; a third one is ignored.
    """
    features = docs.select(
        "doc_id", "fetched_at",
        F.posexplode(F.from_json("body", schemas.STATION_FEATURES)["features"]).alias("position", "f"),
    )
    coords = F.col("f.geometry.coordinates")
    return features.select(
        "doc_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("f.id").alias("station_id"),
        F.col("f.properties.name").alias("station_name"),
        F.col("f.properties.airviro_code").alias("airviro_code"),
        F.col("f.properties.type").alias("station_type"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lon"),
        F.col("f.properties.indicators").alias("indicators"),
        F.coalesce(
            (F.size(coords) >= 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
            & F.col("f.id").isNotNull(),
            F.lit(False),
        ).alias("valid"),
    )


def stations_parse(docs: DataFrame, station_codes: Iterable[str] | None = None) -> DataFrame:
    """Valid features, optionally kept only for the listed station codes."""
    rows = station_features(docs).filter("valid")
    if station_codes is not None:
        rows = rows.filter(F.col("airviro_code").isin(list(station_codes)))
    return rows


def indicator_records(docs: DataFrame) -> DataFrame:
    """One row per record of every indicator snapshot, with the snapshot's time and position."""
    return docs.select(
        "doc_id", "fetched_at",
        F.posexplode(F.from_json("body", schemas.INDICATOR_RECORDS)).alias("position", "r"),
    ).select(
        "doc_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("indicator_id"),
        F.col("r.name").alias("indicator_name"),
        F.col("r.formula").alias("formula"),
        F.col("r.unit").alias("unit"),
        F.col("r.description").alias("description"),
        F.col("r.levels").alias("levels"),
    )


def code_lookup(codes: Mapping[int, str] = FORECAST_CODES, key: str = "id") -> F.Column:
    """Literal map from indicator id to forecast code (or the reverse with key='code')."""
    pairs = []
    for ind, code in sorted(codes.items()):
        pairs += [F.lit(int(ind)), F.lit(code)] if key == "id" else [F.lit(code), F.lit(int(ind))]
    return F.create_map(*pairs)


def indicators_parse(docs: DataFrame, indicator_ids: Iterable[int] = DEFAULT_INDICATOR_IDS,
                     codes: Mapping[int, str] = FORECAST_CODES) -> DataFrame:
    """Records of the selected ids with their forecast code. A selected id without a code fails."""
    ids = [int(i) for i in indicator_ids]
    missing = [i for i in ids if i not in codes]
    if missing:
        raise ValueError(f"selected indicator ids without a forecast code: {missing}")
    return indicator_records(docs).filter(F.col("indicator_id").isin(ids)).withColumn(
        "openmeteo_code", F.try_element_at(code_lookup(codes), F.col("indicator_id").cast("int"))
    )


def latest_document(docs: DataFrame) -> DataFrame:
    """The snapshot with the latest fetched_at (ties: highest doc_id), as a one-row frame."""
    return docs.agg(F.max_by(F.struct(*docs.columns), F.struct("fetched_at", "doc_id")).alias("d")) \
        .select("d.*").filter(F.col("doc_id").isNotNull())


def _flatten_struct(schema: StructType, prefix: str = "") -> list[F.Column]:
    cols = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            cols += _flatten_struct(field.dataType, f"{name}.")
        else:
            cols.append(F.col("`" + "`.`".join(name.split(".")) + "`").alias(name))
    return cols


def json_flatten(docs: DataFrame, element_schema: StructType, list_key: str | None = None) -> DataFrame:
    """Records of JSON documents as flat rows.

    A top-level array gives one row per element; with `list_key`, an object's list under that key
    does. Nested objects become dotted column names; arrays stay cells.
    """
    if list_key is None:
        parsed = docs.select(F.explode(F.from_json("body", ArrayType(element_schema))).alias("e"))
    else:
        wrapper = StructType().add(list_key, ArrayType(element_schema))
        parsed = docs.select(F.explode(F.from_json("body", wrapper)[list_key]).alias("e"))
    flat = parsed.select("e.*")
    return flat.select(_flatten_struct(flat.schema))
