"""Tables kept up to date by the refreshes: station changes, check counts and daily accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerocast.operators import compare, totals
from aerocast.operators.changes import station_changes
from aerocast.operators.dimensions import station_dimension
from aerocast.plans.warehouse import Warehouse

STATIONS, SNAPSHOTS, CHANGES = "dim_station", "applied_station_snapshots", "station_changes"
CHECK_COUNTS, DAILY_ACCURACY = "check_counts", "daily_accuracy"


def log_station_changes(wh: Warehouse, docs: DataFrame) -> DataFrame:
    """Applies the snapshots not applied yet to the stored station dimension, and logs what they change.

    The log is partitioned by snapshot and the snapshots are marked last, so a repeated or interrupted
    run logs nothing twice. Returns the whole log.
    """
    if wh.exists(SNAPSHOTS):
        docs = docs.join(wh.read(SNAPSHOTS), "doc_id", "left_anti")
    docs = wh.materialize(docs)
    current = wh.materialize(wh.read(STATIONS)) if wh.exists(STATIONS) else None
    changes = station_changes(docs, current)
    wh.replace_partitions(changes, CHANGES, ["doc_id"])
    wh.overwrite(station_dimension(docs, current), STATIONS)
    wh.append(docs.select("doc_id"), SNAPSHOTS)
    return wh.read(CHANGES, changes.schema).select(changes.columns)


def renew_by_date(wh: Warehouse, name: str, summary) -> DataFrame:
    """A table of sums per date, after an upsert: only the dates that it wrote are summed up again.

    Without a stored table all dates are. `summary` makes the rows from a fact.
    """
    known = wh.exists(name)
    rows = summary(wh.fact_of_written_dates() if known else wh.fact())
    # A date with nothing left to sum up gets an empty row, which replaces what was stored for it.
    wh.replace_partitions(rows.unionByName(wh.written_dates(), allowMissingColumns=True), name, [totals.DATE])
    return wh.read(name, rows.schema).filter("indicator_id is not null")


def count_all_dates(wh: Warehouse) -> DataFrame:
    """Stores the check counts of every fact date, for later refreshes to renew."""
    return wh.overwrite(totals.check_counts(wh.fact()), CHECK_COUNTS, [totals.DATE])


def renew_check_counts(wh: Warehouse) -> DataFrame:
    return renew_by_date(wh, CHECK_COUNTS, totals.check_counts)


def renew_accuracy(wh: Warehouse) -> DataFrame:
    """The accuracy metrics of all series, from stored sums per date."""
    return totals.accuracy_of_days(renew_by_date(wh, DAILY_ACCURACY, lambda fact: totals.daily_accuracy(compare.comparison(fact))))
