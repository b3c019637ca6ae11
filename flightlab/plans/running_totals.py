"""Grouped flight aggregates, updated incrementally from new and corrected records."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.operators.reports import (
    REPORT_ORDER,
    history_to_reports,
    get_latest_reports,
    get_superseding_reports,
)
from flightlab.sources.outputs import (
    BatchStore,
    JobOutput,
    SnapshotStore,
    rows_fingerprint,
)
from flightlab.sources.scratch import materialize

# After this many updates, the accepted reports are compacted into one table sorted by flight ID.
GATHER_EVERY = 32


class AggregationSpec(NamedTuple):
    """An additive aggregation: sums of the SQL ``amounts`` over ``measures``, grouped by ``keys``.

    The amounts are integers, so retractions are exact. ``n_flights`` is always included.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    amounts: Mapping[str, str]

    def of(self, records: DataFrame, sign: int) -> DataFrame:
        """Return each record's keys and signed amounts. ``sign`` is 1 to add or -1 to retract."""
        amounts = {"n_flights": "1", **self.amounts}
        signed_exprs = [
            f"{sign} * bigint({expr}) AS {name}" for name, expr in amounts.items()
        ]
        return records.selectExpr(*self.keys, *signed_exprs)

    def add_up(self, amounts: DataFrame) -> DataFrame:
        """Sum the amounts per group, dropping groups with no flights."""
        sums = [F.sum(name).alias(name) for name in ("n_flights", *self.amounts)]
        return amounts.groupBy(*self.keys).agg(*sums).filter(F.col("n_flights") > 0)


class IncrementalAggregate:
    """Totals over an immutable ``history`` and the reports applied to it, stored in ``output_dir``.

    The first version of ``totals`` holds the history's counts and sums. Each update writes the
    superseding reports to ``accepted``, along with the values they replace, and then publishes
    totals with the new values added and the old ones retracted. The history is never copied, and a
    directory that was initialized from a different history is rejected.
    """

    def __init__(self, history: DataFrame, output_dir: str, tally: AggregationSpec):
        self._tally = tally
        self._tallied = (*tally.keys, *tally.measures)
        self._history = history_to_reports(history).select(
            "flight_id", *REPORT_ORDER, *self._tallied
        )
        fingerprint = rows_fingerprint(self._history)
        root = JobOutput(
            history.sparkSession, output_dir, history=fingerprint, tally=tally
        ).folder
        self._accepted = BatchStore(root / "accepted")
        self._gathered = SnapshotStore(root / "gathered", keep=2)
        self._totals = SnapshotStore(root / "totals")
        if self._totals.latest_version() is None:
            self._totals.publish(0, tally.add_up(tally.of(self._history, sign=1)))

    def totals(self) -> DataFrame:
        """Return the current totals for each group."""
        return self._totals.read()

    def apply(self, reports: DataFrame) -> None:
        """Update the groups affected by the reports. Reapplying a report is a no-op."""
        version = self._catch_up()
        existing = reduce(DataFrame.unionByName, self._reported(version), self._history)
        reports = reports.select(*self._history.columns)
        accepted = materialize(
            get_superseding_reports(reports, existing, self._tallied)
        )
        if not accepted.isEmpty():
            self._accepted.write(version + 1, accepted)
            self._catch_up()

    def _reported(self, version: int) -> list[DataFrame]:
        """Return at most two DataFrames that together hold each reported flight's current record.

        They may also contain superseded records. Compacts the accepted batches when due.
        """
        compacted_version = self._gathered.latest_version() or 0
        dfs = [self._gathered.read()] if compacted_version else []
        if uncompacted_versions := range(compacted_version + 1, version + 1):
            dfs.append(
                self._accepted.read(uncompacted_versions).select(*self._history.columns)
            )
        if len(uncompacted_versions) < GATHER_EVERY:
            return dfs
        latest_reports = get_latest_reports(reduce(DataFrame.unionByName, dfs))
        self._gathered.publish(version, latest_reports.orderBy("flight_id"))
        return [self._gathered.read()]

    def _catch_up(self) -> int:
        """Apply any pending accepted batch to the totals and return the current version."""
        version = self._totals.latest_version()
        if not self._accepted.has(version + 1):
            return version
        accepted = self._accepted.read([version + 1])
        superseded = accepted.filter("previous IS NOT NULL").select("previous.*")
        deltas = self._tally.of(accepted, sign=1).union(
            self._tally.of(superseded, sign=-1)
        )
        self._totals.publish(
            version + 1, self._tally.add_up(self.totals().union(deltas))
        )
        return version + 1
