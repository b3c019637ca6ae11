"""Shared definitions for flight reports: hubs, routes and delay statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten hub airports that the hub reports compare.
HUBS = ("ATL", "LAX", "ORD", "DFW", "JFK", "DEN", "SFO", "LAS", "CLT", "SEA")

# A flight can have several statuses. A null delay matches none of these conditions.
DELAY_STATUSES = {
    "left_late": "dep_delay > 0",
    "left_on_time": "dep_delay = 0",
    "left_early": "dep_delay < 0",
    "arrived_late": "arr_delay > 0",
    "late_both": "dep_delay > 0 AND arr_delay > 0",
}


def has_status(status: str) -> Column:
    """Check whether a flight has the given status from ``DELAY_STATUSES``."""
    return F.expr(DELAY_STATUSES[status])


def route() -> Column:
    """Return the directed route, such as ``ATL-LAX``, aliased as ``origin_dest``."""
    return F.concat_ws("-", "origin", "dest").alias("origin_dest")
