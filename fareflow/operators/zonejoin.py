"""Joining trips to the zone dimension.

Trips are the fact table and grow with the data; the zone lookup is a small
dimension. A broadcast hash join then needs no shuffle of trips at all, which
also makes hot pickup zones harmless. The broadcast hint is only given after the
dimension's row count is checked against a bound; a larger dimension is left to
Spark's own join selection (sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


# Row counts already checked, per DataFrame object, with the limit they were read
# up to (a dimension joined in two roles is checked once).
_checked_rows: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count reads at most ``limit + 1`` rows (``limit`` the larger of
    ``max_rows`` and ``BROADCAST_ROW_LIMIT``), so the check stays cheap even when
    the dimension turns out large.
    """
    limit = max(max_rows, BROADCAST_ROW_LIMIT)
    checked = _checked_rows.get(df)
    if checked is None or checked[1] < limit:
        checked = (df.limit(limit + 1).count(), limit)
        _checked_rows[df] = checked
    return checked[0] <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def zone_columns(zones: DataFrame, role: str | None = None,
                 columns: tuple[str, ...] = ("LocationID", "Zone", "Borough")) -> DataFrame:
    """The lookup's columns, renamed with a role prefix (``pu_Zone``) when a role is given."""
    if role is None:
        return zones.select(*columns)
    return zones.select(*[F.col(c).alias(f"{role}_{c}") for c in columns])


def join_zones(trips: DataFrame, zones: DataFrame, trip_key: str, zone_key: str,
               how: str = "inner", broadcast: bool | None = None) -> DataFrame:
    """Equi-join trips to a zone table; a trip matching k rows gives k rows.

    ``broadcast`` says whether the zone side is known to fit; when None it is
    checked here.
    """
    cond: Column = trips[trip_key] == zones[zone_key]
    fits = fits_broadcast(zones) if broadcast is None else broadcast
    return trips.join(F.broadcast(zones) if fits else zones, cond, how)


def with_pickup_zone(trips: DataFrame, zones: DataFrame, how: str = "inner",
                     columns: tuple[str, ...] = ("LocationID", "Zone", "Borough")) -> DataFrame:
    """Pair each trip with every lookup row of its pickup location (``pu_*`` columns)."""
    z = zone_columns(zones, "pu", columns)
    return join_zones(trips, z, "pickup_location_id", "pu_LocationID", how, fits_broadcast(zones))


def with_dropoff_zone(trips: DataFrame, zones: DataFrame, how: str = "inner",
                      columns: tuple[str, ...] = ("LocationID", "Zone", "Borough")) -> DataFrame:
    """Pair each trip with every lookup row of its dropoff location (``do_*`` columns)."""
    z = zone_columns(zones, "do", columns)
    return join_zones(trips, z, "dropoff_location_id", "do_LocationID", how, fits_broadcast(zones))
