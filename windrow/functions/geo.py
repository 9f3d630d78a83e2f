"""Geographic helpers: bounding boxes, grid cells and great-circle distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """Inclusive longitude/latitude bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        """True inside the box; null when a coordinate is null (a filter drops both).

        Plain range comparisons, so a filter on them reaches the Parquet scan.
        """
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)


# The city area used by the ride jobs: longitude -74.30..-73.70, latitude 40.50..40.95.
CITY = Box(west=-74.30, south=40.50, east=-73.70, north=40.95)


@dataclass(frozen=True)
class Grid:
    """A grid of ``nx`` by ``ny`` cells of ``step`` degrees over ``box``.

    ``x = floor((lon - west) / step)`` capped at ``nx - 1``, ``y`` likewise from
    the south; ``cell = y * nx + x``.  Points outside the box get null.
    """

    box: Box
    nx: int
    ny: int
    step: float

    def _xy(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        x = F.least(F.floor((lon - F.lit(self.box.west)) / F.lit(self.step)), F.lit(self.nx - 1))
        y = F.least(F.floor((lat - F.lit(self.box.south)) / F.lit(self.step)), F.lit(self.ny - 1))
        inside = self.box.contains(lon, lat)
        return F.when(inside, x), F.when(inside, y)

    def cell(self, lon: Column, lat: Column) -> Column:
        x, y = self._xy(lon, lat)
        return (y * F.lit(self.nx) + x).cast("int")

    def centre_lon(self, cell: Column) -> Column:
        x = F.pmod(cell, F.lit(self.nx))
        return F.lit(self.box.west) + (x.cast("double") + F.lit(0.5)) * F.lit(self.step)

    def centre_lat(self, cell: Column) -> Column:
        y = F.floor(cell / F.lit(self.nx))
        return F.lit(self.box.south) + (y.cast("double") + F.lit(0.5)) * F.lit(self.step)


# 120 columns by 90 rows of 0.005 degrees over the city box.
CITY_GRID = Grid(box=CITY, nx=120, ny=90, step=0.005)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def is_origin(lon: Column, lat: Column) -> Column:
    """True for the (0, 0) point that marks a lost position."""
    return (lon == F.lit(0.0)) & (lat == F.lit(0.0))
