"""Great-circle distance and grid cells as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farepath.schemas import DEFAULTS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, earth_radius_km: float = DEFAULTS.earth_radius_km) -> Column:
    """Haversine distance in km from point 1 to point 2.

    Angle differences are taken in degrees and then converted, and the terms are
    multiplied left to right, so results are bit-identical with the classic
    double-precision formulation.  NaN inputs give NaN.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2
    half_dlambda = F.radians(lon2 - lon1) / 2
    a = (F.sin(half_dphi) * F.sin(half_dphi)
         + F.sin(half_dlambda) * F.sin(half_dlambda) * F.cos(phi1) * F.cos(phi2))
    return F.lit(earth_radius_km) * (F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a)))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str,
                  earth_radius_km: float = DEFAULTS.earth_radius_km) -> str:
    """The same formula as a SQL expression string, for higher-order functions."""
    return (
        f"({earth_radius_km!r}D * (2.0D * atan2(sqrt(hv_a), sqrt(1.0D - hv_a))))"
        .replace("hv_a", f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2)"
                         f" + sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2)"
                         f" * cos(radians({lat1})) * cos(radians({lat2})))")
    )


def grid_cell(c, cells_per_degree: float = 100.0) -> Column:
    """Grid index floor(c * cells_per_degree) as BIGINT (0.01 degree cells by default)."""
    return F.floor(_col(c) * F.lit(float(cells_per_degree))).cast("bigint")
