"""Geometry on WGS84 points: great-circle distance and the transverse Mercator (UTM) projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km: 2R asin(sqrt(sin^2(dphi/2) + cos phi1 cos phi2 sin^2(dlambda/2)))."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


# WGS84 ellipsoid and UTM constants.
_A = 6378137.0
_F = 1 / 298.257223563
_K0 = 0.9996
_FALSE_EASTING = 500000.0


def _kruger_coefficients():
    n = _F / (2 - _F)
    big_a = _A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    alpha = [
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180 - 127 * n ** 5 / 288 + 7891 * n ** 6 / 37800,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440 + 281 * n ** 5 / 630 - 1983433 * n ** 6 / 1935360,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140 + 15061 * n ** 5 / 26880 + 167603 * n ** 6 / 181440,
        49561 * n ** 4 / 161280 - 179 * n ** 5 / 168 + 6601661 * n ** 6 / 7257600,
        34729 * n ** 5 / 80640 - 3418889 * n ** 6 / 1995840,
        212378941 * n ** 6 / 319334400,
    ]
    return n, big_a, alpha


def conformal_angles(lat: Column, lon: Column, zone: int = 43) -> tuple[Column, Column]:
    """Transverse Mercator angles (xi', eta') of WGS84 degrees on the conformal sphere: the projection's first step."""
    e = math.sqrt(_F * (2 - _F))
    lon0 = math.radians((zone - 1) * 6 - 180 + 3)
    phi = F.radians(lat)
    lam = F.radians(lon) - F.lit(lon0)
    # conformal latitude via tau' (Karney eq. 7-9)
    t = F.tan(phi)
    sigma = F.sinh(F.lit(e) * F.atanh(F.lit(e) * t / F.sqrt(1 + t * t)))
    tp = t * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + t * t)
    return F.atan2(tp, F.cos(lam)), F.asinh(F.sin(lam) / F.sqrt(tp * tp + F.pow(F.cos(lam), 2)))


def utm_from_angles(xi_p: Column, eta_p: Column, north: bool = True) -> tuple[Column, Column]:
    """UTM metres (easting, northing) of conformal angles: the projection's second step.

    Each angle occurs a dozen times, so on tables pass them as columns, not as expressions.
    """
    _, big_a, alpha = _kruger_coefficients()
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    easting = F.lit(_FALSE_EASTING) + F.lit(_K0 * big_a) * eta
    northing = F.lit(_K0 * big_a) * xi + F.lit(0.0 if north else 10000000.0)
    return easting, northing


def utm_xy(lat: Column, lon: Column, zone: int = 43, north: bool = True) -> tuple[Column, Column]:
    """Project WGS84 degrees to UTM metres (easting, northing) with the Krüger series to sixth order.

    The series (Karney 2011) is accurate to well under a millimetre inside a zone, so planar
    distances match a full projection library.
    """
    return utm_from_angles(*conformal_angles(lat, lon, zone), north)
