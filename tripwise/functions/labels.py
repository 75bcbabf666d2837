"""Lookup-style labels: payment codes, zoning classes and final zone labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.schema import AREA_LABELS, PAYMENT_LABELS, ZONE_ID_OVERRIDES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_label(code: str | Column = "payment_type") -> Column:
    """Label of a payment code; codes outside 1-6 and null give null."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in PAYMENT_LABELS.items()))
    return F.try_element_at(mapping, _col(code).cast("bigint"))


def zoning_class(code: str | Column = "ZoneDist1") -> Column:
    """Land-use class of a zoning code, first rule winning.

    Case-sensitive and untrimmed: null is ``Unspecified``; ``R...`` Residential;
    ``C...`` Commercial; anything containing ``/`` Mixed; ``M...`` Manufacturing;
    ``BPC`` Residential; ``PARK``, ``PARKNYS``, ``PARKUS`` Park; else ``Unknown``.
    So ``M1-2/R6`` is Mixed while ``C4-2/R7`` is Commercial.
    """
    z = _col(code)
    return (
        F.when(z.isNull(), F.lit("Unspecified"))
        .when(z.startswith("R"), F.lit("Residential"))
        .when(z.startswith("C"), F.lit("Commercial"))
        .when(z.contains("/"), F.lit("Mixed"))
        .when(z.startswith("M"), F.lit("Manufacturing"))
        .when(z == "BPC", F.lit("Residential"))
        .when(z.isin("PARK", "PARKNYS", "PARKUS"), F.lit("Park"))
        .otherwise(F.lit("Unknown"))
    )


def final_zone_label(
    location_id: str | Column,
    zone: str | Column,
    zone2: str | Column,
    overrides: dict[int, str] | None = None,
) -> Column:
    """Final land-use label of a zone, first rule winning.

    A zone whose most common building class is Park is ``Park``; the override ids
    (airports, the jail) come next; then the dominant floor-area kind, with
    ``ComArea`` and ``ResArea`` renamed to Commercial and Residential.
    """
    overrides = ZONE_ID_OVERRIDES if overrides is None else overrides
    lid, z, z2 = _col(location_id), _col(zone), _col(zone2)
    out = F.when(z2 == "Park", F.lit("Park"))
    for zid, label in overrides.items():
        out = out.when(lid == zid, F.lit(label))
    for area, label in AREA_LABELS.items():
        out = out.when(z == area, F.lit(label))
    return out.otherwise(z)
