"""Explicit schemas of the stored, extract and feed tables. Tables are never read with inferred types."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 24 keys of a feed record, in the order the feed documents them.
FEED_KEYS = [
    "IdDossier", "NomDossier", "CoCommune", "NCommune", "NVoirieTerrain", "AdresseTerrain",
    "Parcelles", "CoTypeDossier", "Annee", "DateDepot", "DateLimiteInstruction",
    "DateModificationDossier", "DateAvisInstructeur", "DateDecisionSignataire",
    "DateNotificationDecisionSignataire", "Stade", "AutoriteCompetente", "Instructeur",
    "AvisInstructeur", "Signataire", "DecisionSignataire", "PrenomDemandeur", "NomDemandeur",
    "UrlDossier",
]

FEED_RECORD = StructType([StructField(k, StringType(), True) for k in FEED_KEYS])

FEED_PAGES = _s(
    ("fetch_id", LongType()), ("scan_id", LongType()), ("page_no", IntegerType()),
    ("page_offset", IntegerType()), ("page_limit", IntegerType()), ("attempt", IntegerType()),
    ("requested_at", TimestampType()), ("modified_since", DateType()), ("filed_from", DateType()),
    ("filed_to", DateType()), ("http_status", IntegerType()), ("content_type", StringType()),
    ("body", StringType()),
)

# Permit columns shared by staging and the stored permits table, in stored order.
PERMIT_COLUMNS = _s(
    ("permit_id", LongType()), ("permit_name", StringType()), ("municipality", StringType()),
    ("municipality_no", IntegerType()), ("address", StringType()), ("parcel_list", StringType()),
    ("permit_type", StringType()), ("year", IntegerType()), ("filed_on", DateType()),
    ("review_due_on", DateType()), ("modified_on", DateType()), ("opinion_on", DateType()),
    ("decided_on", DateType()), ("notified_on", DateType()), ("stage", StringType()),
    ("authority", StringType()), ("reviewer", StringType()), ("opinion", StringType()),
    ("signatory", StringType()), ("decision", StringType()), ("applicant", StringType()),
    ("url", StringType()),
)
PERMIT_FIELDS = [f.name for f in PERMIT_COLUMNS.fields]

PERMIT_STORE = StructType([StructField("sk", LongType(), True)] + PERMIT_COLUMNS.fields)

PERMIT_LINKS = _s(
    ("sk", LongType()), ("permit_id", LongType()), ("permit_name", StringType()),
    ("parcel_ref", StringType()), ("cadastre_id", StringType()),
)

PARCEL_ARCHIVE = _s(
    ("sk", LongType()), ("cadastre_id", StringType()), ("parcel_ref", StringType()),
    ("valid_from", DateType()), ("valid_to", DateType()), ("geom", BinaryType()),
)

PARCELS = _s(
    ("sk", LongType()), ("cadastre_id", StringType()), ("parcel_ref", StringType()),
    ("url", StringType()), ("geom", BinaryType()),
)

MUNICIPALITY_SHAPES = _s(
    ("sk", LongType()), ("register_year", IntegerType()), ("department", StringType()),
    ("local_code", StringType()), ("name", StringType()), ("insee_code", StringType()),
    ("geom", BinaryType()),
)

ZONE_CATALOG = _s(
    ("sk", LongType()), ("zone_type", StringType()), ("zone_type_code", StringType()),
    ("zone_name", StringType()), ("note", StringType()),
)

ZONE_POLYGONS = _s(
    ("sk", LongType()), ("zone_id", LongType()), ("zone_name", StringType()),
    ("insee_code", StringType()), ("geom", BinaryType()),
)

ZONE_TYPES = _s(("sk", LongType()), ("zone_type", StringType()), ("zone_type_code", StringType()))

SCHEMA_VERSIONS = _s(
    ("id", IntegerType()), ("version", StringType()), ("version_date", DateType()),
    ("status", ShortType()),
)

FOOTPRINTS = _s(
    ("permit_id", LongType()), ("permit_name", StringType()), ("declared_parcels", LongType()),
    ("found_parcels", LongType()), ("complete", BooleanType()), ("area", DoubleType()),
    ("perimeter", DoubleType()), ("parts", IntegerType()), ("geom", BinaryType()),
)

TABLES = {
    "feed_pages": FEED_PAGES,
    "permit_store": PERMIT_STORE,
    "permit_links": PERMIT_LINKS,
    "parcel_archive": PARCEL_ARCHIVE,
    "parcels": PARCELS,
    "municipality_shapes": MUNICIPALITY_SHAPES,
    "zone_catalog": ZONE_CATALOG,
    "zone_polygons": ZONE_POLYGONS,
    "zone_types": ZONE_TYPES,
    "schema_versions": SCHEMA_VERSIONS,
}
