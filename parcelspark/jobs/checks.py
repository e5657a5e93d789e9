"""Integrity check jobs over the stored and extract tables, and lookups on the small code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.geometry import DECLARED_SRID
from parcelspark.operators import quality as Q
from parcelspark.sources.tables import read_table

# Primary and unique keys of the stored and extract tables.
UNIQUE_KEYS = [
    ("permit_store", ["sk"]), ("permit_store", ["permit_id"]), ("permit_store", ["permit_name"]),
    ("permit_links", ["sk"]), ("permit_links", ["permit_id", "parcel_ref"]),
    ("parcels", ["sk"]), ("parcels", ["parcel_ref"]), ("parcels", ["cadastre_id"]),
    ("parcel_archive", ["sk"]), ("parcel_archive", ["parcel_ref"]), ("parcel_archive", ["cadastre_id"]),
    ("municipality_shapes", ["sk"]), ("zone_catalog", ["sk"]), ("zone_polygons", ["sk"]),
    ("zone_types", ["sk"]), ("schema_versions", ["id"]),
]

# Columns the schema declares NOT NULL.
REQUIRED = [
    ("permit_store", "sk"), ("permit_links", "sk"), ("parcels", "sk"), ("parcel_archive", "sk"),
    ("municipality_shapes", "sk"), ("zone_catalog", "sk"), ("zone_polygons", "sk"), ("zone_types", "sk"),
    ("municipality_shapes", "insee_code"),
    ("zone_polygons", "zone_id"), ("zone_polygons", "zone_name"), ("zone_polygons", "insee_code"),
    ("zone_catalog", "zone_type"), ("zone_catalog", "zone_type_code"), ("zone_catalog", "zone_name"),
    ("zone_types", "zone_type"), ("zone_types", "zone_type_code"),
    ("schema_versions", "id"), ("schema_versions", "version"), ("schema_versions", "version_date"),
    ("schema_versions", "status"),
]

# The five planning zone types and their one-letter codes.
ZONE_TYPES = ["Zonage", "Contrainte annexe", "Servitude d'utilité publique", "Prescription d'urbanisme", "Document annexe"]
ZONE_CODES = ["Z", "C", "S", "P", "D"]

DOMAINS = [
    ("zone_catalog", "zone_type", ZONE_TYPES), ("zone_types", "zone_type", ZONE_TYPES),
    ("zone_catalog", "zone_type_code", ZONE_CODES), ("zone_types", "zone_type_code", ZONE_CODES),
]
WIDTHS = [
    ("municipality_shapes", "insee_code", 5), ("zone_polygons", "insee_code", 5),
    ("zone_catalog", "zone_type_code", 1), ("zone_types", "zone_type_code", 1),
]
GEOMETRY_COLUMNS = [
    ("parcels", "geom", "MultiPolygon", DECLARED_SRID),
    ("parcel_archive", "geom", "MultiPolygon", DECLARED_SRID),
    ("municipality_shapes", "geom", "MultiPolygon", DECLARED_SRID),
    ("zone_polygons", "geom", "Polygon", DECLARED_SRID),
]


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in dict.fromkeys(names)}


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every key value that more than one row holds, per primary and unique key."""
    return Q.check_unique(_tables(spark, root, [t for t, _ in UNIQUE_KEYS]), UNIQUE_KEYS)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column, zero counts included."""
    return Q.check_required(_tables(spark, root, [t for t, _ in REQUIRED]), REQUIRED)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a value list or a code width, each rule checked on its own."""
    names = [t for t, _, _ in DOMAINS] + [t for t, _, _ in WIDTHS]
    return Q.check_domain(_tables(spark, root, names), DOMAINS, WIDTHS)


def check_geometry_kind(spark: SparkSession, root: str) -> DataFrame:
    """Geometries whose kind or SRID differs from what their column declares."""
    return Q.check_geometry(_tables(spark, root, [t for t, _, _, _ in GEOMETRY_COLUMNS]), GEOMETRY_COLUMNS)


def latest_row(df: DataFrame, keys: list[str], order: list, active=None) -> DataFrame:
    """Newest row per key (or overall without keys), optionally among rows passing ``active``."""
    rows = df.where(active) if active is not None else df
    if not keys:
        return rows.orderBy(*order).limit(1)
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def latest_active_row(spark: SparkSession, root: str) -> DataFrame:
    """The schema version in force: newest row with status 1, ties to the greatest id."""
    versions = read_table(spark, root, "schema_versions")
    return latest_row(
        versions, [], [F.col("version_date").desc(), F.col("id").desc()], F.col("status") == 1
    ).select("id", "version", "version_date")


def zone_glossary_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each planning zone labelled with the type its one-letter code names in the code list."""
    zones = read_table(spark, root, "zone_catalog")
    glossary = (
        read_table(spark, root, "zone_types")
        .groupBy("zone_type_code")
        .agg(F.min("zone_type").alias("type_label"))
    )
    return zones.join(glossary, "zone_type_code", "left").select("sk", "zone_name", "zone_type_code", "type_label")


# Reference SQL (DuckDB) of the NULL counts of required columns.
REQUIRED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM {t}" for t, c in REQUIRED
)

# Reference SQL (DuckDB) of duplicated key values per primary and unique key.
DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}:{'+'.join(cols)}' AS rule, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, "
    f"count(*) AS n_rows FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in UNIQUE_KEYS
)


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Reference SQL (DuckDB) of value-list and width violations.
DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}.{c}:domain' AS rule, sk, {c} AS value FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(v)})"
        for t, c, v in DOMAINS
    ]
    + [f"SELECT '{t}.{c}:width' AS rule, sk, {c} AS value FROM {t} WHERE length(rtrim({c})) > {w}" for t, c, w in WIDTHS]
)

# Reference SQL (DuckDB) of the schema version in force.
ACTIVE_VERSION_SQL = """
SELECT id, version, version_date FROM schema_versions WHERE status = 1
ORDER BY version_date DESC, id DESC LIMIT 1
"""

# Reference SQL (DuckDB) of zone labels from the code list.
ZONE_LABELS_SQL = """
SELECT z.sk, z.zone_name, z.zone_type_code, g.type_label
FROM zone_catalog z
LEFT JOIN (SELECT zone_type_code, min(zone_type) AS type_label FROM zone_types GROUP BY zone_type_code) g
  ON z.zone_type_code = g.zone_type_code
"""
