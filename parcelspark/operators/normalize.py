"""Feed records to typed permit rows, with a quarantine reason for records that cannot be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import text as T
from parcelspark.schemas import PERMIT_FIELDS

# Fields tested for rejection, in the order the first failing one is reported.
REQUIRED_INTEGERS = ["IdDossier", "NCommune", "Annee"]
REQUIRED_DATES = ["DateDepot", "DateModificationDossier"]
OPTIONAL_DATES = [
    "DateLimiteInstruction",
    "DateAvisInstructeur",
    "DateDecisionSignataire",
    "DateNotificationDecisionSignataire",
]
CHECK_ORDER = ["NomDossier"] + REQUIRED_INTEGERS + REQUIRED_DATES + OPTIONAL_DATES

OPTIONAL_TEXT = {
    "stage": "Stade",
    "authority": "AutoriteCompetente",
    "reviewer": "Instructeur",
    "opinion": "AvisInstructeur",
    "signatory": "Signataire",
    "decision": "DecisionSignataire",
}


def _fails(field: str) -> Column:
    c = F.col(field)
    if field == "NomDossier":
        return T.is_blank(c)
    if field in REQUIRED_INTEGERS:
        return T.to_long(c).isNull()
    if field in REQUIRED_DATES:
        return T.to_date(c).isNull()
    return ~T.is_blank(c) & T.to_date(c).isNull()


_CACHE: dict = {}


def _once(name: str, build):
    """Column expressions are plain descriptions; build each once per Spark context and reuse it."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (name, id(sc), sc.applicationId if sc is not None else None)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def first_failing_field() -> Column:
    """Name of the first field breaking a rule, or NULL for a usable record."""
    expr = F.lit(None).cast("string")
    for field in reversed(CHECK_ORDER):
        expr = F.when(_fails(field), F.lit(field)).otherwise(expr)
    return expr


def _optional_date(field: str) -> Column:
    return F.when(~T.is_blank(F.col(field)), T.to_date(F.col(field)))


def typed_columns() -> list[Column]:
    """The 22 permit columns computed from the feed keys."""
    cols = {
        "permit_id": T.to_long(F.col("IdDossier")),
        "permit_name": F.col("NomDossier"),
        "municipality": F.col("CoCommune"),
        "municipality_no": T.to_int(F.col("NCommune")),
        "address": T.compose(F.col("NVoirieTerrain"), F.col("AdresseTerrain")),
        "parcel_list": F.col("Parcelles"),
        "permit_type": F.col("CoTypeDossier"),
        "year": T.to_int(F.col("Annee")),
        "filed_on": T.to_date(F.col("DateDepot")),
        "review_due_on": _optional_date("DateLimiteInstruction"),
        "modified_on": T.to_date(F.col("DateModificationDossier")),
        "opinion_on": _optional_date("DateAvisInstructeur"),
        "decided_on": _optional_date("DateDecisionSignataire"),
        "notified_on": _optional_date("DateNotificationDecisionSignataire"),
        "applicant": T.compose(F.col("PrenomDemandeur"), F.col("NomDemandeur")),
        "url": F.col("UrlDossier"),
    }
    for out, field in OPTIONAL_TEXT.items():
        cols[out] = T.clean_optional_text(F.col(field))
    return [cols[name].alias(name) for name in PERMIT_FIELDS]


def classify(records: DataFrame) -> DataFrame:
    """Decoded records with ``reject_field`` (NULL when usable) and the typed permit columns.

    ``records`` must carry scan_id, seq and the 24 feed keys; ``requested_at`` is kept if present.
    """
    extra = [c for c in ("requested_at",) if c in records.columns]
    cols = _once("classify", lambda: _classify_columns())
    return records.select("scan_id", "seq", *extra, *cols)


def _classify_columns() -> list[Column]:
    reason = first_failing_field()
    value = F.when(reason.isNotNull(), F.coalesce(*[F.when(reason == f, F.col(f)) for f in CHECK_ORDER]))
    return [reason.alias("reject_field"), value.alias("reject_value"), *typed_columns()]


def accepted(classified: DataFrame) -> DataFrame:
    """Usable records: scan_id, seq, (requested_at) and the permit columns."""
    keep = [c for c in classified.columns if c not in ("reject_field", "reject_value")]
    return classified.where(F.col("reject_field").isNull()).select(*keep)


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows: scan_id, seq, field (first failing) and value (its decoded text)."""
    return classified.where(F.col("reject_field").isNotNull()).select(
        "scan_id", "seq", F.col("reject_field").alias("field"), F.col("reject_value").alias("value")
    )
