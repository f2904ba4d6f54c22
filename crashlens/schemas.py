"""Column layouts, declared types and the label sets the analyses filter on.

The six crash extracts are flat tables keyed by ``CRASH_ID``.  Identifiers and
injury counts are numbers; every other column is text, kept exactly as
reported (``NA`` and similar placeholder labels are values, not NULL).
"""

from __future__ import annotations

from pyspark.sql import types as T

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"

TABLE_NAMES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

# Injury and death counts, in the order both the unit and the person extracts carry them.
COUNT_COLUMNS = (
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
)

UNITS_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VIN",
    "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "EMER_RESPNDR_FL",
    "OWNR_ZIP", "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID",
    "FORCE_DIR_1_ID", "VEH_DMAG_AREA_2_ID", "VEH_DMAG_SCL_2_ID", "FORCE_DIR_2_ID", "VEH_INVENTORIED_FL",
    "VEH_TRANSP_NAME", "VEH_TRANSP_DEST", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID",
    "VEH_TRVL_DIR_ID", "FIRST_HARM_EVT_INV_ID",
) + COUNT_COLUMNS

PERSONS_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
    "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID",
    "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID", "PRSN_BAC_TEST_RSLT", "PRSN_DRG_SPEC_TYPE_ID",
    "PRSN_DRG_RSLT_ID", "DRVR_DRG_CAT_1_ID", "PRSN_DEATH_TIME",
) + COUNT_COLUMNS + ("DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP")

CHARGES_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR")
DAMAGES_COLUMNS = ("CRASH_ID", "DAMAGED_PROPERTY")
ENDORSEMENTS_COLUMNS = ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID")
RESTRICTIONS_COLUMNS = ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID")

TABLE_COLUMNS = {
    UNITS: UNITS_COLUMNS,
    PERSONS: PERSONS_COLUMNS,
    CHARGES: CHARGES_COLUMNS,
    DAMAGES: DAMAGES_COLUMNS,
    ENDORSEMENTS: ENDORSEMENTS_COLUMNS,
    RESTRICTIONS: RESTRICTIONS_COLUMNS,
}

# Columns some analysis reads; a table without one of them cannot be analysed.
REQUIRED_COLUMNS = {
    UNITS: (
        "CRASH_ID", "UNIT_NBR", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID",
        "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ),
    PERSONS: (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
        "PRSN_AIRBAG_ID", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ),
    CHARGES: ("CRASH_ID", "CHARGE"),
    DAMAGES: ("CRASH_ID", "DAMAGED_PROPERTY"),
    ENDORSEMENTS: ("CRASH_ID",),
    RESTRICTIONS: ("CRASH_ID",),
}

_LONG_COLUMNS = {"CRASH_ID"}
_INT_COLUMNS = {"UNIT_NBR", "PRSN_NBR", *COUNT_COLUMNS}


def declared_type(column: str) -> T.DataType:
    """The type a column is read as: ids and counts are numbers, all else text."""
    if column in _LONG_COLUMNS:
        return T.LongType()
    if column in _INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


def declared_schema(table: str) -> T.StructType:
    """The full declared layout of one extract, in column order."""
    return T.StructType([T.StructField(c, declared_type(c), True) for c in TABLE_COLUMNS[table]])


# Licence types that count as a valid driving licence.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Placeholder labels excluded per column, case- and space-sensitive.
MAKE_SENTINELS = ("NA", "UNKNOWN")
LICENCE_STATE_SENTINELS = ("NA", "Unknown", "Other")
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")
DAMAGE_SCALE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")
VEHICLE_CODE_SENTINELS = ("NA",)

# Every placeholder label seen across the extracts (the two OTHER forms differ in spacing).
PLACEHOLDER_LABELS = (
    "NA",
    "UNKNOWN",
    "Unknown",
    "Other",
    "NOT REPORTED",
    "INVALID VALUE",
    "NO DAMAGE",
    "NOT APPLICABLE",
    "OTHER (EXPLAIN IN NARRATIVE)",
    "OTHER  (EXPLAIN IN NARRATIVE)",
)

# A person is a driver when the person type contains this text.
DRIVER_MARKER = "DRIVER"
