"""A five-crash data set built by hand, each row chosen to separate one behaviour.

The rows are made up for the tests. An empty field is NULL; 'NA' is a literal label.
"""

import csv
import io

from crashlens import schemas as S
from crashlens.sources.tables import CrashTables, conform

UNITS = """CRASH_ID,UNIT_NBR,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_HNR_FL,VEH_LIC_STATE_ID,VEH_COLOR_ID,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,TOT_INJRY_CNT,DEATH_CNT
1,1,FORD,PICKUP,Y,TX,BLK,UNDER INFLUENCE - ALCOHOL,,DAMAGED 5,NA,LIABILITY INSURANCE POLICY,7,2
1,2,HONDA,MOTORCYCLE,N,TX,BLU,NONE,NA,NA,DAMAGED 7 HIGHEST,PROOF OF LIABILITY INSURANCE,6,1
2,1,DODGE,VAN,Y,TX,WHI,NONE,HAD BEEN DRINKING,DAMAGED 4,NO DAMAGE,LIABILITY INSURANCE POLICY,3,2
2,2,NISSAN,POLICE MOTORCYCLE,N,NA,WHI,,NA,INVALID VALUE,NA,LIABILITY INSURANCE POLICY,4,1
3,1,TOYOTA,PICKUP,N,OK,NA,NONE,NA,DAMAGED 6,NA,LIABILITY INSURANCE POLICY,2,0
4,1,NA,OTHER  (EXPLAIN IN NARRATIVE),N,TX,BLK,NONE,NA,DAMAGED 6,NA,NA,50,0
5,1,AUDI,VAN,N,TX,SIL,NONE,NA,DAMAGED 5,NA,LIABILITY INSURANCE POLICY,,9
"""

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,1,DRIVER,MALE,WHITE,KILLED,NOT DEPLOYED,1,DRIVER LICENSE,Texas,78521
1,1,2,PASSENGER,MALE,WHITE,KILLED,NOT DEPLOYED,1,DRIVER LICENSE,Texas,78521
1,2,1,DRIVER,MALE,HISPANIC,KILLED,NA,1,COMMERCIAL DRIVER LIC.,Maine,04101
2,1,1,DRIVER,MALE,HISPANIC,KILLED,DEPLOYED,1,UNLICENSED,Texas,76010
2,1,2,PASSENGER,MALE,NA,KILLED,NOT DEPLOYED,1,NA,NA,
2,2,1,DRIVER,FEMALE,WHITE,KILLED,NA,1,DRIVER LICENSE,Texas,75067
3,1,1,DRIVER,UNKNOWN,UNKNOWN,NOT INJURED,NOT DEPLOYED,0,DRIVER LICENSE,Oklahoma,73301
4,1,1,DRIVER,,WHITE,NOT INJURED,DEPLOYED,0,DRIVER LICENSE,Texas,78753
5,1,1,DRIVER,MALE,NA,NOT INJURED,DEPLOYED,0,DRIVER LICENSE,Unknown,78666
"""

CHARGES = """CRASH_ID,CHARGE
1,FAIL TO CONTROL SPEED
1,SPEEDING
2,NO LICENSE
3,UNSAFE SPEED
4,SPEEDING
5,speeding
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
2,NONE1
4,NONE
5,"FENCE, NONE TO GATE"
"""


def _rows(text, table):
    reader = csv.DictReader(io.StringIO(text))
    types = {c: S.declared_type(c).simpleString() for c in S.TABLE_COLUMNS[table]}
    out = []
    for rec in reader:
        row = []
        for c in S.TABLE_COLUMNS[table]:
            v = rec.get(c)
            if v is None or v == "":
                row.append(None)
            elif types[c] in ("bigint", "int"):
                row.append(int(v))
            else:
                row.append(v)
        out.append(tuple(row))
    return out


def frame(spark, text, table):
    return conform(spark.createDataFrame(_rows(text, table), S.declared_schema(table)), table)


def micro_tables(spark):
    empty_endorse = spark.createDataFrame([], S.declared_schema(S.ENDORSEMENTS))
    empty_restrict = spark.createDataFrame([], S.declared_schema(S.RESTRICTIONS))
    return CrashTables(
        {
            S.UNITS: frame(spark, UNITS, S.UNITS),
            S.PERSONS: frame(spark, PERSONS, S.PERSONS),
            S.CHARGES: frame(spark, CHARGES, S.CHARGES),
            S.DAMAGES: frame(spark, DAMAGES, S.DAMAGES),
            S.ENDORSEMENTS: empty_endorse,
            S.RESTRICTIONS: empty_restrict,
        }
    )
