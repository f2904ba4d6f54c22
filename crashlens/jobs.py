"""Ready-made jobs over a folder of extracts.

Each function takes a session and the folder holding the six extracts as
``<folder>/<table>.parquet`` and returns its result as a DataFrame.  Jobs
that store output (reports, copies, models) write below the session's
shared folder (see ``crashlens.session.shared_folder``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import charges as C
from crashlens.plans import estimates as E
from crashlens.plans import factors as F
from crashlens.plans import model as M
from crashlens.plans import privacy as P
from crashlens.plans import quality as Q
from crashlens.plans import reports as R
from crashlens.plans import rollups as U
from crashlens.plans import times as T
from crashlens.plans import totals
from crashlens.plans import variants as V
from crashlens.plans import vehicles as W
from crashlens.session import shared_folder
from crashlens.sources.tables import CrashTables, load_folder, table_path, table_row_counts


def _tables(spark: SparkSession, folder: str) -> CrashTables:
    return load_folder(spark, folder)


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def load_crash_tables(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(_tables(spark, folder))


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatality_crashes(_tables(spark, folder).persons)


def two_wheelers(spark: SparkSession, folder: str) -> DataFrame:
    return A.two_wheelers(_tables(spark, folder).units)


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.fatal_no_airbag_makes(t.units, t.persons)


def licensed_hit_and_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.licensed_hit_and_run(t.units, t.persons)


def non_female_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.non_female_states(_tables(spark, folder).persons)


def casualty_makes(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualty_makes(_tables(spark, folder).units)


def body_style_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.body_style_ethnicity(t.units, t.persons)


def alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.alcohol_zip_codes(t.units, t.persons)


def insured_heavy_damage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.insured_heavy_damage(t.damages, t.units)


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.speeding_makes(t.charges, t.persons, t.units)


def fatal_no_airbag_makes_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.fatal_no_airbag_makes_as_asked(t.units, t.persons)


def licensed_hit_and_run_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.licensed_hit_and_run_as_asked(t.units, t.persons)


def non_female_states_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    return V.non_female_states_as_asked(_tables(spark, folder).persons)


def body_style_ethnicity_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.body_style_ethnicity_as_asked(t.units, t.persons)


def alcohol_zip_codes_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.alcohol_zip_codes_as_asked(t.units, t.persons)


def insured_heavy_damage_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.insured_heavy_damage_as_asked(t.units, t.damages)


def speeding_makes_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.speeding_makes_as_asked(t.charges, t.persons, t.units)


def answer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten short answers, from totals that take one scan of each extract."""
    return totals.answer_summary(spark, _tables(spark, folder))


def variant_answer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.variant_answer_summary(_tables(spark, folder))


def crash_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole report job, storing ten result folders below the shared folder."""
    return R.run_reports(spark, _tables(spark, folder), output_folder(spark, "reports"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.table_profile(_tables(spark, folder))


def sentinel_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sentinel_value_counts(_tables(spark, folder))


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_rows(_tables(spark, folder))


def unit_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unit_key_conflicts(_tables(spark, folder).units)


def person_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.person_key_conflicts(_tables(spark, folder).persons)


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_child_rows(_tables(spark, folder))


def damage_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return Q.damage_level_distribution(_tables(spark, folder).units)


def deduplicated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated copies of the six extracts below the shared folder."""
    return Q.deduplicated_tables(spark, _tables(spark, folder), output_folder(spark, "deduplicated"))


def csv_extract_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six extracts as CSV below the shared folder and read them back."""
    return Q.csv_extract_roundtrip(spark, _tables(spark, folder), output_folder(spark, "csv_extracts"))


def crash_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.crash_rollup(t.units, t.persons, t.charges, t.damages)


def unit_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.unit_drivers(t.units, t.persons)


def injury_severity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.injury_severity_by_body_style(t.units, t.persons)


def crash_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.crash_size_distribution(t.units, t.persons)


def unit_person_count_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.unit_person_count_check(t.units, t.persons)


def casualty_make_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return U.casualty_make_ranking(_tables(spark, folder).units)


def top_makes_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return U.top_makes_per_body_style(_tables(spark, folder).units)


def frequent_unit_states(spark: SparkSession, folder: str) -> DataFrame:
    return U.frequent_unit_states(_tables(spark, folder).units)


def frequent_unit_colours(spark: SparkSession, folder: str) -> DataFrame:
    return U.frequent_unit_colours(_tables(spark, folder).units)


def speeding_charges_by_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.speeding_charges_by_licence_state(t.charges, t.persons)


def contributing_factor_counts(spark: SparkSession, folder: str) -> DataFrame:
    return U.contributing_factor_counts(_tables(spark, folder).units)


def hit_and_run_by_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    return U.hit_and_run_by_vehicle_state(_tables(spark, folder).units)


def killed_by_restraint(spark: SparkSession, folder: str) -> DataFrame:
    return U.killed_by_restraint(_tables(spark, folder).persons)


def licence_codes_by_class(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.licence_codes_by_class(t.persons, t.endorsements, t.restrictions)


def normalized_charge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalized_charge_counts(_tables(spark, folder).charges)


def speeding_offence_classification(spark: SparkSession, folder: str) -> DataFrame:
    return C.speeding_offence_classification(_tables(spark, folder).charges)


def approx_distinct_crashes_by_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_distinct_crashes_by_licence_state(_tables(spark, folder).persons)


def approx_distinct_vehicles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_distinct_vehicles_by_make(_tables(spark, folder).units)


def approx_frequent_makes(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_frequent_makes(_tables(spark, folder).units)


def approx_age_quartiles_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_age_quartiles_by_severity(_tables(spark, folder).persons)


def shared_vehicle_crash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return W.shared_vehicle_crash_groups(spark, _tables(spark, folder).units)


def vehicle_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return W.vehicle_entity_resolution(spark, _tables(spark, folder).units)


def fatality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the fatality model, store it below the shared folder, score held-out persons."""
    t = _tables(spark, folder)
    return M.fatality_classifier(t.persons, t.units, output_folder(spark, "fatality_model"))


def speeding_makes_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return C.speeding_makes_cleaned(t.charges, t.persons, t.units)


def casualty_rate_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return U.casualty_rate_by_make(_tables(spark, folder).units)


def state_offence_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.state_offence_ranking(t.charges, t.units)


def _other_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table beside the six extracts, read as it is stored."""
    return spark.read.parquet(table_path(folder, name))


def crash_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return T.crash_time_profile(_other_table(spark, folder, "crash_times"), t.persons, t.units)


def crash_surge_days(spark: SparkSession, folder: str) -> DataFrame:
    return T.crash_surge_days(_other_table(spark, folder, "crash_times"))


def repeat_vehicle_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return T.repeat_vehicle_crashes(_tables(spark, folder).units, _other_table(spark, folder, "crash_times"))


def contributing_factor_rules(spark: SparkSession, folder: str) -> DataFrame:
    return F.contributing_factor_rules(spark, _tables(spark, folder).units)


def deidentified_persons(spark: SparkSession, folder: str) -> DataFrame:
    return P.deidentified_persons(_tables(spark, folder).persons)


def vin_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return W.vin_attribute_conflicts(_tables(spark, folder).units)


def vehicle_resolution_quality(spark: SparkSession, folder: str) -> DataFrame:
    return W.vehicle_resolution_quality(spark, _other_table(spark, folder, "reviewed_units"), _other_table(spark, folder, "reviewed_pairs"))
