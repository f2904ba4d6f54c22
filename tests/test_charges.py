"""Charge cleaning and offence kinds against a plain Python version."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from crashlens import jobs
from crashlens.functions.columns import normal_form
from crashlens.plans import charges as C
from tests.micro import micro_tables


def test_normalized_charge_counts(spark, folder):
    texts = [r["CHARGE"] for r in pq.read_table(os.path.join(folder, "crash_charges.parquet"), columns=["CHARGE"]).to_pylist()]
    want = defaultdict(lambda: [0, set(), 0, 0])
    for t in texts:
        if t is None:
            continue
        n = normal_form(t)
        w = want[n]
        w[0] += 1
        w[1].add(t)
        w[2] += "SPEED" in t
        w[3] += "SPEED" in n
    want = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in want.items()}
    got = {r.charge_normal: (r.charge_rows, r.raw_variants, r.speed_as_coded, r.speed_normalized) for r in jobs.normalized_charge_counts(spark, folder).collect()}
    assert got == want
    assert all(v[2] <= v[3] for v in got.values())


def test_offence_kinds(spark):
    # Made-up charges, one per kind, with Spanish wording and odd case.
    rows = [
        (1, "Speeding 67/55"), (1, "EXCESO DE VELOCIDAD"), (2, "dwi"), (2, "OPEN CONTAINER"),
        (3, "NO DRIVERS LICENSE"), (3, "SIN LICENCIA DE CONDUCIR"), (4, "NO INSURANCE"),
        (4, "FAILED TO MAINTAIN FINANCIAL RESPONSIBILITY"), (5, "RAN RED LIGHT"), (5, None),
    ]
    df = spark.createDataFrame(rows, "CRASH_ID long, CHARGE string")
    kinds = {r.CHARGE: r.offence_kind for r in C.classified_charges(df).collect()}
    assert kinds == {
        "Speeding 67/55": "speeding", "EXCESO DE VELOCIDAD": "speeding", "dwi": "alcohol", "OPEN CONTAINER": "alcohol",
        "NO DRIVERS LICENSE": "licence", "SIN LICENCIA DE CONDUCIR": "licence", "NO INSURANCE": "insurance",
        "FAILED TO MAINTAIN FINANCIAL RESPONSIBILITY": "insurance", "RAN RED LIGHT": "other", None: "other",
    }
    summary = {r.offence_kind: (r.charge_rows, r.crashes) for r in C.speeding_offence_classification(df).collect()}
    assert summary == {"speeding": (2, 1), "alcohol": (2, 1), "licence": (2, 1), "insurance": (2, 1), "other": (2, 1)}


def test_speeding_makes_cleaned(spark):
    t = micro_tables(spark)
    got = [tuple(r) for r in C.speeding_makes_cleaned(t.charges, t.persons, t.units).collect()]
    # The lower-case charge of crash 5 now counts, so AUDI joins; it ties with NA and sorts first.
    assert got == [("FORD", 6), ("HONDA", 6), ("AUDI", 1), ("NA", 1)]
