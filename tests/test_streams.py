"""Streaming jobs over files that land in two rounds, with a restart between rounds."""

import tempfile
from collections import Counter

import pytest

from crashlens import schemas as S
from crashlens.plans import analyses as A
from crashlens.plans import reports as R
from crashlens.plans import rollups as U
from crashlens.sources.tables import CrashTables
from crashlens.streaming import jobs as J
from crashlens.streaming import refresh
from crashlens.streaming.changes import added_up, change_writer, latest_rows
from tests.micro import CHARGES, DAMAGES, PERSONS, UNITS, frame, micro_tables


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(df, folder, i):
    df.write.mode("overwrite").parquet(f"{folder}/part_{i}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def micro(spark):
    return {
        S.UNITS: frame(spark, UNITS, S.UNITS),
        S.PERSONS: frame(spark, PERSONS, S.PERSONS),
        S.CHARGES: frame(spark, CHARGES, S.CHARGES),
        S.DAMAGES: frame(spark, DAMAGES, S.DAMAGES),
    }


def _two_rounds(spark, frames, start, split=lambda df: (df.where("CRASH_ID % 2 = 1"), df.where("CRASH_ID % 2 = 0"))):
    """Land each table's first part, run to completion, land the rest, restart and run again."""
    roots = {name: _scratch() for name in frames}
    firsts, seconds = {}, {}
    for name, df in frames.items():
        firsts[name], seconds[name] = split(df)
    for i, part in enumerate((firsts, seconds)):
        for name, df in part.items():
            _land(df, roots[name], i)
        streams = {name: J.table_stream(spark, f"{root}/part_*", name, max_files_per_trigger=1) for name, root in roots.items()}
        start(streams).awaitTermination()


def test_late_rows_update_old_crashes(spark, micro):
    persons = micro[S.PERSONS]
    out, ck = _scratch(), _scratch()
    # The second round re-reports a male death of crash 2, which then passes "> 2".
    late = persons.where("CRASH_ID = 2 AND UNIT_NBR = 1 AND PRSN_NBR = 1")

    def split(df):
        return df, late

    _two_rounds(spark, {S.PERSONS: persons}, lambda s: J.male_fatality_crashes_stream(s[S.PERSONS], out, ck), split)
    got = _rows(J.male_fatality_crashes_current(spark, out))
    assert got == _rows(A.male_fatality_crashes(persons.unionByName(late)))
    assert got == Counter({(1, 3): 1, (2, 3): 1})


def test_dedup_across_rounds(spark, micro):
    persons = micro[S.PERSONS]
    out, ck = _scratch(), _scratch()
    changed = persons.where("CRASH_ID = 3").withColumn("PRSN_INJRY_SEV_ID", persons["PRSN_INJRY_SEV_ID"].substr(1, 3))

    def rounds(df):
        return df.unionByName(df.where("CRASH_ID = 1")), df.unionByName(changed)

    _two_rounds(spark, {S.PERSONS: persons}, lambda s: J.persons_dedup_stream(s[S.PERSONS], out, ck), rounds)
    got = _rows(spark.read.parquet(out))
    assert got == _rows(persons.unionByName(changed).distinct())
    assert all(n == 1 for n in got.values())


def test_two_streams_in_any_order(spark, micro):
    out, ck = _scratch(), _scratch()
    # Persons land in the first round, units only in the second.
    frames = {S.UNITS: micro[S.UNITS], S.PERSONS: micro[S.PERSONS]}
    order = {S.UNITS: lambda df: (df.limit(0), df), S.PERSONS: lambda df: (df, df.limit(0))}
    roots = {name: _scratch() for name in frames}
    for i in range(2):
        for name, df in frames.items():
            _land(order[name](df)[i], roots[name], i)
        streams = [J.table_stream(spark, f"{roots[n]}/part_*", n) for n in (S.UNITS, S.PERSONS)]
        J.alcohol_zip_codes_stream(*streams, out, ck).awaitTermination()
    assert _rows(J.alcohol_zip_codes_current(spark, out)) == _rows(A.alcohol_zip_codes(frames[S.UNITS], frames[S.PERSONS]))


def test_casualty_makes_and_states(spark, micro):
    units, persons = micro[S.UNITS], micro[S.PERSONS]
    out, ck, out2, ck2 = _scratch(), _scratch(), _scratch(), _scratch()
    _two_rounds(spark, {S.UNITS: units}, lambda s: J.casualty_makes_stream(s[S.UNITS], out, ck))
    assert _rows(J.casualty_makes_current(spark, out)) == _rows(A.casualty_makes(units))
    _two_rounds(spark, {S.PERSONS: persons}, lambda s: J.non_female_states_stream(s[S.PERSONS], out2, ck2))
    assert _rows(J.non_female_states_current(spark, out2)) == _rows(A.non_female_states(persons))


def test_rollup_and_two_wheelers(spark, micro):
    out, ck = _scratch(), _scratch()
    _two_rounds(
        spark,
        micro,
        lambda s: J.crash_rollup_stream(s[S.UNITS], s[S.PERSONS], s[S.CHARGES], s[S.DAMAGES], out, ck),
    )
    want = U.crash_rollup(micro[S.UNITS], micro[S.PERSONS], micro[S.CHARGES], micro[S.DAMAGES])
    assert _rows(J.crash_rollup_current(spark, out)) == _rows(want)
    out2, ck2 = _scratch(), _scratch()
    _two_rounds(spark, {S.UNITS: micro[S.UNITS]}, lambda s: J.two_wheelers_stream(s[S.UNITS], out2, ck2))
    assert _rows(spark.read.parquet(out2)) == _rows(A.two_wheelers(micro[S.UNITS]))


def test_restart_without_new_files_changes_nothing(spark, micro):
    charges = micro[S.CHARGES]
    root, out, ck = _scratch(), _scratch(), _scratch()
    _land(charges, root, 0)
    for _ in range(2):
        J.speed_charges_stream(J.table_stream(spark, f"{root}/part_*", S.CHARGES), out, ck).awaitTermination()
    got = _rows(J.speed_charges_current(spark, out))
    assert got == _rows(U.crash_charge_summary(charges))


def test_report_refresh_rewrites_what_changed(spark, micro):
    tables = micro_tables(spark).by_name()
    roots = {name: _scratch() for name in tables}
    folders = {name: f"{root}/part_*" for name, root in roots.items()}
    out, ck = _scratch(), _scratch()
    charges = tables[S.CHARGES]
    # First round: everything but crash 5's charge; second round: only that charge lands.
    for i, part in enumerate(({**tables, S.CHARGES: charges.where("CRASH_ID <> 5")}, {S.CHARGES: charges.where("CRASH_ID = 5")})):
        for name, df in part.items():
            _land(df, roots[name], i)
        refresh.report_refresh_stream(spark, folders, out, ck).awaitTermination()
    got = _rows(refresh.report_answers(spark, folders, out))
    assert got == _rows(R.answer_summary(R.analysis_results(micro_tables(spark))))


def test_report_refresh_holds_no_rows_in_memory(spark, monkeypatch):
    tables, plans, add_rows = micro_tables(spark).by_name(), [], refresh.add_rows

    def noted(session, state, batch_id, new):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in new.values())
        return add_rows(session, state, batch_id, new)

    monkeypatch.setattr(refresh, "add_rows", noted)
    roots = {name: _scratch() for name in tables}
    for name, df in tables.items():
        _land(df, roots[name], 0)
    refresh.report_refresh_stream(spark, {name: f"{root}/part_*" for name, root in roots.items()}, _scratch(), _scratch()).awaitTermination()
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)


def test_totals_grow_by_what_each_part_adds(spark):
    tables, state = micro_tables(spark).by_name(), _scratch()
    parts = [("CRASH_ID % 3 = 0", "CRASH_ID % 3 <> 0"), ("CRASH_ID % 3 <> 0", "CRASH_ID % 2 = 0"), ("false", "CRASH_ID % 2 = 1 AND CRASH_ID % 3 = 0")]
    so_far = {name: df.limit(0) for name, df in tables.items()}
    for batch_id, (of_units, of_others) in enumerate([*parts, parts[-1]]):
        new = {name: df.where(of_units if name == S.UNITS else of_others) for name, df in tables.items()}
        results = refresh.add_rows(spark, state, min(batch_id, 2), new)  # the last batch runs twice
        if batch_id < 3:
            so_far = {name: df.union(new[name]) for name, df in so_far.items()}
        expected = R.analysis_results(CrashTables(so_far))
        for n, result in results.items():
            assert _rows(result) == _rows(expected[n]), (batch_id, n)


def test_change_log_reads_only_its_newest_span(spark):
    path, span, n_keys = _scratch(), 3, 5
    write, latest, opened = change_writer(path, ["key"], span), {}, []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 7):  # batches 3 and 7 are repeated, as after a failure
        changed = {key: 100 * batch_id + key for key in range(n_keys) if (key + batch_id) % 4 == 0} | ({None: batch_id} if batch_id == 1 else {})
        write(spark.createDataFrame(list(changed.items()), "key long, value long"), batch_id)
        latest |= changed
        opened.append((latest_rows(spark, path, ["key"]), dict(latest)))
    for rows, expected in opened:  # read after later batches have arrived
        assert {row.key: row.value for row in rows.collect()} == expected
    assert {file.split("/")[-2] for file in opened[-1][0].inputFiles()} == {"span=2"}
    assert latest_rows(spark, _scratch(), ["key"], "key long, value long").count() == 0


def test_changes_that_add_up(spark):
    path, total, flagged = _scratch(), Counter(), set()
    write = change_writer(path, ["key"], 3, added_up)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):  # batches 3 and 6 are repeated, as after a failure
        added = {key: batch_id + key for key in (None, 1, 2) if key and (key + batch_id) % 3} or {1: 7}
        write(spark.createDataFrame([(key, n, n == 4) for key, n in added.items()], "key long, n long, flag boolean"), batch_id)
        if (batch_id, total["batches"]) not in ((3, 4), (6, 7)):
            total.update(added | {"batches": 1})
            flagged |= {key for key, n in added.items() if n == 4}
        rows = latest_rows(spark, path, ["key"], combined=added_up).collect()
        assert {row.key: (row.n, row.flag) for row in rows} == {key: (n, key in flagged) for key, n in total.items() if key != "batches"}


@pytest.mark.parametrize(
    "start, tables",
    [
        (J.persons_dedup_stream, [S.PERSONS]),
        (J.speed_charges_stream, [S.CHARGES]),
        (J.alcohol_zip_codes_stream, [S.UNITS, S.PERSONS]),
        (J.crash_rollup_stream, [S.UNITS, S.PERSONS, S.CHARGES, S.DAMAGES]),
    ],
)
def test_rows_and_keys_seen_are_not_held_in_memory(spark, micro, start, tables):
    roots = {name: _scratch() for name in tables}
    for name, root in roots.items():
        _land(micro[name], root, 0)
    query = start(*[J.table_stream(spark, f"{root}/part_*", name) for name, root in roots.items()], _scratch(), _scratch())
    query.awaitTermination()
    assert query.recentProgress and not any(progress.stateOperators for progress in query.recentProgress)


def test_dedup_when_a_batch_was_partly_stored(spark, micro):
    persons, root, out = micro[S.PERSONS].select(*S.PERSONS_COLUMNS), _scratch(), _scratch()
    persons.where("CRASH_ID = 1").distinct().write.mode("append").parquet(out)
    _land(persons, root, 0)
    J.persons_dedup_stream(J.table_stream(spark, f"{root}/part_*", S.PERSONS), out, _scratch()).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(persons.distinct())
