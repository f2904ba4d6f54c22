"""The report job writes ten result folders, replaces them on rerun, and answers from them."""

import os
import tempfile

from crashlens.__main__ import main
from crashlens.plans import reports as R
from crashlens.sources.tables import load_folder


def test_report_run_and_rerun(spark, small_folder):
    tables = load_folder(spark, small_folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(R.run_reports(spark, tables, root).collect())
    assert sorted(os.listdir(root)) == sorted(str(n) for n in range(1, 11))
    counts = {n: spark.read.option("header", True).csv(f"{root}/{n}").count() for n in range(1, 11)}
    again = sorted(R.run_reports(spark, tables, root).collect())
    assert first == again
    assert counts == {n: spark.read.option("header", True).csv(f"{root}/{n}").count() for n in range(1, 11)}
    assert first == sorted(R.answer_summary(R.analysis_results(tables)).collect())


def test_ranked_results_written_in_rank_order(spark, small_folder):
    tables = load_folder(spark, small_folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    R.run_reports(spark, tables, root)
    ranking = spark.read.option("header", True).schema("DRVR_LIC_STATE_ID string, count long").csv(f"{root}/5").collect()
    keys = [(-r["count"], r.DRVR_LIC_STATE_ID) for r in ranking]
    assert keys == sorted(keys)
    parts = [p for p in os.listdir(f"{root}/5") if p.startswith("part-")]
    assert len(parts) == 1


def test_command_line(spark, small_folder, capsys):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["--extracts", small_folder, "--output", root]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert printed[0].startswith("1.1\t")
    assert sorted(os.listdir(root)) == sorted(str(n) for n in range(1, 11))
