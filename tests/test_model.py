"""The fatality model: trained without held-out crashes, stored, and better than chance."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crashlens.plans import model as M
from crashlens.sources.tables import load_folder
from tests.conftest import data_root


def auc(labels, scores):
    ranked = sorted(zip(scores, labels))
    # Average ranks over ties (Mann-Whitney form of the area under the ROC curve).
    ranks = {}
    i = 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(ranked) if y == 1]
    n1, n0 = len(pos), len(ranked) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_fatality_classifier(spark):
    t = load_folder(spark, os.path.join(data_root(), "sf0.01"))
    examples = M.person_examples(t.persons, t.units)
    assert M.training_examples(examples).where(F.col("CRASH_ID") % 5 == 0).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    scored = M.fatality_classifier(t.persons, t.units, path)
    PipelineModel.load(path)
    held = examples.where(F.col("CRASH_ID") % 5 == 0).select(*M.PERSON_KEY, "killed")
    rows = scored.join(held, M.PERSON_KEY, "right").collect()
    assert len(rows) == held.count() == scored.count()
    assert all(r.killed_probability is not None and 0 <= r.killed_probability <= 1 for r in rows)
    assert auc([int(r.killed) for r in rows], [r.killed_probability for r in rows]) >= 0.65
