from crashlens import schemas as S
from crashlens.plans import reports as R
from crashlens.streaming import refresh


def test_tables_land_one_by_one(spark, small_folder, tmp_path):
    folders = {table: str(tmp_path / "landing" / table) for table in S.TABLE_NAMES}
    for folder in folders.values():
        (tmp_path / "landing" / folder.rsplit("/", 1)[1]).mkdir(parents=True)
    spark.read.parquet(f"{small_folder}/{S.UNITS}.parquet").write.parquet(f"{folders[S.UNITS]}/first")
    tables = refresh.landed_tables(spark, folders | {S.UNITS: f"{folders[S.UNITS]}/first"})
    assert tables.units.count() > 0
    assert tables.persons.count() == 0
    answers = R.answer_summary(R.analysis_results(tables)).collect()
    assert {row["analysis"] for row in answers} >= {2}
