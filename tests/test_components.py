from crashlens.operators.components import connected_components, linked_components


def test_long_chain_and_common_key(spark):
    chain = [(i, f"link{i}") for i in range(1000)] + [(i + 1, f"link{i}") for i in range(999)]
    shared = [(i, "common") for i in range(5000, 8000)]
    edges = spark.createDataFrame(chain + shared + [(9000, "alone"), (9001, None)], "record long, key string")
    found = {row["record"]: row["component"] for row in connected_components(spark, edges).collect()}
    assert found == {i: 0 for i in range(1000)} | {i: 5000 for i in range(5000, 8000)} | {9000: 9000}


def test_no_links(spark):
    assert linked_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
