from pyspark.sql import functions as F

from creditflow.functions.columns import packed_id

UUID = "0a9d8785-a3be-4ff3-8e2e-6526a18e0649"


def test_packed_ids_are_short_and_distinct(spark):
    # Made-up ids, some of which look like a packed or misspelt UUID.
    ids = [UUID, UUID.upper(), UUID + "\n", UUID.replace("-", ""), "00000000-0000-0000-0000-000000000000", "", "\0" * 16, "é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id STRING").select("id", packed_id("id").alias("p"))
    found = rows.select("id", F.length("p").alias("n"), F.hex("p").alias("p")).collect()
    assert len({r.p for r in found}) == len(ids)
    assert [r.n for r in found if r.id in (UUID, ids[4])] == [16, 16]
