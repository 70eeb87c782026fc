from pyspark.sql import functions as F

from starmart.llm.workspace import among


def test_rows_among_numbered_ones(spark):
    rows = spark.range(0, 100_000, numPartitions=3).select("id", F.monotonically_increasing_id().alias("row"))
    for wanted in (F.col("id") % 7 == 0, F.col("id").isin(0, 1, 32_768, 33_333, 99_999), F.lit(False)):
        chosen = rows.where(wanted)
        found = among(rows, chosen.union(chosen), "row")
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in chosen.collect())
