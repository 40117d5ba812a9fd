"""Only values that have the shape of a date layout are parsed as dates."""

from pyspark.sql import functions as F

from patronscope.operators import profiling


def test_values_of_other_shapes_reach_no_date_parser(spark):
    policy = "spark.sql.legacy.timeParserPolicy"
    before = spark.conf.get(policy)
    spark.conf.set(policy, "EXCEPTION")  # any attempt to parse the second value is an error under this policy
    try:
        values = spark.createDataFrame([("2020-01-05",), ("2020-1-5",), ("Ann Smith",), ("05/01/2020",), ("2020-01-05t10:11:12",)], "v string")
        found = [r[0] for r in values.select(F.coalesce(profiling._date_match(F.col("v")), F.lit(False))).collect()]
    finally:
        spark.conf.set(policy, before)
    assert found == [True, False, False, True, True]
