from pyspark.sql import functions as F

from everwas.llm.frames import lookup_sorted
from tests.building import create_df


def test_lookup_sorted_returns_last_match_across_array_sizes(spark):
    arrays = [
        ([2 * (index * 2 // 3) for index in range(size)], list(range(size)))
        for size in range(19)
    ]
    cases = [
        (keys, values, lookup_key)
        for keys, values in arrays
        for lookup_key in (None, *range(-1, 26))
    ]
    cases_df = create_df(spark, cases, "keys array<int>, places array<int>, wanted int")
    actual_rows = cases_df.withColumn(
        "found", lookup_sorted(F.col("keys"), F.col("places"), F.col("wanted"))
    ).collect()
    assert len(actual_rows) == len(cases)
    for keys, values, lookup_key, value in actual_rows:
        assert value == dict(zip(keys, values)).get(lookup_key)
