"""Test salted lookup joins against regular joins."""

import pytest
from pyspark.sql import functions as F

from riskweave.execution import create_single_partition_df
from riskweave.llm.corpus import materialize
from riskweave.llm.joins import lookup_join, replicate_rows
from tests.support import assert_same_rows


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_spreads_hot_key_across_partitions_without_losing_rows(spark, how):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 2 = 0, -1, nullif(id, 1)) AS key", "id"
    )
    lookup_df = materialize(df.where("key < 2000").groupBy("key").count())
    joined_df = lookup_join(df, lookup_df, "key", "count", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 700


def test_row_selected_for_duplicate_key_is_independent_of_input_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c")]
    counts_df = create_single_partition_df(
        spark, [(1, 3, 2)], "key long, rows long, copies long"
    )
    forward_df, reversed_df = (
        replicate_rows(
            create_single_partition_df(spark, input_rows, "id long, text string"),
            F.col("id"),
            counts_df,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    assert (forward_df.count(), forward_df.distinct().count()) == (3, 2)
