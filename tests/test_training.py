"""Tests for partitioning training data."""

from pyspark.sql.functions import spark_partition_id

from tallyfit.models.training import repartition_for_training
from tallyfit.runtime import count_cores


def test_partition_size_stays_bounded_for_wide_training_sets(spark):
    for n_rows in (600_000, 1_800_000):
        train_df = repartition_for_training(
            spark.range(n_rows, numPartitions=count_cores(spark)), width=1000
        )
        partition_sizes = [
            row["count"]
            for row in train_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 35_000
