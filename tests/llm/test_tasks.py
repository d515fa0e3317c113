"""Tests that Python tasks receive all rows in size-limited batches."""

from pyspark.sql import functions as F

from covermill.llm.tasks import BATCH_BYTES, rebatch_by_group, map_batches

ROW_BYTES = 50_000


def make_wide_rows(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).select(
        (F.col("id") / 150).cast("long").alias("key"),
        F.lpad("id", ROW_BYTES, "x").alias("text"),
    )


def get_batch_sizes(df):
    def count_batch_rows(batches):
        for batch in batches:
            yield [[batch.num_rows]]

    return [row.n for row in map_batches(df, count_batch_rows, "n long").collect()]


def test_long_text_batches_respect_byte_limit(spark):
    sizes = get_batch_sizes(make_wide_rows(spark.newSession(), 400))
    assert sum(sizes) == 400
    assert max(sizes) * ROW_BYTES <= BATCH_BYTES + ROW_BYTES


def test_respects_session_max_bytes_per_batch(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert get_batch_sizes(make_wide_rows(session, 400)) == [400]


def test_reassembles_groups_spanning_multiple_batches(spark):
    def count_group_rows(batches):
        for _, bounds in rebatch_by_group(batches, ["key"]):
            yield [bounds[1:] - bounds[:-1]]

    group_sizes = map_batches(
        make_wide_rows(spark, 400), count_group_rows, "n long"
    ).collect()
    assert [row.n for row in group_sizes] == [150, 150, 100]
