"""Tests for the Spark session batch size settings used by the corpus operators."""

from loamstar.llm.frames import limit_batch_sizes

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_limits_reader_batch_size_unless_explicitly_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(READER_BATCH_SIZE_KEY, 2048)
    for session in (default_session, tuned_session):
        limit_batch_sizes(session)
    assert (
        default_session.conf.get(READER_BATCH_SIZE_KEY),
        tuned_session.conf.get(READER_BATCH_SIZE_KEY),
    ) == ("128", "2048")
