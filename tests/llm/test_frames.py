import pyarrow as pa

from matchframe.llm.frames import ARROW_BATCH_BYTES_CONF, use_small_arrow_batches


def test_long_texts_are_sent_in_small_arrow_batches(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    use_small_arrow_batches(session)
    texts_df = session.range(0, 20, 1, 1).selectExpr(
        "rpad(string(id), 1 << 20, 'x') AS text"
    )
    batch_sizes = [
        row.rows for row in texts_df.mapInArrow(count_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    use_small_arrow_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"
