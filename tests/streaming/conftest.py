import pytest


class StreamFeeder:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, frame, source_dir, schema):
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))
        self._frame = frame
        self._folder = source_dir
        self._schema = schema

    def deliver(self, *rows):
        self._frame(self._schema, rows).coalesce(1).write.parquet(
            str(self._folder), mode="append"
        )


@pytest.fixture
def new_feed(spark, frame, tmp_path_factory, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return lambda schema: StreamFeeder(
        spark, frame, tmp_path_factory.mktemp("feed"), schema
    )
