import pytest

from daybook.llm.frames import BROADCAST_BYTES_CONF


@pytest.fixture
def without_broadcasts(spark, as_at_scale):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_BYTES_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
