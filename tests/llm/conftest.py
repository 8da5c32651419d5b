import pytest

from forecourt import settings
from forecourt.llm.blocks import BLOCK_BYTES_CONF
from forecourt.session import configured


@pytest.fixture(autouse=True)
def small_units(spark):
    """Lower thresholds so small inputs exercise multiple blocks, hot keys and shuffle joins."""
    conf = {
        BLOCK_BYTES_CONF: "20000",
        settings.HOT_KEY_MIN_ROWS: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield
