import pytest

from loanbook.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture
def as_if_large(configure, many_partitions):
    """Force the query plans of a large corpus: multiple partitions and no broadcast joins."""
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
