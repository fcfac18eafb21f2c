import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Use an isolated session, since the corpus operators modify its configuration."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
