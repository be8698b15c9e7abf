import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce shuffle partitions: the operators run many short jobs, and the test data is too small for more tasks."""
    configure({"spark.sql.shuffle.partitions": "3"})
