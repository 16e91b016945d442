import pytest

from optiledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (id, text, source) tuples."""
    def build(rows, extra=""):
        full = [(i, t, "en", s, None if t is None else len(t), *([0] * extra.count(","))) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENT + extra)
    return build
