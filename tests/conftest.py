import os
import tempfile

import duckdb
import pytest

from eventide.session import local_session

TABLES = ["txn_events", "topic_messages", "balance_records", "account_profiles", "rule_updates", "line_feed",
          "products", "product_polls", "events", "documents"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="eventide-tests", checkpoint_dir=tempfile.mkdtemp(prefix="eventide-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con
