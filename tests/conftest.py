import os
import tempfile

import duckdb
import pytest

from millrace.session import build_session, ensure_checkpoint_dir

TABLES = ["releases_flat", "product_events", "text_lines", "count_lines", "sales_records",
          "api_responses", "quality_log", "audit_rules"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("millrace-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="millrace-warehouse-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="millrace-chk-", dir="/tmp"))
    yield session


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """A folder of the project's tables, with a DuckDB connection holding them as views."""
    path = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con
