import pytest

from statline.session import build_session
from tests.made_up import Tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Skip checksum files, since the tests write thousands of tiny files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Fix the young generation size: small jobs run more consistently without heap growth.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Fail on codegen compile errors instead of falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Use a large, half-hour UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("statline tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def tables(spark, tmp_path):
    """A data directory whose tables are empty until the test adds rows."""
    return Tables(spark, tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
