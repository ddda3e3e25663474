import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession, types as T

from tavola import schema as S
from tavola.sources.tables import from_frames


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("tavola-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "6g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None)
            or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tavola-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


STAMP = ts("2025-12-01T10:00:00")


def _nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def make_tables(spark, **rows):
    """A bundle of the ten tables; tables not given are empty. Every column accepts
    nulls so that rows breaking the declared checks can be built."""
    frames = {n: spark.createDataFrame(rows.get(n, []), _nullable(S.SCHEMAS[n]))
              for n in S.ALL_TABLES}
    return from_frames(spark, **frames)


def request(seq, method, path, body, issued=None):
    return (seq, issued or ts("2026-01-02T12:00:00"), method, path, body)
