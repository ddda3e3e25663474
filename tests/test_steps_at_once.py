"""Independent steps run side by side, and none is left behind by an error."""

from threading import Barrier

import pytest

from conftest import make_tables
from tavola.sources.io import read_written
from tavola.sources.storage import at_once, scratch_path, write_version


def test_steps_meet_and_give_their_results_in_order(spark):
    meet = Barrier(3, timeout=30)  # passed only if all three run at the same time

    def step(n):
        meet.wait()
        return spark.range(n).count()

    assert at_once(spark, *[lambda n=n: step(n) for n in (3, 1, 2)]) == [3, 1, 2]


def test_tables_of_a_version_are_written_side_by_side(spark):
    """Each write waits for the other one to begin."""
    meet = Barrier(2, timeout=30)

    class Table:
        def __init__(self, rows):
            self.rows = rows

        @property
        def write(self):
            return self

        def mode(self, mode):
            self.how = mode
            return self

        def parquet(self, path):
            meet.wait()
            self.rows.write.mode(self.how).parquet(path)

    t, target = make_tables(spark), scratch_path(spark, "test")
    write_version(spark, target, {n: Table(t.get(n)) for n in ("customers", "categories")})
    back = read_written(spark, target)
    assert all(back.get(n).count() == t.get(n).count() for n in ("customers", "categories"))


def test_failed_write_commits_nothing(spark):
    target = scratch_path(spark, "test")
    broken = spark.range(1).selectExpr("raise_error('made up for the test') as x").selectExpr(
        "cast(x as string) as x")
    with pytest.raises(Exception, match="made up for the test"):
        write_version(spark, target, {"good": spark.range(3), "broken": broken})
    with pytest.raises(FileNotFoundError):
        read_written(spark, target)
