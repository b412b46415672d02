"""Tables replaced as a whole: a stop at any point leaves one complete table."""

import pytest
from pyspark.sql import functions as F

from aerotrail.plans import activity, passengers
from aerotrail.sources.versions import current_version, read_current, replace_table
from tests import support
from tests.helpers import log
from tests.test_passengers import feed


def test_a_write_that_stops_leaves_the_table_before_it(spark, tmp_path):
    table = str(tmp_path / "numbers")
    assert current_version(spark, table) is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, table)
    replace_table(spark.range(10), table)
    stops = F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(read_current(spark, table).repartition(5).select(stops.alias("id")), table)
    assert sorted(r["id"] for r in read_current(spark, table).collect()) == list(range(10))
    (tmp_path / "numbers" / "v000077" / "_temporary").mkdir(parents=True)  # a job that was killed
    assert read_current(spark, table).count() == 10
    doubled = replace_table(read_current(spark, table).select((F.col("id") * 2).alias("id")), table)
    assert current_version(spark, table).endswith("v000078") and doubled.agg(F.sum("id")).first()[0] == 90


def test_erasing_twice_changes_nothing_and_keeps_traffic(spark, tmp_path):
    flights = log(spark, [(2, 1, "FR", "UK", "2022-01-01", 1), (2, 1, "FR", "UK", "2022-01-01", 1), (1, 2, "FR", "UK", "2022-02-01", 2),
                          (None, 3, "FR", "UK", "2022-03-01", 3), (9, 4, "FR", "UK", None, 4)])
    changes = feed(spark).where("update_id != 5")  # so that passenger 2 was last deleted
    table = str(tmp_path / "log")
    once = passengers.write_erased_log(flights, changes, table)
    assert sorted((r["passengerId"] or 0, r["seq"]) for r in once.collect()) == [(0, 1), (0, 1), (0, 3), (1, 2), (9, 4)]
    twice = passengers.write_erased_log(read_current(spark, table), changes, table)
    assert support.spark_rows(once) == support.spark_rows(twice) and once.columns == flights.columns
    assert activity.flights_per_month(flights).collect() == activity.flights_per_month(twice).collect()
