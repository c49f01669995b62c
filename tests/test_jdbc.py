"""The JDBC reader asks for key bounds, then reads in parallel key ranges, typed as declared."""

from __future__ import annotations

from datetime import date

from tillbook.sources.jdbc import read_jdbc


class RecordingReader:
    """Stands in for ``spark.read``: records each JDBC call and answers with local rows."""

    def __init__(self, spark):
        self.spark = spark
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        if table.startswith("(SELECT MIN"):
            return self.spark.createDataFrame([(3, 40)], "lo bigint, hi bigint")
        # Databases often return upper-case names and wider integer types.
        return self.spark.createDataFrame(
            [(3, "North", "Town", "Centre", date(2020, 1, 1)), (40, "South", "City", "Coast", date(2021, 5, 1))],
            "STORE_ID int, NAME string, CITY string, REGION string, OPENED_ON date",
        )


class RecordingSession:
    def __init__(self, spark):
        self.read = RecordingReader(spark)


def test_reads_key_ranges_typed_as_declared(spark):
    session = RecordingSession(spark)
    df = read_jdbc(session, "jdbc:example://db/retail", "stores", partitions=4, properties={"user": "reader"})
    bounds, scan = session.read.calls
    assert "MIN(store_id)" in bounds["table"] and "FROM stores" in bounds["table"]
    assert (scan["table"], scan["column"], scan["lower"], scan["upper"], scan["parts"]) == ("stores", "store_id", 3, 41, 4)
    assert df.columns == ["store_id", "name", "city", "region", "opened_on"]
    assert df.schema["store_id"].dataType.simpleString() == "bigint"
    assert sorted(r.store_id for r in df.collect()) == [3, 40]


def test_given_bounds_skip_the_probe(spark):
    session = RecordingSession(spark)
    read_jdbc(session, "jdbc:example://db/retail", "stores", partitions=2, bounds=(1, 10))
    assert len(session.read.calls) == 1 and session.read.calls[0]["upper"] == 11
