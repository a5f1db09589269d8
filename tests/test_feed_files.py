"""Keyed files, the date folders of the feed, first arrivals and the join behind repairs. All rows are made up for the tests."""

import datetime
import pathlib
from dqlake.streaming import feed_stream as S


def test_redelivered_updates_are_emitted_once_at_their_first_arrival(spark, tmp_path):
    def at(hour):
        return datetime.datetime(2024, 1, 1, hour)

    schema = "update_id string, order_ref string, status string, quantity string, updated_at string, landed_ts timestamp_ntz, file_path string, line_no int"
    loads = [
        [("a", "o1", None, "1", "t", at(2), "f2", 1), ("a", "o1", "NEW", "1", "t", at(1), "f1", 2), ("a", "o1", "OLD", "1", "t", at(1), "f1", 3)],
        [("a", "o1", "LATE", "1", "t", at(3), "f3", 1), ("b", "o2", None, None, None, at(3), "f3", 2)],
    ]
    for i, load in enumerate(loads):
        spark.createDataFrame(load, schema).write.parquet(str(tmp_path / f"landing/{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(tmp_path / "landing"))
        S.run_query(S.dedup_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    got = {tuple(r) for r in S.read_first_arrivals(spark, str(tmp_path / "out")).collect()}
    assert got == {("a", "o1", "NEW", "1", "t", at(1), "f1"), ("b", "o2", None, None, None, at(3), "f3")}
