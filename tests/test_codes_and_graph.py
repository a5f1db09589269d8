"""Code reconciliation, dictionary hygiene and flow graphs on invented rows."""

import pytest
from dqlake.operators import graph as G


@pytest.fixture(scope="module")
def coded(spark):
    table = spark.createDataFrame([("HI",), ("HI",), ("Hi",), ("NA",), ("NULL",), (None,)], "c string")
    lookup = spark.createDataFrame([("T1", "HI", "high"), ("T1", "LO", "low"), ("T1", "NA", None),
                                    ("T2", "02", "x"), ("T2", "2", "y")], "type_id string, lookup_id string, description string")
    return {"t": table}, lookup


def _graph(spark, extra=()):
    links = spark.createDataFrame([("a", "b", 5), ("a", "c", 3), ("b", "c", 2), ("c", "d", 4), *extra],
                                  "source string, target string, value long")
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    return nodes, links


def test_stages_and_values(spark):
    nodes, links = _graph(spark)
    st = {r["node"]: (r["depth"], r["height"]) for r in G.stages(nodes, links).collect()}
    assert st == {"a": (0, 3), "b": (1, 2), "c": (2, 1), "d": (3, 0), "e": (0, 0)}
    vals = {r["node"]: r["value"] for r in G.node_values(nodes, links).collect()}
    assert vals == {"a": 8, "b": 5, "c": 5, "d": 4, "e": 0}


def test_cycle_refused_and_unknown_links_flagged(spark):
    nodes, links = _graph(spark, [("d", "a", 1)])
    with pytest.raises(G.CycleError):
        G.stages(nodes, links)
    nodes, links = _graph(spark, [("a", "z", 1)])
    bad = [r["target"] for r in G.flag_links(nodes, links).collect() if not r["target_known"]]
    assert bad == ["z"]


def test_strongly_connected(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e")], "src string, dst string")
    got = {r["node"]: (r["component"], r["size"], r["links"]) for r in G.strongly_connected(e).collect()}
    assert got == {"a": ("a", 2, 2), "b": ("a", 2, 2), "c": ("c", 2, 2), "d": ("c", 2, 2)}
