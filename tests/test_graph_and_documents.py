"""Dependency walks, trace matching and XML walks on small hand-built inputs."""

import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import functions as F

from loadscope.functions import xmldoc
from loadscope.operators import documents as D
from loadscope.operators import traces as TR

EDGE_SCHEMA = ("database_name string, object_id long, object_name string, object_type string, "
               "referenced_id long, referenced_name string, referenced_type string")
IDS = {"p": 1, "v1": 2, "v2": 3, "v3": 4, "t": 5}
TYPES = {"p": "P", "v1": "V", "v2": "V", "v3": "V", "t": "U"}


def _edges(spark, pairs):
    return spark.createDataFrame([("d", IDS[a], a, TYPES[a], IDS[b], b, TYPES[b]) for a, b in pairs], EDGE_SCHEMA)


def _roots(spark):
    return spark.createDataFrame([("d", "p", "p")], "database_name string, root_name string, root string")


DIAMOND = [("p", "v1"), ("p", "v2"), ("v1", "v3"), ("v2", "v3"), ("v3", "t")]


def test_trace_selection(spark):
    events = spark.createDataFrame(
        [(1, 10, "d", "usp_a", None), (2, 10, "d", "uspXa", None), (3, 33, "d", "usp_a", "exec usp_a"),
         (4, 11, "d", "dbo.USP_A", "exec sp_trace_setstatus"), (5, 181, "d", None, "begin tran"),
         (1, 10, "d", "usp_a", None)],
        "event_id long, event_class int, database_name string, object_name string, text_data string")
    events = events.selectExpr("event_id", "timestamp_ntz'2026-03-02 10:00:00' AS event_time", "event_class",
                               "'s' AS server_name", "database_name", "object_name", "text_data")
    finalists = spark.createDataFrame([("d", "usp_a")], "database_name string, procedure_name string")
    filtered = TR.filter_trace_events(events)
    assert sorted(r.event_id for r in filtered.collect()) == [1, 2, 5]
    assert [r.event_id for r in TR.match_finalists(filtered, finalists).collect()] == [1]


# Made-up trace document for the test: requests in CMD elements at several depths.
TRACE_DOC = """<?xml version="1.0"?>
<R>
  <Q><CMD>exec usp_1</CMD><V>;1</V></Q>
  <Q><CMD>EXEC usp_1</CMD><V>;1</V><W> </W></Q>
  <Q><Stmt><CMD><![CDATA[exec usp_14]]></CMD></Stmt><V>;2</V></Q>
  <Q><CMD>exec USP_1</CMD></Q>
  <Q><CMD>exec usp_1 @q=N'a&amp;b'<P>3</P></CMD></Q>
</R>"""


def test_request_counting(spark):
    docs = spark.createDataFrame([("a.rml", TRACE_DOC), ("b.txt", TRACE_DOC), ("c.bece", "<R><Q><CMD>exec")],
                                 "path string, content string")
    commands = D.trace_commands(docs)
    assert commands.count() == 5
    names = spark.createDataFrame([("usp_1",)], "procedure_name string")
    counts = D.request_counts(D.match_requests(commands, names), names).collect()[0]
    # exec usp_1, EXEC usp_1 (same text ignoring case), exec usp_14, and the one with a parameter.
    assert (counts.total_requests, counts.unique_requests) == (4, 3)


def test_commands_against_element_tree():
    root = ET.fromstring(TRACE_DOC)
    parents = {c: p for p in root.iter() for c in p}
    expected = []
    for i, cmd in enumerate(root.iter("CMD"), start=1):
        texts = [t for t in parents[cmd].itertext() if t.strip()]
        expected.append((i, cmd.text, "".join(texts)))
    assert xmldoc.commands(TRACE_DOC) == expected


# Made-up plan document: a root operator over three leaves, one in E-notation, one without a cost.
PLAN_DOC = """<?xml version="1.0" encoding="utf-16"?>
<ShowPlanXML xmlns="urn:plan"><RelOp NodeId="0" PhysicalOp="Root" EstimatedTotalSubtreeCost="20">
<RelOp NodeId="1" PhysicalOp="A" EstimatedTotalSubtreeCost="10"/>
<RelOp NodeId="2" PhysicalOp="B" EstimatedTotalSubtreeCost="9"/>
<RelOp NodeId="3" PhysicalOp="C" EstimatedTotalSubtreeCost="1.157E-06"/>
<RelOp NodeId="4" PhysicalOp="D"/></RelOp></ShowPlanXML>"""


def test_plan_leaves(spark):
    docs = spark.createDataFrame([("p.sqlplan", PLAN_DOC), ("bad.sqlplan", "<ShowPlanXML><RelOp")],
                                 "path string, content string")
    rows = [(r.node_id, r.cost, r.rank) for r in D.plan_leaf_costs(docs).orderBy("rank").collect()]
    assert rows == [(3, Decimal("0.000001157000"), 1), (2, Decimal("9.000000000000"), 2),
                    (1, Decimal("10.000000000000"), 3), (4, None, 4)]


def test_document_checks_refuse_doctype(spark):
    docs = spark.createDataFrame([("trace", "a", TRACE_DOC), ("trace", "b", "not xml"),
                                  ("plan", "c", PLAN_DOC), ("trace", "d", '<!DOCTYPE R [<!ENTITY e "x">]><R>&e;</R>')],
                                 "kind string, path string, content string")
    rows = {r.path: (r.well_formed, r.root_name, r.namespace) for r in D.check_documents(docs).collect()}
    assert rows == {"a": (True, "R", ""), "b": (False, None, None), "c": (True, "ShowPlanXML", "urn:plan"),
                    "d": (False, None, None)}


def test_no_task_parses_most_documents(spark, monkeypatch):
    monkeypatch.setattr(D, "TASK_CHARACTERS", 500)
    docs = spark.range(200).selectExpr("concat(id, '.rml') path", "'<a><CMD>exec x</CMD></a>' content").coalesce(1)
    sizes = [r["count"] for r in D.trace_commands(docs).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200 and max(sizes) < 100
