"""Records are told apart by the kinds of their fields, whichever way these are checked."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from biblio_spark.functions.json_kinds import _well_formed_schema, may_have_null_elements, surely_ok
from biblio_spark.operators.records import quarantine_records
from biblio_spark.schemas import MASTER_SPEC

CONTRIBUTION = MASTER_SPEC.fields["instanceOf"].fields["contribution"]

# Lists of contributions, if they follow the rules, and if their schema alone can tell.
CONTRIBUTIONS = [
    ([], True, True),
    ([{}], True, True),
    ([{"agent": {"name": "A", "language": {"code": "eng"}, "identifiedBy": [{"@type": "ORCID", "value": 1}]}}], True, True),
    ([{"agent": None}, {"agent": {"givenName": None, "born": 1950}}], True, True),
    ([{"hasAffiliation": [{"name": "B", "hasAffiliation": [{"name": "C", "hasAffiliation": {"name": []}}]}]}], True, False),
    ([{"agent": {"name": 1}}, {"agent": {"name": "D"}}], True, False),
    ([{"note": {"name": ["not a declared field"]}}], True, False),
    ([{"agent": {"name": ["E"]}}], False, False),
    ([{"agent": {"language": [{"code": "eng"}]}}], False, False),
    ([{"agent": {"name": "F"}}, {"agent": "F"}], False, False),
    ([{"hasAffiliation": [{"identifiedBy": [{"@type": {}}]}]}], False, False),
    ([{"hasAffiliation": ["G"]}], False, False),
    ([{"a\nb": 1, "agent": {"name": {}}}], False, False),
    ([1], False, False),
    ({}, False, False),
    ("H", False, False),
]


def test_schemas_settle_well_formed_arrays(spark):
    rows = spark.createDataFrame([(i, json.dumps(value)) for i, (value, _, _) in enumerate(CONTRIBUTIONS)], "i int, value string")
    settled = F.schema_of_variant(F.parse_json("value")).rlike(_well_formed_schema(CONTRIBUTION))
    assert [r.settled for r in rows.select("i", settled.alias("settled")).orderBy("i").collect()] == [quick for _, _, quick in CONTRIBUTIONS]


def test_status_follows_the_kinds(spark):
    with_null = [([None], False, None), ([{"agent": {"identifiedBy": [{"value": "J"}, None]}}], False, None), ([{"note": [1, None]}], True, None)]
    cases = [*CONTRIBUTIONS, *with_null]
    records = [json.dumps({"master": {"@id": "x", "instanceOf": {"contribution": value}}}) for value, _, _ in cases]
    lines = spark.createDataFrame([("a", "m", i, record) for i, record in enumerate(records)], "archive string, member string, line_no long, value string")
    found = {r.line_no: r.status for r in quarantine_records(lines).collect()}
    assert [found[i] for i in range(len(cases))] == ["ok" if good else "schema_mismatch" for _, good, _ in cases]


def test_null_elements_are_noticed(spark):
    texts = ["[null]", "[1 ,\n null]", '{"a": null, "b": [1]}', "[]"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, value string")
    assert [r.n for r in rows.select("i", may_have_null_elements(F.col("value")).alias("n")).orderBy("i").collect()] == [True, True, False, False]


def test_one_schema_settles_a_whole_record(spark):
    """The language of a record is a list, that of an agent an object: each must have its own kind."""
    several, single = [{"code": "eng"}], {"code": "eng"}
    cases = [  # language of the record, language of an agent, if the record follows the rules, if its schema alone can tell
        (several, single, True, True),
        ([], None, True, True),
        (None, single, True, False),
        (several, several, False, False),
        (single, single, False, False),
        (None, several, False, False),
        (["eng"], single, False, False),
    ]
    records = [
        json.dumps({"master": {"@id": "x", "instanceOf": {"language": own, "contribution": [{"agent": {"language": agent}}]}}}) for own, agent, _, _ in cases
    ]
    lines = spark.createDataFrame([("a", "m", i, record) for i, record in enumerate(records)], "archive string, member string, line_no long, value string")
    settled = surely_ok(F.parse_json("value"), "$['master']", MASTER_SPEC, F.lit(False))
    assert [r.settled for r in lines.select("line_no", settled.alias("settled")).orderBy("line_no").collect()] == [quick for _, _, _, quick in cases]
    found = {r.line_no: r.status for r in quarantine_records(lines).collect()}
    assert [found[i] for i in range(len(cases))] == ["ok" if good else "schema_mismatch" for _, _, good, _ in cases]
