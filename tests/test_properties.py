"""Property tests on generated records (all generated data is made up for the tests)."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from biblio_spark.operators import articles as A
from biblio_spark.operators import records as R
from biblio_spark.operators import subjects as S
from tests import brute_force as B

TEXT = st.one_of(st.text(max_size=8), st.integers(-5, 500), st.booleans(), st.none())
ODD = st.one_of(TEXT, st.just({}), st.just([]), st.just({"x": 1}), st.just([1, "a"]))


def maybe(value_strategy, odd_rate=0.15):
    return st.one_of(value_strategy, ODD) if odd_rate else value_strategy


def obj(**fields):
    return st.fixed_dictionaries({}, optional={k: maybe(v) for k, v in fields.items()})


def arr(element):
    return st.lists(st.one_of(element, st.sampled_from([None, 3, "x"])), max_size=4)


LANG = obj(code=TEXT)
IDS = arr(obj(**{"@type": st.sampled_from(["DOI", "PMID", "ISI", "URI", "Local", "doi", None, "x"]), "value": TEXT}))
AFF2 = obj(**{"@type": st.sampled_from(["Organization", " Organization ", "Place", None]), "name": TEXT, "language": LANG, "identifiedBy": IDS})
AFF1 = obj(**{"@type": st.sampled_from(["Organization", " Organization", "Person", None]), "name": TEXT, "language": LANG,
              "identifiedBy": IDS, "hasAffiliation": arr(AFF2)})
AGENT = obj(**{"@type": st.sampled_from(["Person", "Organization", "person", None]), "givenName": TEXT, "familyName": TEXT,
               "name": TEXT, "language": LANG, "identifiedBy": IDS})
SUBJECT = obj(inScheme=obj(code=st.sampled_from(["uka.se", "other", None])), code=st.sampled_from(["1", "010", "105", "1050", "12x", None]),
              prefLabel=st.sampled_from(["a; b; a", "a;b", "single", "", "x; ", None]), language=LANG)
INSTANCE = obj(summary=arr(obj(label=TEXT)), hasTitle=arr(obj(mainTitle=st.one_of(TEXT, st.just(" \t　")))),
               language=arr(LANG), subject=arr(SUBJECT), contribution=arr(obj(agent=AGENT, hasAffiliation=arr(AFF1))))
MASTER = obj(**{"@id": TEXT, "identifiedBy": IDS, "instanceOf": INSTANCE})
RECORD = st.one_of(obj(master=MASTER), obj(master=MASTER, meta=TEXT), ODD)


@st.composite
def line(draw):
    text = json.dumps(draw(RECORD), ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "tail", "bom", "blank", "quotes"]))
    if damage == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "tail":
        text = text + draw(st.sampled_from([" x", "]", "}", ",{}"]))
    elif damage == "bom":
        text = "﻿" + text
    elif damage == "blank":
        text = draw(st.sampled_from(["", "  ", "\t"]))
    elif damage == "quotes":
        text = text.replace('"', "'")
    return text


def frame(spark, values):
    return spark.createDataFrame(
        [("p.zip", "m.jsonl", i + 1, v) for i, v in enumerate(values)], "archive string, member string, line_no bigint, value string"
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(line(), min_size=20, max_size=60))
def test_status_matches_python_parser(spark, values):
    lines = frame(spark, values)
    got = {r.line_no: r.status for r in R.quarantine_records(lines).collect()}
    assert got == {i + 1: B.status(v) for i, v in enumerate(values)}
    statuses = Counter(got.values())
    assert R.usable_records(lines).count() == statuses["ok"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(line(), min_size=20, max_size=60))
def test_counts_equal_list_sizes_and_filters_partition(spark, values):
    recs = R.usable_records(frame(spark, values))
    got = {r.line_no: (r.n_abstracts, r.n_contributors, r.n_language_codes, r.n_titles) for r in A.article_counts(recs).collect()}
    expected = {}
    for i, v in enumerate(values):
        if B.status(v) == "ok":
            m = B.load(v)["master"]
            expected[i + 1] = (B.size0(B.abstracts(m)), len(B.inst(m).get("contribution") or []), B.size0(B.languages(m)),
                               B.size0(B.titles(m)))
    assert got == expected
    sub = S.subjects_from_articles(recs.select("archive", "member", "line_no", "id",
                                               S.subject_list(recs["instanceOf.subject"]).alias("subjects"))
                                   .selectExpr("*", "transform(subjects, s -> struct(s.label, s.uka_code, s.uka_code_level, s.uka_label, s.uka_scheme, s.language_code, cast(null as string) as language_qid, cast(null as string) as language_label, cast(null as string) as matched_wikidata_qid, false as manually_matched)) as s2")
                                   .drop("subjects").withColumnRenamed("s2", "subjects"))
    key = ["line_no", "subject_pos"]
    everything = {tuple(r) for r in S.subjects_non_swedish(sub).select(*key).collect()}
    keywords = {tuple(r) for r in S.keywords_non_swedish(sub).select(*key).collect()}
    coded = {tuple(r) for r in S.coded_non_swedish(sub).select(*key).collect()}
    assert keywords | coded == everything and not keywords & coded
