"""Links of the articles against plain loops over the records."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from biblio_spark.plans import linking
from tests import brute_force as B
from tests.conftest import rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_graph(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"

    def table(columns, name):
        return duckdb.sql(f"select {columns} from '{base}/{name}.parquet'").fetchall()

    entities = table("qid, label", "entities")
    languages, labels = B.Languages(table("code, qid, rank", "language_items"), entities), dict(entities)
    topics = {r.label: r.matched_wikidata_qid for r in linking.link_subject_topics(spark, base).collect()}
    uses = defaultdict(set)  # (property, target) -> (article, source of the link, label)
    for _, _, m in B.ok_records(table("archive, member, line_no, value", "dump_lines")):
        article = B.txt(m["@id"])
        found = [("language", languages.qid.get(code), code, None) for code in B.languages(m) or []]
        found += [("topic", topics.get(s["label"]), s["label"], None) for s in B.subject_list(m) or [] if not s["uka_scheme"]]
        codes = [c for c in map(B.classify, B.inst(m).get("subject") or []) if c["uka_code_level"]]
        found += [("classification", c["code_text"], None, c["uka_label"]) for c in codes]
        for c in B.contributors(m):
            found.append(("person", c["orcid"], None, c["full_name"]))
            found += [("organisation", a["local_identifier"], None, a["name"]) for a in c["affiliations"]]
        for kind, target, source, label in found:
            if target is not None:
                uses[kind, target].add((article, source, labels.get(target) if source else label))
    links = {(article, *node) for node, users in uses.items() for article, _, _ in users}
    assert Counter(rows(linking.export_linked_graph(spark, base, str(tmp_path)))) == Counter(links)
    nodes = []
    for node, users in uses.items():
        names = Counter(label for _, _, label in users if label is not None)
        nodes.append((*node, min(names, key=lambda n: (-names[n], n)) if names else None))
    assert Counter(rows(spark.read.parquet(f"{tmp_path}/nodes"))) == Counter(nodes)
    if folder == "sf0.01":
        assert {kind for kind, _ in uses} == {"language", "topic", "classification", "person", "organisation"}
