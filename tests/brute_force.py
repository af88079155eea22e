"""A plain-Python model of the documented semantics, used as a brute-force check.

Every function works on decoded JSON with Python's own parser and shares no
code with the Spark operators.
"""

from __future__ import annotations

import json
import re

BAD = object()
ID_TYPES = {
    "URI": "url", "DOI": "doi", "PMID": "pmid", "ScopusID": "scopusid", "ISBN": "isbn", "Local": "unknown_local_identifier",
    "LibrisNumber": "libris_id", "PatentNumber": "patent_number", "ISI": "isi", "Hdl": "hdl", "ISSN": "issn",
}


def _reject_constant(x):
    raise ValueError(x)


def load(value):
    try:
        return json.loads(value, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return BAD


def txt(x):
    """A text field as Spark reads it: strings as they are, numbers and booleans as text."""
    if x is None or isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


# ----------------------------------------------------------------- status


def _kinds_ok(rec) -> bool:
    problems = []

    def text(x):
        if isinstance(x, (dict, list)):
            problems.append(1)

    def obj(x, fields):
        if x is None:
            return
        if not isinstance(x, dict):
            problems.append(1)
            return
        for k, f in fields.items():
            f(x.get(k))

    def arr(fields):
        def check(x):
            if x is None:
                return
            if not isinstance(x, list):
                problems.append(1)
                return
            for e in x:
                if not isinstance(e, dict):
                    problems.append(1)
                    continue
                for k, f in fields.items():
                    f(e.get(k))

        return check

    def o(fields):
        return lambda x: obj(x, fields)

    lang = o({"code": text})
    ids = arr({"@type": text, "value": text})
    aff2 = {"@type": text, "name": text, "language": lang, "identifiedBy": ids}
    aff1 = dict(aff2, hasAffiliation=arr(aff2))
    agent = {"@type": text, "givenName": text, "familyName": text, "name": text, "language": lang, "identifiedBy": ids}
    inst = {
        "summary": arr({"label": text}),
        "hasTitle": arr({"mainTitle": text}),
        "language": arr({"code": text}),
        "subject": arr({"inScheme": o({"code": text}), "code": text, "prefLabel": text, "language": lang}),
        "contribution": arr({"agent": o(agent), "hasAffiliation": arr(aff1)}),
    }
    obj(rec.get("master"), {"@id": text, "identifiedBy": ids, "instanceOf": o(inst)})
    return not problems


def status(value) -> str:
    rec = load(value)
    if rec is BAD:
        return "malformed_json"
    if not isinstance(rec, dict) or not _kinds_ok(rec):
        return "schema_mismatch"
    master = rec.get("master")
    if master is None:
        return "missing_master"
    if master.get("@id") is None:
        return "missing_id"
    return "ok"


def ok_records(lines):
    """[(key, value, master dict)] for usable lines; ``lines`` holds (archive, member, line_no, value)."""
    out = []
    for a, m, n, v in lines:
        if status(v) == "ok":
            out.append(((a, m, n), v, load(v)["master"]))
    return out


def inst(master):
    return master.get("instanceOf") or {}


# ------------------------------------------------------------- articles


def last_of(entries, type_name):
    found = [e for e in (entries or []) if txt(e.get("@type")) == type_name]
    return txt(found[-1].get("value")) if found else None


def identifiers(master):
    return {col: last_of(master.get("identifiedBy"), t) for t, col in ID_TYPES.items()}


def titles(master):
    ht = inst(master).get("hasTitle")
    if ht is None:
        return None
    return [txt(e["mainTitle"]) for e in ht if e.get("mainTitle") is not None and txt(e["mainTitle"]).strip() != ""]


def abstracts(master):
    s = inst(master).get("summary")
    if not s:
        return None
    return [txt(e["label"]) for e in s if e.get("label") is not None]


def languages(master):
    lang = inst(master).get("language")
    if lang is None:
        return None
    return [txt(e["code"]) for e in lang if e.get("code") is not None]


def size0(x):
    return 0 if x is None else len(x)


# ------------------------------------------------------------- subjects


def classify(e):
    scheme_obj = e.get("inScheme")
    scheme = isinstance(scheme_obj, dict) and txt(scheme_obj.get("code")) == "uka.se"
    lang = e.get("language")
    language_code = txt(lang.get("code")) if isinstance(lang, dict) else None
    code_text = txt(e.get("code")) if scheme else None
    uka_code = None
    if code_text is not None and re.fullmatch(r"[0-9]+", code_text) and int(code_text) < 2**31:
        uka_code = int(code_text)
    level = len(code_text) if uka_code is not None and len(code_text) in (1, 3, 5) else None
    label = txt(e.get("prefLabel"))
    return {
        "uka_scheme": scheme, "code_text": code_text, "uka_code": uka_code, "uka_code_level": level,
        "uka_label": label if scheme else None, "keyword_label": None if scheme else label, "language_code": language_code,
    }


def tokens(label):
    out = []
    for t in label.split("; "):
        if t not in out:
            out.append(t)
    return out


def subject_list(master):
    subjects = inst(master).get("subject")
    if subjects is None:
        return None
    out = []
    for e in subjects:
        c = classify(e)
        if not c["uka_scheme"] and c["keyword_label"] is not None:
            for t in tokens(c["keyword_label"]):
                out.append(dict(label=t, uka_code=None, uka_code_level=None, uka_label=None, uka_scheme=False,
                                language_code=c["language_code"] or "und"))
        else:
            out.append(dict(label=None, uka_code=c["uka_code"], uka_code_level=c["uka_code_level"], uka_label=c["uka_label"],
                            uka_scheme=c["uka_scheme"], language_code=c["language_code"]))
    return out


class Languages:
    """code -> (qid, label) with the documented fallbacks."""

    def __init__(self, items, entities):
        best = {}
        for code, qid, rank in items:
            if qid is None:
                continue
            if code not in best or (rank, qid) < best[code]:
                best[code] = (rank, qid)
        self.qid = {c: q for c, (r, q) in best.items()}
        self.label = {q: lab for q, lab in entities if lab is not None}

    def resolve(self, code):
        if code is None:
            return None, None
        qid = self.qid.get(code)
        label = self.label.get(qid) if qid is not None else None
        if label is None:
            label = "German" if code == "ger" else "Undetermined"
        return qid, label


# --------------------------------------------------------- contributors


def _norm(entry, is_org, nested, linked, n_children):
    lang = entry.get("language")
    code = txt(lang.get("code")) if isinstance(lang, dict) else None
    name = txt(entry.get("name"))
    return {
        "is_organisation": is_org,
        "name": (None if name == "" else name) if is_org else None,
        "language_code": (code if code is not None else "und") if is_org else None,
        "local_identifier": last_of(entry.get("identifiedBy"), "Local") if is_org else None,
        "url": last_of(entry.get("identifiedBy"), "URI") if is_org else None,
        "has_nested_affiliations": nested,
        "linked_to_person": linked,
        "n_children": n_children,
    }


def _stripped_org(entry):
    t = txt(entry.get("@type"))
    return t is not None and t.strip() == "Organization"


def direct_affiliation(entry):
    ch = entry.get("hasAffiliation")
    return _norm(entry, _stripped_org(entry), ch is not None, False, size0(ch))


def child_affiliation(entry):
    return _norm(entry, _stripped_org(entry), entry.get("hasAffiliation") is not None, False, 0)


def contributors(master):
    out = []
    for pos, c in enumerate(inst(master).get("contribution") or []):
        agent = c.get("agent")
        atype = txt(agent.get("@type")) if isinstance(agent, dict) else None
        person = atype == "Person"
        given = txt(agent.get("givenName")) if person else None
        family = txt(agent.get("familyName")) if person else None
        parts = [p for p in (given, family) if p is not None]
        full = " ".join(parts) if parts else None
        affs = []
        if atype == "Organization":
            affs.append(_norm(agent, True, agent.get("hasAffiliation") is not None, True, 0))
        for e in c.get("hasAffiliation") or []:
            affs.extend(child_affiliation(ch) for ch in (e.get("hasAffiliation") or []))
            affs.append(direct_affiliation(e))
        out.append({
            "contributor_pos": pos, "is_person": person, "given_name": given, "family_name": family,
            "full_name": full if full != "" else None,
            "orcid": last_of(agent.get("identifiedBy"), "ORCID") if person else None,
            "local_identifier": last_of(agent.get("identifiedBy"), "Local") if person else None,
            "is_org_agent": atype == "Organization", "affiliations": affs,
        })
    return out
