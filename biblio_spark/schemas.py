"""Declared record schema and the kind rules every usable record must follow.

Records are never schema-inferred: every line is read against ``RECORD_TYPE``.
Affiliations nest recursively in the data; two levels are typed and the third
is kept as an opaque variant so that its presence can still be told apart from
its absence.
"""

from __future__ import annotations

_IDS = "array<struct<`@type`: string, value: string>>"
_LANG = "struct<code: string>"

_AFFILIATION_2 = (
    f"struct<`@type`: string, name: string, language: {_LANG}, identifiedBy: {_IDS}, hasAffiliation: variant>"
)
_AFFILIATION_1 = (
    f"struct<`@type`: string, name: string, language: {_LANG}, identifiedBy: {_IDS}, "
    f"hasAffiliation: array<{_AFFILIATION_2}>>"
)
_AGENT = (
    "struct<`@type`: string, givenName: string, familyName: string, name: string, "
    f"language: {_LANG}, identifiedBy: {_IDS}, hasAffiliation: variant>"
)
_SUBJECT = f"struct<inScheme: struct<code: string>, code: string, prefLabel: string, language: {_LANG}>"

_INSTANCE_OF_PARTS = {
    "summary": "array<struct<label: string>>",
    "hasTitle": "array<struct<mainTitle: string>>",
    "language": f"array<{_LANG}>",
    "subject": f"array<{_SUBJECT}>",
    "contribution": f"array<struct<agent: {_AGENT}, hasAffiliation: array<{_AFFILIATION_1}>>>",
}


def record_type(*parts: str) -> str:
    """The typed record with only these parts of ``instanceOf``, for jobs that read no others."""
    inst = ", ".join(f"{part}: {_INSTANCE_OF_PARTS[part]}" for part in parts)
    return f"struct<master: struct<`@id`: string, identifiedBy: {_IDS}, instanceOf: struct<{inst}>>>"


# The full typed record: ``master`` is the only top-level key that is read.
RECORD_TYPE = record_type(*_INSTANCE_OF_PARTS)

# Identifiers and languages only, for the narrow article row.
MINIMAL_RECORD_TYPE = record_type("language")


class Text:
    """A text field: strings, numbers and booleans are accepted."""


class Obj:
    """A JSON object with declared fields; unknown keys are not checked."""

    def __init__(self, **fields):
        self.fields = fields


class Arr:
    """A JSON array whose elements must all be objects of the given shape."""

    def __init__(self, element: Obj):
        self.element = element


class Unchecked:
    """A declared key whose content is not checked (deeper affiliation levels)."""


TEXT = Text()
_LANG_SPEC = Obj(code=TEXT)
_IDS_SPEC = Arr(Obj(**{"@type": TEXT, "value": TEXT}))
_AFF2_SPEC = Obj(**{"@type": TEXT, "name": TEXT, "language": _LANG_SPEC, "identifiedBy": _IDS_SPEC})
_AFF1_SPEC = Obj(
    **{"@type": TEXT, "name": TEXT, "language": _LANG_SPEC, "identifiedBy": _IDS_SPEC, "hasAffiliation": Arr(_AFF2_SPEC)}
)
_AGENT_SPEC = Obj(
    **{
        "@type": TEXT,
        "givenName": TEXT,
        "familyName": TEXT,
        "name": TEXT,
        "language": _LANG_SPEC,
        "identifiedBy": _IDS_SPEC,
    }
)

# Kind rules of a usable record, checked before the typed cast.
MASTER_SPEC = Obj(
    **{
        "@id": TEXT,
        "identifiedBy": _IDS_SPEC,
        "instanceOf": Obj(
            summary=Arr(Obj(label=TEXT)),
            hasTitle=Arr(Obj(mainTitle=TEXT)),
            language=Arr(_LANG_SPEC),
            subject=Arr(Obj(inScheme=Obj(code=TEXT), code=TEXT, prefLabel=TEXT, language=_LANG_SPEC)),
            contribution=Arr(Obj(agent=_AGENT_SPEC, hasAffiliation=Arr(_AFF1_SPEC))),
        ),
    }
)

# Line statuses, in the order they are tested.
STATUSES = ["malformed_json", "schema_mismatch", "missing_master", "missing_id", "ok"]

# Identifier types pivoted into article columns (exact, case-sensitive type names).
IDENTIFIER_COLUMNS = {
    "URI": "url",
    "DOI": "doi",
    "PMID": "pmid",
    "ScopusID": "scopusid",
    "ISBN": "isbn",
    "Local": "unknown_local_identifier",
    "LibrisNumber": "libris_id",
    "PatentNumber": "patent_number",
    "ISI": "isi",
    "Hdl": "hdl",
    "ISSN": "issn",
}
