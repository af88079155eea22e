"""DuckDB statements that state what some jobs return, straight from the input
tables (registered as views under their names). They share no code with the
Spark jobs and serve as an independent check of them.

DuckDB's JSON reader also accepts NaN, Infinity and trailing commas, which
the jobs reject; the checks hold on input without those.
"""

from __future__ import annotations


def _t(path: str, v: str = "j") -> str:
    return f"coalesce(json_type({v}, '{path}'), 'NULL')"


def _text(path: str, v: str = "j") -> str:
    return f"{_t(path, v)} NOT IN ('OBJECT', 'ARRAY')"


def _obj(path: str, fields: list[str], v: str = "j") -> str:
    inner = " AND ".join(fields) if fields else "true"
    return f"({_t(path, v)} = 'NULL' OR ({_t(path, v)} = 'OBJECT' AND {inner}))"


def _arr(path: str, e: str, fields: list[str], v: str = "j") -> str:
    inner = " AND ".join([f"json_type({e}) = 'OBJECT'"] + fields)
    each = f"coalesce(list_bool_and(list_transform(json_extract({v}, '{path}[*]'), lambda {e}: {inner})), true)"
    return f"({_t(path, v)} = 'NULL' OR ({_t(path, v)} = 'ARRAY' AND {each}))"


def _lang(path: str, v: str) -> str:
    return _obj(path, [_text(f"{path}.code", v)], v)


def _ids(path: str, v: str, e: str) -> str:
    return _arr(path, e, [_text('$."@type"', e), _text("$.value", e)], v)


def _aff(v: str, nested: str | None) -> list[str]:
    fields = [_text('$."@type"', v), _text("$.name", v), _lang("$.language", v), _ids("$.identifiedBy", v, v + "i")]
    if nested:
        fields.append(_arr("$.hasAffiliation", nested, _aff(nested, None), v))
    return fields


_AGENT = [_text(f"$.{k}", "a") for k in ('"@type"', "givenName", "familyName", "name")]
_AGENT += [_lang("$.language", "a"), _ids("$.identifiedBy", "a", "ai")]
_CONTRIBUTION = [
    f"({_t('$.agent', 'c')} = 'NULL' OR ({_t('$.agent', 'c')} = 'OBJECT' AND "
    + " AND ".join(f"({x})" for x in _AGENT).replace("json_type(a, '$.", "json_type(json_extract(c, '$.agent'), '$.")
    .replace("json_extract(a, '$.", "json_extract(json_extract(c, '$.agent'), '$.")
    + "))",
    _arr("$.hasAffiliation", "h1", _aff("h1", "h2"), "c"),
]
_INSTANCE = [
    _arr("$.master.instanceOf.summary", "s", [_text("$.label", "s")]),
    _arr("$.master.instanceOf.hasTitle", "t", [_text("$.mainTitle", "t")]),
    _arr("$.master.instanceOf.language", "l", [_text("$.code", "l")]),
    _arr("$.master.instanceOf.subject", "u", [_obj("$.inScheme", [_text("$.inScheme.code", "u")], "u"), _text("$.code", "u"),
                                               _text("$.prefLabel", "u"), _lang("$.language", "u")]),
    _arr("$.master.instanceOf.contribution", "c", _CONTRIBUTION),
]
_KINDS = _obj(
    "$.master",
    [_text('$.master."@id"'), _ids("$.master.identifiedBy", "j", "mi"), _obj("$.master.instanceOf", _INSTANCE)],
)

# Status of every dump line.
LINE_STATUS_CTE = f"""
WITH src AS (
  SELECT archive, member, line_no, value, coalesce(json_valid(value), false) AS is_json FROM dump_lines
), parsed AS (
  SELECT archive, member, line_no, value, is_json, CASE WHEN is_json THEN value::JSON END AS j FROM src
), status AS (
  SELECT archive, member, line_no, value, j,
    CASE
      WHEN NOT is_json THEN 'malformed_json'
      WHEN json_type(j) <> 'OBJECT' OR NOT ({_KINDS}) THEN 'schema_mismatch'
      WHEN {_t('$.master')} = 'NULL' THEN 'missing_master'
      WHEN {_t('$.master."@id"')} = 'NULL' THEN 'missing_id'
      ELSE 'ok'
    END AS status
  FROM parsed
), usable AS (
  SELECT archive, member, line_no, value, j, json_extract_string(j, '$.master."@id"') AS id FROM status WHERE status = 'ok'
)
"""

LINE_STATUS_SQL = LINE_STATUS_CTE + "SELECT archive, member, line_no, status FROM status"

LINE_STATUS_COUNTS_SQL = LINE_STATUS_CTE + "SELECT archive, member, status, count(*)::BIGINT AS lines FROM status GROUP BY ALL"

LINE_COUNTS_SQL = "SELECT archive, member, count(*)::BIGINT AS lines FROM dump_lines GROUP BY archive, member"

LINE_RANGE_SQL = "SELECT archive, member, line_no, value FROM dump_lines WHERE line_no BETWEEN 1 AND 1000"


def _last_id(type_name: str, path: str = "$.master.identifiedBy") -> str:
    found = f"list_filter(json_extract(j, '{path}[*]'), lambda e: json_extract_string(e, '$.\"@type\"') = '{type_name}')"
    return f"json_extract_string(({found})[-1], '$.value')"


_PIVOT = {
    "url": "URI", "doi": "DOI", "pmid": "PMID", "scopusid": "ScopusID", "isbn": "ISBN", "unknown_local_identifier": "Local",
    "libris_id": "LibrisNumber", "patent_number": "PatentNumber", "isi": "ISI", "hdl": "Hdl", "issn": "ISSN",
}

IDENTIFIER_PIVOT_SQL = LINE_STATUS_CTE + "SELECT archive, member, line_no, id, " + ", ".join(
    f"{_last_id(t)} AS {c}" for c, t in _PIVOT.items()
) + " FROM usable"

_LIST = "json_extract(j, '$.master.instanceOf.{0}[*]')"
_N_ABSTRACTS = (
    "CASE WHEN coalesce(json_array_length(j, '$.master.instanceOf.summary'), 0) = 0 THEN 0 ELSE "
    "len(list_filter(" + _LIST.format("summary") + ", lambda e: coalesce(json_type(e, '$.label'), 'NULL') <> 'NULL')) END"
)
_N_TITLES = (
    "coalesce(len(list_filter(" + _LIST.format("hasTitle") + ", lambda e: coalesce(json_type(e, '$.mainTitle'), 'NULL') <> 'NULL' "
    "AND NOT regexp_matches(json_extract_string(e, '$.mainTitle'), "
    "'^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$'))), 0)"
)
_N_LANGUAGES = (
    "coalesce(len(list_filter(" + _LIST.format("language") + ", lambda e: coalesce(json_type(e, '$.code'), 'NULL') <> 'NULL')), 0)"
)

ARTICLE_COUNTS_SQL = LINE_STATUS_CTE + f"""
SELECT archive, member, line_no,
  ({_N_ABSTRACTS})::BIGINT AS n_abstracts,
  coalesce(json_array_length(j, '$.master.instanceOf.contribution'), 0)::BIGINT AS n_contributors,
  ({_N_LANGUAGES})::BIGINT AS n_language_codes,
  ({_N_TITLES})::BIGINT AS n_titles
FROM usable
"""

_SUBJECT_ENTRIES = """
, entries AS (
  SELECT u.archive, u.member, u.line_no, u.id, (s.i - 1)::BIGINT AS raw_pos, s.e
  FROM usable u, LATERAL (
    SELECT unnest(json_extract(u.j, '$.master.instanceOf.subject[*]')) AS e,
           unnest(range(1, coalesce(json_array_length(u.j, '$.master.instanceOf.subject'), 0)::BIGINT + 1)) AS i
  ) s
), coded AS (
  SELECT *, json_extract_string(e, '$.code') AS code_text,
    CASE WHEN regexp_matches(json_extract_string(e, '$.code'), '^[0-9]+$') THEN TRY_CAST(json_extract_string(e, '$.code') AS INTEGER) END AS uka_code
  FROM entries WHERE json_extract_string(e, '$.inScheme.code') = 'uka.se'
), levelled AS (
  SELECT *, CASE WHEN uka_code IS NOT NULL AND length(code_text) IN (1, 3, 5) THEN length(code_text) END AS uka_code_level FROM coded
)
"""

SUBJECT_CODE_LEVELS_SQL = LINE_STATUS_CTE + _SUBJECT_ENTRIES + """
SELECT archive, member, line_no, raw_pos, code_text, uka_code, uka_code_level::INTEGER AS uka_code_level FROM levelled
"""

# Flagship: distinct ids per three-digit code and label over non-Swedish scheme subjects.
UKA_CODE_ARTICLE_COUNTS_SQL = LINE_STATUS_CTE + _SUBJECT_ENTRIES + """
SELECT uka_code, json_extract_string(e, '$.prefLabel') AS uka_label, count(DISTINCT id)::BIGINT AS articles
FROM levelled
WHERE uka_code_level = 3 AND json_extract_string(e, '$.language.code') IS DISTINCT FROM 'swe'
GROUP BY ALL
"""

UKA_FIELD_ROLLUP_SQL = LINE_STATUS_CTE + _SUBJECT_ENTRIES + """
SELECT substr(code_text, 1, 1) AS field,
  count(DISTINCT id)::BIGINT AS articles,
  count(DISTINCT CASE WHEN uka_code_level = 1 THEN id END)::BIGINT AS by_level_1,
  count(DISTINCT CASE WHEN uka_code_level = 3 THEN id END)::BIGINT AS by_level_3,
  count(DISTINCT CASE WHEN uka_code_level = 5 THEN id END)::BIGINT AS by_level_5
FROM levelled WHERE uka_code_level IS NOT NULL GROUP BY 1
"""

DUPLICATE_RECORD_IDS_SQL = LINE_STATUS_CTE + """
SELECT id, count(*)::BIGINT AS lines, count(DISTINCT value)::BIGINT AS versions,
  count(DISTINCT (archive, member))::BIGINT AS members,
  min((archive, member, line_no)).archive AS first_archive,
  min((archive, member, line_no)).member AS first_member,
  min((archive, member, line_no)).line_no AS first_line_no
FROM (SELECT archive, member, line_no, value, id, {'archive': archive, 'member': member, 'line_no': line_no} AS k FROM usable)
GROUP BY id HAVING count(*) >= 2
""".replace("min((archive, member, line_no))", "min(k)")

IDENTIFIER_COVERAGE_SQL = LINE_STATUS_CTE + ", pivoted AS (SELECT id, " + ", ".join(
    f"{_last_id(t)} AS {c}" for c, t in _PIVOT.items()
) + " FROM usable), cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, id, {c} AS v FROM pivoted" for c in _PIVOT
) + """)
SELECT column_name, count(v)::BIGINT AS lines, count(DISTINCT CASE WHEN v IS NOT NULL THEN id END)::BIGINT AS articles,
  count(DISTINCT v)::BIGINT AS distinct_values, count(v) / (SELECT count(*) FROM usable) AS share
FROM cells GROUP BY column_name
"""

DECISION_VERDICTS_SQL = "SELECT label, qid, bool_or(result) AS accepted FROM decisions GROUP BY label, qid"

RECORD_DECISIONS_SQL = """
WITH verdicts AS (
  SELECT label, qid, answered_at, seq,
    CASE WHEN answer = '' THEN true
         WHEN left(answer, 1) IN ('y', 'Y') THEN true
         WHEN left(answer, 1) IN ('n', 'N') THEN false END AS result
  FROM review_answers
), firsts AS (
  SELECT label, qid, arg_min(result, seq) AS result, arg_min(answered_at, seq) AS decided_at, min(seq) AS seq
  FROM verdicts WHERE result IS NOT NULL GROUP BY label, qid
)
SELECT f.label, f.qid, f.result, f.decided_at, f.seq FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM decisions d WHERE d.label = f.label AND d.qid = f.qid)
"""

FIRST_BINDINGS_SQL = """
SELECT key, response,
  CASE WHEN json_valid(response) THEN regexp_replace(json_extract_string(response, '$.results.bindings[0].item.value'), '^.*/', '') END AS qid
FROM (SELECT DISTINCT key, response FROM stored_lookups WHERE kind = 'language_item')
"""


def _items(path: str) -> str:
    """Elements of an array at ``path``; NULL when the key is absent or null."""
    return f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN json_extract(j, '{path}[*]') END"


_CODES = f"list_filter(list_transform({_items('$.master.instanceOf.language')}, lambda e: json_extract_string(e, '$.code')), lambda c: c IS NOT NULL)"

LANGUAGE_LISTS_SQL = LINE_STATUS_CTE + f"""
SELECT archive, member, line_no, {_CODES} AS language_codes, coalesce(len({_CODES}), 0)::BIGINT AS n_language_codes FROM usable
"""

_ABSTRACTS = (
    "CASE WHEN coalesce(json_array_length(j, '$.master.instanceOf.summary'), 0) > 0 THEN list_filter(list_transform("
    + _items("$.master.instanceOf.summary")
    + ", lambda e: json_extract_string(e, '$.label')), lambda x: x IS NOT NULL) END"
)

ABSTRACT_LISTS_SQL = LINE_STATUS_CTE + f"""
SELECT archive, member, line_no, {_ABSTRACTS} AS abstracts, ({_ABSTRACTS})[1] AS first_abstract,
  coalesce(len({_ABSTRACTS}), 0)::BIGINT AS n_abstracts FROM usable
"""

_BLANK = "'^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$'"
_TITLES = (
    "list_filter(list_transform(" + _items("$.master.instanceOf.hasTitle")
    + ", lambda e: json_extract_string(e, '$.mainTitle')), lambda t: t IS NOT NULL AND NOT regexp_matches(t, " + _BLANK + "))"
)

TITLE_LISTS_SQL = LINE_STATUS_CTE + f"""
SELECT archive, member, line_no, {_TITLES} AS titles, ({_TITLES})[1] AS first_title,
  coalesce(len({_TITLES}), 0)::BIGINT AS n_titles FROM usable
"""

_ALL_SUBJECTS = """
, raw_subjects AS (
  SELECT u.archive, u.member, u.line_no, u.id, (s.i - 1)::BIGINT AS raw_pos, s.e
  FROM usable u, LATERAL (
    SELECT unnest(json_extract(u.j, '$.master.instanceOf.subject[*]')) AS e,
           unnest(range(1, coalesce(json_array_length(u.j, '$.master.instanceOf.subject'), 0)::BIGINT + 1)) AS i
  ) s
), classified AS (
  SELECT *, coalesce(json_extract_string(e, '$.inScheme.code') = 'uka.se', false) AS uka_scheme,
    json_extract_string(e, '$.code') AS code_text, json_extract_string(e, '$.prefLabel') AS pref_label,
    json_extract_string(e, '$.language.code') AS language_code
  FROM raw_subjects
)
"""

CLASSIFIED_SUBJECTS_SQL = LINE_STATUS_CTE + _ALL_SUBJECTS + """
SELECT archive, member, line_no, raw_pos, uka_scheme,
  CASE WHEN uka_scheme AND regexp_matches(code_text, '^[0-9]+$') THEN TRY_CAST(code_text AS INTEGER) END AS uka_code,
  CASE WHEN uka_scheme AND regexp_matches(code_text, '^[0-9]+$') AND TRY_CAST(code_text AS INTEGER) IS NOT NULL
       AND length(code_text) IN (1, 3, 5) THEN length(code_text)::INTEGER END AS uka_code_level,
  CASE WHEN uka_scheme THEN pref_label END AS uka_label,
  CASE WHEN NOT uka_scheme THEN pref_label END AS keyword_label,
  language_code
FROM classified
"""

# Keyword tokens: split on the exact separator, one row per distinct token of an entry.
TOP_KEYWORDS_SQL = LINE_STATUS_CTE + _ALL_SUBJECTS + """
, tokens AS (
  SELECT id, coalesce(language_code, 'und') AS language_code, unnest(string_split(pref_label, '; ')) AS label
  FROM classified WHERE NOT uka_scheme AND pref_label IS NOT NULL
), per_label AS (
  SELECT language_code, label, count(DISTINCT id)::BIGINT AS articles FROM tokens WHERE label <> '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY language_code ORDER BY articles DESC, label) AS rank FROM per_label
)
SELECT language_code, rank::INTEGER AS rank, label, articles FROM ranked WHERE rank <= 10
"""

_CONTRIBUTIONS = """
, contributions AS (
  SELECT u.archive, u.member, u.line_no, u.id, (c.i - 1)::BIGINT AS contributor_pos, c.e,
    json_extract_string(c.e, '$.agent."@type"') = 'Person' AS is_person
  FROM usable u, LATERAL (
    SELECT unnest(json_extract(u.j, '$.master.instanceOf.contribution[*]')) AS e,
           unnest(range(1, coalesce(json_array_length(u.j, '$.master.instanceOf.contribution'), 0)::BIGINT + 1)) AS i
  ) c
), people AS (
  SELECT *, coalesce(is_person, false) AS person,
    CASE WHEN is_person THEN json_extract_string(e, '$.agent.givenName') END AS given_name,
    CASE WHEN is_person THEN json_extract_string(e, '$.agent.familyName') END AS family_name
  FROM contributions
)
"""


def _last_agent_id(type_name: str) -> str:
    found = f"list_filter(json_extract(e, '$.agent.identifiedBy[*]'), lambda x: json_extract_string(x, '$.\"@type\"') = '{type_name}')"
    return f"json_extract_string(({found})[-1], '$.value')"


CONTRIBUTORS_SQL = LINE_STATUS_CTE + _CONTRIBUTIONS + f"""
SELECT archive, member, line_no, contributor_pos, person AS is_person, given_name, family_name,
  CASE WHEN person THEN {_last_agent_id('ORCID')} END AS orcid,
  CASE WHEN person THEN {_last_agent_id('Local')} END AS local_identifier
FROM people
"""

FULL_NAMES_SQL = LINE_STATUS_CTE + _CONTRIBUTIONS + """
SELECT archive, member, line_no, contributor_pos, nullif(concat_ws(' ', given_name, family_name), '') AS full_name FROM people
"""


_TOKENS = "list_filter(string_split({0}, '; '), lambda x, i: list_position(string_split({0}, '; '), x) = i)"
_LABEL = "json_extract_string(e, '$.prefLabel')"
_CODE = "json_extract_string(e, '$.code')"
_SCHEME = "coalesce(json_extract_string(e, '$.inScheme.code') = 'uka.se', false)"
_LANGUAGE = "json_extract_string(e, '$.language.code')"
_UKA_CODE = f"CASE WHEN {_SCHEME} AND regexp_matches({_CODE}, '^[0-9]+$') THEN TRY_CAST({_CODE} AS INTEGER) END"
_UKA_LEVEL = f"CASE WHEN ({_UKA_CODE}) IS NOT NULL AND length({_CODE}) IN (1, 3, 5) THEN length({_CODE})::INTEGER END"

SPLIT_KEYWORDS_SQL = LINE_STATUS_CTE + _ALL_SUBJECTS + """
, entries AS (
  SELECT archive, member, line_no, raw_pos, coalesce(language_code, 'und') AS language_code,
    list_filter(string_split(pref_label, '; '), lambda x, i: list_position(string_split(pref_label, '; '), x) = i) AS tokens
  FROM classified WHERE NOT uka_scheme AND pref_label IS NOT NULL
)
SELECT e.archive, e.member, e.line_no, e.raw_pos, (t.i - 1)::BIGINT AS token_pos, t.label, e.language_code
FROM entries e, LATERAL (SELECT unnest(e.tokens) AS label, unnest(range(1, len(e.tokens)::BIGINT + 1)) AS i) t
"""

# Subjects after keyword splitting, numbered across the whole list of each article.
SUBJECT_ROWS_CTE = LINE_STATUS_CTE + f"""
, subject_lists AS (
  SELECT archive, member, line_no, id, flatten(list_transform(json_extract(j, '$.master.instanceOf.subject[*]'), lambda e:
    CASE WHEN NOT {_SCHEME} AND {_LABEL} IS NOT NULL
      THEN list_transform({_TOKENS.format(_LABEL)}, lambda t: {{'label': t, 'uka_code': NULL::INTEGER,
        'uka_code_level': NULL::INTEGER, 'uka_label': NULL::VARCHAR, 'uka_scheme': false,
        'language_code': coalesce({_LANGUAGE}, 'und')}})
      ELSE [{{'label': NULL::VARCHAR, 'uka_code': {_UKA_CODE}, 'uka_code_level': {_UKA_LEVEL},
        'uka_label': CASE WHEN {_SCHEME} THEN {_LABEL} END, 'uka_scheme': {_SCHEME}, 'language_code': {_LANGUAGE}}}]
    END)) AS subjects
  FROM usable WHERE json_type(j, '$.master.instanceOf.subject') = 'ARRAY'
), subject_rows AS (
  SELECT l.archive, l.member, l.line_no, l.id, (p.i - 1)::BIGINT AS subject_pos, p.s.label AS label, p.s.uka_code AS uka_code,
    p.s.uka_code_level AS uka_code_level, p.s.uka_label AS uka_label, p.s.uka_scheme AS uka_scheme, p.s.language_code AS language_code
  FROM subject_lists l, LATERAL (SELECT unnest(l.subjects) AS s, unnest(range(1, len(l.subjects)::BIGINT + 1)) AS i) p
)
"""

_FILTER_COLUMNS = "archive, member, line_no, subject_pos, label, uka_code, uka_code_level, language_code"
_NOT_SWEDISH = "language_code IS DISTINCT FROM 'swe'"

SUBJECTS_NON_SWEDISH_SQL = SUBJECT_ROWS_CTE + f"SELECT {_FILTER_COLUMNS} FROM subject_rows WHERE {_NOT_SWEDISH}"
KEYWORDS_NON_SWEDISH_SQL = SUBJECT_ROWS_CTE + f"SELECT {_FILTER_COLUMNS} FROM subject_rows WHERE {_NOT_SWEDISH} AND uka_code IS NULL"
CODED_NON_SWEDISH_SQL = SUBJECT_ROWS_CTE + f"SELECT {_FILTER_COLUMNS} FROM subject_rows WHERE {_NOT_SWEDISH} AND uka_code IS NOT NULL"
CODED_NON_SWEDISH_AT_LEVEL_SQL = SUBJECT_ROWS_CTE + f"""
SELECT uka_code_level AS level, archive, member, line_no, subject_pos, uka_code, language_code
FROM subject_rows WHERE {_NOT_SWEDISH} AND uka_code IS NOT NULL AND uka_code_level IN (1, 3, 5)
"""
CODED_SUBJECTS_SQL = SUBJECT_ROWS_CTE + """
SELECT archive, member, line_no, subject_pos, uka_code, uka_code_level, uka_label, language_code FROM subject_rows WHERE uka_code IS NOT NULL
"""
CODED_SUBJECTS_AT_LEVEL_SQL = SUBJECT_ROWS_CTE + """
SELECT uka_code_level AS level, archive, member, line_no, subject_pos, uka_code, uka_label, language_code
FROM subject_rows WHERE uka_code IS NOT NULL AND uka_code_level IN (1, 3, 5)
"""

SUBJECTS_TABLE_SQL = SUBJECT_ROWS_CTE + """
, item_ids AS (
  SELECT code, arg_min(qid, {'rank': rank, 'qid': qid}) AS qid FROM language_items WHERE qid IS NOT NULL GROUP BY code
), item_labels AS (
  SELECT qid, label AS item_label FROM entities WHERE label IS NOT NULL
)
SELECT s.archive, s.member, s.line_no, s.id, s.subject_pos, s.label, s.uka_code, s.uka_code_level, s.uka_label, s.uka_scheme,
  s.language_code,
  CASE WHEN s.language_code IS NOT NULL THEN i.qid END AS language_qid,
  CASE WHEN s.language_code IS NOT NULL THEN coalesce(l.item_label, CASE WHEN s.language_code = 'ger' THEN 'German' ELSE 'Undetermined' END) END
    AS language_label,
  NULL::VARCHAR AS matched_wikidata_qid, false AS manually_matched
FROM subject_rows s LEFT JOIN item_ids i ON i.code = s.language_code LEFT JOIN item_labels l ON l.qid = i.qid
"""


_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _last_of(v: str, type_name: str) -> str:
    found = f"list_filter(json_extract({v}, '$.identifiedBy[*]'), lambda q: json_extract_string(q, '$.\"@type\"') = '{type_name}')"
    return f"json_extract_string(({found})[-1], '$.value')"


def _present(v: str, path: str) -> str:
    return f"coalesce(json_type({v}, '{path}'), 'NULL') <> 'NULL'"


def _normalised(v: str, is_org: str, linked: str, n_children: str) -> str:
    return (
        f"{{'is_organisation': {is_org}, "
        f"'name': CASE WHEN {is_org} THEN nullif(json_extract_string({v}, '$.name'), '') END, "
        f"'language_code': CASE WHEN {is_org} THEN coalesce(json_extract_string({v}, '$.language.code'), 'und') END, "
        f"'local_identifier': CASE WHEN {is_org} THEN {_last_of(v, 'Local')} END, "
        f"'url': CASE WHEN {is_org} THEN {_last_of(v, 'URI')} END, "
        f"'has_nested_affiliations': {_present(v, '$.hasAffiliation')}, "
        f"'linked_to_person': {linked}, 'n_children': ({n_children})::BIGINT}}"
    )


def _stripped_org(v: str) -> str:
    return f"coalesce(regexp_replace(json_extract_string({v}, '$.\"@type\"'), '^{_WS}+|{_WS}+$', '', 'g') = 'Organization', false)"


_AGENT_ORG = "coalesce(json_extract_string(e, '$.agent.\"@type\"') = 'Organization', false)"
_AGENT_ENTRY = _normalised("json_extract(e, '$.agent')", "true", "true", "0")
_CHILD = _normalised("k", _stripped_org("k"), "false", "0")
_DIRECT = _normalised("a", _stripped_org("a"), "false", "coalesce(json_array_length(a, '$.hasAffiliation'), 0)")
_FLAT = (
    f"list_concat(CASE WHEN {_AGENT_ORG} THEN [{_AGENT_ENTRY}] ELSE [] END, "
    f"flatten(list_transform(json_extract(e, '$.hasAffiliation[*]'), lambda a: "
    f"list_concat(list_transform(json_extract(a, '$.hasAffiliation[*]'), lambda k: {_CHILD}), [{_DIRECT}]))))"
)

AFFILIATION_CTE = LINE_STATUS_CTE + _CONTRIBUTIONS + f"""
, flat AS (
  SELECT *, {_FLAT} AS affiliations FROM people
)
"""

FLATTEN_AFFILIATIONS_SQL = AFFILIATION_CTE + """
SELECT archive, member, line_no, contributor_pos, list_transform(affiliations, lambda x: x.name) AS affiliation_names,
  list_transform(affiliations, lambda x: x.linked_to_person) AS linked_flags, len(affiliations)::BIGINT AS n_affiliations
FROM flat
"""

AFFILIATIONS_TABLE_SQL = AFFILIATION_CTE + """
SELECT f.archive, f.member, f.line_no, f.contributor_pos, (p.i - 1)::BIGINT AS affiliation_pos, f.id, p.x.name AS name,
  coalesce(p.x.language_code, 'und') AS language_code, p.x.local_identifier AS local_identifier, p.x.url AS url,
  p.x.has_nested_affiliations AS has_nested_affiliations, p.x.linked_to_person AS linked_to_person
FROM flat f, LATERAL (SELECT unnest(f.affiliations) AS x, unnest(range(1, len(f.affiliations)::BIGINT + 1)) AS i) p
"""

CONTRIBUTORS_TABLE_SQL = AFFILIATION_CTE + f"""
SELECT archive, member, line_no, contributor_pos, id, given_name, family_name,
  nullif(concat_ws(' ', given_name, family_name), '') AS full_name,
  CASE WHEN person THEN {_last_agent_id('ORCID')} END AS orcid,
  CASE WHEN person THEN {_last_agent_id('Local')} END AS local_identifier,
  CASE WHEN len(affiliations) > 0 THEN list_transform(affiliations, lambda x: x.name) END AS affiliation_names
FROM flat
"""

ORGANISATION_AGENTS_SQL = AFFILIATION_CTE + f"""
SELECT archive, member, line_no, contributor_pos, affiliations[1].name AS name, affiliations[1].language_code AS language_code,
  affiliations[1].local_identifier AS local_identifier, affiliations[1].url AS url,
  affiliations[1].has_nested_affiliations AS has_nested_affiliations, true AS linked_to_person
FROM flat WHERE {_AGENT_ORG}
"""

NORMALISED_AFFILIATIONS_SQL = LINE_STATUS_CTE + _CONTRIBUTIONS + f"""
, entries AS (
  SELECT c.archive, c.member, c.line_no, c.contributor_pos, (p.i - 1)::BIGINT AS entry_pos, p.a
  FROM contributions c, LATERAL (
    SELECT unnest(json_extract(c.e, '$.hasAffiliation[*]')) AS a,
           unnest(range(1, coalesce(json_array_length(c.e, '$.hasAffiliation'), 0)::BIGINT + 1)) AS i
  ) p
), normalised AS (
  SELECT archive, member, line_no, contributor_pos, entry_pos, {_DIRECT} AS x FROM entries
)
SELECT archive, member, line_no, contributor_pos, entry_pos, x.is_organisation AS is_organisation, x.name AS name,
  x.language_code AS language_code, x.local_identifier AS local_identifier, x.url AS url,
  x.has_nested_affiliations AS has_nested_affiliations, x.n_children AS n_children
FROM normalised
"""


MINIMAL_ARTICLES_SQL = LINE_STATUS_CTE + "SELECT archive, member, line_no, id, " + ", ".join(
    f"{_last_id(_PIVOT[c])} AS {c}" for c in ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url"]
) + f", {_CODES} AS language_codes, coalesce(len({_CODES}), 0)::BIGINT AS n_language_codes FROM usable"


def _size(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN json_array_length(j, '{path}') END"


PARSE_FACTS_SQL = LINE_STATUS_CTE + f"""
, facts AS (
  SELECT archive, member, line_no, j IS NOT NULL AS is_json, coalesce(json_type(j) = 'OBJECT', false) AS is_object, j FROM parsed
)
SELECT archive, member, line_no, is_json,
  CASE WHEN is_object AND json_type(j, '$.master."@id"') = 'VARCHAR' THEN json_extract_string(j, '$.master."@id"') END AS id,
  is_object AND coalesce(json_type(j, '$.master.instanceOf') = 'OBJECT', false) AS has_instance_of,
  CASE WHEN is_object THEN {_size('$.master.identifiedBy')} END::BIGINT AS n_identified_by,
  CASE WHEN is_object THEN {_size('$.master.instanceOf.hasTitle')} END::BIGINT AS n_titles_raw,
  CASE WHEN is_object THEN {_size('$.master.instanceOf.contribution')} END::BIGINT AS n_contributions
FROM facts
"""

_USES_CTE = SUBJECT_ROWS_CTE + _CONTRIBUTIONS + f"""
, flat AS (
  SELECT *, {_FLAT} AS affiliations FROM people
), uses AS (
  SELECT unnest({_CODES}) AS code FROM usable
  UNION ALL SELECT language_code FROM subject_rows WHERE language_code IS NOT NULL
  UNION ALL SELECT coalesce(x.language_code, 'und') FROM (SELECT unnest(affiliations) AS x FROM flat)
), item_ids AS (
  SELECT code, arg_min(qid, {{'rank': rank, 'qid': qid}}) AS qid FROM language_items WHERE qid IS NOT NULL GROUP BY code
)
"""

LANGUAGE_IDS_SQL = _USES_CTE + """
SELECT u.code, i.qid, count(*)::BIGINT AS uses FROM uses u LEFT JOIN item_ids i ON i.code = u.code GROUP BY u.code, i.qid
"""

LANGUAGE_LABELS_SQL = _USES_CTE + """
, codes AS (SELECT DISTINCT code FROM uses)
SELECT c.code, i.qid, coalesce(e.label, CASE WHEN c.code = 'ger' THEN 'German' ELSE 'Undetermined' END) AS label
FROM codes c LEFT JOIN item_ids i ON i.code = c.code LEFT JOIN (SELECT qid, label FROM entities WHERE label IS NOT NULL) e ON e.qid = i.qid
"""

_AFFILIATION_ROWS = AFFILIATION_CTE + """
, affiliation_rows AS (
  SELECT f.archive, f.member, f.line_no, f.contributor_pos, f.id, p.x
  FROM flat f, LATERAL (SELECT unnest(f.affiliations) AS x) p
)
"""

ARTICLES_PER_ORGANISATION_SQL = _AFFILIATION_ROWS + """
SELECT x.local_identifier AS local_identifier, x.name AS name, count(DISTINCT id)::BIGINT AS articles,
  count(DISTINCT (archive, member, line_no, contributor_pos))::BIGINT AS contributors, count(*)::BIGINT AS mentions
FROM affiliation_rows WHERE NOT x.linked_to_person AND x.name IS NOT NULL GROUP BY ALL
"""

ORGANISATION_PAIRS_SQL = _AFFILIATION_ROWS + """
, orgs AS (SELECT DISTINCT id, x.local_identifier AS org FROM affiliation_rows WHERE x.local_identifier IS NOT NULL)
SELECT a.org AS org_a, b.org AS org_b, count(*)::BIGINT AS articles FROM orgs a JOIN orgs b ON a.id = b.id AND a.org < b.org GROUP BY ALL
"""

ARTICLES_PER_ORCID_SQL = AFFILIATION_CTE + f"""
, people_ids AS (
  SELECT id, {_last_agent_id('ORCID')} AS orcid, nullif(concat_ws(' ', given_name, family_name), '') AS full_name FROM flat WHERE person
), names AS (
  SELECT orcid, full_name, count(*) AS n FROM people_ids WHERE orcid IS NOT NULL AND full_name IS NOT NULL GROUP BY ALL
)
SELECT p.orcid, count(DISTINCT p.id)::BIGINT AS articles, count(DISTINCT p.full_name)::BIGINT AS name_forms,
  (SELECT arg_min(full_name, {{'n': -n, 'name': full_name}}) FROM names WHERE names.orcid = p.orcid) AS most_common_name
FROM people_ids p WHERE p.orcid IS NOT NULL GROUP BY p.orcid
"""

KEYWORD_PAIRS_SQL = SUBJECT_ROWS_CTE + """
, labels AS (SELECT DISTINCT id, label FROM subject_rows WHERE NOT uka_scheme AND label IS NOT NULL AND label <> '')
SELECT a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS articles
FROM labels a JOIN labels b ON a.id = b.id AND a.label < b.label GROUP BY ALL HAVING count(*) >= 2
"""


_N_CONTRIBUTORS = "coalesce(json_array_length(j, '$.master.instanceOf.contribution'), 0)::BIGINT"
_ARTICLE_CORE_CTE = LINE_STATUS_CTE + f"""
, article_core AS (
  SELECT archive, member, line_no, id, {_last_id('DOI')} AS doi, ({_TITLES})[1] AS first_title,
    coalesce(len({_TITLES}), 0)::BIGINT AS n_titles, ({_N_ABSTRACTS})::BIGINT AS n_abstracts,
    coalesce(len({_CODES}), 0)::BIGINT AS n_language_codes, {_N_CONTRIBUTORS} AS n_contributors
  FROM usable
)
"""

# Stored, restarted and streamed extractions all equal one batch extraction of these columns.
ARTICLE_CORE_SQL = _ARTICLE_CORE_CTE + """
SELECT archive, member, line_no, id, doi, first_title, n_titles, n_abstracts, n_language_codes, n_contributors FROM article_core
"""

STORED_ARTICLES_SQL = _ARTICLE_CORE_CTE + "SELECT archive, member, line_no, id, doi, first_title, n_contributors FROM article_core"

ARTICLE_BATCHES_SQL = _ARTICLE_CORE_CTE + "SELECT archive, member, line_no, id, doi, first_title, n_titles, n_contributors FROM article_core"

RELOADED_ARTICLES_SQL = SUBJECT_ROWS_CTE + f"""
, counts AS (SELECT archive, member, line_no, count(*)::BIGINT AS n FROM subject_rows GROUP BY ALL)
SELECT u.archive, u.member, u.line_no, u.id, {_N_CONTRIBUTORS} AS n_contributors, coalesce(c.n, 0)::BIGINT AS n_subjects
FROM usable u LEFT JOIN counts c USING (archive, member, line_no)
"""

FULL_ARTICLES_SQL = SUBJECT_ROWS_CTE + f"""
, counts AS (SELECT archive, member, line_no, count(*)::BIGINT AS n FROM subject_rows GROUP BY ALL)
SELECT u.archive, u.member, u.line_no, u.id, """ + ", ".join(
    f"{_last_id(_PIVOT[c]).replace('json_extract(j,', 'json_extract(u.j,')} AS {c}"
    for c in ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url", "hdl", "libris_id", "unknown_local_identifier"]
) + f""",
  {_TITLES.replace("(j,", "(u.j,")} AS titles, {_ABSTRACTS.replace("(j,", "(u.j,")} AS abstracts,
  {_CODES.replace("(j,", "(u.j,")} AS language_codes,
  ({_TITLES.replace("(j,", "(u.j,")})[1] AS first_title, ({_ABSTRACTS.replace("(j,", "(u.j,")})[1] AS first_abstract,
  coalesce(len({_TITLES.replace("(j,", "(u.j,")}), 0)::BIGINT AS n_titles,
  ({_N_ABSTRACTS.replace("(j,", "(u.j,")})::BIGINT AS n_abstracts,
  coalesce(len({_CODES.replace("(j,", "(u.j,")}), 0)::BIGINT AS n_language_codes,
  {_N_CONTRIBUTORS.replace("(j,", "(u.j,")} AS n_contributors, coalesce(c.n, 0)::BIGINT AS n_subjects
FROM usable u LEFT JOIN counts c USING (archive, member, line_no)
"""

STREAMED_DECISIONS_SQL = """
WITH verdicts AS (
  SELECT label, qid, answered_at, seq,
    CASE WHEN answer = '' THEN true
         WHEN left(answer, 1) IN ('y', 'Y') THEN true
         WHEN left(answer, 1) IN ('n', 'N') THEN false END AS result
  FROM review_answers
), firsts AS (
  SELECT label, qid, arg_min(result, seq) AS result FROM verdicts WHERE result IS NOT NULL GROUP BY label, qid
), stored AS (
  SELECT label, qid, bool_or(result) AS result FROM decisions GROUP BY label, qid
)
SELECT label, qid, result FROM stored
UNION ALL
SELECT f.label, f.qid, f.result FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.label = f.label AND s.qid = f.qid)
"""


def _norm(x: str) -> str:
    return f"regexp_replace(lower({x}), '^{_WS}+|{_WS}+$', '', 'g')"


TOPIC_CTE = SUBJECT_ROWS_CTE + f"""
, keyword_labels AS (
  SELECT DISTINCT label FROM subject_rows WHERE NOT uka_scheme AND label IS NOT NULL
), terms AS (
  SELECT qid, 'label' AS source, {_norm('label')} AS norm FROM entities WHERE label IS NOT NULL
  UNION ALL
  SELECT qid, 'alias' AS source, {_norm('alias')} AS norm FROM (SELECT qid, unnest(aliases) AS alias FROM entities) WHERE alias IS NOT NULL
), prefixes AS (
  SELECT qid, source, k, len(words) AS n_words, array_to_string(words[1:k], ' ') AS prefix
  FROM (SELECT qid, source, string_split(norm, ' ') AS words FROM terms WHERE norm <> ''),
       LATERAL (SELECT unnest(range(1, len(words)::BIGINT + 1)) AS k)
), matches AS (
  SELECT l.label, p.qid, min(CASE WHEN p.k = p.n_words THEN 0 ELSE 1 END * 2 + CASE WHEN p.source = 'label' THEN 0 ELSE 1 END) AS m
  FROM keyword_labels l JOIN prefixes p ON p.prefix = {_norm('l.label')} WHERE {_norm('l.label')} <> ''
  GROUP BY ALL
), ranked AS (
  SELECT label, qid, m, row_number() OVER (
    PARTITION BY label ORDER BY m, TRY_CAST(regexp_extract(qid, '[0-9]+') AS DECIMAL(38, 0)), qid) AS rank
  FROM matches
), best AS (
  SELECT k.label, r.qid AS best_qid, e.label AS entity_label, e.description
  FROM keyword_labels k LEFT JOIN ranked r ON r.label = k.label AND r.rank = 1 LEFT JOIN entities e ON e.qid = r.qid
), verdicts AS (
  SELECT label, qid, bool_or(result) AS accepted FROM decisions GROUP BY label, qid
), applied AS (
  SELECT b.label, b.best_qid, CASE WHEN coalesce(v.accepted, false) THEN b.best_qid END AS matched_wikidata_qid
  FROM best b LEFT JOIN verdicts v ON v.label = b.label AND v.qid = b.best_qid
)
"""

TOPIC_CANDIDATES_SQL = TOPIC_CTE + """
SELECT r.label, r.rank::INTEGER AS rank, r.qid, CASE WHEN r.m < 2 THEN 'exact' ELSE 'prefix' END AS match_kind,
  CASE WHEN r.m % 2 = 0 THEN 'label' ELSE 'alias' END AS match_source, e.label AS entity_label, e.description
FROM ranked r LEFT JOIN entities e ON e.qid = r.qid
"""

BEST_TOPIC_SQL = TOPIC_CTE + "SELECT label, best_qid, entity_label, description FROM best"

APPLIED_DECISIONS_SQL = TOPIC_CTE + """
SELECT label, best_qid, matched_wikidata_qid, matched_wikidata_qid IS NOT NULL AS manually_matched FROM applied
"""

REVIEW_QUEUE_SQL = TOPIC_CTE + """
, uses AS (SELECT label, count(*)::BIGINT AS subjects FROM subject_rows WHERE label IS NOT NULL GROUP BY label)
SELECT b.label, b.best_qid AS qid, b.entity_label, b.description, coalesce(u.subjects, 0)::BIGINT AS subjects
FROM best b LEFT JOIN uses u ON u.label = b.label
WHERE b.best_qid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM decisions d WHERE d.label = b.label AND d.qid = b.best_qid)
"""

LINKED_SUBJECTS_SQL = TOPIC_CTE + """
SELECT s.archive, s.member, s.line_no, s.subject_pos, s.label, a.best_qid, a.matched_wikidata_qid,
  a.matched_wikidata_qid IS NOT NULL AS manually_matched
FROM subject_rows s JOIN applied a ON a.label = s.label WHERE NOT s.uka_scheme AND s.label IS NOT NULL
"""

ARTICLES_PER_LANGUAGE_SQL = LINE_STATUS_CTE + f"""
, codes AS (
  SELECT id, CASE WHEN len({_CODES}) > 0 THEN {_CODES} ELSE [NULL::VARCHAR] END AS codes FROM usable
), per_code AS (
  SELECT code, count(DISTINCT id)::BIGINT AS articles FROM (SELECT id, unnest(codes) AS code FROM codes) GROUP BY code
), item_ids AS (
  SELECT code, arg_min(qid, {{'rank': rank, 'qid': qid}}) AS qid FROM language_items WHERE qid IS NOT NULL GROUP BY code
)
SELECT p.code, CASE WHEN p.code IS NOT NULL THEN coalesce(e.label, CASE WHEN p.code = 'ger' THEN 'German' ELSE 'Undetermined' END) END AS label,
  p.articles
FROM per_code p LEFT JOIN item_ids i ON i.code = p.code LEFT JOIN (SELECT qid, label FROM entities WHERE label IS NOT NULL) e ON e.qid = i.qid
"""


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


DUPLICATE_DOIS_SQL = LINE_STATUS_CTE + f"""
, dois AS (
  SELECT archive, member, line_no, id, lower({_strip("json_extract_string(e, '$.value')")}) AS doi
  FROM (SELECT archive, member, line_no, id, unnest(json_extract(j, '$.master.identifiedBy[*]')) AS e FROM usable)
  WHERE json_extract_string(e, '$."@type"') = 'DOI' AND json_extract_string(e, '$.value') IS NOT NULL
)
SELECT doi, count(DISTINCT id)::BIGINT AS ids, count(DISTINCT (archive, member, line_no))::BIGINT AS lines
FROM dois GROUP BY doi HAVING count(DISTINCT id) >= 2
"""

KEYWORD_VARIANTS_SQL = SUBJECT_ROWS_CTE + f"""
, per_label AS (SELECT label, count(*) AS n FROM subject_rows WHERE NOT uka_scheme AND label IS NOT NULL GROUP BY label)
SELECT nfc_normalize(lower({_strip('label')})) AS normal_form, count(*)::BIGINT AS variants, sum(n)::BIGINT AS uses,
  arg_min(label, {{'n': -n, 'label': label}}) AS most_used
FROM per_label GROUP BY 1 HAVING count(*) >= 2
"""

SHARED_TITLES_SQL = LINE_STATUS_CTE + f"""
, firsts AS (SELECT id, ({_TITLES})[1] AS title FROM usable)
SELECT {_strip(f"regexp_replace(lower(nfc_normalize(title)), '{_WS}+', ' ', 'g')")} AS normal_title,
  count(DISTINCT id)::BIGINT AS ids, count(*)::BIGINT AS lines
FROM firsts WHERE title IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

STALE_LOOKUP_KEYS_SQL = _USES_CTE + """
, needed AS (
  SELECT DISTINCT 'language_item' AS kind, code AS key FROM uses
  UNION SELECT DISTINCT 'entity_label', i.qid FROM (SELECT DISTINCT code FROM uses) c JOIN item_ids i ON i.code = c.code
  UNION SELECT DISTINCT 'search', label FROM subject_rows WHERE NOT uka_scheme AND label IS NOT NULL
), fresh AS (
  SELECT DISTINCT kind, key FROM stored_lookups WHERE fetched_on BETWEEN DATE '2026-07-01' - INTERVAL 50 DAY AND DATE '2026-07-01'
)
SELECT n.kind, n.key FROM needed n WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.kind = n.kind AND f.key = n.key)
"""

SEARCH_HITS_SQL = """
WITH rows AS (
  SELECT DISTINCT key, fetched_on, response FROM stored_lookups WHERE kind = 'search'
), checked AS (
  SELECT *, coalesce(json_valid(response)
    AND json_type(response, '$.success') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_extract(response, '$.success')::DOUBLE = 1, false) AS ok FROM rows
), hits AS (
  SELECT c.key, c.fetched_on, h.e, h.i FROM checked c, LATERAL (
    SELECT unnest(json_extract(c.response, '$.search[*]')) AS e,
           unnest(range(1, coalesce(json_array_length(c.response, '$.search'), 0)::BIGINT + 1)) AS i
  ) h WHERE c.ok AND json_type(c.response, '$.search') = 'ARRAY'
)
SELECT key, fetched_on, 'ok' AS status, i::INTEGER AS rank, json_extract_string(e, '$.id') AS qid,
  json_extract_string(e, '$.label') AS entity_label, json_extract_string(e, '$.description') AS description,
  CASE WHEN json_type(e, '$.aliases') = 'ARRAY' THEN list_transform(json_extract(e, '$.aliases[*]'), lambda a: json_extract_string(a, '$')) END AS aliases
FROM hits
UNION ALL
SELECT key, fetched_on, 'rejected', NULL, NULL, NULL, NULL, NULL FROM checked WHERE NOT ok
"""


# The language dimension as one map row, joined to every usable line for per-element lookups.
_LANGUAGE_MAP_CTE = LINE_STATUS_CTE + """
, item_ids AS (
  SELECT code, arg_min(qid, {'rank': rank, 'qid': qid}) AS qid FROM language_items WHERE qid IS NOT NULL GROUP BY code
), language_map AS (
  SELECT map_from_entries(list({'k': i.code, 'v': {'qid': i.qid, 'label': e.label}})) AS m
  FROM item_ids i LEFT JOIN (SELECT qid, label FROM entities WHERE label IS NOT NULL) e ON e.qid = i.qid
), mapped AS (
  SELECT u.*, language_map.m FROM usable u, language_map
)
"""

_FALLBACK = "CASE WHEN c = 'ger' THEN 'German' ELSE 'Undetermined' END"
_QIDS = f"list_transform({_CODES}, lambda c: m[c].qid)"
_LABELS = f"list_transform({_CODES}, lambda c: coalesce(m[c].label, {_FALLBACK}))"

EXTRACTED_ARTICLES_SQL = _LANGUAGE_MAP_CTE + "SELECT archive, member, line_no, id, " + ", ".join(
    f"{_last_id(_PIVOT[c])} AS {c}"
    for c in ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url", "hdl", "libris_id", "unknown_local_identifier"]
) + f""",
  {_TITLES} AS titles, {_ABSTRACTS} AS abstracts, {_CODES} AS language_codes, {_QIDS} AS language_qids, {_LABELS} AS language_labels,
  ({_TITLES})[1] AS first_title, ({_ABSTRACTS})[1] AS first_abstract, coalesce(len({_TITLES}), 0)::BIGINT AS n_titles,
  ({_N_ABSTRACTS})::BIGINT AS n_abstracts, coalesce(len({_CODES}), 0)::BIGINT AS n_language_codes, {_N_CONTRIBUTORS} AS n_contributors
FROM mapped
"""

EXTRACTED_MINIMAL_SQL = _LANGUAGE_MAP_CTE + "SELECT archive, member, line_no, id, " + ", ".join(
    f"{_last_id(_PIVOT[c])} AS {c}"
    for c in ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url", "hdl", "libris_id", "unknown_local_identifier"]
) + f", {_CODES} AS language_codes, {_LABELS} AS language_labels, coalesce(len({_CODES}), 0)::BIGINT AS n_language_codes FROM mapped"

LANGUAGE_DIMENSION_SQL = """
WITH latest AS (
  SELECT kind, key, response, row_number() OVER (PARTITION BY kind, key ORDER BY fetched_on DESC, response) AS r
  FROM stored_lookups WHERE kind IN ('language_item', 'entity_label')
), codes AS (
  SELECT key AS code,
    CASE WHEN json_valid(response) THEN regexp_replace(json_extract_string(response, '$.results.bindings[0].item.value'), '^.*/', '') END AS qid
  FROM latest WHERE kind = 'language_item' AND r = 1
), labels AS (
  SELECT key AS qid, response FROM latest WHERE kind = 'entity_label' AND r = 1
)
SELECT c.code, c.qid,
  CASE WHEN json_valid(l.response) THEN json_extract_string(l.response, '$.entities."' || c.qid || '".labels.en.value') END AS label
FROM codes c LEFT JOIN labels l ON l.qid = c.qid
"""

_TEXTS_CTE = LINE_STATUS_CTE + f"""
, texts AS (
  SELECT archive, member, line_no, id, list_distinct({_CODES}) AS codes,
    lower(substring(json_extract_string(j, '$.master.instanceOf.summary[0].label'), 1, 500)) AS text
  FROM usable
), clean AS (
  SELECT *, CASE WHEN text IS NOT NULL AND NOT regexp_matches(text, {_BLANK}) THEN text END AS t FROM texts
), grams AS (
  SELECT c.archive, c.member, c.line_no, c.codes, substring(c.t, p.i, 3) AS trigram
  FROM clean c, LATERAL (SELECT unnest(range(1, greatest(length(c.t) - 1, 1)::BIGINT)) AS i) p
  WHERE c.t IS NOT NULL AND regexp_matches(substring(c.t, p.i, 3), '^\\p{{L}}{{3}}$')
), counted AS (
  SELECT codes[1] AS language, trigram, count(*) AS occurrences FROM grams WHERE len(codes) = 1 GROUP BY ALL
), profile AS (
  SELECT language, trigram, occurrences,
    row_number() OVER (PARTITION BY language ORDER BY occurrences DESC, trigram) AS rank FROM counted
), kept AS (
  SELECT language, trigram, rank, 301 - rank AS weight, occurrences FROM profile WHERE rank <= 300
), scores AS (
  SELECT g.archive, g.member, g.line_no, k.language, sum(k.weight) AS score
  FROM grams g JOIN kept k ON k.trigram = g.trigram GROUP BY ALL
), best AS (
  SELECT archive, member, line_no, arg_min(language, {{'neg': -score, 'language': language}}) AS language, max(score) AS score
  FROM scores GROUP BY ALL
), detected AS (
  SELECT c.archive, c.member, c.line_no, c.id, c.codes, b.language AS detected_language, b.score::BIGINT AS score
  FROM clean c LEFT JOIN best b USING (archive, member, line_no)
)
"""

LANGUAGE_PROFILES_SQL = _TEXTS_CTE + """
SELECT language, trigram, rank::INTEGER AS rank, weight::INTEGER AS weight, occurrences::BIGINT AS occurrences FROM kept
"""

DETECTED_LANGUAGES_SQL = _TEXTS_CTE + "SELECT archive, member, line_no, detected_language, score FROM detected"

DETECTION_ACCURACY_SQL = _TEXTS_CTE + """
SELECT codes[1] AS declared, count(*)::BIGINT AS articles, count(*) FILTER (WHERE detected_language = codes[1])::BIGINT AS correct,
  count(*) FILTER (WHERE detected_language = codes[1]) / count(*) AS accuracy
FROM detected WHERE len(codes) = 1 AND detected_language IS NOT NULL GROUP BY 1
"""

LANGUAGE_MISMATCHES_SQL = _TEXTS_CTE + """
SELECT archive, member, line_no, id, codes[1] AS declared, detected_language, score
FROM detected WHERE len(codes) = 1 AND detected_language IS NOT NULL AND detected_language <> codes[1]
"""


_CHILD_CTE = _USES_CTE + """
, affiliation_rows AS (SELECT archive, member, line_no, id FROM (SELECT archive, member, line_no, id, unnest(affiliations) AS x FROM flat))
"""

CHILD_TABLE_IDS_SQL = _CHILD_CTE + """
SELECT 'subjects' AS "table", count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids FROM subject_rows
UNION ALL SELECT 'contributors', count(*)::BIGINT, count(DISTINCT id)::BIGINT FROM flat
UNION ALL SELECT 'affiliations', count(*)::BIGINT, count(DISTINCT id)::BIGINT FROM affiliation_rows
"""

CHILD_TABLE_ARTICLES_SQL = _CHILD_CTE + """
SELECT 'subjects' AS "table", count(*)::BIGINT AS rows, count(DISTINCT (archive, member, line_no))::BIGINT AS articles FROM subject_rows
UNION ALL SELECT 'contributors', count(*)::BIGINT, count(DISTINCT (archive, member, line_no))::BIGINT FROM flat
UNION ALL SELECT 'affiliations', count(*)::BIGINT, count(DISTINCT (archive, member, line_no))::BIGINT FROM affiliation_rows
"""


def _profile_cell(name: str, kind: str) -> str:
    num = {"int": f"{name}::DOUBLE", "bool": f"{name}::INTEGER::DOUBLE"}.get(kind, "NULL::DOUBLE")
    return f"SELECT '{name}' AS column_name, {name}::VARCHAR AS v, {num} AS x FROM subjects"


PROFILE_SUBJECTS_SQL = SUBJECTS_TABLE_SQL.replace(
    "SELECT s.archive, s.member", ", subjects AS (SELECT s.archive, s.member", 1
) + ") , cells AS (" + " UNION ALL ".join(
    _profile_cell(n, k)
    for n, k in [
        ("label", "str"), ("uka_code", "int"), ("uka_code_level", "int"), ("uka_label", "str"), ("uka_scheme", "bool"),
        ("language_code", "str"), ("language_qid", "str"), ("language_label", "str"), ("matched_wikidata_qid", "str"),
        ("manually_matched", "bool"),
    ]
) + """
), counted AS (
  SELECT column_name, v, x, count(*) AS c FROM cells WHERE v IS NOT NULL GROUP BY ALL
), tops AS (
  SELECT column_name, arg_min(v, {'c': -c, 'x': x, 'v': v}) AS top, max(c)::BIGINT AS freq, count(*)::BIGINT AS distinct_count,
    sum(c)::BIGINT AS count FROM counted GROUP BY column_name
), stats AS (
  SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
  FROM cells WHERE v IS NOT NULL AND column_name IN ('uka_code', 'uka_code_level') GROUP BY column_name
), names AS (SELECT DISTINCT column_name FROM cells)
SELECT n.column_name, coalesce(t.count, 0)::BIGINT AS count, coalesce(t.distinct_count, 0)::BIGINT AS distinct_count, t.top, t.freq,
  s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN tops t USING (column_name) LEFT JOIN stats s USING (column_name)
"""


_SUBJECTS_CTE = SUBJECTS_TABLE_SQL.replace("SELECT s.archive, s.member", ", subjects AS (SELECT s.archive, s.member", 1) + ")"
_NL = "chr(10)"

DISPLAY_LABELS_SQL = _SUBJECTS_CTE + _CONTRIBUTIONS + f"""
, flat AS (
  SELECT *, {_FLAT} AS affiliations FROM people
), affiliation_rows AS (
  SELECT f.archive, f.member, f.line_no, f.contributor_pos, (p.i - 1)::BIGINT AS affiliation_pos, p.x.name AS name,
    coalesce(p.x.language_code, 'und') AS code
  FROM flat f, LATERAL (SELECT unnest(f.affiliations) AS x, unnest(range(1, len(f.affiliations)::BIGINT + 1)) AS i) p
), labelled AS (
  SELECT a.*, coalesce(l.item_label, CASE WHEN a.code = 'ger' THEN 'German' ELSE 'Undetermined' END) AS lang
  FROM affiliation_rows a LEFT JOIN item_ids i ON i.code = a.code LEFT JOIN item_labels l ON l.qid = i.qid
)
SELECT 'subject' AS kind, archive, member, line_no, subject_pos AS pos, -1::BIGINT AS sub_pos,
  CASE WHEN uka_scheme THEN
    CASE WHEN uka_code_level IS NOT NULL THEN 'UKÄ: ' || uka_label || ' (' || CASE WHEN language_code IS NULL THEN 'no language code found'
      ELSE language_label END || ')' || {_NL} || 'UKÄ level ' || uka_code_level || ': ' || uka_code || {_NL} END
  ELSE
    CASE WHEN label IS NOT NULL THEN 'Non-UKÄ: ' || label || ' (' || CASE WHEN language_code IS NULL THEN 'no language code found'
      ELSE language_label END || ')' END
  END AS display
FROM subjects
UNION ALL
SELECT 'affiliation', archive, member, line_no, contributor_pos, affiliation_pos, name || ' (' || lang || ')' FROM labelled
"""


_KNOWN_TYPES = ", ".join(f"'{t}'" for t in _PIVOT.values())

AUDIT_ANOMALIES_SQL = TOPIC_CTE + _CONTRIBUTIONS + f"""
, flat AS (
  SELECT *, {_FLAT} AS affiliations FROM people
), uses AS (
  SELECT unnest({_CODES}) AS code FROM usable
  UNION ALL SELECT language_code FROM subject_rows WHERE language_code IS NOT NULL
  UNION ALL SELECT coalesce(x.language_code, 'und') FROM (SELECT unnest(affiliations) AS x FROM flat)
), item_ids AS (
  SELECT code, arg_min(qid, {{'rank': rank, 'qid': qid}}) AS qid FROM language_items WHERE qid IS NOT NULL GROUP BY code
), subject_entries AS (
  SELECT unnest(json_extract(j, '$.master.instanceOf.subject[*]')) AS e FROM usable
), issues AS (
  SELECT 'identifier_type' AS kind, json_extract_string(e, '$."@type"') AS value
  FROM (SELECT unnest(json_extract(j, '$.master.identifiedBy[*]')) AS e FROM usable)
  WHERE json_extract_string(e, '$."@type"') IS NULL OR json_extract_string(e, '$."@type"') NOT IN ({_KNOWN_TYPES})
  UNION ALL
  SELECT 'agent_type', json_extract_string(e, '$.agent."@type"') FROM contributions
  WHERE json_type(e, '$.agent') = 'OBJECT'
    AND coalesce(json_extract_string(e, '$.agent."@type"') NOT IN ('Person', 'Organization'), true)
  UNION ALL
  SELECT 'affiliation_type', json_extract_string(a, '$."@type"')
  FROM (SELECT unnest(json_extract(e, '$.hasAffiliation[*]')) AS a FROM contributions) WHERE NOT {_stripped_org('a')}
  UNION ALL
  SELECT 'subject_scheme', json_extract_string(e, '$.inScheme.code') FROM subject_entries
  WHERE json_extract_string(e, '$.inScheme.code') IS NOT NULL AND json_extract_string(e, '$.inScheme.code') <> 'uka.se'
  UNION ALL
  SELECT 'uka_code', json_extract_string(e, '$.code') FROM subject_entries
  WHERE json_extract_string(e, '$.inScheme.code') = 'uka.se' AND json_extract_string(e, '$.code') IS NOT NULL AND NOT coalesce(
    regexp_matches(json_extract_string(e, '$.code'), '^[0-9]+$') AND TRY_CAST(json_extract_string(e, '$.code') AS INTEGER) IS NOT NULL
    AND length(json_extract_string(e, '$.code')) IN (1, 3, 5), false)
)
SELECT kind, value, count(*)::BIGINT AS n FROM issues GROUP BY ALL
UNION ALL
SELECT 'language_unresolved', u.code, count(*)::BIGINT FROM uses u LEFT JOIN item_ids i ON i.code = u.code WHERE i.qid IS NULL GROUP BY u.code
UNION ALL
SELECT 'keyword_without_candidate', s.label, count(*)::BIGINT FROM subject_rows s
WHERE NOT s.uka_scheme AND s.label IS NOT NULL AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.label = s.label) GROUP BY s.label
"""


_SUBJECT_TEXT = f"""CASE WHEN uka_scheme THEN
    CASE WHEN uka_code_level IS NOT NULL THEN 'UKÄ: ' || uka_label || ' (' || CASE WHEN language_code IS NULL THEN 'no language code found'
      ELSE language_label END || ')' || {_NL} || 'UKÄ level ' || uka_code_level || ': ' || uka_code || {_NL} END
  ELSE
    CASE WHEN label IS NOT NULL THEN 'Non-UKÄ: ' || label || ' (' || CASE WHEN language_code IS NULL THEN 'no language code found'
      ELSE language_label END || ')' END
  END"""


def _level_list(level: int) -> str:
    return (
        f"string_agg(display, '; ' ORDER BY subject_pos) FILTER (WHERE language_code IS DISTINCT FROM 'swe' "
        f"AND uka_code IS NOT NULL AND uka_code_level = {level})"
    )


ARTICLE_DIGESTS_SQL = _SUBJECTS_CTE + f"""
, shown AS (SELECT *, {_SUBJECT_TEXT} AS display FROM subjects
), per_article AS (
  SELECT archive, member, line_no, {_level_list(5)} AS s5, {_level_list(3)} AS s3, {_level_list(1)} AS s1,
    string_agg(display, '; ' ORDER BY subject_pos) FILTER (WHERE language_code IS DISTINCT FROM 'swe' AND uka_code IS NULL) AS k
  FROM shown GROUP BY ALL
), heads AS (
  SELECT archive, member, line_no, id, {_last_id('URI')} AS url, {_last_id('DOI')} AS doi, {_last_id('PMID')} AS pmid,
    {_last_id('ScopusID')} AS scopusid, array_to_string({_TITLES}, '; ') AS titles
  FROM usable
)
SELECT h.archive, h.member, h.line_no,
  'id:' || coalesce(h.id, '') || {_NL} || 'titles:' || coalesce(h.titles, '') || {_NL} || 'url:' || coalesce(h.url, '') || {_NL}
  || 'doi:' || coalesce(h.doi, '') || {_NL} || 'pmid:' || coalesce(h.pmid, '') || {_NL} || 'scopusid:' || coalesce(h.scopusid, '') || {_NL}
  || 'non-swedish UKÄ level five subjects: ' || coalesce(p.s5, '') || {_NL}
  || 'non-swedish UKÄ level three subjects: ' || coalesce(p.s3, '') || {_NL}
  || 'non-swedish UKÄ level one subjects: ' || coalesce(p.s1, '') || {_NL}
  || 'non-swedish non-UKÄ subjects: ' || coalesce(p.k, '') AS digest
FROM heads h LEFT JOIN per_article p USING (archive, member, line_no)
"""


# Connected components by transitive closure: fine for checking, quadratic in component size.
IDENTIFIER_CLUSTERS_SQL = LINE_STATUS_CTE.replace("WITH src AS", "WITH RECURSIVE src AS", 1) + f"""
, keyed AS (
  SELECT {{'a': archive, 'm': member, 'n': line_no}} AS line, id, j FROM usable
), nodes AS (
  SELECT line, 'id:' || id AS node FROM keyed
  UNION
  SELECT line, t || ':' || CASE WHEN t = 'DOI' THEN lower(v) ELSE v END
  FROM (
    SELECT line, json_extract_string(e, '$."@type"') AS t, {_strip("json_extract_string(e, '$.value')")} AS v
    FROM (SELECT line, unnest(json_extract(j, '$.master.identifiedBy[*]')) AS e FROM keyed)
  ) WHERE t IN ('DOI', 'PMID', 'ISI') AND v IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.line AS src, b.line AS dst FROM nodes a JOIN nodes b ON a.node = b.node
), reach(src, dst) AS (
  SELECT line, line FROM keyed
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
), clusters AS (
  SELECT r.src, min(k.id) AS cluster_id, count(DISTINCT r.dst)::BIGINT AS cluster_lines, count(DISTINCT k.id)::BIGINT AS cluster_ids
  FROM reach r JOIN keyed k ON k.line = r.dst GROUP BY r.src
)
SELECT src.a AS archive, src.m AS member, src.n AS line_no, cluster_id, cluster_lines, cluster_ids FROM clusters
"""
