"""DuckDB SQL that states what each job returns, over the tables registered as views.

These queries are independent, plain-SQL statements of the same rules the
Spark jobs implement; the test suite runs both and compares the results.
Fragments shared by several statements are composed below; each named
constant is the complete statement for the job of the same name.
"""

from __future__ import annotations

PAYLOAD = ["type", "title", "director", "cast", "country", "date_added", "release_year",
           "rating", "duration", "listed_in", "description"]
TITLE = ["show_id"] + PAYLOAD
MESSAGE_FIELDS = ["show_id"] + sorted(PAYLOAD)


def _q(c: str) -> str:
    return f'"{c}"'


def _cols(prefix: str = "", names: list[str] = TITLE) -> str:
    p = f"{prefix}." if prefix else ""
    return ", ".join(f"{p}{_q(c)}" for c in names)


def _date(x: str) -> str:
    return (f"CAST(COALESCE(try_strptime(trim({x}), '%Y-%m-%d'), "
            f"try_strptime(trim({x}), '%B %-d, %Y')) AS DATE)")


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def _iso_date(x: str) -> str:
    return f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"


def _id_number(x: str) -> str:
    stripped = f"regexp_replace({x}, '(?s)^(.*?)s', '\\1')"
    lead = f"regexp_extract({stripped}, '^\\s*([+-]?[0-9]+)', 1)"
    return f"(CASE WHEN {lead} <> '' THEN TRY_CAST({lead} AS BIGINT) END)"


def _sort_key(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN {d} <> '' THEN TRY_CAST({d} AS BIGINT) END)"


def _differs(a: str, b: str, names: list[str] = PAYLOAD) -> str:
    return "(" + " OR ".join(f"{a}.{_q(c)} IS DISTINCT FROM {b}.{_q(c)}" for c in names) + ")"


def _differs_compat(a: str, b: str) -> str:
    return "(" + " OR ".join(f"COALESCE({a}.{_q(c)} <> {b}.{_q(c)}, FALSE)" for c in PAYLOAD) + ")"


NL = "chr(10)"
HEADER = ("CASE logg WHEN 'new data' THEN '✨ *New Data:*' WHEN 'updated' THEN '\U0001F504 *Changed Data:*' "
          "WHEN 'deleted' THEN '❌ *Deleted Data:*' END")


def _message(prefix: str = "") -> str:
    p = f"{prefix}." if prefix else ""
    parts = [f"({HEADER.replace('logg', p + 'logg')})", f"{NL} || {NL}"]
    for c in MESSAGE_FIELDS:
        parts.append(f"'*{c}:* ' || COALESCE(CAST({p}{_q(c)} AS VARCHAR), 'null') || {NL}")
    return " || ".join(parts)


# --- shared fragments ------------------------------------------------------------------------------

STATE_TYPED = (
    "state_typed AS (SELECT show_id, type, title, director, s.\"cast\", country, "
    f"{_date('date_added')} AS date_added, {_int('release_year')} AS release_year, "
    "rating, duration, listed_in, description, logg FROM title_state s)"
)
LIVE = "live AS (SELECT * FROM state_typed WHERE logg IS DISTINCT FROM 'deleted')"

SUBSCRIBERS = (
    "sub_lines AS (SELECT line, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t "
    "FROM subscriber_file), "
    "sub_parsed AS (SELECT line, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS id "
    "FROM sub_lines), "
    "subs AS (SELECT DISTINCT id AS chat_id FROM sub_parsed WHERE id IS NOT NULL)"
)

_YEAR = ("CASE WHEN json_type(json_extract(js, '$.release_year')) IN ('BIGINT', 'UBIGINT') "
         "THEN TRY_CAST(json_extract_string(js, '$.release_year') AS INTEGER) END")
_FIELD_TEXT = ", ".join(
    f"{_YEAR} AS release_year" if c == "release_year" else f"json_extract_string(js, '$.{c}') AS {_q(c)}"
    for c in TITLE
)
FEED = (
    "msgs AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM title_feed), "
    "dec AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", \"value\", "
    "CASE WHEN \"value\" IS NOT NULL AND octet_length(\"value\") > 0 THEN try(decode(\"value\")) END AS js "
    "FROM msgs), "
    "cls AS (SELECT *, CASE WHEN \"value\" IS NULL OR octet_length(\"value\") = 0 THEN 'empty' "
    "WHEN js IS NULL OR NOT json_valid(js) THEN 'malformed' "
    "WHEN json_type(CAST(js AS JSON)) <> 'OBJECT' THEN 'malformed' "
    "WHEN json_extract(js, '$.show_id') IS NULL OR json_type(json_extract(js, '$.show_id')) = 'NULL' "
    "THEN 'missing_key' END AS reason FROM dec), "
    "recs AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", "
    f"{_FIELD_TEXT}, "
    "(json_type(json_extract(js, '$.release_year')) IS NOT NULL "
    "AND json_type(json_extract(js, '$.release_year')) <> 'NULL' "
    "AND (json_type(json_extract(js, '$.release_year')) NOT IN ('BIGINT', 'UBIGINT') "
    "OR TRY_CAST(json_extract_string(js, '$.release_year') AS INTEGER) IS NULL)) AS corrupt "
    "FROM cls WHERE reason IS NULL), "
    "trecs AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", show_id, type, title, director, "
    f"\"cast\", country, {_date('date_added')} AS date_added, release_year, rating, duration, listed_in, "
    "description, corrupt FROM recs)"
)
FEED_ALL = (
    "fmsgs AS (SELECT * FROM title_feed), "
    "fdec AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", \"value\", "
    "CASE WHEN \"value\" IS NOT NULL AND octet_length(\"value\") > 0 THEN try(decode(\"value\")) END AS js "
    "FROM fmsgs), "
    "fok AS (SELECT * FROM fdec WHERE js IS NOT NULL AND json_valid(js) "
    "AND json_type(CAST(js AS JSON)) = 'OBJECT' AND json_extract(js, '$.show_id') IS NOT NULL "
    "AND json_type(json_extract(js, '$.show_id')) <> 'NULL'), "
    "frecs AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", "
    f"{_FIELD_TEXT} FROM fok), "
    "ftrecs AS (SELECT \"partition\", \"offset\", snapshot_id, \"timestamp\", show_id, type, title, director, "
    f"\"cast\", country, {_date('date_added')} AS date_added, release_year, rating, duration, listed_in, "
    "description FROM frecs), "
    "titles AS (SELECT snapshot_id, " + _cols(names=TITLE) + " FROM (SELECT *, row_number() OVER ("
    "PARTITION BY snapshot_id, show_id ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) AS rn "
    "FROM ftrecs) WHERE rn = 1)"
)


def _snap(k: int) -> str:
    return f"snap AS (SELECT {_cols(names=TITLE)} FROM titles WHERE snapshot_id = {k})"


def _diff_select(snap: str, stored: str, differs: str) -> str:
    pick = ", ".join(
        f"CASE WHEN s.show_id IS NULL THEN t.{_q(c)} ELSE s.{_q(c)} END AS {_q(c)}" for c in PAYLOAD)
    return (
        f"SELECT COALESCE(s.show_id, t.show_id) AS show_id, {pick}, "
        "CASE WHEN t.show_id IS NULL THEN 'new data' WHEN s.show_id IS NULL THEN 'deleted' ELSE 'updated' END AS logg "
        f"FROM {snap} s FULL OUTER JOIN {stored} t ON s.show_id = t.show_id "
        f"WHERE t.show_id IS NULL OR s.show_id IS NULL OR {differs}"
    )


SNAPSHOT_DIFF_BODY = _diff_select("snap", "live", _differs("s", "t"))

# --- catalog ---------------------------------------------------------------------------------------

CATALOG_LIST_VIEW = "SELECT show_id, title, type FROM title_catalog"
CATALOG_DETAIL_VIEW = f"SELECT {_cols('c')} FROM title_catalog c"
CATALOG_LOOKUP = (
    f"WITH k AS (SELECT DISTINCT show_id FROM title_edits WHERE show_id IS NOT NULL) "
    f"SELECT k.show_id, {', '.join('c.' + _q(x) for x in PAYLOAD)}, c.show_id IS NOT NULL AS found "
    "FROM k LEFT JOIN title_catalog c ON c.show_id = k.show_id"
)
CATALOG_MISSING_REQUIRED = (
    "SELECT show_id, missing FROM (SELECT show_id, list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END, "
    "CASE WHEN type IS NULL OR type = '' THEN 'type' END, "
    "CASE WHEN release_year IS NULL THEN 'release_year' END], lambda x: x IS NOT NULL) AS missing FROM title_catalog) "
    "WHERE len(missing) > 0"
)
ID_SORT_KEY = f"SELECT show_id, {_sort_key('show_id')} AS sort_key FROM title_catalog"
ID_NUMBER = f"SELECT show_id, {_id_number('show_id')} AS id_number FROM title_catalog"
NEXT_SHOW_ID = (
    f"SELECT 's' || CAST(COALESCE(MAX({_id_number('show_id')}), 0) + 1 AS VARCHAR) AS next_id FROM title_catalog"
)
NATURAL_SORT = (
    "SELECT CAST(row_number() OVER (ORDER BY sort_key ASC NULLS LAST, show_id) AS BIGINT) AS position, "
    f"show_id, sort_key FROM (SELECT show_id, {_sort_key('show_id')} AS sort_key FROM title_catalog)"
)
CATALOG_PAGE = (
    "SELECT position, show_id, title, type FROM (SELECT CAST(row_number() OVER (ORDER BY sort_key ASC NULLS LAST, "
    f"show_id) AS BIGINT) AS position, show_id, title, type FROM (SELECT show_id, title, type, {_sort_key('show_id')} "
    "AS sort_key FROM title_catalog)) WHERE position BETWEEN 1 AND 100"
)
CATALOG_PAGE_TOTALS = (
    "SELECT CAST(count(*) AS BIGINT) AS total_elements, CAST(ceil(count(*) / 100.0) AS BIGINT) AS total_pages "
    "FROM title_catalog"
)
_ALLOC = (
    f"m AS (SELECT COALESCE(MAX({_id_number('show_id')}), 0) AS m FROM title_catalog), "
    "alloc AS (SELECT request_id, 's' || CAST((SELECT m FROM m) + row_number() OVER (ORDER BY request_id) AS VARCHAR) "
    "AS new_id FROM title_edits WHERE op = 'insert' AND show_id IS NULL)"
)
ALLOCATE_IDS = f"WITH {_ALLOC} SELECT request_id, new_id AS show_id FROM alloc"
_MISSING = (
    "list_filter([CASE WHEN show_id IS NULL OR (op = 'insert' AND show_id = '') THEN 'show_id' END, "
    "CASE WHEN op = 'insert' AND (title IS NULL OR title = '') THEN 'title' END, "
    "CASE WHEN op = 'insert' AND (type IS NULL OR type = '') THEN 'type' END, "
    "CASE WHEN op = 'insert' AND release_year IS NULL THEN 'release_year' END], lambda x: x IS NOT NULL)"
)
VALIDATE_REQUIRED = (
    f"SELECT request_id, op, {_MISSING} AS missing, len({_MISSING}) = 0 AS valid FROM title_edits"
)
FILL_DEFAULTS = (
    "SELECT request_id, show_id, "
    + ", ".join(
        f"COALESCE({_iso_date('date_added')}, DATE '2026-03-05') AS date_added" if c == "date_added"
        else "COALESCE(release_year, 0) AS release_year" if c == "release_year"
        else f"COALESCE(e.{_q(c)}, '') AS {_q(c)}"
        for c in PAYLOAD)
    + " FROM title_edits e WHERE op = 'insert'"
)
EXISTING_KEYS = (
    "SELECT request_id, op, show_id FROM title_edits e WHERE EXISTS "
    "(SELECT 1 FROM title_catalog c WHERE c.show_id = e.show_id)"
)


def _single_op(op: str, present: str, absent: str, eligible: str = "TRUE", with_alloc: bool = False) -> str:
    src = "title_edits"
    pre = ""
    if with_alloc:
        pre = (f"{_ALLOC}, req AS (SELECT e.* REPLACE (COALESCE(e.show_id, a.new_id) AS show_id) "
               "FROM title_edits e LEFT JOIN alloc a USING (request_id)), ")
        src = "req"
    return (
        f"WITH {pre}r AS (SELECT *, ({eligible}) AND show_id IS NOT NULL AS elig FROM {src} WHERE op = '{op}'), "
        "l AS (SELECT show_id, MAX(request_id) AS latest FROM r WHERE elig GROUP BY show_id) "
        "SELECT r.request_id, r.show_id, CASE WHEN NOT r.elig THEN 'rejected' "
        "WHEN r.request_id <> l.latest THEN 'superseded' "
        f"WHEN EXISTS (SELECT 1 FROM title_catalog c WHERE c.show_id = r.show_id) THEN '{present}' "
        f"ELSE '{absent}' END AS outcome FROM r LEFT JOIN l ON l.show_id = r.show_id"
    )


UPSERT_ROWS = _single_op("upsert", "replaced", "inserted")
REPLACE_EXISTING = _single_op("replace", "replaced", "not_found")
DELETE_EXISTING = _single_op("delete", "deleted", "not_found")
_VALID_INSERT = ("show_id IS NOT NULL AND show_id <> '' AND title IS NOT NULL AND title <> '' "
                 "AND type IS NOT NULL AND type <> '' AND release_year IS NOT NULL")
INSERT_IF_ABSENT = _single_op("insert", "exists", "inserted", _VALID_INSERT, with_alloc=True)

_TYPED_REQ = ", ".join(
    f"{_iso_date('date_added')} AS date_added" if c == "date_added"
    else "CAST(COALESCE(release_year, 0) AS INTEGER) AS release_year" if c == "release_year"
    else _q(c) for c in PAYLOAD)
_EDIT_STEPS = (
    f"{_ALLOC}, "
    "req AS (SELECT e.* REPLACE (COALESCE(e.show_id, a.new_id) AS show_id) FROM title_edits e "
    "LEFT JOIN alloc a USING (request_id)), "
    f"v AS (SELECT *, op = 'insert' AND {_VALID_INSERT} AS vi FROM req), "
    "s AS (SELECT *, CASE WHEN op = 'upsert' THEN TRUE WHEN vi THEN TRUE WHEN op = 'delete' THEN FALSE END AS setter "
    "FROM v WHERE show_id IS NOT NULL), "
    "p AS (SELECT s.*, c.show_id IS NOT NULL AS in_cat, COALESCE(last_value(setter IGNORE NULLS) OVER ("
    "PARTITION BY s.show_id ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), "
    "c.show_id IS NOT NULL) AS present FROM s LEFT JOIN title_catalog c ON c.show_id = s.show_id), "
    "o AS (SELECT p.*, CASE WHEN op = 'upsert' THEN CASE WHEN present THEN 'replaced' ELSE 'inserted' END "
    "WHEN op = 'insert' THEN CASE WHEN NOT vi THEN 'rejected' WHEN present THEN 'exists' ELSE 'inserted' END "
    "WHEN op = 'replace' THEN CASE WHEN present THEN 'replaced' ELSE 'not_found' END "
    "WHEN op = 'delete' THEN CASE WHEN present THEN 'deleted' ELSE 'not_found' END ELSE 'rejected' END AS outcome "
    "FROM p)"
)
EDIT_OUTCOMES = (
    f"WITH {_EDIT_STEPS} SELECT request_id, show_id, outcome FROM o "
    "UNION ALL SELECT request_id, show_id, 'rejected' FROM req WHERE show_id IS NULL"
)
_EDIT_FINAL = (
    f"{_EDIT_STEPS}, "
    "fin AS (SELECT show_id, arg_max(setter, request_id) FILTER (WHERE setter IS NOT NULL) AS last_set, "
    "bool_or(in_cat) AS in_cat, max(request_id) FILTER (WHERE outcome IN ('inserted', 'replaced')) AS last_store "
    "FROM o GROUP BY show_id), "
    "stored AS (SELECT o.show_id, " + _TYPED_REQ + " FROM o JOIN fin ON fin.show_id = o.show_id "
    "AND o.request_id = fin.last_store), "
    "edited AS (SELECT " + _cols("c") + " FROM title_catalog c WHERE c.show_id NOT IN (SELECT show_id FROM fin) "
    "UNION ALL SELECT " + _cols("st") + " FROM fin JOIN stored st ON st.show_id = fin.show_id "
    "WHERE COALESCE(fin.last_set, fin.in_cat) "
    "UNION ALL SELECT " + _cols("c") + " FROM fin JOIN title_catalog c ON c.show_id = fin.show_id "
    "WHERE COALESCE(fin.last_set, fin.in_cat) AND fin.last_store IS NULL)"
)
CATALOG_EDIT_BATCH = f"WITH {_EDIT_FINAL} SELECT * FROM edited"

# --- import ----------------------------------------------------------------------------------------

_IMPORT_OK = "show_id IS NOT NULL AND show_id <> ''"
IMPORT_REJECTS = f"SELECT {_cols('i')}, 'missing_key' AS reason FROM title_import i WHERE NOT ({_IMPORT_OK})"
IMPORT_DUPLICATE_KEYS = (
    f"WITH r AS (SELECT * FROM title_import WHERE {_IMPORT_OK}), "
    f"v AS (SELECT show_id, {_cols(names=PAYLOAD)}, count(*) AS n FROM r GROUP BY ALL) "
    "SELECT show_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM v GROUP BY show_id "
    "HAVING sum(n) >= 2"
)
_IMPORT_TYPED = (
    f"typed AS (SELECT show_id, type, title, director, i.\"cast\", country, {_date('date_added')} AS date_added, "
    f"COALESCE({_int('release_year')}, 0) AS release_year, rating, duration, listed_in, description "
    f"FROM title_import i WHERE {_IMPORT_OK})"
)
CSV_IMPORT_CATALOG = (
    f"WITH {_IMPORT_TYPED}, ranked AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY "
    + ", ".join(f"{_q(c)} DESC NULLS LAST" for c in PAYLOAD)
    + f") AS rn FROM typed) SELECT {_cols()} FROM ranked WHERE rn = 1"
)

# --- state and diffs -------------------------------------------------------------------------------

STATE_CONFORM = f"WITH {STATE_TYPED} SELECT * FROM state_typed"
STATE_LIVE_ROWS = f"WITH {STATE_TYPED}, {LIVE} SELECT * FROM live"
SNAPSHOT_TITLES = f"WITH {FEED_ALL} SELECT {_cols()} FROM titles WHERE snapshot_id = 12"
SNAPSHOT_DIFF = f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE} {SNAPSHOT_DIFF_BODY}"
SNAPSHOT_DIFF_COMPAT = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED} "
    + _diff_select("snap", "state_typed", _differs_compat("s", "t"))
)
CATALOG_STATE_DIFF = (
    f"WITH snap AS (SELECT * FROM title_catalog), {STATE_TYPED}, {LIVE} {SNAPSHOT_DIFF_BODY}"
)
DETECT_INSERTS = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE} SELECT {_cols('s')} FROM snap s "
    "WHERE NOT EXISTS (SELECT 1 FROM live t WHERE t.show_id = s.show_id)"
)
DETECT_DELETES = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE} SELECT {_cols('t')} FROM live t "
    "WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.show_id = t.show_id)"
)
DETECT_UPDATES = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE} SELECT {_cols('s')} FROM snap s JOIN live t "
    f"ON s.show_id = t.show_id WHERE {_differs('s', 't')}"
)
UPDATE_CHANGED_COLUMNS = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE} SELECT s.show_id, list_filter(["
    + ", ".join(f"CASE WHEN s.{_q(c)} IS DISTINCT FROM t.{_q(c)} THEN '{c}' END" for c in PAYLOAD)
    + f"], lambda x: x IS NOT NULL) AS changed FROM snap s JOIN live t ON s.show_id = t.show_id "
    f"WHERE {_differs('s', 't')}"
)
BOOTSTRAP_STATE = f"WITH {FEED_ALL}, {_snap(1)} SELECT {_cols()}, 'no changes' AS logg FROM snap"
STATE_UPSERT = (
    f"WITH {FEED_ALL}, {_snap(1)}, {STATE_TYPED}, {LIVE}, d AS ({SNAPSHOT_DIFF_BODY}) "
    f"SELECT {_cols('t')}, t.logg FROM state_typed t WHERE t.show_id NOT IN (SELECT show_id FROM d) "
    f"UNION ALL SELECT {_cols('d')}, d.logg FROM d"
)

# The replay: live rows after snapshot k equal snapshot k, so each snapshot is
# compared with the previous one that has records (the first with the live state).
_REPLAY = (
    f"{FEED_ALL}, {STATE_TYPED}, {LIVE}, "
    "ids AS (SELECT DISTINCT snapshot_id FROM titles), "
    "nxt AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id FROM ids), "
    "base AS (SELECT n.next_id AS snapshot_id, " + _cols("t") + " FROM titles t JOIN nxt n "
    "ON n.snapshot_id = t.snapshot_id WHERE n.next_id IS NOT NULL "
    "UNION ALL SELECT (SELECT min(snapshot_id) FROM ids), " + _cols("l") + " FROM live l), "
    "log AS (SELECT COALESCE(s.snapshot_id, t.snapshot_id) AS snapshot_id, COALESCE(s.show_id, t.show_id) AS show_id, "
    + ", ".join(f"CASE WHEN s.show_id IS NULL THEN t.{_q(c)} ELSE s.{_q(c)} END AS {_q(c)}" for c in PAYLOAD)
    + ", CASE WHEN t.show_id IS NULL THEN 'new data' WHEN s.show_id IS NULL THEN 'deleted' ELSE 'updated' END AS logg "
    "FROM titles s FULL OUTER JOIN base t ON s.snapshot_id = t.snapshot_id AND s.show_id = t.show_id "
    f"WHERE t.show_id IS NULL OR s.show_id IS NULL OR {_differs('s', 't')})"
)
FEED_CHANGE_LOG = f"WITH {_REPLAY} SELECT * FROM log"
CHANGE_COUNTS = f"WITH {_REPLAY} SELECT snapshot_id, logg, count(*) AS n_changes FROM log GROUP BY ALL"
TITLE_CHANGE_HISTORY = (
    f"WITH {_REPLAY} SELECT show_id, count(*) FILTER (WHERE logg = 'new data') AS n_new, "
    "count(*) FILTER (WHERE logg = 'updated') AS n_updated, count(*) FILTER (WHERE logg = 'deleted') AS n_deleted, "
    "min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, arg_max(logg, snapshot_id) AS last_logg "
    "FROM log GROUP BY show_id"
)
REPLAYED_STATE = (
    f"WITH {_REPLAY}, latest AS (SELECT * FROM (SELECT log.*, row_number() OVER (PARTITION BY show_id "
    "ORDER BY snapshot_id DESC) AS rn FROM log) WHERE rn = 1) "
    f"SELECT {_cols('t')}, t.logg FROM state_typed t WHERE t.show_id NOT IN (SELECT show_id FROM latest) "
    f"UNION ALL SELECT {_cols('l')}, l.logg FROM latest l"
)
TOMBSTONE_REPORT = (
    "SELECT s.show_id, s.title, EXISTS (SELECT 1 FROM title_catalog c WHERE c.show_id = s.show_id) AS in_catalog "
    "FROM title_state s WHERE s.logg = 'deleted'"
)

# --- feed ------------------------------------------------------------------------------------------

FEED_PARSE = f"WITH {FEED} SELECT * FROM recs"
FEED_REJECTS = f"WITH {FEED} SELECT \"partition\", \"offset\", snapshot_id, reason FROM cls WHERE reason IS NOT NULL"
FEED_CONFORM = (
    f"WITH {FEED} SELECT \"partition\", \"offset\", snapshot_id, {_cols()} FROM trecs"
)
FEED_BATCH_COUNTS = (
    f"WITH {FEED}, k AS (SELECT c.snapshot_id, r.show_id FROM cls c LEFT JOIN recs r "
    "ON r.\"partition\" = c.\"partition\" AND r.\"offset\" = c.\"offset\") "
    "SELECT c.snapshot_id, count(*) AS n_messages, count(*) FILTER (WHERE reason IS NULL) AS n_records, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejects, "
    "(SELECT count(DISTINCT show_id) FROM recs r WHERE r.snapshot_id = c.snapshot_id) AS n_keys "
    "FROM cls c GROUP BY c.snapshot_id"
)
FEED_DEDUP_LATEST = (
    f"WITH {FEED}, w AS (SELECT snapshot_id, show_id, \"partition\", \"offset\", row_number() OVER ("
    "PARTITION BY snapshot_id, show_id ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) AS rn, "
    "count(*) OVER (PARTITION BY snapshot_id, show_id) AS n_messages FROM recs) "
    "SELECT snapshot_id, show_id, \"partition\", \"offset\", n_messages FROM w WHERE rn = 1"
)
LATE_FEED_MESSAGES = (
    "WITH m AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM title_feed), "
    "s AS (SELECT snapshot_id, min(\"timestamp\") AS start_ts FROM m GROUP BY snapshot_id), "
    "l AS (SELECT a.snapshot_id, (SELECT min(b.start_ts) FROM s b WHERE b.snapshot_id > a.snapshot_id) "
    "AS first_later_ts FROM s a) "
    "SELECT m.\"partition\", m.\"offset\", m.snapshot_id, m.\"timestamp\", l.first_later_ts FROM m "
    "JOIN l ON l.snapshot_id = m.snapshot_id WHERE m.\"timestamp\" > l.first_later_ts"
)
SNAPSHOT_KEY_CONFLICTS = (
    f"WITH {FEED}, v AS (SELECT DISTINCT snapshot_id, show_id, {_cols(names=PAYLOAD)} FROM trecs) "
    "SELECT snapshot_id, show_id, count(*) AS n_versions FROM v GROUP BY snapshot_id, show_id HAVING count(*) >= 2"
)

# --- notification ----------------------------------------------------------------------------------

_PENDING = "pend AS (SELECT * FROM title_state WHERE logg IN ('new data', 'updated', 'deleted'))"
PENDING_CHANGES = f"WITH {_PENDING} SELECT * FROM pend"
BUCKET_CHANGES = (
    f"WITH {_PENDING} SELECT logg, count(DISTINCT show_id) AS n_titles, list_sort(list_distinct(list(show_id))) "
    "AS show_ids FROM pend GROUP BY logg"
)
RENDER_MESSAGES = f"WITH {_PENDING} SELECT show_id, logg, {_message()} AS message FROM pend"
FINGERPRINT_MESSAGES = f"WITH {_PENDING} SELECT show_id, sha256({_message()}) AS fingerprint FROM pend"
FAN_OUT = f"WITH {_PENDING}, {SUBSCRIBERS} SELECT s.chat_id, p.show_id, p.logg FROM subs s CROSS JOIN pend p"
_RANK = "CASE logg WHEN 'new data' THEN 1 WHEN 'updated' THEN 2 ELSE 3 END"
DELIVERY_ORDER = (
    f"WITH {_PENDING}, {SUBSCRIBERS} SELECT s.chat_id, p.show_id, p.logg, CAST(row_number() OVER ("
    f"PARTITION BY s.chat_id ORDER BY {_RANK.replace('logg', 'p.logg')}, p.show_id) AS INTEGER) AS seq "
    "FROM subs s CROSS JOIN pend p"
)
_DELIVERIES = (
    f"{_PENDING}, {SUBSCRIBERS}, "
    f"fp AS (SELECT show_id, logg, {_RANK} AS fr, {_message()} AS message FROM pend), "
    "fp2 AS (SELECT *, sha256(message) AS fingerprint FROM fp), "
    "deliv AS (SELECT s.chat_id, f.* FROM subs s CROSS JOIN fp2 f), "
    "sent AS (SELECT d.* FROM deliv d WHERE NOT EXISTS (SELECT 1 FROM sent_ledger l WHERE l.chat_id = d.chat_id "
    "AND l.show_id = d.show_id AND l.fingerprint = d.fingerprint))"
)
SUPPRESS_SENT = f"WITH {_DELIVERIES} SELECT chat_id, show_id, fingerprint FROM sent"
NOTIFY_CYCLE = (
    f"WITH {_DELIVERIES} SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY fr, show_id) "
    "AS INTEGER) AS seq, show_id, logg, message, fingerprint FROM sent"
)
BUCKET_CHANGES_LONG = f"WITH {_PENDING} SELECT DISTINCT logg, show_id FROM pend"
_GENRES = ("genres AS (SELECT DISTINCT show_id, trim(g) AS genre FROM (SELECT show_id, unnest(string_split(listed_in, ',')) AS g "
           "FROM title_state) WHERE trim(g) <> '')")
PERSONALISED_NOTIFICATIONS = (
    f"WITH {_DELIVERIES}, {_GENRES}, watched AS (SELECT DISTINCT chat_id, show_id FROM viewing_history WHERE show_id IS NOT NULL), "
    "likes AS (SELECT DISTINCT w.chat_id, g.genre FROM watched w JOIN genres g USING (show_id)), "
    "fits AS (SELECT DISTINCT l.chat_id, g.show_id FROM likes l JOIN genres g USING (genre)), "
    "wanted AS (SELECT * FROM sent s WHERE s.chat_id NOT IN (SELECT chat_id FROM watched) "
    "OR (s.chat_id, s.show_id) IN (SELECT (chat_id, show_id) FROM watched) "
    "OR (s.logg = 'new data' AND (s.chat_id, s.show_id) IN (SELECT (chat_id, show_id) FROM fits))) "
    "SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY fr, show_id) AS INTEGER) AS seq, "
    "show_id, logg, message, fingerprint FROM wanted"
)
_ANYONE = f"(SELECT count(*) > 0 FROM (WITH {SUBSCRIBERS} SELECT * FROM subs))"
ACKNOWLEDGE = (
    "SELECT show_id, s.\"cast\", country, date_added, description, director, duration, listed_in, rating, "
    "release_year, title, type, CASE WHEN " + _ANYONE + " AND logg IN ('new data', 'updated') THEN 'no changes' "
    "ELSE logg END AS logg FROM title_state s"
)
PURGE_TOMBSTONES = (
    "SELECT * FROM title_state WHERE NOT (" + _ANYONE + " AND logg IS NOT DISTINCT FROM 'deleted')"
)

_EDIT_NOTIFY = (
    f"WITH {_EDIT_FINAL}, {STATE_TYPED}, {LIVE}, snap AS (SELECT * FROM edited), "
    f"d AS ({SNAPSHOT_DIFF_BODY}), "
    f"st AS (SELECT {_cols('t')}, t.logg FROM state_typed t WHERE t.show_id NOT IN (SELECT show_id FROM d) "
    f"UNION ALL SELECT {_cols('d')}, d.logg FROM d), "
    "pend AS (SELECT * FROM st WHERE logg IN ('new data', 'updated', 'deleted')), "
    f"{SUBSCRIBERS}, "
    f"fp AS (SELECT show_id, logg, {_RANK} AS fr, {_message()} AS message FROM pend), "
    "fp2 AS (SELECT *, sha256(message) AS fingerprint FROM fp), "
    "deliv AS (SELECT s.chat_id, f.* FROM subs s CROSS JOIN fp2 f), "
    "sent AS (SELECT d.* FROM deliv d WHERE NOT EXISTS (SELECT 1 FROM sent_ledger l WHERE l.chat_id = d.chat_id "
    "AND l.show_id = d.show_id AND l.fingerprint = d.fingerprint)) "
    "SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY fr, show_id) AS INTEGER) AS seq, "
    "show_id, logg, message, fingerprint FROM sent"
)
EDIT_TO_NOTIFICATION = _EDIT_NOTIFY

# --- message history, subscribers, bot -------------------------------------------------------------

SUPPRESS_REPEATS = (
    "SELECT seq, chat_id, show_id, message FROM (SELECT *, lag(message) OVER (PARTITION BY chat_id, show_id "
    "ORDER BY seq) AS prev FROM message_log) WHERE prev IS NULL OR prev <> message"
)
LATEST_NOTIFICATION = (
    "SELECT COALESCE((SELECT message FROM message_log ORDER BY seq DESC LIMIT 1), 'No update for now') AS message"
)
GETLATEST_REPLIES = (
    "SELECT u.update_id, u.chat_id, COALESCE((SELECT m.message FROM message_log m WHERE m.sent_at < u.received_at "
    "ORDER BY m.seq DESC LIMIT 1), 'No update for now') AS reply FROM bot_updates u WHERE u.text = '/getlatest'"
)
LEDGER_FROM_HISTORY = (
    "SELECT chat_id, show_id, sha256(arg_max(message, seq)) AS fingerprint, max(seq) AS last_seq "
    "FROM message_log GROUP BY chat_id, show_id"
)
DELIVERY_COUNTS = (
    "WITH f AS (SELECT *, lag(message) OVER (PARTITION BY chat_id, show_id ORDER BY seq) AS prev FROM message_log) "
    "SELECT chat_id, count(*) AS n_messages, count(DISTINCT show_id) AS n_titles, "
    "count(*) FILTER (WHERE prev IS NOT NULL AND prev = message) AS n_repeats, min(sent_at) AS first_sent_at, "
    "max(sent_at) AS last_sent_at FROM f GROUP BY chat_id"
)
SUBSCRIBERS_LOAD = f"WITH {SUBSCRIBERS} SELECT chat_id FROM subs"
SUBSCRIBER_REJECTS = f"WITH {SUBSCRIBERS} SELECT line FROM sub_parsed WHERE id IS NULL"
_PRESSES = (
    f"{SUBSCRIBERS}, pr AS (SELECT update_id, chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY update_id) "
    "AS n FROM bot_updates WHERE callback_data = 'AGREE')"
)
SUBSCRIBE = (
    f"WITH {_PRESSES} SELECT update_id, chat_id, CASE WHEN n = 1 AND chat_id NOT IN (SELECT chat_id FROM subs) "
    "THEN 'subscribed' ELSE 'already_subscribed' END AS outcome FROM pr"
)
SUBSCRIBE_STREAM = (
    f"WITH {SUBSCRIBERS} SELECT chat_id FROM subs UNION "
    "SELECT chat_id FROM bot_updates WHERE callback_data = 'AGREE'"
)
SUBSCRIBERS_SAVE = (
    f"WITH {_PRESSES} SELECT DISTINCT CAST(chat_id AS VARCHAR) AS line FROM "
    "(SELECT chat_id FROM subs UNION SELECT chat_id FROM pr)"
)

BY_QUERY = {
    "catalog_list_view": CATALOG_LIST_VIEW,
    "catalog_detail_view": CATALOG_DETAIL_VIEW,
    "catalog_lookup": CATALOG_LOOKUP,
    "catalog_missing_required": CATALOG_MISSING_REQUIRED,
    "id_sort_key": ID_SORT_KEY,
    "id_number": ID_NUMBER,
    "next_show_id": NEXT_SHOW_ID,
    "natural_sort": NATURAL_SORT,
    "catalog_page": CATALOG_PAGE,
    "catalog_page_totals": CATALOG_PAGE_TOTALS,
    "allocate_ids": ALLOCATE_IDS,
    "validate_required": VALIDATE_REQUIRED,
    "fill_defaults": FILL_DEFAULTS,
    "existing_keys": EXISTING_KEYS,
    "upsert_rows": UPSERT_ROWS,
    "insert_if_absent": INSERT_IF_ABSENT,
    "replace_existing": REPLACE_EXISTING,
    "delete_existing": DELETE_EXISTING,
    "edit_outcomes": EDIT_OUTCOMES,
    "catalog_edit_batch": CATALOG_EDIT_BATCH,
    "import_rejects": IMPORT_REJECTS,
    "import_duplicate_keys": IMPORT_DUPLICATE_KEYS,
    "csv_import_catalog": CSV_IMPORT_CATALOG,
    "state_conform": STATE_CONFORM,
    "state_live_rows": STATE_LIVE_ROWS,
    "snapshot_titles": SNAPSHOT_TITLES,
    "snapshot_diff": SNAPSHOT_DIFF,
    "snapshot_diff_compat": SNAPSHOT_DIFF_COMPAT,
    "catalog_state_diff": CATALOG_STATE_DIFF,
    "detect_inserts": DETECT_INSERTS,
    "detect_deletes": DETECT_DELETES,
    "detect_updates": DETECT_UPDATES,
    "update_changed_columns": UPDATE_CHANGED_COLUMNS,
    "bootstrap_state": BOOTSTRAP_STATE,
    "state_upsert": STATE_UPSERT,
    "feed_change_log": FEED_CHANGE_LOG,
    "change_counts": CHANGE_COUNTS,
    "title_change_history": TITLE_CHANGE_HISTORY,
    "tombstone_report": TOMBSTONE_REPORT,
    "replayed_state": REPLAYED_STATE,
    "feed_parse": FEED_PARSE,
    "feed_rejects": FEED_REJECTS,
    "feed_conform": FEED_CONFORM,
    "feed_batch_counts": FEED_BATCH_COUNTS,
    "feed_dedup_latest": FEED_DEDUP_LATEST,
    "late_feed_messages": LATE_FEED_MESSAGES,
    "snapshot_key_conflicts": SNAPSHOT_KEY_CONFLICTS,
    "suppress_repeats": SUPPRESS_REPEATS,
    "latest_notification": LATEST_NOTIFICATION,
    "getlatest_replies": GETLATEST_REPLIES,
    "ledger_from_history": LEDGER_FROM_HISTORY,
    "delivery_counts": DELIVERY_COUNTS,
    "subscribers_load": SUBSCRIBERS_LOAD,
    "subscriber_rejects": SUBSCRIBER_REJECTS,
    "subscribe": SUBSCRIBE,
    "subscribers_save": SUBSCRIBERS_SAVE,
}
