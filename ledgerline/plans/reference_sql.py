"""DuckDB SQL that states what a batch job returns, over the input tables
registered as views under their names. Tests compare each job with its SQL.

Only jobs whose result SQL can state exactly have an entry; approximate,
binary-decoding and clock-dependent jobs have none.
"""

from __future__ import annotations

from ledgerline.sources.spool import CALL_RECORD_FIELDS, CONTROL_WORDS


def _lower(x: str) -> str:
    """Unicode full lower-casing: the dotted capital I becomes i plus a
    combining dot, and a word-final capital sigma becomes the final sigma."""
    return (f"lower(regexp_replace(replace({x}, 'İ', 'i̇'), "
            f"'(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g'))")


_TOKENS = f"""
lowered AS (
  SELECT "partition", "offset", "timestamp", {_lower('value')} AS lv
  FROM sentences WHERE value IS NOT NULL),
split AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN lv <> '' AND rtrim(lv, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lv, ' '), ' ') END AS toks
  FROM lowered),
tokens AS (
  SELECT "partition", "offset", "timestamp", unnest(toks) AS token,
         unnest(range(len(toks)))::INTEGER AS position
  FROM split)
"""

WORD_COUNTS = f"""
WITH {_TOKENS}
SELECT token AS word, count(*)::BIGINT AS count FROM tokens GROUP BY token
"""

WORD_RUNNING_COUNTS = f"""
WITH {_TOKENS}
SELECT "partition", "offset", position, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY "timestamp", "partition", "offset",
                          position)::BIGINT AS count
FROM tokens
"""

SENTENCE_TOKENS = f"""
WITH {_TOKENS}
SELECT "partition", "offset", position, token FROM tokens
"""

HEAVY_WORDS = f"""
WITH {_TOKENS},
counts AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT word, n::DOUBLE AS count FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
"""

REPLAYED_RANGE = """
SELECT "partition", "offset", key, value FROM sentences
WHERE "partition" = 0 AND "offset" >= 15 ORDER BY "offset" LIMIT 5
"""

_VOTES = f"""
votes AS (
  SELECT "offset", {_lower("split_part(value, ',', 1)")} AS "user",
         {_lower("split_part(value, ',', 2)")} AS colour
  FROM colour_votes WHERE contains(value, ','))
"""

VALID_VOTES = f"""
WITH {_VOTES}
SELECT "offset", "user", colour FROM votes WHERE colour IN ('blue', 'green', 'red')
"""

CURRENT_COLOURS = f"""
WITH {_VOTES}
SELECT "user", arg_max(colour, "offset") AS colour FROM votes
WHERE colour IN ('blue', 'green', 'red') GROUP BY "user"
"""

COLOUR_COUNTS = f"""
WITH {_VOTES},
valid AS (SELECT * FROM votes WHERE colour IN ('blue', 'green', 'red')),
cur AS (SELECT "user", arg_max(colour, "offset") AS colour FROM valid GROUP BY "user")
SELECT c.colour, count(cur."user")::BIGINT AS count
FROM (SELECT DISTINCT colour FROM valid) c LEFT JOIN cur ON cur.colour = c.colour
GROUP BY c.colour
"""

COLOUR_COUNT_UPDATES = f"""
WITH {_VOTES},
valid AS (SELECT * FROM votes WHERE colour IN ('blue', 'green', 'red')),
prev AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY "offset") AS previous
         FROM valid),
steps AS (
  SELECT "offset", 0 AS step, previous AS colour, -1 AS delta FROM prev
  WHERE previous IS NOT NULL
  UNION ALL
  SELECT "offset", 1 AS step, colour, 1 AS delta FROM prev)
SELECT "offset", step::INTEGER AS step, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY "offset", step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM steps
"""

_LOGS = """
logs AS (
  SELECT 'sentences' AS topic, "partition" FROM sentences
  UNION ALL SELECT 'colour_votes', "partition" FROM colour_votes
  UNION ALL SELECT 'posts', "partition" FROM posts
  UNION ALL SELECT 'user_updates', "partition" FROM user_updates
  UNION ALL SELECT 'purchases', "partition" FROM purchases
  UNION ALL SELECT 'bank_transactions', "partition" FROM bank_transactions
  UNION ALL SELECT 'customer_messages', "partition" FROM customer_messages)
"""

LOG_RECORD_COUNTS = f"""
WITH {_LOGS}
SELECT topic, "partition", count(*)::BIGINT AS records FROM logs
GROUP BY ROLLUP (topic, "partition")
"""

TOPIC_TABLES = """
WITH logs AS (
  SELECT 'sentences' AS topic FROM sentences
  UNION ALL SELECT 'colour_votes' FROM colour_votes
  UNION ALL SELECT 'posts' FROM posts
  UNION ALL SELECT 'user_updates' FROM user_updates
  UNION ALL SELECT 'purchases' FROM purchases
  UNION ALL SELECT 'bank_transactions' FROM bank_transactions
  UNION ALL SELECT topic FROM customer_messages)
SELECT topic, 'BILLING.' || replace(upper(topic), '-', '_') AS table_name,
       count(*)::BIGINT AS records
FROM logs GROUP BY topic
"""

USER_TABLE = """
SELECT key, value, seq FROM user_updates
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1 AND value IS NOT NULL
"""

COMPACTED_USERS = """
SELECT key, value, seq, "partition", "offset" FROM user_updates
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""

_ASOF = """
matched AS (
  SELECT p.seq, p.key, p.value AS purchase, u.value AS profile
  FROM (SELECT * FROM purchases WHERE key IS NOT NULL) p
  ASOF LEFT JOIN user_updates u ON p.key = u.key AND p.seq > u.seq)
"""

ENRICHED_INNER = f"""
WITH {_ASOF}
SELECT seq, key, 'Purchase=' || purchase || ' ,UserInfo=[' || profile || ']' AS value
FROM matched WHERE profile IS NOT NULL
"""

ENRICHED_LEFT = f"""
WITH {_ASOF}
SELECT seq, key,
       CASE WHEN profile IS NOT NULL
            THEN 'Purchase=' || purchase || ' ,UserInfo=[' || profile || ']'
            ELSE 'Purchase=' || purchase || ' ,UserInfo=null' END AS value
FROM matched
"""

ENRICHED_SNAPSHOT = """
WITH final AS (
  SELECT key, value AS profile FROM user_updates
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT p.seq, p.key,
       CASE WHEN f.profile IS NOT NULL
            THEN 'Purchase=' || p.value || ' ,UserInfo=[' || f.profile || ']'
            ELSE 'Purchase=' || p.value || ' ,UserInfo=null' END AS value,
       f.profile IS NOT NULL AS matched
FROM purchases p LEFT JOIN final f ON p.key = f.key
WHERE p.key IS NOT NULL
"""

_TX = r"""
parsed AS (
  SELECT "partition", "offset", key, value,
         CASE WHEN json_valid(value) THEN value END AS jv
  FROM bank_transactions),
objects AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM parsed),
tx AS (
  SELECT "partition", "offset", key, value,
         json_extract_string(j, '$.name') AS name,
         json_type(j, '$.name') AS name_type,
         json_type(j, '$.price') AS price_type,
         json_extract(j, '$.price') AS price_json,
         CASE WHEN json_type(j, '$.time') = 'VARCHAR'
              THEN json_extract_string(j, '$.time') END AS time_text
  FROM objects),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text,
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(time_text, '(Z|[+-]\d{2}:\d{2})$')
                            THEN time_text ELSE time_text || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM tx),
valid AS (
  SELECT *, price_json::BIGINT AS price FROM checked
  WHERE name_type = 'VARCHAR' AND price_type IN ('BIGINT', 'UBIGINT') AND t IS NOT NULL)
"""

ACCOUNT_BALANCES = f"""
WITH {_TX}
SELECT name, count(*)::BIGINT AS tx_count, sum(price)::BIGINT AS balance, max(t) AS latest_time
FROM valid GROUP BY name
"""

TRANSACTION_REJECTS = f"""
WITH {_TX}
SELECT b."partition", b."offset", b.key, b.value
FROM bank_transactions b ANTI JOIN valid v ON b."partition" = v."partition" AND b."offset" = v."offset"
"""

_DOC = """
parsed AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(value) THEN value END AS jv
  FROM posts),
docs AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j,
         coalesce(json_type(jv) = 'OBJECT', false) AS is_doc
  FROM parsed)
"""

POPULAR_POSTS = f"""
WITH {_DOC}
SELECT "partition", "offset", value FROM docs
WHERE coalesce(CASE WHEN is_doc THEN
        try_cast(json_extract_string(j, '$.user.followers_count') AS BIGINT) END, 0) > 10000
"""

RETWEETS = f"""
WITH {_DOC}
SELECT "partition", "offset", value FROM docs
WHERE is_doc AND json_type(j, '$.is_retweet') = 'BOOLEAN'
  AND json_extract(j, '$.is_retweet')::BOOLEAN
"""

HIGH_FRIEND_POSTS = f"""
WITH {_DOC}
SELECT "partition", "offset", value FROM docs
WHERE is_doc AND json_type(j, '$.user.friends_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_extract(j, '$.user.friends_count')::DOUBLE > 500
"""


def _terms_sql(terms: list[str], lang: str | None) -> str:
    alt = "|".join(terms)
    text = "json_extract_string(j, '$.text')"
    cond = (f"is_doc AND json_type(j, '$.text') = 'VARCHAR' AND "
            f"regexp_matches({_lower(text)}, '(^|[^\\p{{L}}\\p{{Nd}}])({alt})([^\\p{{L}}\\p{{Nd}}]|$)')")
    if lang:
        cond += f" AND json_type(j, '$.lang') = 'VARCHAR' AND json_extract_string(j, '$.lang') = '{lang}'"
    return f"""
WITH {_DOC}
SELECT "partition", "offset", value FROM docs WHERE {cond}
"""


TRACKED_POSTS = _terms_sql(["kafka", "bitcoin", "usa", "sport", "soccer"], None)
TRACKED_ENGLISH_POSTS = _terms_sql(["programming", "java", "kafka", "scala"], "en")

_IDS = f"""
{_DOC},
ids AS (
  SELECT *, CASE WHEN is_doc AND json_type(j, '$.id_str') = 'VARCHAR'
                 THEN json_extract_string(j, '$.id_str') END AS id
  FROM docs)
"""

POST_REJECTS = f"""
WITH {_IDS}
SELECT "partition", "offset", value FROM ids WHERE id IS NULL
"""

POSTS_BY_ID = f"""
WITH {_IDS}
SELECT id, value AS doc FROM ids WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC,
                           "offset" DESC) = 1
"""

POSTS_BY_OFFSET = f"""
WITH {_DOC}
SELECT 'posts+' || "partition" || '+' || "offset" AS doc_id, value AS doc FROM docs WHERE is_doc
"""

POST_TABLE = f"""
WITH {_DOC}
SELECT 'posts' AS topic, "partition", "offset",
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN json_extract(j, '$.id')::BIGINT END AS id,
  CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
       THEN json_extract_string(j, '$.created_at') END AS created_at,
  CASE WHEN json_type(j, '$.text') = 'VARCHAR'
       THEN json_extract_string(j, '$.text') END AS text,
  CASE WHEN json_type(j, '$.lang') = 'VARCHAR'
       THEN json_extract_string(j, '$.lang') END AS lang,
  CASE WHEN json_type(j, '$.is_retweet') = 'BOOLEAN'
       THEN json_extract(j, '$.is_retweet')::BOOLEAN END AS is_retweet
FROM docs WHERE is_doc
"""

# -- call records ---------------------------------------------------------
_CONTROL = ("regexp_matches(line, '^(" + "|".join(CONTROL_WORDS)
            + ")([^\\p{L}\\p{N}_]|$)')")
_DUCK_TYPE = {"long": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN",
              "string": "VARCHAR"}
_PATTERN = {"long": "[+-]?[0-9]+", "int": "[+-]?[0-9]+",
            "double": "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?",
            "boolean": "true|false"}


def _record_checks() -> str:
    checks = [f"len(f) = {len(CALL_RECORD_FIELDS)}", "f[1] NOT IN ('', 'NULL')"]
    for i, (_, kind) in enumerate(CALL_RECORD_FIELDS, start=1):
        if kind == "string":
            continue
        v = f"f[{i}]"
        checks.append(f"({v} IN ('', 'NULL') OR (regexp_full_match({v}, '{_PATTERN[kind]}')"
                      f" AND try_cast({v} AS {_DUCK_TYPE[kind]}) IS NOT NULL))")
    return "coalesce(" + " AND ".join(checks) + ", false)"


def _typed_fields() -> str:
    cols = []
    for i, (name, kind) in enumerate(CALL_RECORD_FIELDS, start=1):
        v = f"CASE WHEN f[{i}] IN ('', 'NULL') THEN NULL ELSE f[{i}] END"
        cols.append(f"({v})::{_DUCK_TYPE[kind]} AS {name}")
    return ",\n    ".join(cols)


_RECORDS = f"""
lines AS (
  SELECT file_name, line_no, line, {_CONTROL} AS is_control, string_split(line, ';') AS f
  FROM cdr_lines),
checked AS (SELECT *, NOT is_control AND {_record_checks()} AS ok FROM lines),
records AS (
  SELECT file_name, line_no,
    {_typed_fields()}
  FROM checked WHERE ok),
uniq AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY internalreferenceid
                             ORDER BY file_name DESC, line_no DESC) = 1)
"""

CONTROL_FREE_LINES = f"""
SELECT file_name, line_no, line FROM cdr_lines WHERE NOT {_CONTROL}
"""

NULL_TEXT_BLANKED = """
SELECT file_name, line_no, replace(line, 'NULL', '') AS line FROM cdr_lines
"""

CALL_RECORD_REJECTS = f"""
WITH {_RECORDS}
SELECT file_name, line_no, line FROM checked WHERE NOT is_control AND NOT ok
"""

SPOOL_FILE_STATUS = f"""
WITH {_RECORDS}
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE is_control)::BIGINT AS control_lines,
       count(*) FILTER (WHERE ok)::BIGINT AS records,
       count(*) FILTER (WHERE NOT is_control AND NOT ok)::BIGINT AS rejects,
       CASE WHEN count(*) FILTER (WHERE NOT is_control AND NOT ok) = 0
            THEN 'finished' ELSE 'error' END AS status
FROM checked GROUP BY file_name
"""

_HOURLY = f"""
{_RECORDS},
started AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                 THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S') END AS start_naive
  FROM uniq),
hourly AS (
  SELECT timezone('UTC', date_trunc('hour', start_naive)) AS period_start,
         coalesce(calltype::VARCHAR, 'UNKNOWN') AS call_type,
         coalesce(terminationreason::VARCHAR, 'UNKNOWN') AS termination_reason,
         coalesce(rateplanname, 'UNKNOWN') AS rate_plan_name,
         count(*)::BIGINT AS call_count,
         sum(cost::DECIMAL(38, 10))::DOUBLE AS cost,
         sum(duration)::BIGINT AS duration
  FROM started WHERE start_naive IS NOT NULL
  GROUP BY ALL)
"""

CALL_HOURLY_TOTALS = f"""
WITH {_HOURLY}
SELECT * FROM hourly
"""

_DAILY_CALLS = """
daily AS (
  SELECT timezone('Europe/Oslo', date_trunc('day', timezone('Europe/Oslo', period_start))) AS period_start,
         call_type, termination_reason, rate_plan_name,
         sum(call_count)::BIGINT AS call_count,
         sum(cost::DECIMAL(38, 10))::DOUBLE AS cost,
         sum(duration)::BIGINT AS duration
  FROM hourly GROUP BY ALL)
"""

CALL_DAILY_TOTALS = f"""
WITH {_HOURLY}, {_DAILY_CALLS}
SELECT * FROM daily
"""

ROUTED_CALL_TOTALS = f"""
WITH {_HOURLY}, {_DAILY_CALLS}
SELECT 'BILLING.CALL_RECORD_HOUR' AS table_name, * FROM hourly
UNION ALL
SELECT 'BILLING.CALL_RECORD_DAY' AS table_name, * FROM daily
"""

LOCAL_START_MILLIS = f"""
WITH {_RECORDS}
SELECT file_name, line_no, internalreferenceid,
       epoch_ms(timezone(timezoneid, strptime(localstarttime, '%Y-%m-%d %H:%M:%S')))::BIGINT
         AS local_start_ms
FROM records
"""

# -- packet data ----------------------------------------------------------
_PADS_HOURLY = """
uniq AS (SELECT DISTINCT ON (record_id) * FROM pads_records),
hourly AS (
  SELECT to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS period_start,
         coalesce(call_type, -1) AS call_type,
         coalesce(termination_reason, -1) AS termination_reason,
         coalesce(rate_plan_name, 'UNKNOWN') AS rate_plan_name,
         coalesce(subscription_type_name, 'UNKNOWN') AS subscription_type_name,
         coalesce(sgsn_address, 'UNKNOWN') AS sgsn_address,
         coalesce(apn, 'UNKNOWN') AS apn,
         count(*)::BIGINT AS pads_count,
         sum(cost::DECIMAL(38, 10))::DOUBLE AS cost,
         sum(duration)::BIGINT AS duration,
         sum(data_volume_sent)::BIGINT AS data_volume_sent,
         sum(data_volume_received)::BIGINT AS data_volume_received,
         sum(used_quota)::BIGINT AS used_quota,
         sum(charged_quota)::BIGINT AS charged_quota,
         max(quota_unit) AS quota_unit
  FROM uniq GROUP BY ALL)
"""

UNIQUE_PADS_RECORDS = "SELECT DISTINCT ON (record_id) * FROM pads_records"

DATA_USAGE_HOURLY_TOTALS = f"""
WITH {_PADS_HOURLY}
SELECT * FROM hourly
"""

DATA_USAGE_DAILY_TOTALS = f"""
WITH {_PADS_HOURLY}
SELECT timezone('Europe/Oslo', date_trunc('day', timezone('Europe/Oslo', period_start))) AS period_start,
       call_type, termination_reason, rate_plan_name, subscription_type_name, sgsn_address, apn,
       sum(pads_count)::BIGINT AS pads_count,
       sum(cost::DECIMAL(38, 10))::DOUBLE AS cost,
       sum(duration)::BIGINT AS duration,
       sum(data_volume_sent)::BIGINT AS data_volume_sent,
       sum(data_volume_received)::BIGINT AS data_volume_received,
       sum(used_quota)::BIGINT AS used_quota,
       sum(charged_quota)::BIGINT AS charged_quota,
       max(quota_unit) AS quota_unit
FROM hourly GROUP BY ALL
"""

SMS_HOURLY_TOTALS = """
SELECT date_trunc('hour', start_time) AS period_start, coalesce(call_type, -1) AS call_type,
       coalesce(termination_reason, -1) AS termination_reason, coalesce(rate_plan_name, 'UNKNOWN') AS rate_plan_name,
       count(*) AS sms_count, sum(cost::DECIMAL(38, 10))::DOUBLE AS cost
FROM (SELECT DISTINCT ON (record_id) * FROM sms_records) GROUP BY ALL
"""

_SMS_DAILY_TOTALS = f"""
SELECT timezone('Europe/Oslo', date_trunc('day', timezone('Europe/Oslo', period_start))) AS period_start,
       call_type, termination_reason, rate_plan_name, sum(sms_count)::BIGINT AS sms_count,
       sum(cost::DECIMAL(38, 10))::DOUBLE AS cost
FROM ({SMS_HOURLY_TOTALS}) GROUP BY ALL
"""


def _usage_table(name: str, count: str, rows: str) -> str:
    return f"""SELECT 'BILLING.{name}' AS table_name, {count} AS record_count,
      * EXCLUDE ({count}) REPLACE (call_type::VARCHAR AS call_type, termination_reason::VARCHAR AS termination_reason)
    FROM ({rows})"""


USAGE_TABLES = f"""
SELECT table_name, period_start, call_type, termination_reason, rate_plan_name, subscription_type_name, sgsn_address,
       apn, record_count, cost, duration, data_volume_sent, data_volume_received, used_quota, charged_quota, quota_unit
FROM ({" UNION ALL BY NAME ".join([
    _usage_table("CALL_RECORD_HOUR", "call_count", CALL_HOURLY_TOTALS),
    _usage_table("CALL_RECORD_DAY", "call_count", CALL_DAILY_TOTALS),
    _usage_table("SMS_RECORD_HOUR", "sms_count", SMS_HOURLY_TOTALS),
    _usage_table("SMS_RECORD_DAY", "sms_count", _SMS_DAILY_TOTALS),
    _usage_table("PADS_RECORD_HOUR", "pads_count", DATA_USAGE_HOURLY_TOTALS),
    _usage_table("PADS_RECORD_DAY", "pads_count", DATA_USAGE_DAILY_TOTALS)])})
"""

SUBSCRIBER_MONTHS = f"""
WITH {_HOURLY}, used AS (
  SELECT subscriptionnum AS subscription_num, timezone('UTC', start_naive) AS start_time, cost::DECIMAL(38, 10) AS cost,
         1 AS call, cost::DECIMAL(38, 10) AS call_cost, duration AS seconds
  FROM started WHERE start_naive IS NOT NULL AND subscriptionnum IS NOT NULL
  UNION ALL BY NAME
  SELECT subscription_num, start_time, cost::DECIMAL(38, 10) AS cost, 1 AS sms, cost::DECIMAL(38, 10) AS sms_cost
  FROM (SELECT DISTINCT ON (record_id) * FROM sms_records)
  UNION ALL BY NAME
  SELECT subscription_num, start_time, cost::DECIMAL(38, 10) AS cost, 1 AS session, cost::DECIMAL(38, 10) AS data_cost,
         coalesce(data_volume_sent, 0) + coalesce(data_volume_received, 0) AS bytes
  FROM (SELECT DISTINCT ON (record_id) * FROM pads_records))
SELECT subscription_num, date_trunc('month', timezone('Europe/Oslo', start_time))::DATE AS month,
       count(call) AS calls, coalesce(sum(seconds), 0)::BIGINT AS call_seconds,
       coalesce(sum(call_cost), 0)::DOUBLE AS call_cost, count(sms) AS sms_count,
       coalesce(sum(sms_cost), 0)::DOUBLE AS sms_cost, count(session) AS data_sessions,
       coalesce(sum(bytes), 0)::BIGINT AS data_bytes, coalesce(sum(data_cost), 0)::DOUBLE AS data_cost,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost
FROM used GROUP BY ALL
"""

CELL_DAILY_QUALITY = """
WITH hours AS (
  SELECT cell_id, mts, max(rrc_conn_attempts) AS ra, max(rrc_conn_success) AS rs, max(erab_setup_attempts) AS ea,
         max(erab_setup_success) AS es, max(erab_drops_abnormal) AS da, max(erab_drops_normal) AS dn,
         max(ho_out_attempts) AS ha, max(ho_out_success) AS hs, max(dl_volume_kb) AS dl
  FROM cell_counters WHERE mts IS NOT NULL GROUP BY ALL)
SELECT timezone('Europe/Oslo', date_trunc('day', timezone('Europe/Oslo', mts))) AS day_start, cell_id,
       count(*)::BIGINT AS hours,
       sum(rs) FILTER (ra IS NOT NULL) / nullif(sum(ra) FILTER (rs IS NOT NULL), 0)::DOUBLE AS rrc_success_rate,
       sum(es) FILTER (ea IS NOT NULL) / nullif(sum(ea) FILTER (es IS NOT NULL), 0)::DOUBLE AS erab_success_rate,
       sum(da) FILTER (dn IS NOT NULL) / nullif(sum(da + dn), 0)::DOUBLE AS erab_drop_rate,
       sum(hs) FILTER (ha IS NOT NULL) / nullif(sum(ha) FILTER (hs IS NOT NULL), 0)::DOUBLE AS handover_success_rate,
       sum(dl)::BIGINT AS dl_volume_kb,
       first(mts ORDER BY dl DESC, mts) FILTER (dl IS NOT NULL) AS busy_hour
FROM hours GROUP BY ALL
"""

# -- export ---------------------------------------------------------------
_PENDING = "(status IS NULL OR status = 'SYNCING')"

CLAIMED_SLICES = f"""
SELECT table_name, start_time, end_time, 'SYNCING' AS status FROM export_ledger
WHERE {_PENDING}
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY end_time DESC, start_time DESC) <= 25
"""

EXPORTED_CELL_ROWS = f"""
SELECT l.start_time AS slice_start, c.*
FROM cell_counters c JOIN export_ledger l
  ON l.table_name = 'perf.cell_counters' AND {_PENDING.replace('status', 'l.status')}
 AND c.mts >= l.start_time AND c.mts < l.end_time
"""

EXPORTED_PADS_ROWS = f"""
SELECT l.start_time AS slice_start,
       p.* REPLACE (date_trunc('millisecond', p.start_time) AS start_time)
FROM pads_records p JOIN export_ledger l
  ON l.table_name = 'billing.pads_records' AND {_PENDING.replace('status', 'l.status')}
 AND p.start_time >= l.start_time AND p.start_time < l.end_time
"""

CELL_ROWS_PER_SLICE = """
WITH days AS (
  SELECT date_trunc('day', timezone('Europe/Oslo', mts)) AS local_day FROM cell_counters)
SELECT timezone('Europe/Oslo', local_day) AS slice_start,
       timezone('Europe/Oslo', local_day + INTERVAL 1 DAY) AS slice_end,
       count(*)::BIGINT AS rows
FROM days GROUP BY local_day
"""

COUNTERS_AT_INSTANT = """
SELECT mts, neun, cell_id, rrc_conn_attempts, erab_drops_abnormal, dl_volume_kb
FROM cell_counters WHERE mts = TIMESTAMPTZ '2020-01-23 00:00:00+01:00'
"""

CELL_ROWS_IN_RANGE = """
SELECT * FROM cell_counters
WHERE mts >= timezone('Europe/Oslo', TIMESTAMP '2019-10-27 00:00:00')
  AND mts < timezone('Europe/Oslo', TIMESTAMP '2019-10-28 00:00:00')
"""

CELL_DAY_TRAFFIC = """
SELECT cell_id, strftime(timezone('Europe/Oslo', mts)::DATE, '%Y-%m-%d') AS local_day,
       count(*)::BIGINT AS reports, sum(dl_volume_kb)::BIGINT AS dl_volume_kb,
       sum(ul_volume_kb)::BIGINT AS ul_volume_kb
FROM cell_counters GROUP BY ALL
"""

MESSAGE_HEX = """
SELECT "partition", "offset", regexp_replace(hex(value), '^(00)+', '') AS value_hex
FROM customer_messages
"""
