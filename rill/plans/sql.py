"""SQL restatements of the jobs, in DuckDB's dialect, for tests.

Each statement reads the input tables as views under their own names and
returns what the job of the same name returns.  Timestamps are UTC without
a zone.  Shared fragments are written once below.
"""

# Token lists: trailing delimiters dropped; a non-empty line of delimiters only
# gives none (the row is filtered), an empty line one empty token.
_SPACE_LIST = "string_split(rtrim({c}, ' '), ' ')"
_SPACE_KEEP = "NOT (rtrim({c}, ' ') = '' AND {c} <> '')"
_NONWORD_STRIP = "regexp_replace({c}, '[^A-Za-z0-9_]+$', '')"
_NONWORD_LIST = "regexp_split_to_array(" + _NONWORD_STRIP + ", '[^A-Za-z0-9_]+')"
_NONWORD_KEEP = "NOT (" + _NONWORD_STRIP + " = '' AND {c} <> '')"
_TIME_OK = "regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
_TIME = "CASE WHEN " + _TIME_OK + " THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
_UTC = "({c} AT TIME ZONE 'UTC')"
_HOUR = "date_trunc('hour', " + _UTC + ")"
_SIGNED_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS INTEGER) END"
_UNSIGNED_INT = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN try_cast({c} AS INTEGER) END"


def _f(template: str, c: str) -> str:
    return template.format(c=c)


SPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_f(_SPACE_LIST, 'value')}) AS word FROM word_lines
      WHERE {_f(_SPACE_KEEP, 'value')})
GROUP BY word
"""

SPACE_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {_f(_SPACE_LIST, 'value')} AS t FROM word_lines
      WHERE {_f(_SPACE_KEEP, 'value')})
"""

NONWORD_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {_f(_NONWORD_LIST, 'value')} AS t FROM word_lines
      WHERE {_f(_NONWORD_KEEP, 'value')})
"""

REVERSED_WORDS_SQL = f"SELECT token AS word, reverse(token) AS reversed FROM ({NONWORD_TOKENS_SQL})"

LINE_ECHO_SQL = "SELECT line_id, value FROM word_lines"

ARRIVAL_STAMPED_LINES_SQL = f"SELECT line_id, value, {_f(_UTC, 'arrival_ts')} AS timestamp FROM word_lines"


def _window_count_sql(table_tokens: str, size_s: int, slide_s: int) -> str:
    n = -(-size_s // slide_s)
    return f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + {size_s * 1_000_000}) AS window_end,
       word, count(*) AS count
FROM (SELECT word, t, (epoch_us(t) // {slide_s * 1_000_000} - i) * {slide_s * 1_000_000} AS s
      FROM ({table_tokens}) AS tokens, range({n}) AS r(i))
WHERE epoch_us(t) < s + {size_s * 1_000_000}
GROUP BY ALL
"""


_ARRIVAL_TOKENS = (f"SELECT {_f(_UTC, 'arrival_ts')} AS t, unnest({_f(_SPACE_LIST, 'value')}) AS word "
                   f"FROM word_lines WHERE {_f(_SPACE_KEEP, 'value')}")
ARRIVAL_WINDOW_COUNT_SQL = _window_count_sql(_ARRIVAL_TOKENS, 720, 240)
TUMBLING_WORD_COUNT_SQL = _window_count_sql(_ARRIVAL_TOKENS, 600, 600)

# Valid timed lines: event time before the first comma, words up to a second comma.
_TIMED_VALID = f"""
SELECT line_id, {_f(_HOUR, 'arrival_ts')} AS b, {_f(_TIME, "split_part(value, ',', 1)")} AS ts,
       split_part(value, ',', 2) AS words
FROM timed_lines WHERE position(',' IN value) > 0
"""

TIMED_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word, ts
FROM (SELECT line_id, ts, {_f(_SPACE_LIST, 'words')} AS t FROM ({_TIMED_VALID})
      WHERE ts IS NOT NULL AND {_f(_SPACE_KEEP, 'words')})
"""

TIMED_LINES_QUARANTINE_SQL = f"""
SELECT line_id, value FROM timed_lines
WHERE position(',' IN value) = 0 OR ({_f(_TIME, "split_part(value, ',', 1)")}) IS NULL
"""

EVENT_WINDOW_COUNT_SQL = _window_count_sql(
    f"SELECT ts AS t, unnest({_f(_SPACE_LIST, 'words')}) AS word FROM ({_TIMED_VALID}) "
    f"WHERE ts IS NOT NULL AND {_f(_SPACE_KEEP, 'words')}", 600, 240)

# Hourly watermarks: largest valid time of earlier arrival hours minus 2 minutes.
_TIMED_MARKED = f"""
WITH valid AS (SELECT * FROM ({_TIMED_VALID}) WHERE ts IS NOT NULL),
per AS (SELECT b, max(ts) AS m FROM valid GROUP BY b),
marks AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 MINUTE AS wm FROM per),
marked AS (SELECT v.*, k.wm FROM valid v JOIN marks k USING (b)),
admitted AS (
  SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, word,
         count(*) AS count
  FROM (SELECT word, ts, wm, (epoch_us(ts) // 120000000 - i) * 120000000 AS s
        FROM (SELECT ts, wm, unnest({_f(_SPACE_LIST, 'words')}) AS word FROM marked
              WHERE {_f(_SPACE_KEEP, 'words')}) AS w, range(5) AS r(i))
  WHERE epoch_us(ts) < s + 600000000 AND (wm IS NULL OR make_timestamp(s + 600000000) > wm)
  GROUP BY ALL)
"""

WINDOW_COUNT_UPDATE_LATE_SQL = _TIMED_MARKED + "SELECT * FROM admitted"

WINDOW_COUNT_APPEND_SQL = _TIMED_MARKED + """
SELECT * FROM admitted
WHERE window_end <= (SELECT max(ts) - INTERVAL 2 MINUTE FROM valid)
"""

LATE_LINE_AUDIT_SQL = _TIMED_MARKED + """
SELECT line_id, ts, wm AS watermark FROM marked
WHERE make_timestamp((epoch_us(ts) // 120000000) * 120000000 + 600000000) <= wm
"""

LATENESS_BY_HOUR_SQL = f"""
WITH lines AS (
  SELECT {_f(_HOUR, 'arrival_ts')} AS b,
         CASE WHEN position(',' IN value) > 0 THEN {_f(_TIME, "split_part(value, ',', 1)")} END AS ts
  FROM timed_lines),
per AS (SELECT b, max(ts) AS m FROM lines WHERE ts IS NOT NULL GROUP BY b),
marks AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 MINUTE AS wm FROM per)
SELECT b AS batch_start, max(wm) AS watermark, count(*) AS lines, count(ts) AS valid,
       count(*) FILTER (WHERE ts <= wm) AS late,
       count(*) FILTER (WHERE make_timestamp((epoch_us(ts) // 120000000) * 120000000 + 600000000) <= wm)
         AS fully_late
FROM lines LEFT JOIN marks USING (b) GROUP BY b
"""

PARSE_ID_LINES_SQL = f"""
SELECT line_id, f[1] AS id, {_f(_TIME, 'f[2]')} AS ts, f[3] AS name
FROM (SELECT line_id, string_split(value, ',') AS f FROM id_lines)
"""

_ID_ROWS = f"""
WITH rows AS (SELECT {_f(_HOUR, 'arrival_ts')} AS b, f[1] AS id, {_f(_TIME, 'f[2]')} AS ts, f[3] AS name
              FROM (SELECT arrival_ts, string_split(value, ',') AS f FROM id_lines) WHERE len(f) >= 3),
valid AS (SELECT * FROM rows WHERE ts IS NOT NULL),
per AS (SELECT b, max(ts) AS m FROM valid GROUP BY b),
marks AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 MINUTE AS wm FROM per),
kept AS (SELECT v.* FROM valid v JOIN marks k USING (b) WHERE k.wm IS NULL OR v.ts > k.wm),
passed AS (SELECT id, ts, name FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY b, ts, name) AS rn FROM kept) WHERE rn = 1)
"""

DEDUP_IDS_SQL = _ID_ROWS + "SELECT id, ts, name FROM passed"

DEDUP_BY_HOUR_SQL = _ID_ROWS + """
, marked AS (SELECT v.*, k.wm FROM valid v JOIN marks k USING (b)),
per_hour AS (SELECT b, count(*) AS rows, count(*) FILTER (WHERE NOT (wm IS NULL OR ts > wm)) AS late,
                    count(*) FILTER (WHERE wm IS NULL OR ts > wm) AS kept FROM marked GROUP BY b),
firsts AS (SELECT b, count(*) AS passed FROM (SELECT id, min(b) AS b FROM kept GROUP BY id) GROUP BY b)
SELECT b AS batch_start, rows, late, coalesce(passed, 0) AS passed, kept - coalesce(passed, 0) AS copies
FROM per_hour LEFT JOIN firsts USING (b)
"""

DEDUP_THEN_WINDOW_COUNT_SQL = _ID_ROWS + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, count(*) AS n
FROM (SELECT (epoch_us(ts) // 600000000) * 600000000 AS s FROM passed) GROUP BY s
"""

_AGES = f"""
SELECT f[1] AS name, {_f(_SIGNED_INT, 'f[2]')} AS age
FROM (SELECT string_split(value, ',') AS f FROM right_lines) WHERE len(f) >= 2
"""

ENRICH_INNER_SQL = f"SELECT a.name, a.age, p.sex FROM ({_AGES}) a JOIN person_profiles p ON a.name = p.name"
ENRICH_LEFT_SQL = f"SELECT a.name, a.age, p.sex FROM ({_AGES}) a LEFT JOIN person_profiles p ON a.name = p.name"
ENRICH_THEN_COUNT_BY_SEX_SQL = f"SELECT sex, count(*) AS n FROM ({ENRICH_LEFT_SQL}) GROUP BY sex"

STREAM_DISTINCT_NAMES_SQL = "SELECT DISTINCT split_part(value, ',', 1) AS name FROM left_lines"

_PEOPLE = f"""
WITH l AS (SELECT {_f(_HOUR, 'arrival_ts')} AS b, f[1] AS name, f[2] AS sex, {_f(_TIME, 'f[3]')} AS ts1
           FROM (SELECT arrival_ts, string_split(value, ',') AS f FROM left_lines) WHERE len(f) >= 3),
r AS (SELECT {_f(_HOUR, 'arrival_ts')} AS b, f[1] AS name, {_f(_SIGNED_INT, 'f[2]')} AS age,
             {_f(_TIME, 'f[3]')} AS ts2
      FROM (SELECT arrival_ts, string_split(value, ',') AS f FROM right_lines) WHERE len(f) >= 3),
lv AS (SELECT * FROM l WHERE ts1 IS NOT NULL),
rv AS (SELECT * FROM r WHERE ts2 IS NOT NULL),
per AS (SELECT coalesce(x.b, y.b) AS b, x.m AS lm, y.m AS rm
        FROM (SELECT b, max(ts1) AS m FROM lv GROUP BY b) x
        FULL JOIN (SELECT b, max(ts2) AS m FROM rv GROUP BY b) y ON x.b = y.b),
marks AS (SELECT b, CASE WHEN max(lm) OVER w IS NOT NULL AND max(rm) OVER w IS NOT NULL
                         THEN least(max(lm) OVER w, max(rm) OVER w) - INTERVAL 2 MINUTE END AS wm FROM per
          WINDOW w AS (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
lk AS (SELECT lv.* FROM lv JOIN marks USING (b) WHERE wm IS NULL OR ts1 > wm),
rk AS (SELECT rv.* FROM rv JOIN marks USING (b) WHERE wm IS NULL OR ts2 > wm)
"""

JOIN_STREAMS_INNER_SQL = _PEOPLE + "SELECT lv.name, sex, ts1, age, ts2 FROM lv JOIN rv ON lv.name = rv.name"

JOIN_STREAMS_INNER_WATERMARKED_SQL = _PEOPLE + \
    "SELECT lk.name, sex, ts1, age, ts2 FROM lk JOIN rk ON lk.name = rk.name"

INTERVAL_JOIN_LEFT_SQL = _PEOPLE + """
, joined AS (SELECT lk.name AS name1, sex, ts1, rk.name AS name2, age, ts2 FROM lk LEFT JOIN rk
             ON lk.name = rk.name AND rk.ts2 BETWEEN lk.ts1 AND lk.ts1 + INTERVAL 1 MINUTE)
SELECT * FROM joined
WHERE ts2 IS NOT NULL
   OR ts1 + INTERVAL 1 MINUTE < (SELECT least(max(ts1), (SELECT max(ts2) FROM rv)) FROM lv) - INTERVAL 2 MINUTE
"""

UNMATCHED_LEFT_ROWS_SQL = f"SELECT name1, sex, ts1 FROM ({INTERVAL_JOIN_LEFT_SQL}) WHERE ts2 IS NULL"

TOPIC_KEY_COUNTS_SQL = """
SELECT topic, key, count(*) AS n, coalesce(sum(octet_length(value)), 0) AS bytes
FROM topic_records GROUP BY topic, key
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest, count(*) AS n
FROM topic_records GROUP BY topic, "partition"
"""

TOPIC_RANGE_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, timestampType
FROM topic_records WHERE topic = 'lines'
"""

INT_TOKENS_SQL = f"""
SELECT line_id, pos, token, {_f(_UNSIGNED_INT, 'token')} AS value
FROM (SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
      FROM (SELECT line_id, {_f(_NONWORD_LIST, 'value')} AS t FROM int_lines
            WHERE {_f(_NONWORD_KEEP, 'value')}))
"""

_RUNNING = """
WITH hours AS (SELECT b, CAST(row_number() OVER (ORDER BY b) - 1 AS BIGINT) AS batch_id
               FROM (SELECT DISTINCT {hour} AS b FROM word_lines)),
tokens AS (SELECT {hour} AS b, unnest({tokens}) AS word FROM word_lines WHERE {keep}),
per AS (SELECT b, word, count(*) AS c FROM tokens GROUP BY b, word),
running AS (SELECT b, word, sum(c) OVER (PARTITION BY word ORDER BY b) AS count FROM per)
"""

WORD_COUNT_UPDATE_SQL = _RUNNING.format(
    hour=_f(_HOUR, "arrival_ts"), tokens=_f(_SPACE_LIST, "value"), keep=_f(_SPACE_KEEP, "value")) + \
    "SELECT b AS batch_start, word, CAST(count AS BIGINT) AS count FROM running"

NONWORD_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_f(_NONWORD_LIST, 'value')}) AS word FROM word_lines
      WHERE {_f(_NONWORD_KEEP, 'value')})
GROUP BY word
"""

LIVE_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({NONWORD_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 2
"""

WINDOW_COUNT_CORRECTIONS_SQL = _TIMED_MARKED + f""",
complete AS (
  SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, word, count(*) AS full_count
  FROM (SELECT word, ts, (epoch_us(ts) // 120000000 - i) * 120000000 AS s
        FROM (SELECT ts, unnest({_f(_SPACE_LIST, 'words')}) AS word FROM valid
              WHERE {_f(_SPACE_KEEP, 'words')}) AS w, range(5) AS r(i))
  WHERE epoch_us(ts) < s + 600000000 GROUP BY ALL)
SELECT window_start, window_end, word, coalesce(a.count, 0) AS emitted_count, full_count
FROM complete LEFT JOIN admitted AS a USING (window_start, window_end, word)
WHERE window_end <= (SELECT max(ts) - INTERVAL 2 MINUTE FROM valid) AND coalesce(a.count, 0) <> full_count
"""

_PERSON_LINES = """
SELECT line_id, arrival_ts, split_part(value, ',', 1) AS name, split_part(value, ',', 2) AS second, {ts} AS ts
FROM {table} WHERE len(string_split(value, ',')) >= 3 AND {ts} IS NOT NULL
"""
_SEXES = _PERSON_LINES.format(table="left_lines", ts=_f(_TIME, "split_part(value, ',', 3)"))
_AGES = _PERSON_LINES.format(table="right_lines", ts=_f(_TIME, "split_part(value, ',', 3)"))

AGES_WITH_SEX_AS_OF_SQL = f"""
SELECT r.line_id, r.name, {_f(_SIGNED_INT, 'any_value(r.second)')} AS age, r.ts,
       arg_max(l.second, (l.ts, l.arrival_ts, l.line_id)) AS sex, max(l.ts) AS sex_ts
FROM ({_AGES}) AS r LEFT JOIN ({_SEXES}) AS l ON l.name = r.name AND l.ts <= r.ts
GROUP BY r.line_id, r.name, r.ts
"""

PERSON_RETENTION_SQL = f"""
WITH seen AS (SELECT name, CAST(ts AS DATE) AS day FROM ({_SEXES}) UNION ALL SELECT name, CAST(ts AS DATE) FROM ({_AGES})),
first AS (SELECT name, min(day) AS first_day FROM seen GROUP BY name)
SELECT first_day, day, count(DISTINCT name) AS people, count(*) AS sightings
FROM seen JOIN first USING (name) GROUP BY first_day, day
"""

PROFILES_REFRESH_SQL = f"""
WITH latest AS (SELECT name, arg_max(second, (ts, arrival_ts, line_id)) AS sex, max(ts) AS reported_at FROM ({_SEXES}) GROUP BY name)
SELECT name, sex, NULL AS reported_at FROM person_profiles WHERE name NOT IN (SELECT name FROM latest)
UNION ALL SELECT * FROM latest
"""

NEXT_WORDS_SQL = """
WITH lines AS (SELECT regexp_extract_all(value, '[A-Za-z0-9_]+') AS w FROM word_lines),
pairs AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM lines WHERE len(w) > 1),
counts AS (SELECT word, next_word, count(*) AS count FROM pairs GROUP BY ALL)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word) AS INTEGER) AS rank, next_word, count
FROM counts QUALIFY rank <= 2
"""

# Every job with a restatement, by job name.
BY_JOB = {
    "window_count_corrections": WINDOW_COUNT_CORRECTIONS_SQL,
    "ages_with_sex_as_of": AGES_WITH_SEX_AS_OF_SQL,
    "person_retention": PERSON_RETENTION_SQL,
    "profiles_refresh": PROFILES_REFRESH_SQL,
    "next_words": NEXT_WORDS_SQL,
    "reversed_words_to_files": REVERSED_WORDS_SQL,
    "word_count_complete": SPACE_WORD_COUNT_SQL,
    "word_count_sql": SPACE_WORD_COUNT_SQL,
    "untyped_word_count": SPACE_WORD_COUNT_SQL,
    "space_tokens": SPACE_TOKENS_SQL,
    "nonword_tokens": NONWORD_TOKENS_SQL,
    "line_echo": LINE_ECHO_SQL,
    "arrival_stamped_lines": ARRIVAL_STAMPED_LINES_SQL,
    "arrival_window_count": ARRIVAL_WINDOW_COUNT_SQL,
    "tumbling_word_count": TUMBLING_WORD_COUNT_SQL,
    "published_word_counts": NONWORD_WORD_COUNT_SQL,
    "live_top_words": LIVE_TOP_WORDS_SQL,
    "word_count_update": WORD_COUNT_UPDATE_SQL,
    "timed_tokens": TIMED_TOKENS_SQL,
    "timed_lines_quarantine": TIMED_LINES_QUARANTINE_SQL,
    "event_window_count_sorted": EVENT_WINDOW_COUNT_SQL,
    "window_count_update_late": WINDOW_COUNT_UPDATE_LATE_SQL,
    "window_count_append": WINDOW_COUNT_APPEND_SQL,
    "late_line_audit": LATE_LINE_AUDIT_SQL,
    "lateness_by_hour": LATENESS_BY_HOUR_SQL,
    "parse_id_lines": PARSE_ID_LINES_SQL,
    "dedup_ids": DEDUP_IDS_SQL,
    "dedup_then_window_count": DEDUP_THEN_WINDOW_COUNT_SQL,
    "dedup_by_hour": DEDUP_BY_HOUR_SQL,
    "enrich_inner": ENRICH_INNER_SQL,
    "enrich_left": ENRICH_LEFT_SQL,
    "enrich_then_count_by_sex": ENRICH_THEN_COUNT_BY_SEX_SQL,
    "stream_distinct_names": STREAM_DISTINCT_NAMES_SQL,
    "join_streams_inner": JOIN_STREAMS_INNER_SQL,
    "join_streams_inner_watermarked": JOIN_STREAMS_INNER_WATERMARKED_SQL,
    "interval_join_left": INTERVAL_JOIN_LEFT_SQL,
    "unmatched_left_rows": UNMATCHED_LEFT_ROWS_SQL,
    "topic_key_counts": TOPIC_KEY_COUNTS_SQL,
    "topic_partition_offsets": TOPIC_PARTITION_OFFSETS_SQL,
    "topic_range_records": TOPIC_RANGE_RECORDS_SQL,
    "int_tokens": INT_TOKENS_SQL,
}
