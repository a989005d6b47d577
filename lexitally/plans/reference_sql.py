"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the tables registered as views under their own
names (``text_lines``, ``default_lines``, ``feed_lines``, ``topic_records``,
``rate_ticks``). The test suite runs them in DuckDB and compares the results with the
Spark jobs as multisets.

Dialect notes: DuckDB's ``\\s`` lacks the vertical tab, so the separator class is spelled
out; its ``lower`` maps 'İ' to a bare 'i', so that letter is first replaced by its full
lower-case form, 'i' plus U+0307 COMBINING DOT ABOVE.
"""

# One row per text line, value minus one final CR.
_TEXT_LINES = r"""
lines AS (
  SELECT path, line_no, regexp_replace(value, '\r$', '') AS line FROM text_lines
)"""

# Whitespace split: separators are space, tab, LF, VT, FF and CR.
_WS_ARRAY = r"""CASE
    WHEN line = '' THEN ['']
    WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
  END"""

# Normalized words: full lower-case, then runs of ASCII letters, digits, underscore.
_NORM_ARRAY = r"""regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')"""

# Length in UTF-16 code units: code points plus one per supplementary character.
_UTF16 = r"""(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"""


def _positioned(array_sql: str) -> str:
    return f"""
tokens AS (
  SELECT path, line_no, unnest(generate_series(0, len(a) - 1)) AS pos, unnest(a) AS word
  FROM (SELECT path, line_no, {array_sql} AS a FROM lines)
)"""


def _routed() -> str:
    units = _UTF16
    return f"""
routed AS (
  SELECT path, line_no, pos,
    CASE WHEN {units} > 5 THEN 'overFive' WHEN {units} = 5 THEN 'equalFive' ELSE 'main' END AS route,
    CASE WHEN {units} > 5 THEN word || '>5' WHEN {units} = 5 THEN word || '=5' ELSE word END AS word
  FROM tokens
)"""


WORD_TOTALS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_NORM_ARRAY)}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""

WHITESPACE_WORD_TOTALS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_NORM_ARRAY)}
SELECT word, (row_number() OVER (PARTITION BY word))::BIGINT AS count FROM tokens
"""

RENDERED_WORD_TOTALS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_NORM_ARRAY)},
totals AS (SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word)
SELECT word, count,
  word || ' : ' || count AS console,
  word || ': ' || count AS message,
  '(' || word || ',' || count || ')' AS tuple
FROM totals
"""

WHITESPACE_TOKENS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}
SELECT path, line_no, pos::INTEGER AS pos, word FROM tokens
"""

NORMALIZED_TOKENS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_NORM_ARRAY)}
SELECT path, line_no, pos::INTEGER AS pos, word FROM tokens
"""

TOKEN_UTF16_LENGTHS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}
SELECT path, line_no, pos::INTEGER AS pos, word,
  {_UTF16}::INTEGER AS units
FROM tokens
"""

ROUTED_TOKENS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}, {_routed()}
SELECT path, line_no, pos::INTEGER AS pos, route, word FROM routed
"""

OVER_FIVE_BRANCH_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}, {_routed()}
SELECT word, 1::BIGINT AS count FROM routed WHERE route = 'overFive'
"""

ROUTE_TOKEN_TOTALS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}, {_routed()},
per_route AS (SELECT route, count(*) AS n FROM routed GROUP BY route)
SELECT r.route, coalesce(p.n, 0)::BIGINT AS tokens
FROM (VALUES ('overFive'), ('equalFive'), ('main')) AS r(route)
LEFT JOIN per_route p ON p.route = r.route
"""

MAIN_ROUTE_RUNNING_COUNTS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}, {_routed()}
SELECT word, (row_number() OVER (PARTITION BY word))::BIGINT AS count
FROM routed WHERE route = 'main'
"""

DEFAULT_TEXT_WORD_TOTALS_SQL = f"""
WITH lines AS (SELECT NULL AS path, line_no, regexp_replace(value, '\\r$', '') AS line FROM default_lines),
{_positioned(_NORM_ARRAY)}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""

DEFAULT_TEXT_RUNNING_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT NULL AS path, line_no, regexp_replace(value, '\\r$', '') AS line FROM default_lines),
{_positioned(_NORM_ARRAY)},
running AS (SELECT word, (row_number() OVER (PARTITION BY word))::BIGINT AS count FROM tokens)
SELECT word, count, '(' || word || ',' || count || ')' AS rendered FROM running
"""

HOURLY_WINDOW_WORD_COUNTS_SQL = f"""
WITH lines AS (SELECT NULL AS path, seq AS line_no, recv_ts, value AS line FROM feed_lines),
words AS (SELECT recv_ts, unnest({_WS_ARRAY}) AS word FROM lines),
bucketed AS (SELECT to_timestamp(epoch_us(recv_ts) // 3600000000 * 3600) AS window_start, word FROM words)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*)::BIGINT AS count
FROM bucketed GROUP BY window_start, word
"""

GENERATED_STRINGS_SQL = """
SELECT value AS id, substr(md5('42:' || value::VARCHAR), 1, 10) AS value FROM rate_ticks
"""

PUBLISHED_DEDUP_SQL = """
WITH r AS (
  SELECT value, "timestamp", "partition", "offset",
    (list_filter(headers, lambda h: h.key = 'gen_id'))[1].value AS id_bytes
  FROM topic_records WHERE topic = 'gen-strings'
), ids AS (
  SELECT *, TRY_CAST(decode(id_bytes) AS BIGINT) AS gen_id FROM r
  WHERE id_bytes IS NOT NULL AND regexp_full_match(hex(id_bytes), '(3[0-9])+')
), ranked AS (
  SELECT gen_id, value,
    row_number() OVER (PARTITION BY gen_id ORDER BY "timestamp", "partition", "offset") AS rn,
    count(*) OVER (PARTITION BY gen_id) AS copies
  FROM ids WHERE gen_id IS NOT NULL
)
SELECT gen_id, value, copies::BIGINT AS copies FROM ranked WHERE rn = 1
"""

ROUTED_BRANCHES_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_WS_ARRAY)}, {_routed()}
SELECT route, word,
  CASE WHEN route = 'main' THEN row_number() OVER (PARTITION BY route, word) ELSE 1 END::BIGINT AS count
FROM routed
"""

ORDERED_RUNNING_WORD_COUNTS_SQL = f"""
WITH {_TEXT_LINES}, {_positioned(_NORM_ARRAY)}
SELECT path, line_no, pos::INTEGER AS pos, word,
  (row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos))::BIGINT AS count
FROM tokens
"""

TOPIC_RUNNING_BYTES_SQL = """
SELECT partition, "offset", key, coalesce(octet_length(value), 0)::BIGINT AS bytes,
  (sum(coalesce(octet_length(value), 0)) OVER (PARTITION BY partition, key ORDER BY "offset"))::BIGINT AS total
FROM topic_records WHERE topic = 'lines-in'
"""

# Messages with the values of their headers src and seq.
RESENT_HEADERS = """
resent AS (
  SELECT *, list_filter(headers, lambda h: h.key = 'src')[1].value AS src, list_filter(headers, lambda h: h.key = 'seq')[1].value AS seq
  FROM resent_records
)"""

# Sender names are ASCII.
TOPIC_MISSING_RANGES_SQL = f"""
WITH {RESENT_HEADERS}, numbers AS (
  SELECT DISTINCT decode(src) AS src, decode(seq)::BIGINT AS seq FROM resent
  WHERE src IS NOT NULL AND regexp_full_match(decode(seq), '[0-9]{{1,18}}')
), gaps AS (SELECT src, seq, lag(seq) OVER (PARTITION BY src ORDER BY seq) AS below FROM numbers)
SELECT src, below + 1 AS first_seq, seq - 1 AS last_seq, seq - below - 1 AS missing FROM gaps WHERE seq > below + 1
"""

TOPIC_LATENESS_SQL = """
WITH timed AS (
  SELECT topic, partition, greatest(0, epoch_us(max(timestamp) OVER (
    PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )) - epoch_us(timestamp)) AS lateness
  FROM topic_records
)
SELECT topic, partition, count(*)::BIGINT AS records, count_if(lateness > 0)::BIGINT AS late_records,
  max(lateness)::BIGINT AS max_lateness_us
FROM timed GROUP BY topic, partition
"""

DISTINCT_FILE_WORD_TOTALS_SQL = f"""
WITH {_TEXT_LINES}, files AS (
  SELECT path, list(line ORDER BY line_no) AS text FROM lines GROUP BY path
), kept AS (SELECT min(path) AS path FROM files GROUP BY text),
tokens AS (SELECT path, unnest({_NORM_ARRAY}) AS word FROM lines SEMI JOIN kept USING (path))
SELECT word, count(*)::BIGINT AS count, count(DISTINCT path)::BIGINT AS texts FROM tokens GROUP BY word
"""
