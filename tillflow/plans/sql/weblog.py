"""DuckDB statements that state what the web-log and word-count jobs return."""

_DAY = (
    "CASE WHEN regexp_full_match(regexp_extract(line, '^[^\\[]*\\[([^:]*):', 1),"
    " '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}')"
    " THEN regexp_extract(line, '^[^\\[]*\\[([^:]*):', 1) END"
)

DAILY_WEB_HITS_SQL = f"""
SELECT day, count(*) AS hits FROM (SELECT {_DAY} AS day FROM access_log) WHERE day IS NOT NULL GROUP BY day"""

HITS_BY_STATUS_SQL = f"""
SELECT day, status, count(*) AS hits FROM (
  SELECT {_DAY} AS day,
         CAST(NULLIF(regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{{3}})', 1), '') AS INTEGER) AS status
  FROM access_log) WHERE day IS NOT NULL GROUP BY day, status"""

MAP_REDUCE_DAILY_HITS_SQL = f"""
SELECT day, count(*) AS hit_count FROM (SELECT {_DAY} AS day FROM access_log) WHERE day IS NOT NULL GROUP BY day"""

ARCHIVE_ACCESS_LOGS_SQL = f"""
SELECT substr(day, 8, 4) || CASE substr(day, 4, 3)
         WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' WHEN 'Apr' THEN '04'
         WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' WHEN 'Aug' THEN '08'
         WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END
       || substr(day, 1, 2) AS day, server, line
FROM (SELECT {_DAY} AS day, server, line FROM access_log) WHERE day IS NOT NULL"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(l, ' ')) AS word FROM (
    SELECT unnest(string_split(text, chr(10))) AS l FROM documents WHERE text IS NOT NULL))
GROUP BY word"""


WEB_VISITS_SQL = r"""
WITH parts AS (
  SELECT split_part(line, ' ', 1) AS client, regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS t FROM access_log),
timed AS (
  SELECT client, try_strptime(t[:20], '%d/%b/%Y:%H:%M:%S')
         - (CASE WHEN t[22] = '-' THEN -1 ELSE 1 END) * (CAST(t[23:24] AS INT) * 60 + CAST(t[25:26] AS INT)) * INTERVAL 1 MINUTE AS moment
  FROM parts
  WHERE client <> '' AND regexp_full_match(t, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9]')
    AND CAST(t[23:26] AS INT) <= 1800),
opened AS (
  SELECT client, moment, CASE WHEN epoch(moment) - epoch(lag(moment) OVER w) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM timed WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY moment)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY client ORDER BY moment ROWS UNBOUNDED PRECEDING) AS visit FROM opened)
SELECT client, strftime(min(moment), '%Y-%m-%d %H:%M:%S') AS started, strftime(max(moment), '%Y-%m-%d %H:%M:%S') AS ended, count(*) AS requests
FROM numbered GROUP BY client, visit"""
