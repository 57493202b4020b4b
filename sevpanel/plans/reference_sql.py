"""Reference SQL for the named queries, runnable on DuckDB.

Each constant states in plain SQL what one query returns, over views named
after the input tables (``drought_long``, ``drought_wide``, ``areas``, ...).
The tests run them on DuckDB and compare with the Spark results; they are
not used by the library itself.
"""

# The clean panel: unused columns dropped, week key parsed (NULL when it is
# not an eight-digit calendar date), population share capped at 100, and
# fully identical rows kept once.
CLEAN_PANEL = """
SELECT DISTINCT
  area_id, state_abb,
  CASE WHEN map_date BETWEEN 10000000 AND 99999999
       THEN CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
  drought_lvl, area_pct, area_total,
  CASE WHEN pop_pct > 100 THEN 100.0 ELSE pop_pct END AS pop_pct,
  pop_total
FROM drought_long
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_PANEL})\n{body}"


WEIGHT = """CASE drought_lvl WHEN 'None' THEN 0 WHEN 'D0' THEN 1 WHEN 'D1' THEN 2
  WHEN 'D2' THEN 3 WHEN 'D3' THEN 4 WHEN 'D4' THEN 5 END"""

MONTHLY_SEVERITY_INDEX = _with_clean(f"""
SELECT area_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month,
  sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
FROM clean GROUP BY 1, 2, 3, 4
""")

# The raw columns with the week key read as a date, before cap and dedupe.
PARSED = """
SELECT area_id, state_abb,
  CASE WHEN map_date BETWEEN 10000000 AND 99999999
       THEN CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
  drought_lvl, area_pct, area_total, pop_pct, pop_total
FROM drought_long
"""

NON_BASELINE = "SELECT * FROM clean WHERE drought_lvl IS NOT NULL AND drought_lvl <> 'None'"
DROUGHT_ROWS = "SELECT * FROM clean WHERE drought_lvl IN ('D0', 'D1', 'D2', 'D3', 'D4')"


def _with_rows(body: str, rows: str = NON_BASELINE) -> str:
    return _with_clean(f", rows AS ({rows})\n{body}")


DROP_UNUSED_COLUMNS = """
SELECT area_id, state_abb, map_date, drought_lvl, area_pct, area_total, pop_pct, pop_total
FROM drought_long
"""

CAP_POP_PCT = """
SELECT area_id, state_abb, map_date, drought_lvl, area_pct, area_total,
  CASE WHEN pop_pct > 100 THEN 100.0 ELSE pop_pct END AS pop_pct,
  pop_total, stat_fmt, valid_start, valid_end
FROM drought_long
"""

DEDUPE_ROWS = "SELECT DISTINCT * FROM drought_long"

PARSE_DATES_LENIENT = """
SELECT area_id, state_abb,
  CASE WHEN map_date BETWEEN 10000000 AND 99999999
       THEN CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
  drought_lvl, area_pct, area_total, pop_pct, pop_total, stat_fmt, valid_start, valid_end
FROM drought_long
"""

INGEST_CLEAN_PANEL = CLEAN_PANEL

DROP_BASELINE = _with_clean(NON_BASELINE)

FILTER_LEVELS = _with_clean(DROUGHT_ROWS)

SPLIT_PERIODS = _with_rows("""
SELECT *, CASE WHEN year(obs_date) <= 2011 THEN 'early'
               WHEN year(obs_date) > 2011 THEN 'late' END AS period
FROM rows
""")

LEVEL_WEIGHTS = _with_clean(f"SELECT *, CAST({WEIGHT} AS INT) AS weight FROM clean")

CALENDAR_COLUMNS = _with_clean("""
SELECT *, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month
FROM clean
""")

MEAN_BY_DATE = _with_rows("SELECT obs_date, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1")

MEAN_BY_DATE_LEVEL = _with_rows(
    "SELECT obs_date, drought_lvl, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1, 2",
    DROUGHT_ROWS)

LEVEL_STACK = _with_rows("""
, wide AS (
  SELECT obs_date,
    avg(CASE WHEN drought_lvl = 'D0' THEN area_pct END) AS d0,
    avg(CASE WHEN drought_lvl = 'D1' THEN area_pct END) AS d1,
    avg(CASE WHEN drought_lvl = 'D2' THEN area_pct END) AS d2,
    avg(CASE WHEN drought_lvl = 'D3' THEN area_pct END) AS d3,
    avg(CASE WHEN drought_lvl = 'D4' THEN area_pct END) AS d4
  FROM rows GROUP BY 1)
SELECT obs_date, d0, d1, d2, d3, d4,
  coalesce(d0, 0) AS cum_d0,
  coalesce(d0, 0) + coalesce(d1, 0) AS cum_d1,
  coalesce(d0, 0) + coalesce(d1, 0) + coalesce(d2, 0) AS cum_d2,
  coalesce(d0, 0) + coalesce(d1, 0) + coalesce(d2, 0) + coalesce(d3, 0) AS cum_d3,
  coalesce(d0, 0) + coalesce(d1, 0) + coalesce(d2, 0) + coalesce(d3, 0) + coalesce(d4, 0) AS cum_d4
FROM wide
""", DROUGHT_ROWS)

RANK_ENTITIES = _with_rows("""
, m AS (SELECT area_id, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1)
SELECT area_id, mean_area_pct,
  CAST(row_number() OVER (ORDER BY mean_area_pct DESC NULLS LAST, area_id) AS INT) AS position
FROM m
""")

TOP_FIVE_ENTITIES = _with_rows("""
, m AS (SELECT area_id, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1),
r AS (SELECT area_id, mean_area_pct,
  CAST(row_number() OVER (ORDER BY mean_area_pct DESC NULLS LAST, area_id) AS INT) AS position FROM m)
SELECT * FROM r WHERE position <= 5
""")

BOTTOM_FIVE_ENTITIES = _with_rows("""
, m AS (SELECT area_id, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1),
r AS (SELECT area_id, mean_area_pct,
  CAST(row_number() OVER (ORDER BY mean_area_pct ASC NULLS LAST, area_id) AS INT) AS position FROM m)
SELECT * FROM r WHERE position <= 5
""")

STATE_RANK = _with_rows("""
, m AS (SELECT state_abb, avg(area_pct) AS mean_area_pct, count(DISTINCT area_id) AS n_areas
        FROM rows GROUP BY 1)
SELECT state_abb, mean_area_pct, n_areas,
  CAST(row_number() OVER (ORDER BY mean_area_pct DESC NULLS LAST, state_abb) AS INT) AS position
FROM m
""")

COMPARE_MEASURES = _with_rows("""
SELECT drought_lvl, avg(area_pct) AS mean_area_pct, avg(pop_pct) AS mean_pop_pct FROM rows GROUP BY 1
""")

ENTITY_LEVEL_PROFILE = _with_rows("""
SELECT area_id, drought_lvl, avg(area_pct) AS mean_area_pct FROM rows GROUP BY 1, 2
""")

PROFILE_MATRIX = _with_rows("""
, w AS (
  SELECT area_id,
    avg(CASE WHEN drought_lvl = 'D0' THEN area_pct END) AS d0,
    avg(CASE WHEN drought_lvl = 'D1' THEN area_pct END) AS d1,
    avg(CASE WHEN drought_lvl = 'D2' THEN area_pct END) AS d2,
    avg(CASE WHEN drought_lvl = 'D3' THEN area_pct END) AS d3,
    avg(CASE WHEN drought_lvl = 'D4' THEN area_pct END) AS d4
  FROM rows GROUP BY 1),
t AS (SELECT *, CASE WHEN coalesce(d0, d1, d2, d3, d4) IS NOT NULL THEN
  coalesce(d0, 0) + coalesce(d1, 0) + coalesce(d2, 0) + coalesce(d3, 0) + coalesce(d4, 0) END AS row_total
  FROM w)
SELECT *, CAST(row_number() OVER (ORDER BY row_total DESC NULLS LAST, area_id) AS INT) AS position FROM t
""", DROUGHT_ROWS)

PERIOD_CHANGE = _with_rows("""
, s AS (
  SELECT area_id,
    count(*) FILTER (WHERE year(obs_date) <= 2011) AS n_early,
    count(*) FILTER (WHERE year(obs_date) > 2011) AS n_late,
    avg(area_pct) FILTER (WHERE year(obs_date) <= 2011) AS mean_early,
    avg(area_pct) FILTER (WHERE year(obs_date) > 2011) AS mean_late
  FROM rows GROUP BY 1),
c AS (SELECT area_id, mean_early, mean_late, mean_late - mean_early AS change
      FROM s WHERE n_early > 0 AND n_late > 0)
SELECT area_id, mean_early, mean_late, change, change > 0 AS increased,
  CAST(row_number() OVER (ORDER BY change DESC NULLS LAST, area_id) AS INT) AS position
FROM c
""")

MONTHLY_SEVERITY_INDEX_NORMALIZED = _with_clean(f"""
SELECT area_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month,
  CASE WHEN count(DISTINCT obs_date) > 0
       THEN sum(area_pct * {WEIGHT}) / 100.0 / count(DISTINCT obs_date) END AS severity_index,
  count(DISTINCT obs_date) AS n_dates
FROM clean GROUP BY 1, 2, 3, 4
""")

ANNUAL_SEVERITY_INDEX = _with_clean(f"""
SELECT area_id, CAST(year(obs_date) AS INT) AS year, sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
FROM clean GROUP BY 1, 2
""")

_YEAR_COLUMNS = ",\n".join(
    f"  max(CASE WHEN year = {y} THEN severity_index END) AS y{y}" for y in range(2001, 2022))

ANNUAL_INDEX_MATRIX = _with_clean(f"""
, annual AS (
  SELECT area_id, CAST(year(obs_date) AS INT) AS year, sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
  FROM clean GROUP BY 1, 2),
w AS (SELECT area_id,
{_YEAR_COLUMNS},
  avg(severity_index) AS mean_index
  FROM annual WHERE year IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_index DESC NULLS LAST, area_id) AS INT) AS position FROM w
""")


def _frames(index_sql: str) -> str:
    return _with_clean(f"""
, monthly AS ({index_sql}),
m AS (SELECT * FROM monthly WHERE year IS NOT NULL),
f AS (SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) AS INT) AS frame
      FROM (SELECT DISTINCT year, month FROM m)),
c AS (SELECT m.area_id, a.state_abb, m.year, m.month, m.year_month, f.frame,
        CASE WHEN severity_index < 0 THEN 0.0 WHEN severity_index > 5 THEN 5.0
             ELSE severity_index END AS index_clamped
      FROM m JOIN f USING (year, month) LEFT JOIN areas a ON a.area_id = m.area_id)
SELECT *, CASE CAST(floor(index_clamped + 0.5) AS INT) WHEN 0 THEN 'None' WHEN 1 THEN 'D0'
  WHEN 2 THEN 'D1' WHEN 3 THEN 'D2' WHEN 4 THEN 'D3' WHEN 5 THEN 'D4' END AS legend_level
FROM c
""")


SEVERITY_FRAMES = _frames(f"""
SELECT area_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month,
  sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
FROM clean GROUP BY 1, 2, 3, 4""")

SEVERITY_FRAMES_NORMALIZED = _frames(f"""
SELECT area_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month,
  sum(area_pct * {WEIGHT}) / 100.0 / count(DISTINCT obs_date) AS severity_index
FROM clean GROUP BY 1, 2, 3, 4""")


def _pearson(x: str, y: str, cond: str = "TRUE") -> str:
    xs = f"CASE WHEN {cond} AND {x} IS NOT NULL AND {y} IS NOT NULL THEN {x} END"
    ys = f"CASE WHEN {cond} AND {x} IS NOT NULL AND {y} IS NOT NULL THEN {y} END"
    return (f"CASE WHEN count({xs}) >= 2 AND stddev_samp({xs}) > 0 AND stddev_samp({ys}) > 0 "
            f"THEN covar_samp({xs}, {ys}) / (stddev_samp({xs}) * stddev_samp({ys})) END")


CORRELATION_BY_LEVEL = _with_rows(f"""
, lv(drought_lvl) AS (VALUES ('D0'), ('D1'), ('D2'), ('D3'), ('D4')),
s AS (SELECT drought_lvl, count(*) FILTER (WHERE area_pct IS NOT NULL AND pop_pct IS NOT NULL) AS n_pairs,
        {_pearson('area_pct', 'pop_pct')} AS r
      FROM rows GROUP BY 1)
SELECT lv.drought_lvl, coalesce(s.n_pairs, 0) AS n_pairs, s.r FROM lv LEFT JOIN s USING (drought_lvl)
""", DROUGHT_ROWS)

_MEASURES = ("area_pct", "area_total", "pop_pct", "pop_total")

CORRELATION_MATRIX = _with_clean(" UNION ALL ".join(
    f"""SELECT '{a}' AS x, '{b}' AS y,
      count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs,
      {("CASE WHEN count(" + a + ") >= 2 AND stddev_samp(" + a + ") > 0 THEN 1.0 END")
       if a == b else _pearson(a, b)} AS r FROM clean"""
    for a in _MEASURES for b in _MEASURES))

_BOX = """
, v AS (SELECT drought_lvl, area_pct AS x FROM rows WHERE area_pct IS NOT NULL),
q AS (SELECT drought_lvl, count(*) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.drought_lvl, f.n, f.q1, f.median, f.q3, f.iqr,
  min(CASE WHEN v.x >= f.lo THEN v.x END) AS lower_whisker,
  max(CASE WHEN v.x <= f.hi THEN v.x END) AS upper_whisker,
  count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers
FROM f JOIN v USING (drought_lvl)
GROUP BY f.drought_lvl, f.n, f.q1, f.median, f.q3, f.iqr
"""

BOX_STATS = _with_rows(_BOX, DROUGHT_ROWS)

COUNT_KEYS = """
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT area_id, map_date FROM drought_long)) AS n_area_weeks,
  (SELECT count(*) FROM (SELECT DISTINCT area_id FROM drought_long)) AS n_areas
FROM drought_long
"""

RECONCILE_COMPANION_COUNTS = """
WITH e AS (SELECT count(*) AS expected FROM (SELECT DISTINCT map_date, area_id FROM drought_long)),
m(companion) AS (VALUES ('area_pct'), ('area_total'), ('pop_pct'), ('pop_total')),
a AS (SELECT measure, count(*) AS actual FROM drought_wide GROUP BY 1)
SELECT m.companion, e.expected, coalesce(a.actual, 0) AS actual, e.expected = coalesce(a.actual, 0) AS ok
FROM m CROSS JOIN e LEFT JOIN a ON a.measure = m.companion
"""

NULL_COUNTS = f"""
WITH p AS ({PARSED})
SELECT column_name, n_null FROM (
  SELECT count(*) FILTER (WHERE area_id IS NULL) AS area_id,
    count(*) FILTER (WHERE state_abb IS NULL) AS state_abb,
    count(*) FILTER (WHERE obs_date IS NULL) AS obs_date,
    count(*) FILTER (WHERE drought_lvl IS NULL) AS drought_lvl,
    count(*) FILTER (WHERE area_pct IS NULL) AS area_pct,
    count(*) FILTER (WHERE area_total IS NULL) AS area_total,
    count(*) FILTER (WHERE pop_pct IS NULL) AS pop_pct,
    count(*) FILTER (WHERE pop_total IS NULL) AS pop_total
  FROM p) UNPIVOT (n_null FOR column_name IN
    (area_id, state_abb, obs_date, drought_lvl, area_pct, area_total, pop_pct, pop_total))
"""

DESCRIBE_MEASURES = f"WITH p AS ({PARSED})\n" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, stddev_samp({m}) AS stddev, "
    f"min({m}) AS min, max({m}) AS max FROM p" for m in _MEASURES)

DUPLICATE_REPORT = f"""
WITH p AS (SELECT area_id, state_abb, obs_date, drought_lvl, area_pct, area_total,
             CASE WHEN pop_pct > 100 THEN 100.0 ELSE pop_pct END AS pop_pct, pop_total
           FROM ({PARSED}))
SELECT (SELECT count(*) FROM p) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS rows_after,
  (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS removed
"""

DISTINCT_LEVELS = _with_clean("SELECT drought_lvl, count(*) AS n_rows FROM clean GROUP BY 1")

DISTINCT_AREAS = _with_clean("""
SELECT area_id, CAST(row_number() OVER (ORDER BY area_id) AS INT) AS position
FROM (SELECT DISTINCT area_id FROM clean)
""")

DATE_COVERAGE = _with_clean("""
SELECT min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS n_dates FROM clean
""")

COMPANION_KEY_RECONCILE = """
WITH m(measure) AS (VALUES ('area_pct'), ('area_total'), ('pop_pct'), ('pop_total')),
l AS (SELECT m.measure, k.area_id, k.map_date
      FROM (SELECT DISTINCT area_id, map_date FROM drought_long) k CROSS JOIN m),
w AS (SELECT DISTINCT measure, area_id, map_date FROM drought_wide
      WHERE measure IN ('area_pct', 'area_total', 'pop_pct', 'pop_total'))
SELECT measure, area_id, map_date, 'long_only' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM w)
UNION ALL
SELECT measure, area_id, map_date, 'wide_only' AS side FROM (SELECT * FROM w EXCEPT SELECT * FROM l)
"""

COMPANION_VALUE_CHECK = """
WITH l AS (SELECT * FROM drought_long WHERE drought_lvl IN ('None', 'D0', 'D1', 'D2', 'D3', 'D4')),
j AS (
  SELECT w.measure, l.area_id, l.map_date, l.drought_lvl,
    CASE w.measure WHEN 'area_pct' THEN l.area_pct WHEN 'area_total' THEN l.area_total
      WHEN 'pop_pct' THEN l.pop_pct WHEN 'pop_total' THEN l.pop_total END AS long_value,
    CASE l.drought_lvl WHEN 'None' THEN w.lvl_none WHEN 'D0' THEN w.lvl_d0 WHEN 'D1' THEN w.lvl_d1
      WHEN 'D2' THEN w.lvl_d2 WHEN 'D3' THEN w.lvl_d3 WHEN 'D4' THEN w.lvl_d4 END AS wide_value
  FROM l JOIN drought_wide w ON w.area_id = l.area_id AND w.map_date = l.map_date
  WHERE w.measure IN ('area_pct', 'area_total', 'pop_pct', 'pop_total'))
SELECT DISTINCT * FROM j
WHERE long_value IS NOT NULL AND wide_value IS NOT NULL
  AND abs(long_value - wide_value) > 0.0001 * greatest(1.0, abs(wide_value))
"""

COMPANIONS_TO_LONG = """
SELECT w.measure, w.area_id, w.state_abb,
  CASE WHEN map_date BETWEEN 10000000 AND 99999999
       THEN CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
  lv.drought_lvl,
  CASE lv.drought_lvl WHEN 'None' THEN w.lvl_none WHEN 'D0' THEN w.lvl_d0 WHEN 'D1' THEN w.lvl_d1
    WHEN 'D2' THEN w.lvl_d2 WHEN 'D3' THEN w.lvl_d3 WHEN 'D4' THEN w.lvl_d4 END AS value
FROM drought_wide w CROSS JOIN (VALUES ('None'), ('D0'), ('D1'), ('D2'), ('D3'), ('D4')) lv(drought_lvl)
"""

SHARE_SUM_CHECK = _with_clean("""
SELECT * FROM (
  SELECT area_id, obs_date, count(*) AS n_rows, sum(area_pct) AS sum_area_pct, sum(pop_pct) AS sum_pop_pct
  FROM clean WHERE obs_date IS NOT NULL GROUP BY 1, 2)
WHERE n_rows <> 6 OR sum_area_pct IS NULL OR sum_pop_pct IS NULL
  OR abs(sum_area_pct - 100) > 0.1 OR abs(sum_pop_pct - 100) > 0.1
""")

INCOMPLETE_LEVEL_SETS = _with_clean("""
, g AS (SELECT area_id, obs_date,
    list_filter([
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'None') = 0 THEN 'None' END,
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'D0') = 0 THEN 'D0' END,
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'D1') = 0 THEN 'D1' END,
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'D2') = 0 THEN 'D2' END,
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'D3') = 0 THEN 'D3' END,
      CASE WHEN count(*) FILTER (WHERE drought_lvl = 'D4') = 0 THEN 'D4' END], lambda x: x IS NOT NULL)
      AS missing_levels
  FROM clean WHERE obs_date IS NOT NULL GROUP BY 1, 2)
SELECT area_id, obs_date, CAST(6 - len(missing_levels) AS INT) AS n_present, missing_levels
FROM g WHERE len(missing_levels) > 0
""")

CONFLICTING_KEYS = _with_clean("""
SELECT area_id, obs_date, drought_lvl, count(*) AS n_rows, count(DISTINCT area_pct) AS n_area_pct_values
FROM clean GROUP BY 1, 2, 3 HAVING count(*) > 1
""")

MISSING_WEEKS = _with_clean("""
, d AS (SELECT DISTINCT area_id, obs_date FROM clean WHERE obs_date IS NOT NULL),
cal AS (SELECT DISTINCT obs_date FROM d),
span AS (SELECT area_id, min(obs_date) AS lo, max(obs_date) AS hi FROM d GROUP BY 1)
SELECT s.area_id, c.obs_date AS missing_date
FROM span s JOIN cal c ON c.obs_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.area_id = s.area_id AND d.obs_date = c.obs_date)
""")

AREA_REFERENCE_CHECK = _with_clean("""
, p AS (SELECT area_id, state_abb, count(*) AS n_rows FROM clean GROUP BY 1, 2)
SELECT p.area_id, p.state_abb,
  CASE WHEN a.area_id IS NULL THEN 'unknown_area' ELSE 'state_mismatch' END AS problem, p.n_rows
FROM p LEFT JOIN areas a ON a.area_id = p.area_id
WHERE a.area_id IS NULL OR p.state_abb IS DISTINCT FROM a.state_abb
""")

QUARANTINE_INVALID_ROWS = """
SELECT * FROM (
  SELECT *, CASE
    WHEN map_date IS NULL OR map_date NOT BETWEEN 10000000 AND 99999999
      OR try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_date'
    WHEN drought_lvl IS NULL OR drought_lvl NOT IN ('None', 'D0', 'D1', 'D2', 'D3', 'D4') THEN 'bad_level'
    WHEN area_pct IS NULL THEN 'null_area_pct'
    WHEN area_pct < 0 OR area_pct > 100 THEN 'area_pct_range' END AS reason
  FROM drought_long)
WHERE reason IS NOT NULL
"""

LATEST_REVISIONS = """
WITH r AS (SELECT DISTINCT * EXCLUDE (note) FROM drought_revisions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area_id, map_date, drought_lvl
                                        ORDER BY revised_at DESC, revision_id DESC) AS rn,
                  count(*) OVER (PARTITION BY area_id, map_date, drought_lvl) AS n_received
           FROM r)
SELECT area_id, map_date, drought_lvl, revision_id, revised_at, source,
  area_pct, area_total, pop_pct, pop_total, n_received
FROM ranked WHERE rn = 1
"""

REVISION_MERGE = _with_clean("""
, r AS (SELECT DISTINCT * EXCLUDE (note) FROM drought_revisions),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_id, map_date, drought_lvl
                                                ORDER BY revised_at DESC, revision_id DESC) AS rn FROM r)
      WHERE rn = 1),
wr AS (SELECT w.area_id, a.state_abb,
         CASE WHEN w.map_date BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(w.map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
         w.drought_lvl, w.area_pct, w.area_total,
         CASE WHEN w.pop_pct > 100 THEN 100.0 ELSE w.pop_pct END AS pop_pct, w.pop_total
       FROM w LEFT JOIN areas a ON a.area_id = w.area_id)
SELECT c.* FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM wr WHERE wr.area_id = c.area_id AND wr.obs_date = c.obs_date
                  AND wr.drought_lvl = c.drought_lvl)
UNION ALL
SELECT * FROM wr
""")

REVISION_IMPACT = _with_clean(f"""
, merged AS ({REVISION_MERGE}),
k AS (SELECT DISTINCT area_id, map_date, drought_lvl, CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) AS d
      FROM drought_revisions WHERE map_date BETWEEN 10000000 AND 99999999),
t AS (SELECT area_id, year(d) AS y, month(d) AS m, count(*) AS n FROM k WHERE d IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT area_id, year(obs_date) AS y, month(obs_date) AS m, sum(area_pct * {WEIGHT}) / 100.0 AS v FROM clean GROUP BY 1, 2, 3),
c AS (SELECT area_id, year(obs_date) AS y, month(obs_date) AS m, sum(area_pct * {WEIGHT}) / 100.0 AS v FROM merged GROUP BY 1, 2, 3)
SELECT t.area_id, CAST(t.y AS INT) AS year, CAST(t.m AS INT) AS month, t.n AS n_corrected,
  b.v AS index_before, c.v AS index_after, round(c.v - b.v, 6) AS change
FROM t LEFT JOIN b USING (area_id, y, m) LEFT JOIN c USING (area_id, y, m)
""")

# A run goes from a week without a predecessor to the next week without a successor.
LEVEL_DURATION = _with_clean("""
, lv AS (SELECT * FROM (VALUES ('D0', 1), ('D1', 2), ('D2', 3), ('D3', 4), ('D4', 5)) AS t(drought_lvl, step)),
d AS (SELECT DISTINCT coalesce(c.area_id, -1) AS a, lv.drought_lvl AS l, c.obs_date AS w
      FROM clean c JOIN lv o ON c.drought_lvl = o.drought_lvl JOIN lv ON lv.step <= o.step
      WHERE c.obs_date IS NOT NULL AND c.area_pct > 0),
f AS (SELECT d.* FROM d LEFT JOIN d p ON p.a = d.a AND p.l = d.l AND p.w = d.w - 7 WHERE p.a IS NULL),
e AS (SELECT d.* FROM d LEFT JOIN d p ON p.a = d.a AND p.l = d.l AND p.w = d.w + 7 WHERE p.a IS NULL),
r AS (SELECT f.a, f.l, f.w AS first_week, min(e.w) AS last_week
      FROM f JOIN e ON e.a = f.a AND e.l = f.l AND e.w >= f.w AND (e.w - f.w) % 7 = 0 GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY a, l ORDER BY last_week - first_week DESC, first_week) AS rn FROM r)
SELECT x.area_id, lv.drought_lvl, CAST(coalesce((last_week - first_week) // 7 + 1, 0) AS INT) AS weeks, first_week, last_week
FROM (SELECT DISTINCT area_id FROM clean WHERE obs_date IS NOT NULL) x CROSS JOIN lv
LEFT JOIN b ON b.a = coalesce(x.area_id, -1) AND b.l = lv.drought_lvl AND b.rn = 1
""")

STATE_AREA_MONTHS = f"""
  SELECT state_abb, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
    CAST(year(obs_date) AS VARCHAR) || '-' || lpad(CAST(month(obs_date) AS VARCHAR), 2, '0') AS year_month,
    area_id, sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
  FROM clean WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

STATE_MONTHLY_SEVERITY_INDEX = _with_clean(f"""
SELECT state_abb, year, month, year_month, avg(severity_index) AS severity_index, count(severity_index) AS n_areas
FROM ({STATE_AREA_MONTHS}) GROUP BY 1, 2, 3, 4
""")

STATE_ANNUAL_INDEX_MATRIX = _with_clean(f"""
, y AS (
  SELECT state_abb, year, avg(severity_index) AS v FROM (
    SELECT state_abb, area_id, year(obs_date) AS year, sum(area_pct * {WEIGHT}) / 100.0 AS severity_index
    FROM clean WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
m AS (SELECT state_abb, {", ".join(f"max(v) FILTER (year = {n}) AS y{n}" for n in range(2001, 2022))}, avg(v) AS mean_index FROM y GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_index DESC NULLS LAST, state_abb) AS INT) AS position FROM m
""")

STATE_PROFILE_MATRIX = _with_clean("""
, m AS (
  SELECT state_abb, avg(area_pct) FILTER (drought_lvl = 'D0') AS d0, avg(area_pct) FILTER (drought_lvl = 'D1') AS d1,
    avg(area_pct) FILTER (drought_lvl = 'D2') AS d2, avg(area_pct) FILTER (drought_lvl = 'D3') AS d3,
    avg(area_pct) FILTER (drought_lvl = 'D4') AS d4
  FROM clean WHERE drought_lvl IN ('D0', 'D1', 'D2', 'D3', 'D4') GROUP BY 1),
t AS (SELECT *, coalesce(d0, 0) + coalesce(d1, 0) + coalesce(d2, 0) + coalesce(d3, 0) + coalesce(d4, 0) AS row_total FROM m)
SELECT *, CAST(row_number() OVER (ORDER BY row_total DESC, state_abb) AS INT) AS position FROM t
""")

STATE_PERIOD_CHANGE = _with_clean("""
, m AS (
  SELECT state_abb, avg(area_pct) FILTER (year(obs_date) <= 2011) AS mean_early, avg(area_pct) FILTER (year(obs_date) > 2011) AS mean_late
  FROM clean WHERE drought_lvl <> 'None' GROUP BY 1
  HAVING count(*) FILTER (year(obs_date) <= 2011) > 0 AND count(*) FILTER (year(obs_date) > 2011) > 0)
SELECT *, mean_late - mean_early AS change, mean_late - mean_early > 0 AS increased,
  CAST(row_number() OVER (ORDER BY mean_late - mean_early DESC NULLS LAST, state_abb) AS INT) AS position FROM m
""")

WEIGHTED_MEAN_BY_DATE = _with_clean("""
SELECT obs_date, sum(area_pct * land_area_sqmi) FILTER (land_area_sqmi > 0)
  / sum(land_area_sqmi) FILTER (land_area_sqmi > 0 AND area_pct IS NOT NULL) AS weighted_mean_area_pct
FROM clean LEFT JOIN areas USING (area_id) WHERE drought_lvl <> 'None' GROUP BY 1
""")

STATE_SEVERITY_FRAMES = _with_clean(f"""
, m AS (
  SELECT state_abb, year, month, year_month, avg(severity_index) AS severity_index
  FROM ({STATE_AREA_MONTHS}) GROUP BY 1, 2, 3, 4),
f AS (SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) AS INT) AS frame
      FROM (SELECT DISTINCT year, month FROM m)),
c AS (SELECT m.state_abb, m.year, m.month, m.year_month, f.frame,
        CASE WHEN severity_index < 0 THEN 0.0 WHEN severity_index > 5 THEN 5.0
             ELSE severity_index END AS index_clamped
      FROM m JOIN f USING (year, month))
SELECT *, CASE CAST(floor(index_clamped + 0.5) AS INT) WHEN 0 THEN 'None' WHEN 1 THEN 'D0'
  WHEN 2 THEN 'D1' WHEN 3 THEN 'D2' WHEN 4 THEN 'D3' WHEN 5 THEN 'D4' END AS legend_level
FROM c
""")


def _feature_sql(levels: tuple[str, ...]) -> str:
    cells = ",\n  ".join(f"avg(CASE WHEN drought_lvl = '{lv}' THEN area_pct END) AS {lv.lower()}"
                         for lv in levels)
    return f"SELECT area_id,\n  {cells}\nFROM rows GROUP BY area_id"


FEATURE_MATRIX_ALL_LEVELS = _with_rows(_feature_sql(("D0", "D1", "D2", "D3", "D4")))

FEATURE_MATRIX_NO_D0 = _with_rows(_feature_sql(("D1", "D2", "D3", "D4")))

TABLE_SHAPE = _with_rows(f"""
SELECT count(*) AS n_rows, CAST(6 AS INT) AS n_columns FROM ({_feature_sql(("D0", "D1", "D2", "D3", "D4"))})
""")

STANDARDIZE_FEATURES = _with_rows(f"""
, fm AS ({_feature_sql(("D0", "D1", "D2", "D3", "D4"))}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ("d0", "d1", "d2", "d3", "d4"))}
      FROM fm)
SELECT area_id, {", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS z_{c}" for c in ("d0", "d1", "d2", "d3", "d4"))}
FROM fm CROSS JOIN s
""")

# Each state's land at or above each level, in percent, and its changes.
WEEKLY_DROUGHT_STATUS = _with_clean("""
, cells AS (
  SELECT area_id, obs_date, drought_lvl, avg(area_pct) AS share FROM clean
  WHERE obs_date IS NOT NULL AND area_pct IS NOT NULL AND drought_lvl IN ('None', 'D0', 'D1', 'D2', 'D3', 'D4')
  GROUP BY ALL
), land AS (
  SELECT area_id, state_abb, land_area_sqmi AS land FROM areas WHERE land_area_sqmi > 0
), levels AS (
  SELECT unnest(['D0', 'D1', 'D2', 'D3', 'D4']) AS drought_lvl
), reporting AS (
  SELECT state_abb, obs_date, sum(land) AS land
  FROM (SELECT DISTINCT area_id, obs_date FROM cells) JOIN land USING (area_id) GROUP BY ALL
), dry AS (
  SELECT state_abb, obs_date, v.drought_lvl, sum(land * share) AS land
  FROM cells c JOIN land USING (area_id) JOIN levels v ON c.drought_lvl <> 'None' AND c.drought_lvl >= v.drought_lvl
  GROUP BY ALL
), status AS (
  SELECT state_abb, obs_date, drought_lvl, coalesce(d.land, 0) / r.land AS pct
  FROM reporting r CROSS JOIN levels LEFT JOIN dry d USING (state_abb, obs_date, drought_lvl)
)
SELECT s.state_abb, s.obs_date, s.drought_lvl, round(s.pct, 4) AS pct_land,
  round(s.pct - w.pct, 4) AS change_1w, round(s.pct - y.pct, 4) AS change_52w
FROM status s
LEFT JOIN status w ON w.state_abb = s.state_abb AND w.drought_lvl = s.drought_lvl AND w.obs_date = s.obs_date - 7
LEFT JOIN status y ON y.state_abb = s.state_abb AND y.drought_lvl = s.drought_lvl AND y.obs_date = s.obs_date - 364
""")

# The clean panel with missing measures and rows taken from the companions.
REPAIR_PANEL_GAPS = _with_clean("""
, cells AS (
  SELECT measure, area_id,
    CASE WHEN map_date BETWEEN 10000000 AND 99999999
         THEN CAST(try_strptime(CAST(map_date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
    unnest(['None', 'D0', 'D1', 'D2', 'D3', 'D4']) AS drought_lvl,
    unnest([lvl_none, lvl_d0, lvl_d1, lvl_d2, lvl_d3, lvl_d4]) AS value
  FROM drought_wide
), known AS (
  SELECT area_id, obs_date, drought_lvl,
    max(value) FILTER (measure = 'area_pct') AS area_pct, max(value) FILTER (measure = 'area_total') AS area_total,
    max(CASE WHEN value > 100 THEN 100 ELSE value END) FILTER (measure = 'pop_pct') AS pop_pct,
    max(value) FILTER (measure = 'pop_total') AS pop_total
  FROM cells
  WHERE value IS NOT NULL AND area_id IS NOT NULL AND obs_date IS NOT NULL
    AND measure IN ('area_pct', 'area_total', 'pop_pct', 'pop_total')
  GROUP BY ALL
)
SELECT c.area_id, c.state_abb, c.obs_date, c.drought_lvl, coalesce(c.area_pct, k.area_pct) AS area_pct,
  coalesce(c.area_total, k.area_total) AS area_total, coalesce(c.pop_pct, k.pop_pct) AS pop_pct,
  coalesce(c.pop_total, k.pop_total) AS pop_total
FROM clean c LEFT JOIN known k USING (area_id, obs_date, drought_lvl)
UNION
SELECT k.area_id, a.state_abb, k.obs_date, k.drought_lvl, k.area_pct, k.area_total, k.pop_pct, k.pop_total
FROM (FROM known ANTI JOIN clean USING (area_id, obs_date, drought_lvl)) k LEFT JOIN areas a USING (area_id)
""")

# Equal issue times leave the correction with the largest id.
PANEL_HISTORY = _with_clean("""
, r AS (SELECT DISTINCT * EXCLUDE (note) FROM drought_revisions),
w AS (SELECT *, lead(revised_at) OVER (PARTITION BY area_id, map_date, drought_lvl ORDER BY revised_at) AS known_to
      FROM (SELECT *, row_number() OVER (PARTITION BY area_id, map_date, drought_lvl, revised_at ORDER BY revision_id DESC) AS rn FROM r)
      WHERE rn = 1),
wr AS (SELECT w.area_id, a.state_abb, CAST(try_strptime(CAST(w.map_date AS VARCHAR), '%Y%m%d') AS DATE) AS obs_date,
         w.drought_lvl, w.area_pct, w.area_total, CASE WHEN w.pop_pct > 100 THEN 100.0 ELSE w.pop_pct END AS pop_pct, w.pop_total,
         w.revised_at AS known_from, w.known_to
       FROM w LEFT JOIN areas a ON a.area_id = w.area_id),
f AS (SELECT area_id, obs_date, drought_lvl, min(known_from) AS known_to FROM wr GROUP BY 1, 2, 3)
SELECT c.*, NULL AS known_from, f.known_to FROM clean c LEFT JOIN f
  ON f.area_id = c.area_id AND f.obs_date = c.obs_date AND f.drought_lvl = c.drought_lvl
UNION ALL SELECT * FROM wr
""")

# The normalised monthly index with a known year and value, to six decimals.
_KNOWN_MONTHS = f"""
, i AS (SELECT area_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
    round(sum(area_pct * {WEIGHT}) / 100.0 / count(DISTINCT obs_date), 6) AS severity_index
  FROM clean WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(area_pct * {WEIGHT}) IS NOT NULL)
"""

MONTHLY_INDEX_ANOMALIES = _with_clean(_KNOWN_MONTHS + """
SELECT area_id, year, month, severity_index, CAST(count(*) OVER w AS INT) AS n_years, avg(severity_index) OVER w AS normal,
  round(severity_index - avg(severity_index) OVER w, 9) AS anomaly,
  CAST(rank() OVER (PARTITION BY area_id, month ORDER BY severity_index DESC) AS INT) AS severity_rank
FROM i WINDOW w AS (PARTITION BY area_id, month)
""")

HOT_SPOTS = _with_clean(_KNOWN_MONTHS + """
, d AS (SELECT a.area_id, b.area_id AS neighbour, 2 * asin(sqrt(least(1.0, pow(sin(radians(b.centroid_lat - a.centroid_lat) / 2), 2)
    + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat)) * pow(sin(radians(b.centroid_lon - a.centroid_lon) / 2), 2)))) AS far
  FROM areas a JOIN areas b ON a.area_id <> b.area_id),
n AS (SELECT area_id, neighbour FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY far, neighbour) AS place FROM d) WHERE place <= 8),
x AS (SELECT * FROM i WHERE area_id IN (SELECT area_id FROM areas)),
s AS (SELECT year, month, avg(severity_index) AS m, var_pop(severity_index) AS v, min(severity_index) < max(severity_index) AS varies FROM x GROUP BY 1, 2),
o AS (SELECT x.area_id, x.year, x.month, x.severity_index, CAST(count(y.area_id) AS INT) AS n_neighbours, avg(y.severity_index) AS neighbour_index
  FROM x LEFT JOIN n ON n.area_id = x.area_id LEFT JOIN x y ON y.area_id = n.neighbour AND y.year = x.year AND y.month = x.month GROUP BY 1, 2, 3, 4)
SELECT o.*, CASE WHEN varies THEN (severity_index - m) * (neighbour_index - m) / v END AS local_moran,
  CASE WHEN NOT varies OR neighbour_index IS NULL THEN NULL WHEN severity_index > m AND neighbour_index > m THEN 'hot'
    WHEN severity_index < m AND neighbour_index < m THEN 'cold' ELSE 'mixed' END AS spot
FROM o JOIN s USING (year, month)
""")

POPULATION_EXPOSURE = _with_clean("""
, r AS (SELECT area_id, obs_date, drought_lvl, avg(pop_total) AS people FROM clean
  WHERE obs_date IS NOT NULL AND pop_total IS NOT NULL AND drought_lvl IN ('D0', 'D1', 'D2', 'D3', 'D4') GROUP BY 1, 2, 3),
p AS (SELECT r.*, a.state_abb, s.climate_region FROM r JOIN areas a USING (area_id) JOIN states s ON s.state_abb = a.state_abb WHERE climate_region IS NOT NULL),
q AS (SELECT 'nation' AS scope, 'nation' AS place, * FROM p UNION ALL SELECT 'region', climate_region, * FROM p UNION ALL SELECT 'state', state_abb, * FROM p),
l AS (SELECT unnest(['D0', 'D1', 'D2', 'D3', 'D4']) AS at_least),
t AS (SELECT scope, place, obs_date, at_least, coalesce(sum(people) FILTER (WHERE drought_lvl >= at_least), 0) AS people
  FROM q CROSS JOIN l GROUP BY 1, 2, 3, 4)
SELECT scope, place, CAST(year(obs_date) AS INT) AS year, at_least AS drought_lvl, sum(people) AS person_weeks, max(people) AS peak_people,
  CASE WHEN max(people) > 0 THEN (list(obs_date ORDER BY people DESC, obs_date))[1] END AS peak_date
FROM t GROUP BY 1, 2, 3, 4
""")

RANK_CORRELATION_BY_LEVEL = _with_clean("""
, p AS (SELECT drought_lvl, area_pct AS x, pop_pct AS y FROM clean
  WHERE area_pct IS NOT NULL AND pop_pct IS NOT NULL AND drought_lvl IN ('D0', 'D1', 'D2', 'D3', 'D4')),
k AS (SELECT drought_lvl, rank() OVER (PARTITION BY drought_lvl ORDER BY x) + (count(*) OVER (PARTITION BY drought_lvl, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY drought_lvl ORDER BY y) + (count(*) OVER (PARTITION BY drought_lvl, y) - 1) / 2.0 AS ry FROM p)
SELECT drought_lvl, count(*) AS n_pairs, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rho FROM k GROUP BY 1
""")

MEAN_SETS = _with_rows("""
SELECT CASE grouping(obs_date, drought_lvl, area_id) WHEN 3 THEN 'date' WHEN 1 THEN 'date_level' WHEN 5 THEN 'level'
    WHEN 6 THEN 'entity' ELSE 'entity_level' END AS by_, obs_date, drought_lvl, area_id, avg(area_pct) AS area_pct, avg(pop_pct) AS pop_pct
FROM rows GROUP BY GROUPING SETS ((obs_date), (obs_date, drought_lvl), (drought_lvl), (area_id), (drought_lvl, area_id))
""")
