"""Reference SQL (DuckDB dialect) that states what the reports return.

Each constant is a complete query over the feed tables, registered as views
under their own names (``raw_reports``, ``country_aliases``,
``excluded_entities``, ``landing_files``). The tests run them and compare the
Spark results row for row. The SQL is written independently of the Spark
code: regular expressions and string splitting for dates, ``row_number`` for
last-wins, integer arithmetic for the rounded means.
"""

from __future__ import annotations

import re

# Unicode white space at either end of a text (RE2 syntax).
_EDGES = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(text: str) -> str:
    t = f"regexp_replace({text}, {_EDGES}, '', 'g')"
    exact = f"TRY_CAST({t} AS DECIMAL(38,18))"
    return t, exact


def _count(text: str) -> str:
    t, exact = _number(text)
    return (
        f"(CASE WHEN regexp_full_match({t}, {_NUMBER}) "
        f"THEN greatest(coalesce(TRY_CAST(trunc({exact}) AS BIGINT), 0), 0) ELSE 0 END)"
    )


def _coord(text: str) -> str:
    t, exact = _number(text)
    r = f"round({exact}, 6)"
    return f"(CASE WHEN regexp_full_match({t}, {_NUMBER}) AND abs({r}) < 1000 THEN CAST({r} AS DECIMAL(9,6)) END)"


def _expand(sql: str) -> str:
    sql = re.sub(r"@count\(([a-z_0-9]+)\)", lambda m: _count(m.group(1)), sql)
    return re.sub(r"@coord\(([a-z_0-9]+)\)", lambda m: _coord(m.group(1)), sql)


_HOUR_OK = "TRY_CAST(regexp_extract(lu, '[T ]([0-9]{1,2}):', 1) AS INT) <= 23"
_MIN_OK = "TRY_CAST(regexp_extract(lu, ':([0-9]{2})(:[0-9]{2})?$', 1) AS INT) <= 59"
_SEC_OK = "coalesce(TRY_CAST(nullif(regexp_extract(lu, ':[0-9]{2}:([0-9]{2})$', 1), '') AS INT) <= 59, true)"

# The cleaning chain up to fact rows, as common table expressions.
FEED_CTES = _expand(
    r"""
WITH unified AS (
    SELECT _source_file AS source_file, _row_ord AS row_ord, _ingested_at AS ingested_at,
           CAST(strptime(regexp_extract(_source_file, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$', 1), '%m-%d-%Y') AS DATE) AS file_date,
           coalesce(last_update, last_update_v1) AS lu,
           coalesce(country_region, country_region_v1) AS raw_country,
           coalesce(province_state, province_state_v1) AS province_state,
           confirmed AS confirmed_t, deaths AS deaths_t, recovered AS recovered_t, active AS active_t,
           coalesce(lat, latitude_v1) AS lat_t, coalesce(long_, longitude_v1) AS long_t
    FROM raw_reports
),
dated AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(lu, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_CAST(split_part(lu, '/', 3) || '-' || lpad(split_part(lu, '/', 1), 2, '0') || '-' || lpad(split_part(lu, '/', 2), 2, '0') AS DATE)
            WHEN regexp_full_match(lu, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') AND HOUR_OK AND MIN_OK
                THEN TRY_CAST(split_part(split_part(lu, ' ', 1), '/', 3) || '-' || lpad(split_part(lu, '/', 1), 2, '0') || '-' || lpad(split_part(lu, '/', 2), 2, '0') AS DATE)
            WHEN regexp_full_match(lu, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}') AND HOUR_OK AND MIN_OK
                THEN TRY_CAST('20' || split_part(split_part(lu, ' ', 1), '/', 3) || '-' || lpad(split_part(lu, '/', 1), 2, '0') || '-' || lpad(split_part(lu, '/', 2), 2, '0') AS DATE)
            WHEN regexp_full_match(lu, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND HOUR_OK AND MIN_OK AND SEC_OK
                THEN TRY_CAST(split_part(split_part(lu, 'T', 1), '-', 1) || '-' || lpad(split_part(split_part(lu, 'T', 1), '-', 2), 2, '0') || '-' || lpad(split_part(split_part(lu, 'T', 1), '-', 3), 2, '0') AS DATE)
            WHEN regexp_full_match(lu, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?') AND HOUR_OK AND MIN_OK AND SEC_OK
                THEN TRY_CAST(split_part(split_part(lu, ' ', 1), '-', 1) || '-' || lpad(split_part(split_part(lu, ' ', 1), '-', 2), 2, '0') || '-' || lpad(split_part(split_part(lu, ' ', 1), '-', 3), 2, '0') AS DATE)
        END AS parsed_date
    FROM unified
),
trimmed AS (
    SELECT *, regexp_replace(raw_country, EDGES, '', 'g') AS country_trim FROM dated
),
normalized AS (
    SELECT t.*, coalesce(a.canonical, t.country_trim) AS country_region, (e.name IS NOT NULL) AS is_excluded
    FROM trimmed t
    LEFT JOIN country_aliases a ON a.alias = t.country_trim
    LEFT JOIN excluded_entities e ON e.name = coalesce(a.canonical, t.country_trim)
),
annotated AS (
    SELECT source_file, row_ord, ingested_at, file_date, lu AS last_update, parsed_date,
           coalesce(parsed_date, file_date) AS report_date, parsed_date IS NULL AS from_file,
           raw_country, country_region, province_state,
           @count(confirmed_t) AS confirmed, @count(deaths_t) AS deaths,
           @count(recovered_t) AS recovered, @count(active_t) AS active,
           @coord(lat_t) AS lat, @coord(long_t) AS long_, is_excluded
    FROM normalized
),
prepared AS (
    SELECT * FROM annotated
    WHERE NOT is_excluded AND report_date IS NOT NULL AND country_region IS NOT NULL
),
clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY report_date, country_region, province_state
            ORDER BY file_date DESC, row_ord DESC, ingested_at DESC) AS rn
        FROM prepared)
    WHERE rn = 1
),
deltas AS (
    SELECT *,
        confirmed - lag(confirmed) OVER w AS raw_new_confirmed,
        deaths - lag(deaths) OVER w AS raw_new_deaths,
        lag(confirmed) OVER w AS previous_confirmed,
        lag(report_date) OVER w AS previous_date
    FROM clean
    WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
),
clipped AS (
    SELECT *, greatest(coalesce(raw_new_confirmed, 0), 0) AS new_confirmed,
              greatest(coalesce(raw_new_deaths, 0), 0) AS new_deaths
    FROM deltas
),
fact AS (
    SELECT report_date AS full_date, country_region, province_state, confirmed, deaths, recovered, active,
           new_confirmed, new_deaths, source_file,
           CAST(CAST((200 * sum(new_confirmed) OVER f + count(*) OVER f) // (2 * count(*) OVER f) AS DECIMAL(20,0)) / 100
                AS DECIMAL(12,2)) AS moving_avg_7d
    FROM clipped
    WINDOW f AS (PARTITION BY country_region, province_state ORDER BY report_date
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
""".replace("HOUR_OK", _HOUR_OK).replace("MIN_OK", _MIN_OK).replace("SEC_OK", _SEC_OK).replace("EDGES", _EDGES)
)

_FACT_SELECT = """
SELECT full_date, country_region, province_state, confirmed, deaths, recovered, active,
       new_confirmed, new_deaths, moving_avg_7d
FROM fact
"""

_CLEAN_SELECT = """
SELECT report_date, country_region, province_state, confirmed, deaths, recovered, active, lat, long_, source_file
FROM clean
"""

_MEAN6 = (
    "CAST(sign(sum({c})) * ((2 * abs(CAST(sum({c}) * 1000000 AS HUGEINT)) + count({c})) // (2 * count({c})))"
    " / 1000000.0 AS DECIMAL(9,6))"
)

UNIFIED_TEXT_FIELDS = """
SELECT _source_file AS source_file, _ingested_at AS ingested_at, _row_ord AS row_ord,
       coalesce(country_region, country_region_v1) AS country_region,
       coalesce(province_state, province_state_v1) AS province_state,
       coalesce(last_update, last_update_v1) AS last_update,
       coalesce(lat, latitude_v1) AS lat, coalesce(long_, longitude_v1) AS long_,
       confirmed, deaths, recovered, active
FROM raw_reports
"""

PARSED_REPORT_DATES = FEED_CTES + "SELECT source_file, row_ord, last_update, parsed_date FROM annotated"

REPORT_DATES_WITH_FALLBACK = FEED_CTES + "SELECT source_file, row_ord, report_date, from_file FROM annotated"

NORMALIZED_COUNTRIES = FEED_CTES + """
SELECT raw_country, country_region, count(*) AS rows FROM annotated
WHERE raw_country IS NOT NULL GROUP BY raw_country, country_region
"""

EXCLUDED_ROWS_PER_FILE = FEED_CTES + """
SELECT source_file, count(*) AS rows_in, count(*) FILTER (WHERE is_excluded) AS rows_excluded
FROM annotated GROUP BY source_file
"""

COERCED_COUNTS = _expand("""
WITH v AS (
    SELECT confirmed AS raw_text FROM raw_reports UNION SELECT deaths FROM raw_reports
    UNION SELECT recovered FROM raw_reports UNION SELECT active FROM raw_reports
)
SELECT raw_text, @count(raw_text) AS value FROM v
""")

COERCED_COORDINATES = _expand("""
WITH v AS (
    SELECT coalesce(lat, latitude_v1) AS raw_text FROM raw_reports
    UNION SELECT coalesce(long_, longitude_v1) FROM raw_reports
)
SELECT raw_text, @coord(raw_text) AS value FROM v
""")

PREPARED_ROWS = FEED_CTES + """
SELECT source_file, row_ord, report_date, country_region, province_state,
       confirmed, deaths, recovered, active, lat, long_
FROM prepared
"""

CLEAN_ROWS = FEED_CTES + _CLEAN_SELECT

FACT_ROWS = FEED_CTES + _FACT_SELECT

DATE_DIMENSION = FEED_CTES + """
SELECT full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(month(full_date) AS SMALLINT) AS month,
       CAST(day(full_date) AS SMALLINT) AS day, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       rpad(monthname(full_date), 9, ' ') AS month_name,
       CAST(weekofyear(full_date) AS SMALLINT) AS week_number,
       rpad(dayname(full_date), 9, ' ') AS day_of_week,
       CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id
FROM (SELECT DISTINCT report_date AS full_date FROM clean)
"""

_LOCATION_ID = (
    "CAST(('0x' || substr(md5(coalesce('v' || country_region, 'n') || chr(31) || "
    "coalesce('v' || province_state, 'n')), 1, 15)) AS BIGINT)"
)

LOCATION_DIMENSION = FEED_CTES + f"""
SELECT country_region, province_state,
       {_MEAN6.format(c="lat")} AS lat, {_MEAN6.format(c="long_")} AS long_,
       {_LOCATION_ID} AS location_id
FROM clean GROUP BY country_region, province_state
"""

LOCATION_IDS = FEED_CTES + f"""
SELECT DISTINCT country_region, province_state, {_LOCATION_ID} AS location_id FROM clean
"""

DELTAS = FEED_CTES + """
SELECT report_date, country_region, province_state, raw_new_confirmed, raw_new_deaths, new_confirmed, new_deaths
FROM clipped
"""

MOVING_AVERAGES = FEED_CTES + """
SELECT full_date AS report_date, country_region, province_state, new_confirmed, moving_avg_7d FROM fact
"""

LOOKBACK_ROWS = FEED_CTES + """
, m AS (SELECT min(report_date) AS since FROM clean WHERE report_date >= DATE '2023-01-01')
SELECT report_date, country_region, province_state, confirmed, deaths FROM (
    SELECT c.*, row_number() OVER (PARTITION BY country_region, province_state ORDER BY report_date DESC) AS rk
    FROM clean c, m WHERE c.report_date < m.since)
WHERE rk <= 7
UNION ALL
SELECT report_date, country_region, province_state, confirmed, deaths FROM clean, m WHERE report_date >= m.since
"""

GLOBAL_DAILY_CASES = FEED_CTES + """
SELECT full_date, CAST(sum(new_confirmed) AS BIGINT) AS new_cases FROM fact GROUP BY full_date ORDER BY full_date
"""

GLOBAL_CUMULATIVE_METRICS = FEED_CTES + """
SELECT full_date, CAST(sum(confirmed) AS BIGINT) AS cumulative_cases, CAST(sum(deaths) AS BIGINT) AS cumulative_deaths,
       CAST(sum(recovered) AS BIGINT) AS cumulative_recoveries
FROM fact GROUP BY full_date ORDER BY full_date
"""

MOVING_AVG_VIEW = FEED_CTES + "SELECT full_date, new_confirmed, moving_avg_7d FROM fact"

COUNTRY_DAILY_NEW_CASES = FEED_CTES + """
SELECT full_date, country_region, CAST(sum(new_confirmed) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS locations
FROM fact GROUP BY full_date, country_region
"""

WEEKLY_NEW_CASES = FEED_CTES + """
SELECT CAST(date_trunc('week', full_date) AS DATE) AS week_start,
       CAST(isoyear(date_trunc('week', full_date)) AS INTEGER) AS iso_year,
       CAST(weekofyear(date_trunc('week', full_date)) AS INTEGER) AS iso_week,
       CAST(sum(new_confirmed) AS BIGINT) AS new_cases, count(DISTINCT full_date) AS days
FROM fact GROUP BY 1, 2, 3
"""

COUNTRY_WEEKLY_GROWTH = FEED_CTES + """,
weekly AS (
  SELECT CAST(date_trunc('week', full_date) AS DATE) AS week_start, country_region,
         CAST(sum(new_confirmed) AS BIGINT) AS new_cases, count(DISTINCT full_date) AS days
  FROM fact GROUP BY 1, 2),
grown AS (
  SELECT w.*, p.new_cases AS previous_new_cases, w.new_cases - p.new_cases AS change,
         (w.new_cases - p.new_cases) / CAST(nullif(p.new_cases, 0) AS DOUBLE) AS growth
  FROM weekly w LEFT JOIN weekly p ON p.country_region = w.country_region AND p.week_start = w.week_start - 7)
SELECT *, CASE WHEN growth IS NOT NULL THEN CAST(
  row_number() OVER (PARTITION BY week_start ORDER BY growth DESC NULLS LAST, country_region) AS INTEGER) END AS rank
FROM grown
"""

LOCATION_DOUBLING_TIME = FEED_CTES + """
SELECT f.full_date, f.country_region, f.province_state, f.confirmed,
       CAST(f.full_date - max(e.full_date) AS INTEGER) AS doubling_days
FROM fact f LEFT JOIN fact e ON e.country_region = f.country_region
  AND e.province_state IS NOT DISTINCT FROM f.province_state
  AND e.full_date < f.full_date AND e.confirmed > 0 AND 2 * e.confirmed <= f.confirmed
GROUP BY f.full_date, f.country_region, f.province_state, f.confirmed
"""

LOCATION_LATEST_SNAPSHOT = FEED_CTES + """
SELECT country_region, province_state, report_date AS last_date, confirmed, deaths, recovered, active, days_reported
FROM (SELECT *, row_number() OVER (PARTITION BY country_region, province_state ORDER BY report_date DESC) AS rk,
             count(*) OVER (PARTITION BY country_region, province_state) AS days_reported FROM clean)
WHERE rk = 1
"""

CORRECTION_EVENTS = FEED_CTES + """
SELECT report_date, country_region, province_state, previous_confirmed, confirmed,
       previous_confirmed - confirmed AS "drop"
FROM deltas WHERE confirmed < previous_confirmed
"""

FALSE_NEW_CASES = FEED_CTES + """
SELECT full_date, country_region, province_state, previous_confirmed, confirmed, next_confirmed,
       greatest(previous_confirmed - confirmed, confirmed - next_confirmed) AS false_new_cases
FROM (SELECT *, lag(confirmed) OVER places AS previous_confirmed, lead(confirmed) OVER places AS next_confirmed
      FROM fact WINDOW places AS (PARTITION BY country_region, province_state ORDER BY full_date))
WHERE next_confirmed >= previous_confirmed AND confirmed NOT BETWEEN previous_confirmed AND next_confirmed
"""

REPORTING_GAPS = FEED_CTES + """
SELECT country_region, province_state, previous_date AS gap_start, report_date AS gap_end,
       CAST(report_date - previous_date - 1 AS INTEGER) AS missing_days
FROM deltas WHERE report_date - previous_date > 1
"""

PEAK_NEW_CASES_BY_LOCATION = FEED_CTES + """
SELECT country_region, province_state, full_date AS peak_date, moving_avg_7d AS peak_moving_avg, new_confirmed
FROM (SELECT *, row_number() OVER (PARTITION BY country_region, province_state
                                   ORDER BY moving_avg_7d DESC, full_date ASC) AS rk FROM fact)
WHERE rk = 1
"""

CASE_FATALITY_BY_COUNTRY = FEED_CTES + """
, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_region, province_state
                                                ORDER BY report_date DESC) AS rk FROM clean) WHERE rk = 1)
SELECT country_region, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
       CASE WHEN sum(confirmed) <> 0 THEN 100.0 * sum(deaths) / sum(confirmed) END AS fatality_pct
FROM latest GROUP BY country_region
"""

ACTIVE_LOCATIONS_PER_DAY = FEED_CTES + """
SELECT report_date, count(*) AS locations, count(DISTINCT country_region) AS countries FROM clean GROUP BY report_date
"""

FIRST_REPORT_BY_LOCATION = FEED_CTES + """
SELECT country_region, province_state, report_date AS first_date, confirmed AS first_confirmed,
       deaths AS first_deaths, source_file AS first_file
FROM (SELECT *, row_number() OVER (PARTITION BY country_region, province_state ORDER BY report_date) AS rk FROM clean)
WHERE rk = 1
"""

TOP_COUNTRIES_MONTHLY = FEED_CTES + """
, monthly AS (
    SELECT CAST(date_trunc('month', full_date) AS DATE) AS month_start, country_region,
           CAST(sum(new_confirmed) AS BIGINT) AS new_cases
    FROM fact GROUP BY 1, 2)
SELECT month_start, CAST(rk AS INTEGER) AS rank, country_region, new_cases FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY new_cases DESC, country_region COLLATE "binary" ASC) AS rk
    FROM monthly)
WHERE rk <= 5
"""

FILE_QUALITY_REPORT = FEED_CTES + """
, kept AS (SELECT source_file, count(*) AS rows_kept FROM clean GROUP BY source_file)
SELECT a.source_file, count(*) AS rows_landed,
       count(*) FILTER (WHERE is_excluded) AS rows_excluded,
       count(*) FILTER (WHERE NOT is_excluded AND country_region IS NULL) AS rows_no_country,
       count(*) FILTER (WHERE from_file) AS rows_file_date,
       count(*) FILTER (WHERE report_date < file_date) AS rows_stale,
       CAST(coalesce(max(k.rows_kept), 0) AS BIGINT) AS rows_kept
FROM annotated a LEFT JOIN kept k ON k.source_file = a.source_file
GROUP BY a.source_file
"""

STALE_REPORT_ROWS = FEED_CTES + """
SELECT CAST(file_date - report_date AS INTEGER) AS lag_days, count(*) AS rows FROM prepared GROUP BY 1
"""

ALIAS_USAGE = FEED_CTES + """
, hits AS (
    SELECT country_trim AS alias, count(*) AS rows, min(file_date) AS first_file_date, max(file_date) AS last_file_date
    FROM trimmed GROUP BY country_trim)
SELECT a.alias, a.canonical, coalesce(h.rows, 0) AS rows, h.first_file_date, h.last_file_date
FROM country_aliases a LEFT JOIN hits h ON h.alias = a.alias
"""

COUNTY_COLLAPSE_LOSS = FEED_CTES + """
, lines AS (
    SELECT report_date, country_region, province_state, source_file, row_ord, arg_max(confirmed, ingested_at) AS confirmed
    FROM prepared GROUP BY ALL),
survivor AS (
    SELECT c.report_date, c.country_region, c.province_state, c.confirmed AS kept_confirmed,
           count(*) AS county_rows, CAST(sum(l.confirmed) AS BIGINT) AS summed_confirmed
    FROM clean c JOIN lines l
      ON l.report_date = c.report_date AND l.country_region = c.country_region
     AND l.province_state IS NOT DISTINCT FROM c.province_state AND l.source_file = c.source_file
    GROUP BY c.report_date, c.country_region, c.province_state, c.confirmed)
SELECT report_date, country_region, province_state, county_rows, kept_confirmed, summed_confirmed
FROM survivor WHERE county_rows >= 2
"""

CLEANING_STAGE_COUNTS = FEED_CTES + """
SELECT 'landed' AS stage, count(*) AS rows FROM annotated
UNION ALL SELECT 'after_exclusion', count(*) FROM annotated WHERE NOT is_excluded
UNION ALL SELECT 'after_drop_incomplete', count(*) FROM prepared
UNION ALL SELECT 'after_dedup', count(*) FROM clean
"""

VALIDATE_CLEAN = FEED_CTES + r"""
SELECT rule, observed, observed = 0 OR rule = 'province_null' AS passed FROM (
    SELECT 1 AS pos, 'report_date_null' AS rule, count(*) FILTER (WHERE report_date IS NULL) AS observed FROM clean
    UNION ALL SELECT 2, 'country_null', count(*) FILTER (WHERE country_region IS NULL) FROM clean
    UNION ALL SELECT 3, 'country_blank', count(*) FILTER (WHERE regexp_replace(country_region, '[\s\p{Z}\x{0B}\x{85}]', '', 'g') = '') FROM clean
    UNION ALL SELECT 4, 'country_unmapped', count(DISTINCT country_region) FILTER (WHERE country_region IN (SELECT alias FROM country_aliases)) FROM clean
    UNION ALL SELECT 5, 'province_null', count(*) FILTER (WHERE province_state IS NULL) FROM clean
    UNION ALL SELECT 6, 'confirmed_null', count(*) FILTER (WHERE confirmed IS NULL) FROM clean
    UNION ALL SELECT 7, 'confirmed_negative', count(*) FILTER (WHERE confirmed < 0) FROM clean
    UNION ALL SELECT 8, 'deaths_null', count(*) FILTER (WHERE deaths IS NULL) FROM clean
    UNION ALL SELECT 9, 'deaths_negative', count(*) FILTER (WHERE deaths < 0) FROM clean
    UNION ALL SELECT 10, 'recovered_null', count(*) FILTER (WHERE recovered IS NULL) FROM clean
    UNION ALL SELECT 11, 'recovered_negative', count(*) FILTER (WHERE recovered < 0) FROM clean
    UNION ALL SELECT 12, 'source_file_null', count(*) FILTER (WHERE source_file IS NULL) FROM clean)
ORDER BY pos
"""

AUDIT_CLEAN = FEED_CTES + """
, s AS (SELECT count(*) FILTER (WHERE confirmed < 0 OR deaths < 0) AS neg,
               count(*) FILTER (WHERE report_date IS NULL) AS nulls,
               count(*) FILTER (WHERE country_region IN (SELECT alias FROM country_aliases)) AS aliases,
               strftime(min(report_date), '%Y-%m-%d') AS first_d, strftime(max(report_date), '%Y-%m-%d') AS last_d
        FROM clean)
SELECT 'negative_counts' AS "check", CAST(neg AS VARCHAR) AS observed, neg = 0 AS passed FROM s
UNION ALL SELECT 'null_dates', CAST(nulls AS VARCHAR), nulls = 0 FROM s
UNION ALL SELECT 'alias_left', CAST(aliases AS VARCHAR), aliases = 0 FROM s
UNION ALL SELECT 'first_date', first_d, coalesce(first_d = '2020-01-22', false) FROM s
UNION ALL SELECT 'last_date', last_d, coalesce(last_d = '2023-03-09', false) FROM s
"""

AUDIT_FACTS = FEED_CTES + """
, s AS (SELECT count(*) FILTER (WHERE full_date > DATE '2020-01-29' AND moving_avg_7d IS NULL) AS missing,
               count(*) FILTER (WHERE new_confirmed < 0) AS negative FROM fact)
SELECT 'moving_avg_missing' AS "check", CAST(missing AS VARCHAR) AS observed, missing = 0 AS passed FROM s
UNION ALL SELECT 'negative_new_confirmed', CAST(negative AS VARCHAR), negative = 0 FROM s
"""

AUDIT_LANDED = """
SELECT 'row_count' AS "check", CAST(count(*) AS VARCHAR) AS observed, count(*) > 1000000 AS passed FROM raw_reports
UNION ALL SELECT 'source_file_null', CAST(count(*) FILTER (WHERE _source_file IS NULL) AS VARCHAR),
                 count(*) FILTER (WHERE _source_file IS NULL) = 0 FROM raw_reports
UNION ALL SELECT 'confirmed_is_text', 'string', true
"""

CLEAN_NULL_REPORT = FEED_CTES + """
SELECT 'report_date' AS column_name, 'date' AS spark_type, count(*) FILTER (WHERE report_date IS NULL) AS null_count FROM clean
UNION ALL SELECT 'country_region', 'string', count(*) FILTER (WHERE country_region IS NULL) FROM clean
UNION ALL SELECT 'province_state', 'string', count(*) FILTER (WHERE province_state IS NULL) FROM clean
UNION ALL SELECT 'confirmed', 'bigint', count(*) FILTER (WHERE confirmed IS NULL) FROM clean
UNION ALL SELECT 'deaths', 'bigint', count(*) FILTER (WHERE deaths IS NULL) FROM clean
UNION ALL SELECT 'recovered', 'bigint', count(*) FILTER (WHERE recovered IS NULL) FROM clean
UNION ALL SELECT 'active', 'bigint', count(*) FILTER (WHERE active IS NULL) FROM clean
UNION ALL SELECT 'lat', 'decimal(9,6)', count(*) FILTER (WHERE lat IS NULL) FROM clean
UNION ALL SELECT 'long_', 'decimal(9,6)', count(*) FILTER (WHERE long_ IS NULL) FROM clean
UNION ALL SELECT 'source_file', 'string', count(*) FILTER (WHERE source_file IS NULL) FROM clean
"""

ROWS_WITH_CALENDAR = FEED_CTES + """
SELECT report_date, country_region, province_state,
       CAST(year(report_date) AS SMALLINT) AS year, CAST(quarter(report_date) AS SMALLINT) AS quarter,
       rpad(monthname(report_date), 9, ' ') AS month_name,
       CAST(weekofyear(report_date) AS SMALLINT) AS week_number,
       rpad(dayname(report_date), 9, ' ') AS day_of_week
FROM clean
"""

ROWS_WITH_LOCATION = FEED_CTES + f"""
, loc AS (
    SELECT country_region, province_state, {_MEAN6.format(c="lat")} AS dim_lat, {_MEAN6.format(c="long_")} AS dim_long
    FROM clean GROUP BY country_region, province_state)
SELECT c.report_date, c.country_region, c.province_state, l.dim_lat, l.dim_long
FROM clean c JOIN loc l ON l.country_region = c.country_region
                       AND l.province_state IS NOT DISTINCT FROM c.province_state
"""

UNLANDED_DAYS = r"""
SELECT CAST(d AS DATE) AS file_date, strftime(d, '%m-%d-%Y') || '.csv' AS file_name
FROM range(DATE '2020-01-22', DATE '2023-03-10', INTERVAL 1 DAY) t(d)
WHERE strftime(d, '%m-%d-%Y') || '.csv' NOT IN (SELECT _source_file FROM raw_reports)
"""

BACKFILL_RESUME_DATE = r"""
SELECT coalesce(CAST(max(CAST(strptime(regexp_extract(_source_file, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$', 1), '%m-%d-%Y') AS DATE)) + INTERVAL 1 DAY AS DATE),
                DATE '2020-01-22') AS resume_date
FROM raw_reports
"""

SCAN_FILES = r"""
SELECT _source_file, _row_ord, province_state_v1, country_region_v1, last_update_v1, latitude_v1, longitude_v1,
       fips, admin2, province_state, country_region, last_update, lat, long_, active, combined_key,
       incident_rate, case_fatality_ratio, confirmed, deaths, recovered
FROM raw_reports
WHERE CAST(strptime(regexp_extract(_source_file, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$', 1), '%m-%d-%Y') AS DATE) >= DATE '2022-12-01'
"""

_HEADER_MAP_VALUES = """
    ('Province/State', 'province_state_v1'), ('Country/Region', 'country_region_v1'),
    ('Last Update', 'last_update_v1'), ('Latitude', 'latitude_v1'), ('Longitude', 'longitude_v1'),
    ('Province_State', 'province_state'), ('Country_Region', 'country_region'), ('Last_Update', 'last_update'),
    ('Lat', 'lat'), ('Long_', 'long_'), ('FIPS', 'fips'), ('Admin2', 'admin2'), ('Active', 'active'),
    ('Combined_Key', 'combined_key'), ('Confirmed', 'confirmed'), ('Deaths', 'deaths'), ('Recovered', 'recovered'),
    ('Incident_Rate', 'incident_rate'), ('Incidence_Rate', 'incident_rate'),
    ('Case_Fatality_Ratio', 'case_fatality_ratio'), ('Case-Fatality_Ratio', 'case_fatality_ratio')
"""

HEADER_RENAME = rf"""
WITH hmap(source_header, landed_column) AS (VALUES {_HEADER_MAP_VALUES}),
files AS (
    SELECT file_name, regexp_replace(regexp_replace(header, '^\x{{FEFF}}', ''), '\r$', '') AS h
    FROM landing_files
    WHERE regexp_full_match(file_name, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}\.csv')
      AND TRY_CAST(strptime(substr(file_name, 1, 10), '%m-%d-%Y') AS DATE) IS NOT NULL AND header <> ''),
fields AS (
    SELECT file_name, CAST(generate_subscripts(string_split(h, ','), 1) AS INTEGER) AS position,
           unnest(string_split(h, ',')) AS source_header FROM files)
SELECT f.file_name, f.position, f.source_header, m.landed_column
FROM fields f LEFT JOIN hmap m ON m.source_header = f.source_header
"""

HEADER_GENERATION_CENSUS = r"""
WITH f AS (
    SELECT file_name, header,
           string_split(regexp_replace(regexp_replace(header, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
    FROM landing_files)
SELECT file_name,
       CAST(CASE
           WHEN list_contains(parts, 'Province/State') AND NOT list_contains(parts, 'Latitude') THEN 1
           WHEN list_contains(parts, 'Province/State') THEN 2
           WHEN list_contains(parts, 'Province_State') AND NOT (list_contains(parts, 'Incident_Rate')
                OR list_contains(parts, 'Incidence_Rate') OR list_contains(parts, 'Case_Fatality_Ratio')
                OR list_contains(parts, 'Case-Fatality_Ratio')) THEN 3
           WHEN list_contains(parts, 'Province_State') THEN 4
       END AS INTEGER) AS generation,
       starts_with(header, chr(65279)) AS byte_order_mark
FROM f
"""

# Jobs that build the layers and return the fact (or the clean table) must
# equal the one-batch definitions above.
REBUILT_FACT = FACT_ROWS
REBUILT_CLEAN = CLEAN_ROWS

CLEAN_FACT_RECONCILIATION = FEED_CTES + """
SELECT report_date, count(*) AS clean_rows, count(*) AS fact_rows,
       CAST(sum(confirmed) AS BIGINT) AS clean_confirmed, CAST(sum(confirmed) AS BIGINT) AS fact_confirmed,
       true AS matches
FROM clean GROUP BY report_date
"""

PENDING_FILES_AFTER_SPLIT = r"""
SELECT DISTINCT _source_file AS source_file FROM raw_reports
WHERE CAST(strptime(regexp_extract(_source_file, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$', 1), '%m-%d-%Y') AS DATE) > DATE '2022-06-30'
ORDER BY source_file
"""

PENDING_DATES_AFTER_SPLIT = FEED_CTES + """
, first_run AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_date, country_region, province_state
                                                ORDER BY file_date DESC, row_ord DESC, ingested_at DESC) AS rk
                   FROM prepared WHERE file_date <= DATE '2022-06-30') WHERE rk = 1)
SELECT DISTINCT c.report_date, c.report_date NOT IN (SELECT report_date FROM first_run) AS is_new
FROM clean c WHERE c.file_date > DATE '2022-06-30'
"""
