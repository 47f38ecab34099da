"""DuckDB SQL stating what the weather jobs return, over views named like the tables."""

# Parsed observation lines: fields by position (from 1), null past the line's end.
PARSED_READINGS = """
WITH f AS (
  SELECT file_name, line, ingested_at,
         CASE WHEN length(line) >= 10 THEN substr(line, 5, 6) END AS usaf,
         CASE WHEN length(line) >= 15 THEN substr(line, 11, 5) END AS wban,
         CASE WHEN length(line) >= 19 THEN substr(line, 16, 4) END AS year,
         CASE WHEN length(line) >= 27 AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
              THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS observed_at,
         CASE WHEN length(line) >= 46 THEN substr(line, 42, 5) END AS report_type,
         CASE WHEN length(line) >= 92 AND regexp_full_match(substr(line, 88, 5), '[+\\-0-9][0-9]{4}')
              THEN CAST(substr(line, 88, 5) AS INTEGER) END AS temperature,
         CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality
  FROM weather_lines
), r AS (
  SELECT *,
         CASE WHEN length(line) < 93 OR temperature IS NULL THEN 'malformed'
              WHEN temperature = 9999 THEN 'missing'
              WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'rejected'
              ELSE 'valid' END AS status
  FROM f
), v AS (SELECT * FROM r WHERE status = 'valid')
"""

WEATHER_READINGS_PARSE_SQL = PARSED_READINGS + """
SELECT file_name, usaf, wban, observed_at, year, temperature, quality, status, ingested_at FROM r
"""

VALID_READINGS_SQL = PARSED_READINGS + """
SELECT file_name, line, ingested_at, year, temperature, quality FROM v
"""

MAX_TEMPERATURE_SQL = PARSED_READINGS + "SELECT year, max(temperature) AS max_temperature FROM v GROUP BY year"

MIN_TEMPERATURE_SQL = PARSED_READINGS + "SELECT year, min(temperature) AS min_temperature FROM v GROUP BY year"

TEMPERATURE_EXTREMES_SQL = PARSED_READINGS + """
SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature FROM v GROUP BY year
"""

STATION_TEMPERATURE_EXTREMES_BY_YEAR_SQL = PARSED_READINGS + """
SELECT usaf, wban, year, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*) AS n_valid
FROM v GROUP BY usaf, wban, year
"""

PLACE_TEMPERATURE_EXTREMES_SQL = PARSED_READINGS + """
SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM v WHERE (usaf, wban) IN (SELECT (usaf, wban) FROM stations WHERE station_name = 'GREYHAVEN REGIONAL FIELD')
GROUP BY year
"""

MONTHLY_STATION_TEMPERATURE_SQL = PARSED_READINGS + """
SELECT usaf, wban, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS n_valid,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(CAST(temperature AS DOUBLE)) AS mean_temperature
FROM v WHERE observed_at IS NOT NULL GROUP BY 1, 2, 3
"""

READING_STATUS_BY_YEAR_SQL = PARSED_READINGS + "SELECT year, status, count(*) AS n_rows FROM r GROUP BY year, status"

DAILY_TEMPERATURE_RANGE_SQL = PARSED_READINGS + """
SELECT usaf, wban, CAST(observed_at AS DATE) AS day, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, max(temperature) - min(temperature) AS range_temperature,
       count(*) AS n_valid
FROM v WHERE observed_at IS NOT NULL GROUP BY 1, 2, 3
"""

RECORD_SETTING_READINGS_SQL = PARSED_READINGS + """
, d AS (SELECT DISTINCT usaf, wban, observed_at, temperature FROM v WHERE observed_at IS NOT NULL)
SELECT a.usaf, a.wban, a.observed_at, a.temperature, max(b.temperature) AS previous_record
FROM d a JOIN d b ON a.usaf = b.usaf AND a.wban = b.wban AND b.observed_at < a.observed_at
GROUP BY 1, 2, 3, 4 HAVING a.temperature > max(b.temperature)
"""

TEMPERATURE_ANOMALIES_SQL = PARSED_READINGS + """
, t AS (SELECT *, month(observed_at) AS m FROM v WHERE observed_at IS NOT NULL),
s AS (
  SELECT usaf, wban, m, count(*) AS n, avg(CAST(temperature AS DOUBLE)) AS mean,
         stddev_pop(CAST(temperature AS DOUBLE)) AS dev
  FROM t GROUP BY 1, 2, 3
)
SELECT t.usaf, t.wban, t.observed_at, t.temperature, (t.temperature - s.mean) / s.dev AS z
FROM t JOIN s USING (usaf, wban, m)
WHERE s.n >= 30 AND s.dev > 0 AND abs(t.temperature - s.mean) > 4 * s.dev
"""

WARM_SPELLS_SQL = PARSED_READINGS + """
, daily AS (
  SELECT usaf, wban, CAST(observed_at AS DATE) AS day, max(temperature) AS tmax
  FROM v WHERE observed_at IS NOT NULL GROUP BY 1, 2, 3
), hot AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY usaf, wban ORDER BY day) AS INTEGER) AS grp
  FROM daily WHERE tmax >= 300
)
SELECT usaf, wban, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(tmax) AS peak
FROM hot GROUP BY usaf, wban, grp HAVING count(*) >= 3
"""

ORPHAN_STATION_READINGS_SQL = PARSED_READINGS + """
SELECT usaf, wban, count(*) AS n_rows, count(*) FILTER (WHERE status = 'valid') AS n_valid,
       min(file_name) AS first_file
FROM r
WHERE length(line) >= 15 AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.usaf = r.usaf AND s.wban = r.wban)
GROUP BY usaf, wban
"""

YEARLY_EXTREME_STATIONS_SQL = PARSED_READINGS + """
, top AS (SELECT year, max(temperature) AS max_temperature FROM v GROUP BY year)
SELECT v.year, top.max_temperature, list_sort(list(DISTINCT v.usaf || '-' || v.wban)) AS stations
FROM v JOIN top ON v.year = top.year AND v.temperature = top.max_temperature
GROUP BY v.year, top.max_temperature
"""

STATION_TEMPERATURE_TREND_SQL = PARSED_READINGS + """
, y AS (
  SELECT usaf, wban, TRY_CAST(year AS INTEGER) AS yr, avg(CAST(temperature AS DOUBLE)) AS mean_t
  FROM v GROUP BY 1, 2, 3
)
SELECT usaf, wban, CAST(count(*) AS INTEGER) AS n_years, regr_slope(mean_t, CAST(yr AS DOUBLE)) AS slope
FROM y WHERE yr IS NOT NULL GROUP BY usaf, wban HAVING count(*) >= 10
"""

LATE_READINGS_REPORT_SQL = PARSED_READINGS + """
, l AS (
  SELECT usaf, wban, epoch_us(ingested_at) - epoch_us(observed_at) AS lag_us
  FROM r WHERE observed_at IS NOT NULL
)
SELECT usaf, wban, count(*) FILTER (WHERE lag_us > 30 * 86400000000) AS n_late, count(*) AS n_rows,
       CAST(floor(max(lag_us) / 86400000000) AS INTEGER) AS max_lag_days
FROM l GROUP BY usaf, wban HAVING count(*) FILTER (WHERE lag_us > 30 * 86400000000) > 0
"""

WEATHER_READINGS_UPSERT_SQL = PARSED_READINGS + """
SELECT usaf, wban, observed_at, report_type,
       arg_max(temperature, (ingested_at, line)) AS temperature,
       arg_max(quality, (ingested_at, line)) AS quality,
       arg_max(status, (ingested_at, line)) AS status,
       max(ingested_at) AS ingested_at
FROM r WHERE status <> 'malformed' AND observed_at IS NOT NULL
GROUP BY usaf, wban, observed_at, report_type
"""

READING_STATUS_COUNTS_SQL = PARSED_READINGS + "SELECT status, count(*) AS n_rows FROM r GROUP BY status"
