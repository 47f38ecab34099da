"""DuckDB SQL stating what the incident jobs return, over views named like the tables."""

from lineworks.plans.weather_sql import WEATHER_READINGS_PARSE_SQL

# Parsed extract lines: TAB split with trailing empty fields dropped; lists count from 1.
PARSED_INCIDENTS = """
WITH s AS (
  SELECT source_file, line, ingested_at, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
  FROM incident_lines
), p AS (
  SELECT source_file, line, ingested_at, f, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[2] AS DOUBLE) END AS y,
         f[3] AS ccr,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%Y-%m-%dT%H:%M') END AS reported,
         f[5] AS offense, f[7] AS zone, f[8] AS lat, f[9] AS lon,
         CASE WHEN line = '' THEN 'blank'
              WHEN f[5] = 'OFFENSE' AND f[1] = 'X' THEN 'header'
              WHEN len(f) < 5 THEN 'short'
              ELSE 'ok' END AS status
  FROM s
), ok AS (SELECT * FROM p WHERE status = 'ok')
"""

DISTANCE = "sqrt((x - 1354326.897e0) * (x - 1354326.897e0) + (y - 411447.7828e0) * (y - 411447.7828e0)) * 0.3048e0"

INCIDENT_RECORDS_PARSE_SQL = PARSED_INCIDENTS + """
SELECT source_file, x, y, ccr, reported, offense, lat, lon, status, ingested_at FROM p
"""

INCIDENTS_BY_OFFENSE_SQL = PARSED_INCIDENTS + """
SELECT source_file, line, ingested_at, offense FROM ok WHERE offense = 'AGGRAVATED ASSAULT'
"""

INCIDENTS_WITHIN_RADIUS_SQL = PARSED_INCIDENTS + f"""
SELECT source_file, line, ingested_at, x, y, {DISTANCE} AS distance_m
FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND {DISTANCE} < 200
"""

INCIDENT_COORDINATES_SQL = PARSED_INCIDENTS + """
SELECT source_file, line, lon || ',' || lat || ',0.000000' AS coordinates
FROM p WHERE n_fields >= 9 AND offense <> 'OFFENSE'
"""

OFFENSE_PAIR_COUNT_SQL = PARSED_INCIDENTS + """
SELECT 'RapesPlusRobberies' AS key, count(*) AS n FROM ok WHERE offense IN ('RAPE', 'ROBBERY') HAVING count(*) > 0
"""

ASSAULT_NEAR_POINT_SQL = PARSED_INCIDENTS + f"""
SELECT 'Record' AS key, count(*) AS n FROM ok
WHERE offense = 'AGGRAVATED ASSAULT' AND x IS NOT NULL AND y IS NOT NULL AND {DISTANCE} < 200
HAVING count(*) > 0
"""

SELECTED_ASSAULTS = PARSED_INCIDENTS + f"""
, sel AS (
  SELECT lon || ',' || lat || ',0.000000' AS c FROM ok
  WHERE offense = 'AGGRAVATED ASSAULT' AND x IS NOT NULL AND y IS NOT NULL AND {DISTANCE} < 200
), pm AS (
  SELECT c, '<Placemark>' || chr(10) || '<name>crime</name>' || chr(10) || '<description>crime</description>' || chr(10)
         || '<styleUrl>#style1</styleUrl>' || chr(10) || '<Point>' || chr(10) || '<coordinates>'
         || replace(replace(replace(c, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || '</coordinates>' || chr(10) || '</Point>' || chr(10) || '</Placemark>' || chr(10) AS placemark
  FROM sel
)
"""

KML_PLACEMARKS_SQL = SELECTED_ASSAULTS + "SELECT placemark FROM pm"

# Header and footer lines of the document, joined by LF.
KML_HEADER_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    '<kml xmlns="http://earth.google.com/kml/2.2">',
    "<Document>",
    '<Style id="style1">',
    "<IconStyle>",
    "<Icon>",
    "<href>http://maps.gstatic.com/intl/en_ALL/mapfiles/ms/micons/blue-dot.png</href>",
    "</Icon>",
    "</IconStyle>",
    "</Style>",
]
_HEADER = "".join(line + "\n" for line in KML_HEADER_LINES).replace("'", "''")

ASSAULT_KML_SQL = SELECTED_ASSAULTS + f"""
SELECT '{_HEADER}' || string_agg(placemark, '' ORDER BY encode(c), placemark) || '</Document>' || chr(10) || '</kml>' || chr(10) AS kml
FROM pm HAVING count(*) > 0
"""

OFFENSE_COUNTS_SQL = PARSED_INCIDENTS + "SELECT offense, count(*) AS n FROM ok GROUP BY offense"

OFFENSE_COUNTS_BY_MONTH_SQL = PARSED_INCIDENTS + """
SELECT offense, CAST(date_trunc('month', reported) AS DATE) AS month, count(*) AS n
FROM ok WHERE reported IS NOT NULL GROUP BY 1, 2
"""

OFFENSE_HOUR_PROFILE_SQL = PARSED_INCIDENTS + """
, h AS (SELECT offense, CAST(hour(reported) AS INTEGER) AS hour, count(*) AS n FROM ok WHERE reported IS NOT NULL GROUP BY 1, 2)
SELECT offense, hour, n, n / sum(n) OVER (PARTITION BY offense) AS share FROM h
"""

INCIDENT_GRID_HEATMAP_SQL = PARSED_INCIDENTS + """
SELECT CAST(floor(x / 500) AS BIGINT) AS cell_x, CAST(floor(y / 500) AS BIGINT) AS cell_y, count(*) AS n,
       count(*) FILTER (WHERE offense = 'AGGRAVATED ASSAULT') AS n_aggravated_assault
FROM ok WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
"""

ZONE_OFFENSE_RANKING_SQL = PARSED_INCIDENTS + """
, c AS (SELECT zone, offense, count(*) AS n FROM ok WHERE zone IS NOT NULL GROUP BY 1, 2)
SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY n DESC, encode(offense)) AS INTEGER) AS rank, offense, n
FROM c QUALIFY rank <= 3
"""

DUPLICATE_REPORTS_SQL = PARSED_INCIDENTS + """
SELECT ccr, count(*) AS n_rows, count(DISTINCT line) AS n_versions, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM ok WHERE ccr IS NOT NULL AND ccr <> '' GROUP BY ccr HAVING count(*) > 1
"""

OFFENSE_SPELLING_VARIANTS_SQL = PARSED_INCIDENTS + """
, c AS (
  SELECT offense, count(*) AS n_rows,
         regexp_replace(trim(upper(replace(offense, chr(160), ' ')), ' '), ' {2,}', ' ', 'g') AS norm
  FROM ok GROUP BY offense
), best AS (
  SELECT norm, offense AS canonical FROM c
  QUALIFY row_number() OVER (PARTITION BY norm ORDER BY n_rows DESC, encode(offense)) = 1
)
SELECT c.offense, best.canonical, c.n_rows FROM c JOIN best USING (norm) WHERE c.offense <> best.canonical
"""

LANDMARK_INCIDENT_COUNTS_SQL = PARSED_INCIDENTS + """
, near AS (
  SELECT l.landmark_id, o.offense FROM ok o JOIN landmarks l
    ON sqrt((o.x - l.x) * (o.x - l.x) + (o.y - l.y) * (o.y - l.y)) * 0.3048e0 < l.radius_m
  WHERE o.x IS NOT NULL AND o.y IS NOT NULL
)
SELECT l.landmark_id, l.name, count(n.landmark_id) AS n_incidents,
       count(n.landmark_id) FILTER (WHERE n.offense = 'AGGRAVATED ASSAULT') AS n_aggravated_assault
FROM landmarks l LEFT JOIN near n USING (landmark_id) GROUP BY l.landmark_id, l.name
"""

NEAREST_LANDMARK_SQL = PARSED_INCIDENTS + """
, o AS (SELECT row_number() OVER () AS rid, * FROM ok WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (
  SELECT o.rid, o.source_file, o.ccr, o.offense, l.landmark_id,
         sqrt((o.x - l.x) * (o.x - l.x) + (o.y - l.y) * (o.y - l.y)) * 0.3048e0 AS distance_m
  FROM o, landmarks l
)
SELECT source_file, ccr, offense, landmark_id, distance_m FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance_m, landmark_id) = 1
"""

INCIDENT_REPORTS_UPSERT_SQL = PARSED_INCIDENTS + """
SELECT ccr, arg_max(x, (ingested_at, line)) AS x, arg_max(y, (ingested_at, line)) AS y,
       arg_max(reported, (ingested_at, line)) AS reported, arg_max(offense, (ingested_at, line)) AS offense,
       arg_max(lat, (ingested_at, line)) AS lat, arg_max(lon, (ingested_at, line)) AS lon,
       max(ingested_at) AS ingested_at
FROM ok WHERE ccr IS NOT NULL AND ccr <> '' GROUP BY ccr
"""

INCIDENT_HOTSPOT_CLUSTERS_SQL = PARSED_INCIDENTS.replace("WITH s AS", "WITH RECURSIVE s AS", 1) + """
, pts AS (SELECT DISTINCT x, y FROM ok WHERE offense = 'AGGRAVATED ASSAULT' AND x IS NOT NULL AND y IS NOT NULL),
edges AS (
  SELECT a.x AS ax, a.y AS ay, b.x AS qx, b.y AS qy FROM pts a JOIN pts b
    ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * 0.3048e0 <= 50
),
walk AS (
  SELECT ax AS x, ay AS y, qx AS rx, qy AS ry FROM edges
  UNION
  SELECT w.x, w.y, e.qx, e.qy FROM walk w JOIN edges e ON e.ax = w.rx AND e.ay = w.ry
),
comp AS (SELECT x, y, min((rx, ry)) AS first, count(*) AS size FROM walk GROUP BY x, y)
SELECT x, y, first[1] AS cluster_x, first[2] AS cluster_y, size AS cluster_size FROM comp
"""

SKIPPED_INCIDENT_LINES_SQL = PARSED_INCIDENTS + """
SELECT status, count(*) AS n FROM p WHERE status IN ('blank', 'short') GROUP BY status
"""

UNUSABLE_ASSAULT_COORDINATES_SQL = PARSED_INCIDENTS + """
SELECT source_file, line, ingested_at FROM ok
WHERE offense = 'AGGRAVATED ASSAULT' AND (x IS NULL OR y IS NULL)
"""

ASSAULT_KML_MISSING_FIELDS_SQL = PARSED_INCIDENTS + f"""
SELECT source_file, line, ingested_at FROM ok
WHERE offense = 'AGGRAVATED ASSAULT' AND x IS NOT NULL AND y IS NOT NULL AND {DISTANCE} < 200
  AND (lat IS NULL OR lon IS NULL)
"""

# One current row per report number.
CURRENT_REPORTS = INCIDENT_REPORTS_UPSERT_SQL.strip()

NEAR_REPEAT_SQL = f"""
WITH r AS ({CURRENT_REPORTS}),
k AS (SELECT * FROM r WHERE reported IS NOT NULL AND x <> 0 AND y <> 0),
p AS (
  SELECT a.offense, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * 0.3048e0 AS d,
         abs(epoch(a.reported) - epoch(b.reported)) AS lag
  FROM k a JOIN k b ON a.offense = b.offense AND a.ccr < b.ccr
)
SELECT offense, CAST(floor(d / 100) * 100 AS INTEGER) AS distance_band_m, CAST(floor(lag / 604800) AS INTEGER) AS lag_week,
       count(*) AS n_pairs
FROM p WHERE d < 400 AND lag < 2419200 GROUP BY 1, 2, 3
"""

OFFENSE_TEMPERATURE_SQL = f"""
WITH reports AS ({CURRENT_REPORTS}),
i AS (SELECT offense, CAST(reported AS DATE) AS day FROM reports WHERE reported IS NOT NULL),
readings AS ({WEATHER_READINGS_PARSE_SQL.strip()}),
d AS (
  SELECT CAST(observed_at AS DATE) AS day, CAST(5 * floor(max(temperature) / 50.0) AS INTEGER) AS band_c FROM readings
  WHERE status = 'valid' AND (usaf, wban) IN (SELECT (usaf, wban) FROM stations WHERE station_name = 'GREYHAVEN REGIONAL FIELD')
  GROUP BY 1 HAVING day BETWEEN (SELECT min(day) FROM i) AND (SELECT max(day) FROM i)
), b AS (SELECT band_c, count(*) AS n_days FROM d GROUP BY 1),
o AS (SELECT offense, band_c, count(*) AS n FROM i JOIN d USING (day) GROUP BY 1, 2)
SELECT offense, band_c, n_days, coalesce(n, 0) AS n_incidents, coalesce(n, 0) / n_days AS incidents_per_day
FROM (SELECT DISTINCT offense FROM o) CROSS JOIN b LEFT JOIN o USING (offense, band_c)
"""

INCIDENT_SUMMARY_SQL = PARSED_INCIDENTS + """
, r AS (SELECT offense, zone, CAST(date_trunc('month', reported) AS DATE) AS month, nullif(ccr, '') AS ccr FROM ok)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(offense) = 0 THEN 'offense' END, CASE WHEN grouping(zone) = 0 THEN 'zone' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS level,
       offense, zone, month, count(*) AS n_rows, count(DISTINCT ccr) AS n_reports
FROM r GROUP BY CUBE (offense, zone, month) HAVING count(*) > 0
"""

INCIDENT_REPORT_HISTORY_SQL = PARSED_INCIDENTS + """
, d AS (
  SELECT ccr, ingested_at, max(line) AS line, arg_max((x, y, reported, offense, lat, lon), line) AS r
  FROM ok WHERE ccr <> '' GROUP BY ccr, ingested_at
), v AS (SELECT *, lag(line) OVER (PARTITION BY ccr ORDER BY ingested_at) AS before FROM d)
SELECT ccr, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY ccr ORDER BY ingested_at) AS valid_to,
       r[1] AS x, r[2] AS y, r[3] AS reported, r[4] AS offense, r[5] AS lat, r[6] AS lon
FROM v WHERE before IS NULL OR before <> line
"""

OFFENSE_BURSTS_SQL = PARSED_INCIDENTS + """
, d AS (SELECT DISTINCT ccr, offense, zone, reported FROM ok WHERE reported IS NOT NULL AND ccr <> '' AND zone IS NOT NULL),
g AS (
  SELECT *, coalesce(CAST(reported - lag(reported) OVER w > INTERVAL 2 HOUR AS INTEGER), 1) AS new FROM d
  WINDOW w AS (PARTITION BY offense, zone ORDER BY reported, ccr)
), b AS (SELECT *, sum(new) OVER (PARTITION BY offense, zone ORDER BY reported, ccr ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT offense, zone, min(reported) AS started_at, max(reported) AS ended_at, count(*) AS n_reports
FROM b GROUP BY offense, zone, burst HAVING count(*) > 1
"""

EMERGING_HOTSPOTS_SQL = f"""
WITH r AS ({CURRENT_REPORTS}),
k AS (
  SELECT CAST(floor(x / 500) AS BIGINT) AS cx, CAST(floor(y / 500) AS BIGINT) AS cy, year(reported) * 12 + month(reported) - 1 AS m
  FROM r WHERE reported IS NOT NULL AND x <> 0 AND y <> 0
), grid AS (
  SELECT cx, cy, m FROM (SELECT DISTINCT cx, cy FROM k), (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM k)
), counted AS (SELECT g.*, count(k.m) AS n FROM grid g LEFT JOIN k USING (cx, cy, m) GROUP BY ALL),
city AS (SELECT count(*) AS c, avg(n) AS mean, stddev_pop(n) AS d FROM counted),
near AS (
  SELECT a.cx, a.cy, a.m, a.n, count(*) AS k, sum(b.n) AS s FROM counted a JOIN counted b
  ON b.cx BETWEEN a.cx - 1 AND a.cx + 1 AND b.cy BETWEEN a.cy - 1 AND a.cy + 1 AND b.m BETWEEN a.m - 1 AND a.m + 1 GROUP BY ALL
), scored AS (SELECT *, (s - mean * k) / nullif(d * sqrt((c * k - k * k) / (c - 1.0)), 0) AS z FROM near, city)
SELECT cx AS cell_x, cy AS cell_y, make_date(m // 12, m % 12 + 1, 1) AS month, n, z FROM scored WHERE z > 1.96
"""
