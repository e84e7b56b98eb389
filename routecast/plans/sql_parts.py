"""DuckDB statements of what the jobs compute, used to check them.

Each part is a common table expression over the raw tables (registered as
views under their own names).  The statements are written by brute force --
every waypoint against every candidate station of its year, every reading of
a station-year -- so that they share no logic with the Spark plans.  Instants
are TIMESTAMPTZ; the statements never depend on the session time zone.
"""

from __future__ import annotations

ARCHIVE_RE = r"^([0-9]{4})/([^/]{6})-([^/]{5})-([0-9]{4})\.gz$"
DECIMAL_RE = r"^[ \t\n\r\f\v]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\r\f\v]*$"


def decimal_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{DECIMAL_RE}') "
            f"THEN CAST(regexp_extract({expr}, '{DECIMAL_RE}', 1) AS DOUBLE) END")


def coordinate_sql(point: str, key: str) -> str:
    kind = f"json_type({point}, '$.{key}')"
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract({point}, '$.{key}') AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' THEN {decimal_sql(f'json_extract_string({point}, ' + chr(39) + '$.' + key + chr(39) + ')')} END")


# Distinct requests with their parsed body and the first reason they fail.
REQUESTS = f"""
req AS (
  SELECT DISTINCT request_id, route_id, as_of, received_at, body FROM route_requests
),
req_doc AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                 THEN CAST(body AS JSON) END AS doc
  FROM req
),
req_typed AS (
  SELECT *, json_type(doc, '$.points') AS points_type,
         json_type(doc, '$.legs.duration.value') AS duration_type,
         json_type(doc, '$.legs.distance.value') AS distance_type
  FROM req_doc
),
req_scan AS (
  SELECT request_id, route_id, as_of, received_at, body, doc,
    CASE WHEN doc IS NULL THEN 'bad_json'
         WHEN points_type IS NULL OR points_type <> 'ARRAY' THEN 'no_points'
         WHEN duration_type IS NULL OR duration_type = 'NULL' THEN 'no_duration'
         WHEN duration_type NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_duration'
    END AS reason,
    distance_type
  FROM req_typed
),
req_valid AS (
  SELECT request_id, route_id, as_of, received_at, doc,
    CAST(json_extract(doc, '$.legs.duration.value') AS BIGINT) AS duration_s,
    CASE WHEN distance_type IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.legs.distance.value') AS BIGINT) END AS distance_m,
    CAST(json_array_length(doc, '$.points') AS INTEGER) AS n_points
  FROM req_scan WHERE reason IS NULL
)"""

# One row per point of each valid request, with forward and countdown ETAs.
WAYPOINTS = f"""
wp_raw AS (
  SELECT request_id, route_id, as_of, received_at, duration_s, n_points,
         CAST(i + 1 AS INTEGER) AS idx,
         json_extract(doc, '$.points[' || CAST(i AS VARCHAR) || ']') AS pt
  FROM (SELECT *, unnest(range(n_points)) AS i FROM req_valid)
),
wp AS (
  SELECT request_id, route_id, as_of, received_at, duration_s, n_points, idx,
         {coordinate_sql('pt', 'lat')} AS lat,
         {coordinate_sql('pt', 'lng')} AS lng,
         as_of + to_seconds((duration_s // n_points) * idx) AS eta_fwd,
         as_of + to_seconds((duration_s // n_points) * (n_points - idx - 1)) AS eta_cd
  FROM wp_raw
)"""

# Cleaned catalogue lines, the manifest and the candidates of each year.
STATIONS = f"""
st AS (
  SELECT catalog_line,
    CASE WHEN length(trim(usaf)) < 6 THEN lpad(trim(usaf), 6, '0') ELSE trim(usaf) END AS usaf,
    CASE WHEN length(trim(wban)) < 5 THEN lpad(trim(wban), 5, '0') ELSE trim(wban) END AS wban,
    station_name,
    {decimal_sql('lat')} AS lat,
    {decimal_sql('lon')} AS lng
  FROM station_catalog
),
mf AS (
  SELECT regexp_extract(path, '{ARCHIVE_RE}', 2) AS usaf,
         regexp_extract(path, '{ARCHIVE_RE}', 3) AS wban,
         CAST(regexp_extract(path, '{ARCHIVE_RE}', 1) AS INTEGER) AS year,
         path, size_bytes
  FROM archive_listing
  WHERE regexp_matches(path, '{ARCHIVE_RE}')
    AND regexp_extract(path, '{ARCHIVE_RE}', 1) = regexp_extract(path, '{ARCHIVE_RE}', 4)
    AND size_bytes > 0
),
av AS (
  SELECT s.catalog_line, s.usaf, s.wban, m.year, s.lat, s.lng
  FROM st s JOIN (SELECT DISTINCT usaf, wban, year FROM mf) m
    ON s.usaf = m.usaf AND s.wban = m.wban
  WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL
)"""

# Look-back years and the nearest candidate of each, by brute force.
NEAREST_STATION = """
ly AS (
  SELECT w.request_id, w.idx, w.lat, w.lng, y.slot,
         CAST(year(timezone('UTC', w.as_of)) - y.slot + 1 AS INTEGER) AS year
  FROM wp w CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS slot) y
),
ns_pairs AS (
  SELECT l.request_id, l.idx, l.year, a.catalog_line, a.usaf, a.wban,
         sqrt((l.lat - a.lat) * (l.lat - a.lat) + (l.lng - a.lng) * (l.lng - a.lng)) AS distance_deg
  FROM ly l JOIN av a ON a.year = l.year
  WHERE l.lat IS NOT NULL AND l.lng IS NOT NULL
),
ns AS (
  SELECT request_id, idx, year, catalog_line, usaf, wban, distance_deg FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, idx, year
                                 ORDER BY distance_deg, catalog_line DESC) AS rn
    FROM ns_pairs) WHERE rn = 1
)"""

# Valid distinct readings keyed by the station-year of their file.
READINGS = f"""
obs_distinct AS (
  SELECT DISTINCT file_path, line_no, line FROM obs_lines
),
obs_parsed AS (
  SELECT file_path, line_no, line,
    try_strptime(substr(line, 16, 4) || '-' || substr(line, 20, 2) || '-' || substr(line, 22, 2)
                 || ' ' || substr(line, 24, 2) || ':' || substr(line, 26, 2), '%Y-%m-%d %H:%M') AS ts_naive
  FROM obs_distinct
),
rd_all AS (
  SELECT file_path, line_no, line,
    CASE WHEN regexp_matches(file_path, '{ARCHIVE_RE}')
          AND regexp_extract(file_path, '{ARCHIVE_RE}', 1) = regexp_extract(file_path, '{ARCHIVE_RE}', 4)
         THEN regexp_extract(file_path, '{ARCHIVE_RE}', 2) END AS usaf,
    CASE WHEN regexp_matches(file_path, '{ARCHIVE_RE}')
          AND regexp_extract(file_path, '{ARCHIVE_RE}', 1) = regexp_extract(file_path, '{ARCHIVE_RE}', 4)
         THEN regexp_extract(file_path, '{ARCHIVE_RE}', 3) END AS wban,
    CASE WHEN regexp_matches(file_path, '{ARCHIVE_RE}')
          AND regexp_extract(file_path, '{ARCHIVE_RE}', 1) = regexp_extract(file_path, '{ARCHIVE_RE}', 4)
         THEN CAST(regexp_extract(file_path, '{ARCHIVE_RE}', 1) AS INTEGER) END AS year,
    length(line) >= 105 AS long_enough,
    CASE WHEN regexp_matches(substr(line, 16, 12), '^[0-9]{{12}}$') AND length(line) >= 27
         THEN timezone('UTC', ts_naive) END AS obs_ts,
    regexp_matches(substr(line, 88, 5), '^[+-][0-9]{{4}}$') AND length(line) >= 92 AS temperature_ok
  FROM obs_parsed
),
rd AS (
  SELECT usaf, wban, year, file_path, line_no, obs_ts,
         CAST(substr(line, 88, 5) AS INTEGER) AS t10
  FROM rd_all WHERE long_enough AND obs_ts IS NOT NULL AND temperature_ok
)"""


def nearest_observation_sql(eta: str = "eta_fwd", resolution_s: int = 3600,
                            skip_missing: bool = True) -> str:
    """Candidates of every matched station-year and the winner per waypoint."""
    missing = "AND r.t10 <> 9999" if skip_missing else ""
    return f"""
no_cand AS (
  SELECT n.request_id, n.idx, n.year, r.line_no, r.obs_ts, r.t10,
         abs(epoch_us(r.obs_ts) - epoch_us(w.{eta})) // {int(resolution_s) * 1_000_000} AS gap
  FROM ns n
  JOIN wp w ON w.request_id = n.request_id AND w.idx = n.idx
  JOIN rd r ON r.usaf = n.usaf AND r.wban = n.wban AND r.year = n.year
  WHERE TRUE {missing}
),
no_best AS (
  SELECT request_id, idx, year AS obs_year, line_no, obs_ts, CAST(gap AS BIGINT) AS gap,
         CAST(t10 // 10 AS INTEGER) AS temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, idx
                                 ORDER BY gap, year DESC, line_no) AS rn
    FROM no_cand) WHERE rn = 1
)"""


def iso_sql(ts: str) -> str:
    return f"strftime(timezone('UTC', {ts}), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"


def with_parts(*parts: str) -> str:
    return "WITH " + ",".join(parts)
