"""The same results stated as plain SQL for DuckDB over the raw Parquet tables.

Each constant is one SELECT over views named ``service_requests``,
``api_records`` and ``check_rules``, written independently of the Spark code
and used by the tests as a second opinion.  Ties the jobs leave open are
broken here the same way the jobs break them (name ascending, NULL last).
Counts are cast to BIGINT, and percentages are computed in integers and
rounded half away from zero before becoming doubles, as the jobs do.
"""

from __future__ import annotations

# The staged, flagged and fact layers as common table expressions over a raw source.
_LAYERS_TEMPLATE = r"""
staged AS (
  SELECT unique_key,
    CAST(NULLIF(created_date, '') AS TIMESTAMP) AS created_at,
    CAST(NULLIF(closed_date, '') AS TIMESTAMP) AS closed_at,
    CAST(NULLIF(due_date, '') AS TIMESTAMP) AS due_at,
    CAST(NULLIF(resolution_action_updated_date, '') AS TIMESTAMP) AS resolved_updated_at,
    upper(trim(agency, ' ')) AS agency_code,
    trim(agency_name, ' ') AS agency_name,
    trim(complaint_type, ' ') AS complaint_type,
    trim(descriptor, ' ') AS descriptor,
    trim(location_type, ' ') AS location_type,
    upper(trim(status, ' ')) AS status,
    trim(resolution_description, ' ') AS resolution_description,
    trim(incident_address, ' ') AS incident_address,
    trim(street_name, ' ') AS street_name,
    trim(city, ' ') AS city,
    trim(incident_zip, ' ') AS incident_zip,
    coalesce(upper(trim(borough, ' ')), 'UNSPECIFIED') AS borough,
    trim(community_board, ' ') AS community_board,
    trim(bbl, ' ') AS bbl,
    trim(park_facility_name, ' ') AS park_facility_name,
    trim(park_borough, ' ') AS park_borough,
    CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(latitude AS DECIMAL(38, 18)) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(longitude AS DECIMAL(38, 18)) END AS longitude,
    upper(trim(open_data_channel_type, ' ')) AS channel,
    CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
  FROM {source}
),
flagged AS (
  SELECT *,
    COALESCE(closed_at < created_at, false) AS is_timeline_inverted,
    COALESCE(NOT ((epoch_us(closed_at) - epoch_us(created_at)) BETWEEN 0 AND 1825 * 86400000000), false)
      AS is_response_time_outlier,
    NOT COALESCE(latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.26 AND -73.70
                 AND latitude <> 0 AND longitude <> 0, false) AS is_geocoding_failed,
    borough = 'UNSPECIFIED' AS is_borough_unknown,
    COALESCE(status = 'CLOSED', false) AND COALESCE(trim(resolution_description, ' '), '') = ''
      AS is_missing_resolution,
    COALESCE(trim(incident_address, ' '), '') = '' AS is_address_missing,
    CASE WHEN epoch_us(closed_at) - epoch_us(created_at) >= 0
         THEN CAST(epoch_us(closed_at) - epoch_us(created_at) AS DOUBLE) / CAST(3600000000 AS DOUBLE) END
      AS response_time_hours
  FROM staged
),
fact AS (
  SELECT unique_key, created_at, closed_at, due_at, agency_code, agency_name, complaint_type, descriptor,
         location_type, status, resolution_description, incident_address, street_name, city, incident_zip,
         borough, community_board, latitude, longitude, channel, response_time_hours, _loaded_at
  FROM flagged
  WHERE NOT (is_timeline_inverted OR is_response_time_outlier OR is_geocoding_failed)
)"""


LAYERS = _LAYERS_TEMPLATE.replace("{source}", "service_requests")


def _with(body: str, extra: str = "", source: str = "service_requests") -> str:
    return f"WITH {_LAYERS_TEMPLATE.replace('{source}', source)}{extra}\n{body}"


def _pct(part: str, total: str) -> str:
    return (f"CASE WHEN {total} > 0 THEN CAST((CAST({part} AS HUGEINT) * 20000 + {total}) // (2 * {total}) "
            f"AS DOUBLE) / 100 END")


# The six rules: (flag column, summary label, short name), in flag order.
RULE_LABELS = [
    ("is_timeline_inverted", "Timeline inverted (closed < created)", "timeline_inverted"),
    ("is_response_time_outlier", "Response time outlier (> 5 yr / < 0)", "response_time_outlier"),
    ("is_geocoding_failed", "Geocoding failed (null / zero / OOB)", "geocoding_failed"),
    ("is_borough_unknown", "Borough = UNSPECIFIED", "borough_unknown"),
    ("is_missing_resolution", "Closed with no resolution description", "missing_resolution"),
    ("is_address_missing", "Incident address missing", "address_missing"),
]


def _summary(source: str, keys: list[str]) -> str:
    """Six rows per group of ``source``: label, affected rows, total rows, percentage."""
    key_list = ", ".join(keys)
    sel = (key_list + ", ") if keys else ""
    group = f"GROUP BY {key_list}" if keys else ""
    sums = ", ".join(f"CAST(sum(CAST({f} AS INTEGER)) AS BIGINT) AS {s}" for f, _, s in RULE_LABELS)
    branches = "\n  UNION ALL ".join(
        f"SELECT {sel}'{label}' AS dq_issue, {s} AS affected_rows, total_rows FROM totals"
        for _, label, s in RULE_LABELS)
    return (f", totals AS (SELECT {sel}CAST(count(*) AS BIGINT) AS total_rows, {sums} FROM {source} {group}),\n"
            f"rows_ AS (\n  {branches}\n)", f"SELECT {sel}dq_issue, affected_rows, total_rows, "
            f"{_pct('affected_rows', 'total_rows')} AS pct_affected FROM rows_")


def _summary_query(source: str, keys: list[str], order: str = "", raw: str = "service_requests") -> str:
    extra, body = _summary(source, keys)
    return _with(body + order, extra, raw)


STAGED_LAYER = _with("SELECT * FROM staged")

FLAGGED_LAYER = _with("SELECT * FROM flagged")

CLEAN_FACT = _with("SELECT * FROM fact")

QUALITY_SUMMARY = _summary_query("flagged", [], " ORDER BY affected_rows DESC NULLS FIRST, dq_issue")

QUALITY_SUMMARY_BY_PERCENT = _summary_query("flagged", [], " ORDER BY pct_affected DESC NULLS FIRST, dq_issue")

CLOSED_SCOPE_SUMMARY = _summary_query("(SELECT * FROM flagged WHERE status = 'CLOSED')", [])

QUALITY_SUMMARY_BY_AGENCY = _summary_query("flagged", ["agency_code"])

QUALITY_SUMMARY_BY_CHANNEL = _summary_query("flagged", ["channel"])

QUALITY_SUMMARY_BY_MONTH = _summary_query(
    "(SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS created_month FROM flagged)", ["created_month"])

WEEKLY_FLAG_RATES = _summary_query(
    "(SELECT *, CAST(date_trunc('week', created_at) AS DATE) AS week_start FROM flagged)", ["week_start"])

FLAG_TOTALS = _with(
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    + ", ".join(f"CAST(sum(CAST({f} AS INTEGER)) AS BIGINT) AS {s}" for f, _, s in RULE_LABELS)
    + " FROM flagged")

FLAG_PAIR_COUNTS = _with("\n  UNION ALL ".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, "
    f"CAST(count(*) FILTER ({a} AND {b}) AS BIGINT) AS both_rows, "
    f"CAST(count(*) FILTER ({a} AND NOT {b}) AS BIGINT) AS a_only_rows, "
    f"CAST(count(*) FILTER (NOT {a} AND {b}) AS BIGINT) AS b_only_rows, "
    f"CAST(count(*) FILTER (NOT {a} AND NOT {b}) AS BIGINT) AS neither_rows FROM flagged"
    for i, (a, _, _) in enumerate(RULE_LABELS) for (b, _, _) in RULE_LABELS[i + 1:]))

_FLAG_COUNTS = ", ".join(f"CAST(count(*) FILTER ({f}) AS BIGINT) AS {s}" for f, _, s in RULE_LABELS)

QUALITY_ROLLUP = _with(
    "SELECT CASE WHEN grouping(agency_code, complaint_type) = 0 THEN 'detail' "
    "WHEN grouping(agency_code, complaint_type) = 1 THEN 'agency' ELSE 'total' END AS level, "
    f"agency_code, complaint_type, CAST(count(*) AS BIGINT) AS total_rows, {_FLAG_COUNTS} "
    "FROM flagged GROUP BY ROLLUP (agency_code, complaint_type)")

FACT_RECONCILIATION = _with(
    "SELECT agency_code, CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (is_timeline_inverted OR is_response_time_outlier OR is_geocoding_failed) AS BIGINT) "
    "AS blocked_rows, "
    "CAST(count(*) FILTER (NOT (is_timeline_inverted OR is_response_time_outlier OR is_geocoding_failed)) AS BIGINT) "
    "AS fact_rows FROM flagged GROUP BY agency_code")

NAME_VARIANTS = _with(
    "SELECT agency_code, agency_name, name_occurrences, "
    "CAST(row_number() OVER (PARTITION BY agency_code ORDER BY name_occurrences DESC, agency_name ASC NULLS LAST) "
    "AS BIGINT) AS name_rank, "
    "CAST(count(*) OVER (PARTITION BY agency_code) AS BIGINT) AS distinct_name_variants "
    "FROM (SELECT agency_code, agency_name, CAST(count(*) AS BIGINT) AS name_occurrences FROM staged "
    "WHERE agency_code IS NOT NULL GROUP BY agency_code, agency_name)")

AGENCY_DIMENSION = (
    "SELECT agency_code, agency_name AS canonical_name, name_occurrences, distinct_name_variants, "
    "distinct_name_variants > 1 AS has_name_inconsistency FROM (" + NAME_VARIANTS + ") WHERE name_rank = 1")

NAME_VARIANTS_BY_YEAR = _with(
    "SELECT agency_code, CAST(year(created_at) AS INTEGER) AS created_year, agency_name, "
    "CAST(count(*) AS BIGINT) AS rows FROM staged WHERE agency_code IS NOT NULL "
    "GROUP BY agency_code, year(created_at), agency_name")

DUPLICATE_KEYS = _with(
    "SELECT unique_key, CAST(count(*) AS BIGINT) AS cnt FROM staged WHERE unique_key IS NOT NULL "
    "GROUP BY unique_key HAVING count(*) > 1")

LEAKED_DIRTY_ROWS = _with(
    "SELECT f.unique_key FROM fact f JOIN flagged d ON f.unique_key = d.unique_key "
    "WHERE d.is_timeline_inverted OR d.is_geocoding_failed OR d.is_response_time_outlier")

FACT_WITH_FLAGS = _with(
    "SELECT f.*, d.is_timeline_inverted, d.is_response_time_outlier, d.is_geocoding_failed, "
    "d.is_borough_unknown, d.is_missing_resolution, d.is_address_missing "
    "FROM fact f LEFT JOIN flagged d ON f.unique_key = d.unique_key")

_RAW_COLS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "street_name", "city", "status", "due_date",
    "resolution_description", "resolution_action_updated_date", "community_board", "bbl", "borough",
    "x_coordinate_state_plane", "y_coordinate_state_plane", "open_data_channel_type", "park_facility_name",
    "park_borough", "latitude", "longitude", "location",
]
_ALL_RAW = ", ".join(_RAW_COLS) + ", CAST(_loaded_at AS TIMESTAMP) AS _loaded_at"

EXACT_DUPLICATE_ROWS = (
    f"SELECT {_ALL_RAW}, CAST(count(*) AS BIGINT) AS copies FROM service_requests "
    f"GROUP BY ALL HAVING count(*) > 1")

CONFLICTING_KEY_VERSIONS = (
    "SELECT unique_key, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows, "
    "min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM ("
    f"SELECT {_ALL_RAW}, count(*) AS n FROM service_requests WHERE unique_key IS NOT NULL GROUP BY ALL) "
    "GROUP BY unique_key HAVING count(*) >= 2")

RAW_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER ({c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER ({c} = '') AS BIGINT) AS empty_rows, "
    f"CAST(count(*) FILTER ({c} <> '' AND trim({c}, ' ') = '') AS BIGINT) AS blank_rows, "
    f"CAST(count(*) FILTER ({c} <> '' AND trim({c}, ' ') <> '' AND ({c} LIKE ' %' OR {c} LIKE '% ')) AS BIGINT) "
    f"AS padded_rows, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM service_requests"
    for c in _RAW_COLS)

RAW_VALUE_VARIANTS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, "
    + (f"coalesce(upper(trim({c}, ' ')), 'UNSPECIFIED')" if c == "borough" else f"upper(trim({c}, ' '))")
    + f" AS normalized_value, CAST(count(*) AS BIGINT) AS rows FROM service_requests GROUP BY {c}"
    for c in ["agency", "status", "borough", "open_data_channel_type"])

LOAD_BATCH_AUDIT = (
    "WITH loads AS (SELECT CAST(_loaded_at AS TIMESTAMP) AS l, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (unique_key IS NULL) AS BIGINT) AS null_keys FROM service_requests GROUP BY 1), "
    f"distinct_rows AS (SELECT _loaded_at AS l, count(*) AS d FROM (SELECT DISTINCT {_ALL_RAW} "
    "FROM service_requests) GROUP BY 1), "
    "key_loads AS (SELECT DISTINCT unique_key, CAST(_loaded_at AS TIMESTAMP) AS l FROM service_requests "
    "WHERE unique_key IS NOT NULL), "
    "firsts AS (SELECT unique_key, min(l) AS f FROM key_loads GROUP BY 1), "
    "keys AS (SELECT k.l, count(*) AS distinct_keys, count(*) FILTER (k.l > f.f) AS repeated_keys "
    "FROM key_loads k JOIN firsts f USING (unique_key) GROUP BY 1) "
    "SELECT loads.l AS _loaded_at, rows, null_keys, CAST(coalesce(distinct_keys, 0) AS BIGINT) AS distinct_keys, "
    "CAST(rows - d AS BIGINT) AS duplicate_rows, CAST(coalesce(repeated_keys, 0) AS BIGINT) AS repeated_keys, "
    "CAST(coalesce(distinct_keys, 0) - coalesce(repeated_keys, 0) AS BIGINT) AS new_keys "
    "FROM loads JOIN distinct_rows USING (l) LEFT JOIN keys USING (l)")

_DEC = r"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST({c} AS DECIMAL(38, 18)) END"

COORDINATE_FAILURE_REASONS = (
    "SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM ("
    "SELECT CASE WHEN latitude IS NULL OR latitude = '' OR longitude IS NULL OR longitude = '' THEN 'missing' "
    "WHEN lat IS NULL OR lon IS NULL THEN 'unparseable' WHEN lat = 0 OR lon = 0 THEN 'zero' "
    "ELSE 'outside_box' END AS reason FROM ("
    f"SELECT latitude, longitude, {_DEC.format(c='latitude')} AS lat, {_DEC.format(c='longitude')} AS lon "
    "FROM service_requests) WHERE NOT COALESCE(lat BETWEEN 40.4 AND 40.95 AND lon BETWEEN -74.26 AND -73.70 "
    "AND lat <> 0 AND lon <> 0, false)) GROUP BY reason")

DURATION_ANOMALIES = _with(
    "SELECT complaint_type, "
    "CAST(count(*) FILTER (d >= -3600000000 AND d < 0) AS BIGINT) AS inverted_within_hour, "
    "CAST(count(*) FILTER (d < -3600000000) AS BIGINT) AS inverted_longer, "
    "CAST(count(*) FILTER (d >= 0 AND d < 60000000) AS BIGINT) AS sub_minute, "
    "CAST(count(*) FILTER (d > 1825 * 86400000000) AS BIGINT) AS over_5_years, "
    "max(response_time_hours) AS max_hours "
    "FROM (SELECT *, epoch_us(closed_at) - epoch_us(created_at) AS d FROM flagged) GROUP BY complaint_type")

_DOCUMENTED = ("(SELECT * FROM flagged WHERE response_time_hours IS NOT NULL AND NOT is_timeline_inverted "
               "AND NOT is_response_time_outlier AND NOT is_geocoding_failed AND NOT is_missing_resolution)")

RESPONSE_TIME_STATS = _with(
    "SELECT agency_code, CAST(count(*) AS BIGINT) AS requests, avg(response_time_hours) AS mean_hours, "
    "min(response_time_hours) AS min_hours, max(response_time_hours) AS max_hours, "
    "max(response_time_hours) FILTER (rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours FROM ("
    "SELECT *, row_number() OVER (PARTITION BY agency_code ORDER BY response_time_hours) AS rn, "
    f"count(*) OVER (PARTITION BY agency_code) AS n FROM {_DOCUMENTED}) GROUP BY agency_code")

MONTHLY_MEDIAN_CHANGE = _with(
    "SELECT agency_code, month, requests, median_hours, "
    "lag(median_hours) OVER (PARTITION BY agency_code ORDER BY month) AS prev_median_hours, "
    "median_hours - lag(median_hours) OVER (PARTITION BY agency_code ORDER BY month) AS change_hours FROM ("
    "SELECT agency_code, month, CAST(count(*) AS BIGINT) AS requests, "
    "max(response_time_hours) FILTER (rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours FROM ("
    "SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month, "
    "row_number() OVER (PARTITION BY agency_code, date_trunc('month', created_at) ORDER BY response_time_hours) AS rn, "
    "count(*) OVER (PARTITION BY agency_code, date_trunc('month', created_at)) AS n "
    f"FROM {_DOCUMENTED}) GROUP BY agency_code, month)")

RESPONSE_TIME_HISTOGRAM = _with(
    "SELECT b.lower_hours, CAST(count(f.bucket) AS BIGINT) AS rows "
    "FROM (VALUES (0.0), (1.0), (4.0), (24.0), (168.0), (720.0), (8760.0)) b(lower_hours) LEFT JOIN ("
    "SELECT CASE WHEN h >= 8760 THEN 8760.0 WHEN h >= 720 THEN 720.0 WHEN h >= 168 THEN 168.0 "
    "WHEN h >= 24 THEN 24.0 WHEN h >= 4 THEN 4.0 WHEN h >= 1 THEN 1.0 ELSE 0.0 END AS bucket "
    "FROM (SELECT response_time_hours AS h FROM fact) WHERE h IS NOT NULL AND h >= 0 AND h <= 43800) f "
    "ON f.bucket = b.lower_hours GROUP BY b.lower_hours")

OPEN_BACKLOG = _with(
    "SELECT agency_code, status, CAST(count(*) AS BIGINT) AS open_rows, min(created_at) AS oldest_created_at, "
    "CAST(count(*) FILTER (epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(created_at) > 30 * 86400000000) "
    "AS BIGINT) AS over_30_days FROM staged WHERE closed_at IS NULL GROUP BY agency_code, status")

DUE_DATE_COMPLIANCE = _with(
    "SELECT agency_code, with_due_date, on_time, with_due_date - on_time AS late, "
    f"{_pct('on_time', 'with_due_date')} AS pct_on_time FROM ("
    "SELECT agency_code, CAST(count(*) AS BIGINT) AS with_due_date, "
    "CAST(count(*) FILTER (closed_at <= due_at) AS BIGINT) AS on_time FROM fact "
    "WHERE closed_at IS NOT NULL AND due_at IS NOT NULL GROUP BY agency_code)")

REQUESTS_BY_DAY_AND_BOROUGH = _with(
    "SELECT CAST(created_at AS DATE) AS created_day, borough, CAST(count(*) AS BIGINT) AS requests, "
    "CAST(count(closed_at) AS BIGINT) AS closed FROM staged GROUP BY 1, 2")

GEOCODING_FAILURES_BY_ZIP = _with(
    "SELECT incident_zip, failed_rows, total_rows, rank FROM ("
    "SELECT *, CAST(row_number() OVER (ORDER BY failed_rows DESC, incident_zip ASC NULLS LAST) AS BIGINT) AS rank "
    "FROM (SELECT incident_zip, CAST(count(*) FILTER (is_geocoding_failed) AS BIGINT) AS failed_rows, "
    "CAST(count(*) AS BIGINT) AS total_rows FROM flagged GROUP BY incident_zip)) WHERE rank <= 20")

TOP_TYPES_MISSING_RESOLUTION = _with(
    "SELECT complaint_type, closed_rows, missing_rows, pct_missing, rank FROM ("
    "SELECT *, " + _pct("missing_rows", "closed_rows") + " AS pct_missing, "
    "CAST(row_number() OVER (ORDER BY missing_rows DESC, complaint_type ASC NULLS LAST) AS BIGINT) AS rank "
    "FROM (SELECT complaint_type, CAST(count(*) FILTER (status = 'CLOSED') AS BIGINT) AS closed_rows, "
    "CAST(count(*) FILTER (is_missing_resolution) AS BIGINT) AS missing_rows FROM flagged "
    "GROUP BY complaint_type)) WHERE rank <= 10")

_BOROUGH_NAMES = "('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')"

RECOVER_BOROUGH = _with(
    "SELECT borough, board_borough, CASE WHEN borough IN " + _BOROUGH_NAMES
    + " THEN borough ELSE board_borough END AS resolved_borough, CAST(count(*) AS BIGINT) AS rows FROM ("
    "SELECT borough, CASE WHEN nb IN " + _BOROUGH_NAMES + " THEN nb END AS board_borough FROM ("
    "SELECT borough, upper(trim(CASE WHEN strpos(cb, ' ') > 0 THEN substr(cb, strpos(cb, ' ') + 1) END, ' ')) AS nb "
    "FROM (SELECT borough, upper(trim(community_board, ' ')) AS cb FROM staged))) GROUP BY 1, 2")

ZIP_FORMAT_PROFILE = _with(
    "SELECT borough, zip_class, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT CASE WHEN zip_class IN ('zip5', 'zip9') THEN substr(incident_zip, 1, 5) END) AS BIGINT) "
    "AS distinct_zip5 FROM (SELECT borough, incident_zip, CASE WHEN incident_zip IS NULL THEN 'null' "
    "WHEN incident_zip = '' THEN 'blank' WHEN incident_zip = '00000' THEN 'zeros' "
    "WHEN regexp_full_match(incident_zip, '[0-9]{5}') THEN 'zip5' "
    "WHEN regexp_full_match(incident_zip, '[0-9]{5}-[0-9]{4}') THEN 'zip9' ELSE 'other' END AS zip_class "
    "FROM staged) GROUP BY 1, 2")

GRID_DENSITY = _with(
    "SELECT CAST(floor(latitude * 100) / 100 AS DECIMAL(6, 2)) AS cell_lat, "
    "CAST(floor(longitude * 100) / 100 AS DECIMAL(6, 2)) AS cell_lon, complaint_type, "
    "CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT unique_key) AS BIGINT) AS distinct_keys "
    "FROM fact GROUP BY 1, 2, 3")

UNPARSEABLE_TIMESTAMPS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM service_requests "
    f"WHERE {c} IS NOT NULL AND {c} <> '' AND (NOT regexp_full_match({c}, "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')"
    f" OR TRY_CAST(replace({c}, 'Z', '+00:00') AS TIMESTAMPTZ) IS NULL) GROUP BY {c}"
    for c in ["created_date", "closed_date", "due_date", "resolution_action_updated_date"])

RUN_DELIVERY_SUMMARY = (
    "SELECT run_id, CAST(count(DISTINCT page_offset) AS BIGINT) AS pages, CAST(count(*) AS BIGINT) AS deliveries, "
    "CAST(count(DISTINCT json_extract_string(payload, '$.unique_key')) AS BIGINT) AS distinct_keys, "
    "CAST(count(*) - count(DISTINCT payload) AS BIGINT) AS repeated_deliveries, "
    "CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at, CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at "
    "FROM api_records GROUP BY run_id")

NEW_VS_UPDATED_KEYS = (
    "SELECT run_id, CAST(count(*) AS BIGINT) AS delivered_keys, CAST(count(s.k) AS BIGINT) AS existing_keys, "
    "CAST(count(*) - count(s.k) AS BIGINT) AS new_keys FROM ("
    "SELECT DISTINCT run_id, json_extract_string(payload, '$.unique_key') AS k FROM api_records) d "
    "LEFT JOIN (SELECT DISTINCT unique_key AS k FROM service_requests) s USING (k) "
    "WHERE d.k IS NOT NULL AND d.k <> '' GROUP BY run_id")

PAYLOAD_FIELD_PROFILE = (
    "SELECT field, json_type, CAST(count(*) AS BIGINT) AS deliveries FROM ("
    "SELECT k AS field, CASE json_type(payload, '$.\"' || k || '\"') WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' "
    "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
    "ELSE lower(json_type(payload, '$.\"' || k || '\"')) END AS json_type "
    "FROM (SELECT payload, unnest(json_keys(payload)) AS k FROM api_records "
    "WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')) GROUP BY 1, 2")

CAPPED_PAGE_COUNTS = (
    "WITH pages AS (SELECT run_id, page_offset, count(*) AS n, "
    "row_number() OVER (PARTITION BY run_id ORDER BY page_offset) AS i FROM api_records GROUP BY 1, 2), "
    "marked AS (SELECT *, "
    "coalesce(sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before, "
    "coalesce(sum(CASE WHEN n < 50000 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS short_before, max(CASE WHEN page_offset <> (i - 1) * 50000 THEN 1 ELSE 0 END) "
    "OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap "
    "FROM pages WINDOW w AS (PARTITION BY run_id ORDER BY page_offset)) "
    "SELECT run_id, CAST(count(*) FILTER (before < 500000 AND short_before = 0 AND gap = 0) AS BIGINT) "
    "AS pages_loaded, "
    "CAST(coalesce(sum(n) FILTER (before < 500000 AND short_before = 0 AND gap = 0), 0) AS BIGINT) AS rows_loaded "
    "FROM marked GROUP BY run_id")

QUALITY_SUMMARY_BY_LOAD = _summary_query("flagged", ["_loaded_at"])

AGENCY_BOROUGH_MATRIX = _with(
    "SELECT agency_code, borough, rows, agency_rows, " + _pct("unknown_rows", "agency_rows")
    + " AS pct_unknown_borough FROM (SELECT *, CAST(sum(rows) OVER (PARTITION BY agency_code) AS BIGINT) "
    "AS agency_rows, sum(CASE WHEN borough IN " + _BOROUGH_NAMES + " THEN 0 ELSE rows END) "
    "OVER (PARTITION BY agency_code) AS unknown_rows FROM (SELECT agency_code, borough, "
    "CAST(count(*) AS BIGINT) AS rows FROM staged GROUP BY 1, 2))")

# Feed deliveries landed as raw text rows, with the load time the packaged jobs stamp.
_FEED_FIELDS = _RAW_COLS
LANDED_DELIVERIES = (
    "SELECT " + ", ".join(f"CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' "
                          f"THEN json_extract_string(payload, '$.\"{c}\"') END AS {c}" for c in _FEED_FIELDS)
    + ", TIMESTAMP '2025-08-01 00:00:00' AS _loaded_at FROM api_records")

_LANDED = f"({LANDED_DELIVERIES})"

FEED_QUALITY_SUMMARY = _summary_query("flagged", [], " ORDER BY affected_rows DESC NULLS FIRST, dq_issue", _LANDED)

FEED_HOURLY_DISTINCT_REQUESTS = _with(
    "SELECT agency_code, date_trunc('hour', created_at) AS created_hour, "
    "CAST(count(DISTINCT unique_key) AS BIGINT) AS requests FROM staged GROUP BY 1, 2", source=_LANDED)

DISTINCT_PAYLOADS = (
    "SELECT min(delivery_id) AS delivery_id, CAST(arg_min(fetched_at, delivery_id) AS TIMESTAMP) AS fetched_at, "
    "payload, CAST(count(*) AS BIGINT) AS copies FROM api_records GROUP BY payload")

FACT_WITH_CANONICAL_NAME = _with(
    "SELECT f.*, d.canonical_name AS canonical_agency_name FROM fact f LEFT JOIN ("
    "SELECT agency_code, agency_name AS canonical_name FROM (SELECT agency_code, agency_name, "
    "row_number() OVER (PARTITION BY agency_code ORDER BY n DESC, agency_name ASC NULLS LAST) AS r "
    "FROM (SELECT agency_code, agency_name, count(*) AS n FROM staged WHERE agency_code IS NOT NULL "
    "GROUP BY 1, 2)) WHERE r = 1) d ON f.agency_code = d.agency_code")

ACCEPTED_VALUE_VIOLATIONS = _with(
    "SELECT c.check_id, v.value, CAST(sum(v.n) AS BIGINT) AS rows FROM check_rules c JOIN ("
    "SELECT 'status' AS column_name, status AS value, count(*) AS n FROM staged GROUP BY 2 UNION ALL "
    "SELECT 'borough', borough, count(*) FROM staged GROUP BY 2) v ON v.column_name = c.column_name "
    "WHERE c.kind = 'accepted_values' AND c.relation = 'staged' AND c.where_sql IS NULL AND v.value IS NOT NULL "
    "AND NOT list_contains(c.accepted, v.value) GROUP BY 1, 2")

FACT_BY_MONTH = _with("SELECT *, strftime(created_at, '%Y-%m') AS created_month FROM fact")

_TEXT_ONLY = ", ".join(f"'{c}'" for c in _RAW_COLS if c != "location")
_ALL_NAMES = ", ".join(f"'{c}'" for c in _RAW_COLS)

PAYLOAD_PROBLEMS = (
    "WITH objects AS (SELECT delivery_id, payload FROM api_records "
    "WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'), "
    "fields AS (SELECT delivery_id, k, json_type(payload, '$.\"' || k || '\"') AS t FROM "
    "(SELECT delivery_id, payload, unnest(json_keys(payload)) AS k FROM objects)) "
    "SELECT delivery_id, 'not_object' AS problem, CAST(NULL AS VARCHAR) AS field FROM api_records "
    "WHERE NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' "
    "UNION ALL SELECT delivery_id, 'missing_key', NULL FROM objects "
    "WHERE json_type(payload, '$.unique_key') IS DISTINCT FROM 'VARCHAR' "
    "OR json_extract_string(payload, '$.unique_key') = '' "
    f"UNION ALL SELECT delivery_id, 'non_text_field', k FROM fields WHERE k IN ({_TEXT_ONLY}) "
    "AND t NOT IN ('VARCHAR', 'NULL') "
    f"UNION ALL SELECT delivery_id, 'extra_field', k FROM fields WHERE k NOT IN ({_ALL_NAMES})")
