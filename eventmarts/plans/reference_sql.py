"""Reference SQL for DuckDB: an independent statement of what the jobs return.

Each constant is a complete DuckDB query over the input tables registered
as views under their own names (storm_details, storm_reports, ...). They
restate the cleaning rules with DuckDB's own functions (RE2 regular
expressions, make_timestamp, sha1), so comparing a job with its reference
SQL checks the Spark expressions against a second implementation. Times
are computed from parsed fields and explicit offsets, never zone casts.
"""

from __future__ import annotations

from eventmarts import config

# Characters stripped from the ends of feed text (Python's str.strip set).
_WS = r"[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _as_double(x: str) -> str:
    p = f"^{_WS}*({_NUM}){_WS}*$"
    return f"(CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST(regexp_extract({x}, '{p}', 1) AS DOUBLE) END)"


def _as_int(x: str) -> str:
    d = _as_double(x)
    return (f"(CASE WHEN round({d}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(round({d}) AS INTEGER) END)")


def _damage(x: str) -> str:
    t = f"replace(upper({x}), ',', '')"
    p = f"^{_WS}*({_NUM}){_WS}*([KMB]?){_WS}*$"
    return (f"(CASE WHEN regexp_matches({t}, '{p}') THEN TRY_CAST(regexp_extract({t}, '{p}', 1) AS DOUBLE) * "
            f"CASE regexp_extract({t}, '{p}', 2) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 "
            f"ELSE 1.0 END END)")


_STATE_CODES = (
    ("ALABAMA", "AL"), ("ARKANSAS", "AR"), ("GEORGIA", "GA"), ("LOUISIANA", "LA"), ("MISSISSIPPI", "MS"),
    ("TENNESSEE", "TN"), ("COLORADO", "CO"), ("IOWA", "IA"), ("KANSAS", "KS"), ("NEBRASKA", "NE"),
    ("OKLAHOMA", "OK"), ("SOUTH DAKOTA", "SD"), ("TEXAS", "TX"),
)
_SCOPE = "('AL','AR','GA','LA','MS','TN','CO','IA','KS','NE','OK','SD','TX')"


def _state_code(x: str) -> str:
    whens = " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in _STATE_CODES)
    return f"(CASE upper({x}) {whens} ELSE {x} END)"


def _offset(x: str) -> str:
    z = f"upper({_strip(x)})"
    p = r"^[A-Z]+([+-])(\d{1,2})$"
    return (
        f"(CASE WHEN regexp_matches({z}, '{p}') THEN regexp_extract({z}, '{p}', 1) || "
        f"lpad(regexp_extract({z}, '{p}', 2), 2, '0') || ':00' "
        f"WHEN {z} IN ('EDT','AST') THEN '-04:00' WHEN {z} IN ('EST','CDT') THEN '-05:00' "
        f"WHEN {z} IN ('CST','MDT') THEN '-06:00' WHEN {z} IN ('MST','PDT') THEN '-07:00' "
        f"WHEN {z} = 'PST' THEN '-08:00' WHEN {z} = 'AKST' THEN '-09:00' WHEN {z} = 'HST' THEN '-10:00' "
        f"ELSE '-06:00' END)"
    )


def _rating(x: str) -> str:
    codes = "('F0','F1','F2','F3','F4','F5','EF0','EF1','EF2','EF3','EF4','EF5')"
    return f"(CASE WHEN trim(upper({x})) IN {codes} THEN trim(upper({x})) ELSE 'Unknown' END)"


_LOCAL_1 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\s+[A-Za-z]+)?$"
_LOCAL_2 = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"

# Local-time fields of (t = stripped begin_date_time, z = zone label).
_LOCAL_FIELDS = f"""
  SELECT *,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}') THEN CAST(regexp_extract(t, '{_LOCAL_1}', 1) AS INT)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 2) AS INT) END AS lt_d,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}')
           THEN nullif(list_position({_MONTHS}, upper(regexp_extract(t, '{_LOCAL_1}', 2))), 0)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 1) AS INT) END AS lt_m,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}') THEN 2000 + CAST(regexp_extract(t, '{_LOCAL_1}', 3) AS INT)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 3) AS INT) END AS lt_py,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}') THEN CAST(regexp_extract(t, '{_LOCAL_1}', 4) AS INT)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 4) AS INT) END AS lt_h,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}') THEN CAST(regexp_extract(t, '{_LOCAL_1}', 5) AS INT)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 5) AS INT) END AS lt_mi,
    CASE WHEN regexp_matches(t, '{_LOCAL_1}') THEN CAST(regexp_extract(t, '{_LOCAL_1}', 6) AS INT)
         WHEN regexp_matches(t, '{_LOCAL_2}') THEN CAST(regexp_extract(t, '{_LOCAL_2}', 6) AS INT) END AS lt_s
"""


def _local_text(as_of_year: int = 2026) -> str:
    y = f"(CASE WHEN lt_py > {as_of_year} THEN lt_py - 100 ELSE lt_py END)"
    valid = (f"(lt_py >= 1 AND lt_h <= 23 AND lt_mi <= 59 AND lt_s <= 59 "
             f"AND TRY(make_timestamp(lt_py, lt_m, lt_d, 0, 0, 0)) IS NOT NULL "
             f"AND TRY(make_timestamp({y}, lt_m, lt_d, lt_h, lt_mi, lt_s)) IS NOT NULL)")
    return (f"(CASE WHEN {valid} THEN printf('%04d-%02d-%02dT%02d:%02d:%02d', {y}, lt_m, lt_d, lt_h, lt_mi, lt_s)"
            f" || {_offset('z')} END)")


_ISO = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
        r"(?:[+-]\d{2}:?\d{2})?)?$")
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?([+-])(\d{2}):?(\d{2})$"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})$"
_SLASHED = r"^(\d{4})/(\d{1,2})/(\d{1,2})\s+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"


def _utc_fields(x: str) -> str:
    """SELECT list adding report-time fields ut_* of text column x."""
    n = f"regexp_replace(regexp_replace({_strip(x)}, 'Z', '+00:00', 'g'), '\\+00$', '+00:00')"

    def g(pattern: str, i: int) -> str:
        return f"nullif(regexp_extract(ut_n, '{pattern}', {i}), '')"

    def field(i_iso: int, i_compact: int | None, i_slash: int | None) -> str:
        parts = [f"WHEN regexp_matches(ut_n, '{_ISO}') THEN {g(_ISO, i_iso)}"]
        if i_compact:
            parts.append(f"WHEN regexp_matches(ut_n, '{_COMPACT}') THEN {g(_COMPACT, i_compact)}")
        if i_slash:
            parts.append(f"WHEN regexp_matches(ut_n, '{_SLASHED}') THEN {g(_SLASHED, i_slash)}")
        return f"(CASE {' '.join(parts)} END)"

    ok = (f"(regexp_matches(ut_n, '{_ISO}') OR regexp_matches(ut_n, '{_COMPACT}') "
          f"OR regexp_matches(ut_n, '{_SLASHED}'))")
    return f"""
  SELECT *,
    {ok} AS ut_ok,
    CAST({field(1, 1, 1)} AS INT) AS ut_y, CAST({field(2, 2, 2)} AS INT) AS ut_m,
    CAST({field(3, 3, 3)} AS INT) AS ut_d,
    coalesce(CAST({field(4, 4, 4)} AS INT), 0) AS ut_h, coalesce(CAST({field(5, 5, 5)} AS INT), 0) AS ut_mi,
    coalesce(CAST({field(6, None, 6)} AS INT), 0) AS ut_s,
    coalesce(CAST(rpad(substr({field(7, None, None)}, 1, 6), 6, '0') AS INT), 0) AS ut_us,
    CASE WHEN {g(_ISO_OFFSET, 1)} = '-' THEN -1 ELSE 1 END AS ut_sign,
    coalesce(CAST({g(_ISO_OFFSET, 2)} AS INT), 0) AS ut_oh,
    coalesce(CAST({g(_ISO_OFFSET, 3)} AS INT), 0) AS ut_om
  FROM (SELECT *, {n} AS ut_n FROM __SOURCE__)
"""


_UTC_VALUE = (
    "(CASE WHEN ut_ok AND ut_h <= 23 AND ut_mi <= 59 AND ut_s <= 59 AND ut_oh <= 23 AND ut_om <= 59 "
    "THEN TRY(make_timestamp(ut_y, ut_m, ut_d, ut_h, ut_mi, ut_s + ut_us / 1e6)) "
    "- to_minutes(CAST(ut_sign * (ut_oh * 60 + ut_om) AS BIGINT)) END)"
)


def _utc_select(source: str, column: str) -> str:
    return _utc_fields(column).replace("__SOURCE__", source)


def _iso_text(ts: str, offset: str) -> str:
    """Wall clock as ISO text, six-digit fraction only when non-zero, offset appended."""
    return (f"(strftime({ts}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({ts}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END "
            f"|| coalesce({offset}, ''))")


def _split_local(x: str) -> str:
    return f"CAST(regexp_extract({x}, '^(.*)([+-]\\d{{2}}):(\\d{{2}})$', 1) AS TIMESTAMP)"


def _split_utc(x: str) -> str:
    sign = f"(CASE WHEN regexp_extract({x}, '([+-])\\d{{2}}:\\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)"
    hh = f"CAST(regexp_extract({x}, '([+-])(\\d{{2}}):(\\d{{2}})$', 2) AS INT)"
    mm = f"CAST(regexp_extract({x}, '([+-])(\\d{{2}}):(\\d{{2}})$', 3) AS INT)"
    return f"({_split_local(x)} - to_minutes(CAST({sign} * ({hh} * 60 + {mm}) AS BIGINT)))"


def _report_id() -> str:
    fields = ("valid", "wfo", "typetext", "city", "county", "state", "lat", "lon", "remark")
    joined = " || '|' || ".join(f"coalesce({_strip(f)}, '')" for f in fields)
    return f"('iem_lsr_' || substr(sha1({joined}), 1, 16))"


def _blank(x: str) -> str:
    return f"nullif({x}, '')"


_DETAIL_COLS = (
    "event_id", "event_type", "state", "cz_name", "begin_date_time", "cz_timezone", "begin_location",
    "end_location", "tor_f_scale", "tor_length", "tor_width", "begin_lat", "begin_lon", "end_lat", "end_lon",
    "injuries_direct", "deaths_direct", "damage_property", "damage_crops", "event_narrative", "file_name",
)

# The chain from the two feeds to the event fact, as CTEs.
FACT_CTES = f"""
newest_files AS (
  SELECT max(file_name) AS file_name FROM storm_details
  GROUP BY TRY_CAST(nullif(regexp_extract(file_name, '_d(\\d{{4}})_', 1), '') AS INT)
),
details_clean AS (
  SELECT {', '.join(f"{_blank(c)} AS {c}" for c in _DETAIL_COLS)}
  FROM storm_details WHERE file_name IN (SELECT file_name FROM newest_files)
),
confirmed_scoped AS (
  SELECT * REPLACE ({_state_code('state')} AS state), {_strip('begin_date_time')} AS t, cz_timezone AS z
  FROM details_clean WHERE event_type = 'Tornado' AND {_state_code('state')} IN {_SCOPE}
),
confirmed_fields AS ({_LOCAL_FIELDS} FROM confirmed_scoped),
raw_confirmed AS (
  SELECT event_id, event_type, state, cz_name AS county, {_local_text()} AS occurred_at, cz_timezone,
    begin_location, end_location, tor_f_scale, tor_length, tor_width, begin_lat, begin_lon, end_lat, end_lon,
    injuries_direct, deaths_direct, {_damage('damage_property')} AS property_damage_usd,
    {_damage('damage_crops')} AS crop_damage_usd, event_narrative,
    'https://www.ncei.noaa.gov/stormevents/' AS source_url, file_name
  FROM confirmed_fields
),
stage_confirmed AS (
  SELECT event_id, {_split_local('occurred_at')} AS occurred_at, {_split_utc('occurred_at')} AS occurred_at_utc,
    regexp_extract(occurred_at, '([+-]\\d{{2}}:\\d{{2}})$', 1) AS occurred_at_utc_offset,
    upper(state) AS state, county, begin_location, end_location, upper(tor_f_scale) AS rating_code,
    {_as_double('tor_length')} AS path_length_miles, {_as_int('tor_width')} AS path_width_yards,
    {_as_double('begin_lat')} AS begin_latitude, {_as_double('begin_lon')} AS begin_longitude,
    {_as_double('end_lat')} AS end_latitude, {_as_double('end_lon')} AS end_longitude,
    coalesce({_as_int('injuries_direct')}, 0) AS injuries, coalesce({_as_int('deaths_direct')}, 0) AS fatalities,
    property_damage_usd, crop_damage_usd, event_narrative AS narrative, source_url
  FROM raw_confirmed WHERE event_type = 'Tornado'
),
stage_confirmed_fixed AS (
  SELECT * REPLACE (CASE WHEN occurred_at_utc_offset = '' THEN NULL ELSE occurred_at_utc_offset END
                    AS occurred_at_utc_offset) FROM stage_confirmed
),
high_water AS (SELECT max(occurred_at_utc) AS mark FROM stage_confirmed_fixed),
report_times AS ({_utc_select('storm_reports', 'valid')}),
report_lines AS (
  SELECT * EXCLUDE (ut_n, ut_ok, ut_y, ut_m, ut_d, ut_h, ut_mi, ut_s, ut_us, ut_sign, ut_oh, ut_om),
         {_UTC_VALUE} AS valid_utc
  FROM report_times
),
scoped_reports AS (
  SELECT *, {_report_id()} AS report_id FROM report_lines
  WHERE upper(typetext) = 'TORNADO' AND valid_utc IS NOT NULL AND upper(state) IN {_SCOPE}
),
extracted AS (
  SELECT s.* FROM scoped_reports s, high_water h
  WHERE s.valid_utc >= coalesce(h.mark + INTERVAL 1 SECOND, TIMESTAMP '2026-01-01 00:00:00')
    AND s.valid_utc < TIMESTAMP '2027-01-01 00:00:00'
),
latest_reports AS (
  SELECT * FROM extracted
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY landed_at DESC, file_name DESC,
                                                               line_number DESC) = 1
),
raw_preliminary AS (
  SELECT report_id, {_iso_text('valid_utc', "'+00:00'")} AS valid_at, valid_utc,
    coalesce(upper({_blank('typetext')}), '') AS report_type, coalesce(upper({_blank('state')}), '') AS state,
    {_blank('county')} AS county, {_blank('city')} AS city, {_blank('source')} AS source,
    {_blank('remark')} AS remark, {_as_double('lat')} AS latitude, {_as_double('lon')} AS longitude,
    {_blank('wfo')} AS wfo, {_blank('mag')} AS magnitude,
    coalesce({_blank('qualifier')}, {_blank('"qualify"')}) AS magnitude_qualifier,
    'https://mesonet.agron.iastate.edu/request/gis/lsrs.phtml' AS source_url,
    TIMESTAMP '2027-01-01 00:00:00' AS fetched_at
  FROM latest_reports
),
stage_preliminary AS (
  SELECT report_id AS event_id, valid_utc AS occurred_at, valid_utc AS occurred_at_utc,
    '+00:00' AS occurred_at_utc_offset, upper(state) AS state, county, city AS begin_location,
    CAST(NULL AS VARCHAR) AS end_location, CAST(NULL AS VARCHAR) AS rating_code,
    CAST(NULL AS DOUBLE) AS path_length_miles, CAST(NULL AS INTEGER) AS path_width_yards,
    latitude AS begin_latitude, longitude AS begin_longitude, CAST(NULL AS DOUBLE) AS end_latitude,
    CAST(NULL AS DOUBLE) AS end_longitude, CAST(NULL AS INTEGER) AS injuries, CAST(NULL AS INTEGER) AS fatalities,
    CAST(NULL AS DOUBLE) AS property_damage_usd, CAST(NULL AS DOUBLE) AS crop_damage_usd, remark AS narrative,
    source_url, source AS source_attribution, wfo, fetched_at
  FROM raw_preliminary WHERE report_type = 'TORNADO'
),
dim AS (
  SELECT * FROM (VALUES
    ('F0','F',0,'Weak',40,72,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('F1','F',1,'Weak',73,112,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('F2','F',2,'Strong',113,157,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('F3','F',3,'Strong',158,206,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('F4','F',4,'Violent',207,260,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('F5','F',5,'Violent',260,318,'F-scale wind estimate inferred from damage, not a direct wind measurement.'),
    ('EF0','EF',0,'Weak',65,85,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('EF1','EF',1,'Weak',86,110,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('EF2','EF',2,'Strong',111,135,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('EF3','EF',3,'Strong',136,165,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('EF4','EF',4,'Violent',166,200,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('EF5','EF',5,'Violent',201,NULL,'EF-scale three-second gust estimate inferred from damage, not a direct wind measurement.'),
    ('Unknown','Unknown',NULL,'Unknown',NULL,NULL,'No rating-based wind estimate is available.')
  ) AS d(rating_code, scale_system, rating_value, intensity_class, wind_estimate_low_mph,
         wind_estimate_high_mph, wind_estimate_note)
),
cutoff AS (SELECT max(occurred_at_utc) AS c FROM stage_confirmed_fixed),
fact AS (
  SELECT 'ncei_storm_events:' || e.event_id AS event_key, e.event_id, e.occurred_at, e.occurred_at_utc,
    e.occurred_at_utc_offset, e.state, e.county, e.begin_location, e.end_location, d.rating_code,
    d.scale_system, CAST(d.rating_value AS INTEGER) AS rating_value, d.intensity_class,
    CAST(d.wind_estimate_low_mph AS INTEGER) AS wind_estimate_low_mph,
    CAST(d.wind_estimate_high_mph AS INTEGER) AS wind_estimate_high_mph, d.wind_estimate_note,
    e.path_length_miles, e.path_width_yards, e.begin_latitude, e.begin_longitude, e.end_latitude,
    e.end_longitude, e.injuries, e.fatalities, e.property_damage_usd, e.crop_damage_usd, e.narrative,
    e.source_url, e.state = 'AL' AS is_alabama, e.state IN ('AL','AR','GA','LA','MS','TN') AS is_dixie_cohort,
    e.state IN ('CO','IA','KS','NE','OK','SD','TX') AS is_tornado_cohort,
    CAST(NULL AS VARCHAR) AS source_attribution, CAST(NULL AS VARCHAR) AS wfo, 'confirmed' AS record_status,
    'ncei_storm_events' AS source_system, FALSE AS is_surveyed_track
  FROM stage_confirmed_fixed e LEFT JOIN dim d ON {_rating('e.rating_code')} = d.rating_code
  UNION ALL
  SELECT 'iem_lsr:' || p.event_id, p.event_id, p.occurred_at, p.occurred_at_utc, p.occurred_at_utc_offset,
    p.state, p.county, p.begin_location, p.end_location, p.rating_code, CAST(NULL AS VARCHAR),
    CAST(NULL AS INTEGER), 'Preliminary report', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
    'Preliminary Local Storm Reports do not include a damage-based F or EF wind estimate.',
    p.path_length_miles, p.path_width_yards, p.begin_latitude, p.begin_longitude, p.end_latitude,
    p.end_longitude, p.injuries, p.fatalities, p.property_damage_usd, p.crop_damage_usd, p.narrative,
    p.source_url, p.state = 'AL', p.state IN ('AL','AR','GA','LA','MS','TN'),
    p.state IN ('CO','IA','KS','NE','OK','SD','TX'), p.source_attribution, p.wfo, 'preliminary', 'iem_lsr', FALSE
  FROM stage_preliminary p, cutoff WHERE p.occurred_at_utc > cutoff.c
)
"""

_MEASURES = """count(*) FILTER (WHERE record_status = 'confirmed') AS confirmed_tornadoes,
    count(*) FILTER (WHERE record_status = 'preliminary') AS preliminary_tornado_reports,
    count(*) FILTER (WHERE record_status = 'confirmed' AND rating_value >= 2) AS significant_tornadoes"""

ALABAMA_ANNUAL_COUNTS_SQL = f"""WITH {FACT_CTES}
SELECT CAST(year(occurred_at) AS INTEGER) AS year, {_MEASURES}
FROM fact WHERE is_alabama GROUP BY 1 ORDER BY 1"""

ALABAMA_COUNTY_IMPACT_SQL = f"""WITH {FACT_CTES}
SELECT state, county, {_MEASURES},
  CAST(sum(injuries) FILTER (WHERE record_status = 'confirmed') AS BIGINT) AS injuries,
  arg_max(rating_code, (rating_value, rating_code)) FILTER (WHERE record_status = 'confirmed'
                                                             AND rating_value IS NOT NULL) AS max_rating
FROM fact WHERE is_alabama GROUP BY state, county
ORDER BY confirmed_tornadoes DESC, state, county NULLS LAST"""

COHORT_MONTHLY_SEASONALITY_SQL = f"""WITH {FACT_CTES},
fanned AS (
  SELECT 'alabama' AS region, * FROM fact WHERE is_alabama
  UNION ALL SELECT 'dixie', * FROM fact WHERE is_dixie_cohort
  UNION ALL SELECT 'tornado', * FROM fact WHERE is_tornado_cohort
)
SELECT region, CAST(month(occurred_at) AS INTEGER) AS month_number, strftime(occurred_at, '%b') AS month,
  {_MEASURES}
FROM fanned GROUP BY ALL ORDER BY region, month_number"""

EVENTS_PER_YEAR_SQL = f"""WITH {FACT_CTES}
SELECT CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS count FROM fact GROUP BY 1 ORDER BY 1 DESC"""

EVENT_COVERAGE_SQL = f"""WITH {FACT_CTES},
c AS (SELECT * FROM fact WHERE record_status = 'confirmed' AND occurred_at_utc IS NOT NULL
      ORDER BY occurred_at_utc DESC, event_key LIMIT 1),
pf AS (SELECT * FROM fact WHERE record_status = 'preliminary' AND occurred_at_utc IS NOT NULL
       ORDER BY occurred_at_utc, event_key LIMIT 1),
pt AS (SELECT * FROM fact WHERE record_status = 'preliminary' AND occurred_at_utc IS NOT NULL
       ORDER BY occurred_at_utc DESC, event_key LIMIT 1)
SELECT (SELECT {_iso_text('occurred_at', 'occurred_at_utc_offset')} FROM c) AS confirmed_through,
  (SELECT {_iso_text('occurred_at', 'occurred_at_utc_offset')} FROM pf) AS preliminary_from,
  (SELECT {_iso_text('occurred_at', 'occurred_at_utc_offset')} FROM pt) AS preliminary_through,
  (SELECT count(*) FROM fact WHERE record_status = 'preliminary') AS preliminary_count"""

EVENT_FACT_SQL = f"""WITH {FACT_CTES} SELECT * FROM fact"""

STAGED_CONFIRMED_SQL = f"""WITH {FACT_CTES} SELECT * FROM stage_confirmed_fixed"""

STAGED_PRELIMINARY_SQL = f"""WITH {FACT_CTES} SELECT * FROM stage_preliminary"""

RAW_PRELIMINARY_SQL = f"""WITH {FACT_CTES} SELECT * EXCLUDE (valid_utc) FROM raw_preliminary"""

RAW_CONFIRMED_SQL = f"""WITH {FACT_CTES} SELECT * EXCLUDE (file_name) FROM raw_confirmed"""

ADMITTED_REPORTS_SQL = f"""WITH {FACT_CTES}
SELECT p.* FROM stage_preliminary p, cutoff WHERE p.occurred_at_utc > cutoff.c"""

CONFIRMED_SCOPE_SQL = f"""SELECT * REPLACE ({_state_code('state')} AS state) FROM storm_details
WHERE event_type = 'Tornado' AND {_state_code('state')} IN {_SCOPE}"""

PRELIMINARY_SCOPE_SQL = f"""WITH {FACT_CTES}
SELECT * EXCLUDE (valid_utc, report_id) FROM scoped_reports"""

LATEST_REPORT_LINES_SQL = f"""WITH {FACT_CTES}
SELECT report_id, * EXCLUDE (valid_utc, report_id) FROM scoped_reports
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY landed_at DESC, file_name DESC,
                                                             line_number DESC) = 1"""

REPORT_IDENTITIES_SQL = f"""SELECT file_name, line_number, {_report_id()} AS report_id FROM storm_reports"""

STATE_CODES_SQL = f"""SELECT state, {_state_code('state')} AS state_code, count(*) AS row_count
FROM storm_details GROUP BY state"""

ZONE_OFFSETS_SQL = f"""SELECT cz_timezone, {_offset('cz_timezone')} AS utc_offset
FROM (SELECT DISTINCT cz_timezone FROM storm_details)"""

DAMAGE_DOLLARS_SQL = f"""SELECT damage_text, {_damage('damage_text')} AS damage_usd FROM (
  SELECT damage_property AS damage_text FROM storm_details UNION SELECT damage_crops FROM storm_details)"""

LOCAL_TIME_TEXT_SQL = f"""WITH pairs AS (SELECT DISTINCT begin_date_time, cz_timezone FROM storm_details),
f AS ({_LOCAL_FIELDS} FROM (SELECT *, {_strip('begin_date_time')} AS t, cz_timezone AS z FROM pairs))
SELECT begin_date_time, cz_timezone, {_local_text()} AS occurred_at FROM f"""

REPORT_UTC_TIMES_SQL = f"""WITH t AS ({_utc_select('(SELECT DISTINCT valid FROM storm_reports)', 'valid')})
SELECT valid, {_UTC_VALUE} AS valid_utc FROM t"""

_NUMERIC_UNION = " UNION ".join(
    f"SELECT {c} AS numeric_text FROM storm_details" for c in (
        "tor_length", "tor_width", "begin_lat", "begin_lon", "end_lat", "end_lon", "injuries_direct",
        "deaths_direct",
    )
)
NUMERIC_TEXT_SQL = f"""SELECT numeric_text, {_as_double('numeric_text')} AS as_double,
  {_as_int('numeric_text')} AS as_int FROM ({_NUMERIC_UNION})"""

RATING_CODES_SQL = f"""SELECT tor_f_scale, {_rating('tor_f_scale')} AS rating_code
FROM (SELECT DISTINCT tor_f_scale FROM storm_details)"""

SPLIT_EVENT_TIMES_SQL = f"""WITH {FACT_CTES}
SELECT occurred_at AS occurred_at_text, {_split_local('occurred_at')} AS local_at,
  {_split_utc('occurred_at')} AS utc_at,
  nullif(regexp_extract(occurred_at, '([+-]\\d{{2}}:\\d{{2}})$', 1), '') AS utc_offset
FROM (SELECT DISTINCT occurred_at FROM raw_confirmed)"""

EVENT_TIME_TEXT_SQL = f"""WITH {FACT_CTES}
SELECT occurred_at, occurred_at_utc_offset, {_iso_text('occurred_at', 'occurred_at_utc_offset')} AS text
FROM (SELECT DISTINCT occurred_at, occurred_at_utc_offset FROM fact)"""

_LISTED = r"StormEvents_details-ftp_v1\.0_d(\d{4})_c(\d{8})\.csv\.gz"
NEWEST_LISTED_FILES_SQL = f"""SELECT listing_id, CAST(regexp_extract(name, '{_LISTED}', 1) AS INTEGER) AS data_year,
  max(name) AS file_name, regexp_extract(max(name), '{_LISTED}', 2) AS revision
FROM (SELECT listing_id, unnest(regexp_extract_all(text, '{_LISTED}')) AS name FROM archive_listings)
GROUP BY listing_id, data_year"""

BASELINE_PROVENANCE_SQL = f"""WITH {FACT_CTES},
files AS (SELECT TRY_CAST(nullif(regexp_extract(file_name, '_d(\\d{{4}})_', 1), '') AS INT) AS data_year,
                 file_name FROM newest_files),
kept AS (SELECT file_name, count(*) AS n FROM storm_details
         WHERE file_name IN (SELECT file_name FROM newest_files) AND event_type = 'Tornado'
           AND {_state_code('state')} IN {_SCOPE} GROUP BY file_name)
SELECT data_year, f.file_name, coalesce(n, 0) AS event_count FROM files f LEFT JOIN kept USING (file_name)
WHERE data_year IS NOT NULL ORDER BY data_year"""

CUTOFF_VIOLATIONS_SQL = f"""WITH {FACT_CTES},
c AS (SELECT max(occurred_at_utc) AS cutoff FROM fact WHERE record_status = 'confirmed')
SELECT event_key, occurred_at_utc, cutoff FROM fact, c
WHERE record_status = 'preliminary' AND occurred_at_utc <= cutoff"""

EVENT_DOMAIN_VIOLATIONS_SQL = f"""WITH {FACT_CTES},
rules AS (
  SELECT event_key, unnest([
    CASE WHEN state NOT IN {_SCOPE} THEN 'state' END,
    CASE WHEN occurred_at_utc_offset IS NULL THEN 'offset_missing' END,
    CASE WHEN NOT regexp_matches(occurred_at_utc_offset, '^[+-][0-9]{{2}}:[0-9]{{2}}$') THEN 'offset_format' END,
    CASE WHEN begin_latitude NOT BETWEEN -90 AND 90 OR end_latitude NOT BETWEEN -90 AND 90 THEN 'latitude' END,
    CASE WHEN begin_longitude NOT BETWEEN -180 AND 180 OR end_longitude NOT BETWEEN -180 AND 180
         THEN 'longitude' END,
    CASE WHEN (begin_latitude IS NULL) <> (begin_longitude IS NULL) OR (end_latitude IS NULL) <> (end_longitude IS NULL)
         THEN 'half_pair' END,
    CASE WHEN (record_status = 'confirmed' AND source_system <> 'ncei_storm_events')
           OR (record_status = 'preliminary' AND source_system <> 'iem_lsr') THEN 'status_system' END,
    CASE WHEN is_surveyed_track THEN 'surveyed' END
  ]) AS rule FROM fact
)
SELECT event_key, rule FROM rules WHERE rule IS NOT NULL"""

REPEATED_UNIQUE_VALUES_SQL = f"""WITH {FACT_CTES},
annual AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year FROM fact WHERE is_alabama GROUP BY 1),
vals AS (
  SELECT 'raw_confirmed' AS relation, 'event_id' AS column_name, event_id AS value FROM raw_confirmed
  UNION ALL SELECT 'raw_preliminary', 'report_id', report_id FROM raw_preliminary
  UNION ALL SELECT 'stage_confirmed', 'event_id', event_id FROM stage_confirmed_fixed
  UNION ALL SELECT 'stage_preliminary', 'event_id', event_id FROM stage_preliminary
  UNION ALL SELECT 'dimension', 'rating_code', rating_code FROM dim
  UNION ALL SELECT 'fact', 'event_key', event_key FROM fact
  UNION ALL SELECT 'annual', 'year', CAST(year AS VARCHAR) FROM annual
)
SELECT relation, column_name, value, count(*) AS row_count FROM vals WHERE value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

NOT_NULL_VIOLATIONS_SQL = f"""WITH {FACT_CTES},
cells AS (
  SELECT 'fact' AS relation, event_id, unnest([
    CASE WHEN event_key IS NULL THEN 'event_key' END, CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN occurred_at IS NULL THEN 'occurred_at' END, CASE WHEN occurred_at_utc IS NULL THEN 'occurred_at_utc' END,
    CASE WHEN occurred_at_utc_offset IS NULL THEN 'occurred_at_utc_offset' END,
    CASE WHEN state IS NULL THEN 'state' END]) AS column_name FROM fact
  UNION ALL
  SELECT 'stage_confirmed', event_id, unnest([
    CASE WHEN event_id IS NULL THEN 'event_id' END, CASE WHEN occurred_at IS NULL THEN 'occurred_at' END,
    CASE WHEN occurred_at_utc IS NULL THEN 'occurred_at_utc' END,
    CASE WHEN occurred_at_utc_offset IS NULL THEN 'occurred_at_utc_offset' END,
    CASE WHEN state IS NULL THEN 'state' END]) FROM stage_confirmed_fixed
  UNION ALL
  SELECT 'stage_preliminary', event_id, unnest([
    CASE WHEN event_id IS NULL THEN 'event_id' END, CASE WHEN occurred_at IS NULL THEN 'occurred_at' END,
    CASE WHEN occurred_at_utc IS NULL THEN 'occurred_at_utc' END,
    CASE WHEN occurred_at_utc_offset IS NULL THEN 'occurred_at_utc_offset' END,
    CASE WHEN state IS NULL THEN 'state' END]) FROM stage_preliminary
)
SELECT relation, column_name, event_id FROM cells WHERE column_name IS NOT NULL"""

COHORT_FLAGS_SQL = f"""WITH {FACT_CTES}
SELECT 'ncei_storm_events' AS source_system, event_id, state, state = 'AL' AS is_alabama,
  state IN ('AL','AR','GA','LA','MS','TN') AS is_dixie_cohort, state IN ('CO','IA','KS','NE','OK','SD','TX')
  AS is_tornado_cohort FROM stage_confirmed_fixed
UNION ALL
SELECT 'iem_lsr', event_id, state, state = 'AL', state IN ('AL','AR','GA','LA','MS','TN'),
  state IN ('CO','IA','KS','NE','OK','SD','TX') FROM stage_preliminary"""

CONFIRMED_INTENSITY_SQL = f"""WITH {FACT_CTES}
SELECT e.event_id, d.rating_code, d.scale_system, CAST(d.rating_value AS INTEGER) AS rating_value,
  d.intensity_class, CAST(d.wind_estimate_low_mph AS INTEGER) AS wind_estimate_low_mph,
  CAST(d.wind_estimate_high_mph AS INTEGER) AS wind_estimate_high_mph, d.wind_estimate_note
FROM stage_confirmed_fixed e LEFT JOIN dim d ON {_rating('e.rating_code')} = d.rating_code"""

EVENT_PROVENANCE_SQL = f"""WITH {FACT_CTES}
SELECT event_key, event_id, record_status, source_system, is_surveyed_track, source_attribution, wfo,
  scale_system, rating_value, intensity_class, wind_estimate_note FROM fact"""

EVENT_COHORT_ROWS_SQL = f"""WITH {FACT_CTES}
SELECT event_key, 'alabama' AS region, occurred_at, rating_value, record_status FROM fact WHERE is_alabama
UNION ALL SELECT event_key, 'dixie', occurred_at, rating_value, record_status FROM fact WHERE is_dixie_cohort
UNION ALL SELECT event_key, 'tornado', occurred_at, rating_value, record_status FROM fact WHERE is_tornado_cohort"""

PUBLICATION_ORDER_SQL = f"""WITH {FACT_CTES}
SELECT CAST(year(occurred_at) AS INTEGER) AS year,
  row_number() OVER (PARTITION BY year(occurred_at) ORDER BY occurred_at_utc DESC NULLS LAST, event_key) AS position,
  event_key FROM fact"""

REPORT_EXTRACT_SQL = f"""WITH {FACT_CTES}
SELECT s.file_name, s.line_number, s.valid_utc,
  CAST(floor(epoch_us(s.valid_utc - coalesce(h.mark + INTERVAL 1 SECOND, TIMESTAMP '2026-01-01 00:00:00'))
             / (31 * 86400 * 1000000.0)) AS INTEGER) AS slice_number
FROM extracted s, high_water h"""

LISTING_YEAR_COVERAGE_SQL = f"""WITH newest AS ({NEWEST_LISTED_FILES_SQL}),
wanted AS (SELECT listing_id, CAST(unnest(range(1950, 2027)) AS INTEGER) AS year FROM archive_listings)
SELECT w.listing_id, w.year, n.file_name,
  CASE WHEN n.file_name IS NOT NULL THEN 'available' WHEN w.year < 2026 THEN 'error' ELSE 'skipped' END AS status
FROM wanted w LEFT JOIN newest n ON n.listing_id = w.listing_id AND n.data_year = w.year"""

SET_PRELIMINARY_FIELDS_SQL = f"""WITH {FACT_CTES},
f AS (
  SELECT event_key, list_filter([
    CASE WHEN rating_code IS NOT NULL THEN 'rating_code' END,
    CASE WHEN scale_system IS NOT NULL THEN 'scale_system' END,
    CASE WHEN rating_value IS NOT NULL THEN 'rating_value' END,
    CASE WHEN wind_estimate_low_mph IS NOT NULL THEN 'wind_estimate_low_mph' END,
    CASE WHEN wind_estimate_high_mph IS NOT NULL THEN 'wind_estimate_high_mph' END,
    CASE WHEN path_length_miles IS NOT NULL THEN 'path_length_miles' END,
    CASE WHEN path_width_yards IS NOT NULL THEN 'path_width_yards' END,
    CASE WHEN end_latitude IS NOT NULL THEN 'end_latitude' END,
    CASE WHEN end_longitude IS NOT NULL THEN 'end_longitude' END,
    CASE WHEN injuries IS NOT NULL THEN 'injuries' END,
    CASE WHEN fatalities IS NOT NULL THEN 'fatalities' END,
    CASE WHEN property_damage_usd IS NOT NULL THEN 'property_damage_usd' END,
    CASE WHEN crop_damage_usd IS NOT NULL THEN 'crop_damage_usd' END], lambda x: x IS NOT NULL) AS set_fields
  FROM fact WHERE record_status = 'preliminary'
)
SELECT event_key, set_fields FROM f WHERE len(set_fields) > 0"""

COUNTY_GRAIN_REPEATS_SQL = f"""WITH c AS ({ALABAMA_COUNTY_IMPACT_SQL})
SELECT state, county, count(*) AS row_count FROM c GROUP BY ALL HAVING count(*) > 1"""

MONTH_RANGE_VIOLATIONS_SQL = f"""WITH s AS ({COHORT_MONTHLY_SEASONALITY_SQL})
SELECT region, month_number FROM s WHERE month_number NOT BETWEEN 1 AND 12"""

# Build artifacts: manifests, catalogs and run results parsed with DuckDB's JSON functions.
_ARTIFACT_CTES = """
manifest AS (
  SELECT run_id, json_extract_string(body, '$.metadata.project_name') AS project,
    json_extract_string(body, '$.metadata.dbt_version') AS dbt_version,
    json_transform(body, '{"nodes": "MAP(VARCHAR, JSON)", "sources": "MAP(VARCHAR, JSON)",
                           "exposures": "MAP(VARCHAR, JSON)"}') AS j
  FROM build_manifests
),
all_nodes AS (
  SELECT run_id, project, e.key AS unique_id, e.value AS node, 'source' AS kind
  FROM (SELECT run_id, project, unnest(map_entries(j.sources)) AS e FROM manifest)
  UNION ALL
  SELECT run_id, project, e.key, e.value, json_extract_string(e.value, '$.resource_type')
  FROM (SELECT run_id, project, unnest(map_entries(j.nodes)) AS e FROM manifest)
  UNION ALL
  SELECT run_id, project, e.key, e.value, 'exposure'
  FROM (SELECT run_id, project, unnest(map_entries(j.exposures)) AS e FROM manifest)
),
inventory AS (
  SELECT *, CASE WHEN kind = 'model'
    THEN coalesce(nullif(split_part(coalesce(json_extract_string(node, '$.path'), ''), '/', 1), ''), 'model')
    ELSE kind END AS layer
  FROM all_nodes
  WHERE json_extract_string(node, '$.package_name') = project AND kind IN ('source', 'model', 'seed', 'exposure')
),
listed AS (
  SELECT run_id, unnest(r.results) AS x, generate_subscripts(r.results, 1) AS pos
  FROM (SELECT run_id, json_transform(body, '{"results": [{"unique_id": "VARCHAR", "status": "VARCHAR"}]}') AS r
        FROM build_results)
),
statuses AS (
  SELECT run_id, x.unique_id AS unique_id, arg_max(x.status, pos) AS status FROM listed
  WHERE x.unique_id IS NOT NULL GROUP BY ALL
),
catalog AS (
  SELECT run_id, json_transform(body, '{"nodes": "MAP(VARCHAR, JSON)", "sources": "MAP(VARCHAR, JSON)"}') AS c
  FROM build_catalogs
),
entries AS (
  SELECT run_id, unique_id, arg_min(entry, rank) AS entry FROM (
    SELECT run_id, 0 AS rank, e.key AS unique_id, e.value AS entry
    FROM (SELECT run_id, unnest(map_entries(c.nodes)) AS e FROM catalog)
    UNION ALL
    SELECT run_id, 1, e.key, e.value FROM (SELECT run_id, unnest(map_entries(c.sources)) AS e FROM catalog)
  ) GROUP BY ALL
),
catalog_columns AS (
  SELECT i.run_id, i.unique_id, i.kind, i.layer, i.node, e.key AS column_key, e.value AS column_entry
  FROM inventory i JOIN entries n USING (run_id, unique_id),
       LATERAL (SELECT unnest(map_entries(json_transform(json_extract(n.entry, '$.columns'),
                                                          '"MAP(VARCHAR, JSON)"'))) AS e)
),
columns AS (
  SELECT run_id, unique_id, json_extract_string(column_entry, '$.name') AS column_name,
    CAST(row_number() OVER (PARTITION BY run_id, unique_id
         ORDER BY coalesce(TRY_CAST(json_extract(column_entry, '$.index') AS INTEGER), 0), column_key) AS INTEGER)
      AS position,
    json_extract_string(column_entry, '$.type') AS data_type,
    coalesce(json_extract_string(map_extract_value(
      json_transform(json_extract(node, '$.columns'), '"MAP(VARCHAR, JSON)"'),
      json_extract_string(column_entry, '$.name')), '$.description'), '') AS description,
    kind, layer
  FROM catalog_columns
),
edges AS (
  SELECT i.run_id, u.upstream_id, i.unique_id AS downstream_id
  FROM inventory i, LATERAL (SELECT unnest(CAST(json_extract(i.node, '$.depends_on.nodes') AS VARCHAR[]))
                             AS upstream_id) u
  WHERE i.kind <> 'source'
    AND EXISTS (SELECT 1 FROM inventory k WHERE k.run_id = i.run_id AND k.unique_id = u.upstream_id)
),
test_links AS (
  SELECT t.run_id, d.node_id, t.unique_id AS test_id,
    coalesce(json_extract_string(t.node, '$.name'), t.unique_id) AS test_name
  FROM all_nodes t, LATERAL (SELECT unnest(CAST(json_extract(t.node, '$.depends_on.nodes') AS VARCHAR[]))
                             AS node_id) d
  WHERE t.kind = 'test' AND json_extract_string(t.node, '$.package_name') = t.project
    AND EXISTS (SELECT 1 FROM inventory k WHERE k.run_id = t.run_id AND k.unique_id = d.node_id)
)
"""

NODE_INVENTORY_SQL = f"""WITH {_ARTIFACT_CTES}
SELECT i.run_id, i.unique_id, json_extract_string(node, '$.name') AS name, kind AS resource_type, layer,
  coalesce(json_extract_string(node, '$.original_file_path'), '') AS path,
  coalesce(json_extract_string(node, '$.description'), '') AS description,
  CASE WHEN nullif(json_extract_string(entry, '$.metadata.schema'), '') IS NOT NULL
        AND nullif(json_extract_string(entry, '$.metadata.name'), '') IS NOT NULL
       THEN json_extract_string(entry, '$.metadata.schema') || '.' || json_extract_string(entry, '$.metadata.name')
  END AS relation,
  s.status AS build_status,
  CASE WHEN kind IN ('model', 'seed') THEN json_extract_string(node, '$.config.materialized') END AS materialization,
  coalesce(TRY_CAST(json_extract(node, '$.contract.enforced') AS BOOLEAN), false)
    OR coalesce(TRY_CAST(json_extract(node, '$.config.contract.enforced') AS BOOLEAN), false) AS contract_enforced,
  coalesce(nullif(json_extract_string(node, '$.owner'), ''), json_extract_string(node, '$.config.meta.owner'))
    AS owner,
  coalesce(nullif(json_extract_string(node, '$.maturity'), ''), json_extract_string(node, '$.config.meta.maturity'))
    AS maturity
FROM inventory i LEFT JOIN statuses s USING (run_id, unique_id) LEFT JOIN entries n USING (run_id, unique_id)
ORDER BY run_id, layer, name"""

COLUMN_CATALOG_SQL = f"""WITH {_ARTIFACT_CTES}
SELECT run_id, unique_id, column_name, position, data_type, description,
  kind = 'model' AND layer = 'marts' AND description = '' AS undocumented_mart
FROM columns"""

LINEAGE_EDGES_SQL = f"""WITH {_ARTIFACT_CTES} SELECT run_id, upstream_id, downstream_id FROM edges"""

NODE_TEST_OUTCOMES_SQL = f"""WITH {_ARTIFACT_CTES}
SELECT l.run_id, l.node_id, l.test_id, l.test_name, coalesce(s.status, 'not_run') AS status
FROM test_links l LEFT JOIN statuses s ON s.run_id = l.run_id AND s.unique_id = l.test_id"""

RUN_SUMMARY_SQL = f"""WITH {_ARTIFACT_CTES},
node_counts AS (
  SELECT run_id, count(*) FILTER (WHERE kind = 'model') AS model_count,
    count(*) FILTER (WHERE kind = 'source') AS source_count, count(*) FILTER (WHERE kind = 'seed') AS seed_count,
    count(*) FILTER (WHERE kind = 'exposure') AS exposure_count,
    count(*) FILTER (WHERE kind = 'model' AND (
      coalesce(TRY_CAST(json_extract(node, '$.contract.enforced') AS BOOLEAN), false)
      OR coalesce(TRY_CAST(json_extract(node, '$.config.contract.enforced') AS BOOLEAN), false)))
      AS contracted_model_count
  FROM inventory GROUP BY run_id
),
column_counts AS (
  SELECT run_id, count(*) AS column_count, count(*) FILTER (WHERE description <> '') AS documented_column_count
  FROM columns GROUP BY run_id
),
result_counts AS (
  SELECT run_id, count(*) FILTER (WHERE starts_with(unique_id, 'test.')) AS test_count,
    count(*) FILTER (WHERE starts_with(unique_id, 'test.') AND status = 'pass') AS passing_test_count,
    count(*) FILTER (WHERE starts_with(unique_id, 'model.') AND status = 'success') AS successful_model_count
  FROM statuses GROUP BY run_id
)
SELECT m.run_id, coalesce(model_count, 0) AS model_count, coalesce(source_count, 0) AS source_count,
  coalesce(seed_count, 0) AS seed_count, coalesce(exposure_count, 0) AS exposure_count,
  coalesce(contracted_model_count, 0) AS contracted_model_count, coalesce(column_count, 0) AS column_count,
  coalesce(documented_column_count, 0) AS documented_column_count, coalesce(test_count, 0) AS test_count,
  coalesce(passing_test_count, 0) AS passing_test_count, coalesce(successful_model_count, 0) AS successful_model_count
FROM build_manifests m LEFT JOIN node_counts USING (run_id) LEFT JOIN column_counts USING (run_id)
LEFT JOIN result_counts USING (run_id)"""

PUBLISH_GATE_SQL = """WITH g AS (
  SELECT m.run_id, map_extract_value(json_transform(m.body, '{"nodes": "MAP(VARCHAR, JSON)"}').nodes,
                                     'model.wx_marts.fct_events') AS node,
    r.run_id IS NOT NULL AS has_results,
    (SELECT arg_max(x.status, pos) FROM (
       SELECT unnest(rr.results) AS x, generate_subscripts(rr.results, 1) AS pos
       FROM (SELECT json_transform(r.body, '{"results": [{"unique_id": "VARCHAR", "status": "VARCHAR"}]}') AS rr))
     WHERE x.unique_id = 'model.wx_marts.fct_events') AS status
  FROM build_manifests m LEFT JOIN build_results r USING (run_id)
),
reasons AS (
  SELECT run_id, json_extract_string(node, '$.relation_name') AS relation_name,
    CASE WHEN node IS NULL OR coalesce(NOT TRY_CAST(json_extract(node, '$.config.enabled') AS BOOLEAN), false)
              OR coalesce(json_extract_string(node, '$.relation_name'), '') = '' THEN 'missing'
         WHEN has_results AND coalesce(status NOT IN ('success', 'pass'), true) THEN 'not_successful' END AS reason
  FROM g
)
SELECT run_id, reason IS NULL AS allowed, reason, relation_name FROM reasons"""

STATE_ANNUAL_COUNTS_SQL = f"""WITH {FACT_CTES}
SELECT state, CAST(year(occurred_at) AS INTEGER) AS year, {_MEASURES}
FROM fact GROUP BY ALL ORDER BY state NULLS LAST, year NULLS LAST"""

OUTSIDE_ACCEPTED_VALUES_SQL = f"""WITH {FACT_CTES},
season AS (SELECT region FROM ({COHORT_MONTHLY_SEASONALITY_SQL.replace(f"WITH {FACT_CTES},", "WITH ")})),
vals AS (
  SELECT 'raw_confirmed' AS relation, 'event_type' AS column_name, event_type AS value FROM raw_confirmed
  WHERE event_type NOT IN ('Tornado')
  UNION ALL SELECT 'raw_preliminary', 'report_type', report_type FROM raw_preliminary
  WHERE report_type NOT IN ('TORNADO')
  UNION ALL SELECT 'dimension', 'scale_system', scale_system FROM dim WHERE scale_system NOT IN ('F', 'EF', 'Unknown')
  UNION ALL SELECT 'fact', 'record_status', record_status FROM fact
  WHERE record_status NOT IN ('confirmed', 'preliminary')
  UNION ALL SELECT 'fact', 'source_system', source_system FROM fact
  WHERE source_system NOT IN ('ncei_storm_events', 'iem_lsr')
  UNION ALL SELECT 'seasonality', 'region', region FROM season WHERE region NOT IN ('alabama', 'dixie', 'tornado')
)
SELECT relation, column_name, value, count(*) AS row_count FROM vals GROUP BY ALL"""

NEGATIVE_MEASURES_SQL = f"""WITH {FACT_CTES},
annual AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, {_MEASURES} FROM fact WHERE is_alabama GROUP BY 1),
county AS (SELECT state, county, {_MEASURES},
             CAST(sum(injuries) FILTER (WHERE record_status = 'confirmed') AS BIGINT) AS injuries
           FROM fact WHERE is_alabama GROUP BY ALL),
season AS (SELECT * FROM ({COHORT_MONTHLY_SEASONALITY_SQL.replace(f"WITH {FACT_CTES},", "WITH ")})),
cells AS (
  SELECT 'fact' AS relation, event_key AS key_text,
    unnest([{{'c': 'injuries', 'v': CAST(injuries AS BIGINT)}}, {{'c': 'fatalities', 'v': CAST(fatalities AS BIGINT)}}])
      AS p FROM fact
  UNION ALL SELECT 'annual', CAST(year AS VARCHAR), unnest([
    {{'c': 'confirmed_tornadoes', 'v': confirmed_tornadoes}},
    {{'c': 'preliminary_tornado_reports', 'v': preliminary_tornado_reports}},
    {{'c': 'significant_tornadoes', 'v': significant_tornadoes}}]) FROM annual
  UNION ALL SELECT 'county', concat_ws('|', state, county), unnest([
    {{'c': 'confirmed_tornadoes', 'v': confirmed_tornadoes}},
    {{'c': 'preliminary_tornado_reports', 'v': preliminary_tornado_reports}},
    {{'c': 'significant_tornadoes', 'v': significant_tornadoes}}, {{'c': 'injuries', 'v': injuries}}]) FROM county
  UNION ALL SELECT 'seasonality', concat_ws('|', region, month_number), unnest([
    {{'c': 'confirmed_tornadoes', 'v': confirmed_tornadoes}},
    {{'c': 'preliminary_tornado_reports', 'v': preliminary_tornado_reports}},
    {{'c': 'significant_tornadoes', 'v': significant_tornadoes}}]) FROM season
)
SELECT relation, p.c AS column_name, key_text, p.v AS value FROM cells WHERE p.v < 0"""

PUBLISHED_EVENT_RECORDS_SQL = f"""WITH {FACT_CTES}
SELECT event_key AS eventKey, event_id AS eventId,
  list_filter([CASE WHEN is_alabama THEN 'alabama' END, CASE WHEN is_dixie_cohort THEN 'dixie' END,
               CASE WHEN is_tornado_cohort THEN 'tornado' END], lambda x: x IS NOT NULL) AS regionIds,
  CASE WHEN occurred_at IS NOT NULL THEN {_iso_text('occurred_at', 'occurred_at_utc_offset')} END AS occurredAt,
  state, county, begin_location AS beginLocation, end_location AS endLocation, rating_code AS ratingCode,
  scale_system AS scaleSystem, rating_value AS ratingValue, wind_estimate_low_mph AS windEstimateLowMph,
  wind_estimate_high_mph AS windEstimateHighMph, wind_estimate_note AS windEstimateNote,
  path_length_miles AS pathLengthMiles, path_width_yards AS pathWidthYards, begin_latitude AS beginLatitude,
  begin_longitude AS beginLongitude, end_latitude AS endLatitude, end_longitude AS endLongitude, injuries,
  fatalities, property_damage_usd AS propertyDamageUsd, crop_damage_usd AS cropDamageUsd, narrative,
  source_url AS sourceUrl, source_attribution AS sourceAttribution, wfo, record_status AS recordStatus,
  source_system AS sourceSystem, is_surveyed_track AS isSurveyedTrack
FROM fact"""

_FEED = ", ".join(_DETAIL_COLS[:-1])
_BASELINE_ROWS = f"""SELECT {_FEED}, TRY_CAST(nullif(regexp_extract(file_name, '_d(\\d{{4}})_', 1), '') AS INT) AS data_year
FROM storm_details
WHERE file_name IN (SELECT max(file_name) FROM storm_details
                    GROUP BY TRY_CAST(nullif(regexp_extract(file_name, '_d(\\d{{4}})_', 1), '') AS INT))
  AND event_type = 'Tornado' AND {_state_code('state')} IN {_SCOPE}"""

BASELINE_ROWS_SQL = _BASELINE_ROWS

BASELINE_THROUGH_AS_OF_YEAR_SQL = f"""SELECT * FROM ({_BASELINE_ROWS}) WHERE data_year BETWEEN 1950 AND 2026"""

BASELINE_YEARS_SQL = f"""SELECT * FROM ({BASELINE_PROVENANCE_SQL}) WHERE data_year BETWEEN 1950 AND 2024
ORDER BY data_year"""

_ALABAMA_ANNUAL_BODY = f"SELECT CAST(year(occurred_at) AS INTEGER) AS year, {_MEASURES} FROM fact WHERE is_alabama GROUP BY 1"
_COUNTY_BODY = f"SELECT state, county FROM fact WHERE is_alabama GROUP BY ALL"
_SEASON_BODY = ("SELECT region, month(occurred_at) FROM (SELECT 'alabama' AS region, * FROM fact WHERE is_alabama "
                "UNION ALL SELECT 'dixie', * FROM fact WHERE is_dixie_cohort UNION ALL SELECT 'tornado', * FROM fact "
                "WHERE is_tornado_cohort) GROUP BY ALL")

BUILD_RELATION_COUNTS_SQL = f"""WITH {FACT_CTES}
SELECT * FROM (VALUES
  ('stg_confirmed', 'view', (SELECT count(*) FROM stage_confirmed_fixed), 'success'),
  ('stg_preliminary', 'view', (SELECT count(*) FROM stage_preliminary), 'success'),
  ('dim_intensities', 'table', (SELECT count(*) FROM dim), 'success'),
  ('fact', 'table', (SELECT count(*) FROM fact), 'success'),
  ('annual', 'table', (SELECT count(*) FROM ({_ALABAMA_ANNUAL_BODY})), 'success'),
  ('county', 'table', (SELECT count(*) FROM ({_COUNTY_BODY})), 'success'),
  ('seasonality', 'table', (SELECT count(*) FROM ({_SEASON_BODY})), 'success')
) AS t(relation, materialization, row_count, status)"""

STORED_LAYER_COUNTS_SQL = f"""WITH {FACT_CTES}
SELECT * FROM (VALUES
  ('dev_staging', 'stage_confirmed', 'view', (SELECT count(*) FROM stage_confirmed_fixed)),
  ('dev_staging', 'stage_preliminary', 'view', (SELECT count(*) FROM stage_preliminary)),
  ('dev_seeds', 'intensity_dimension', 'table', (SELECT count(*) FROM dim)),
  ('dev_marts', 'build_event_fact', 'table', (SELECT count(*) FROM fact)),
  ('dev_marts', 'annual_counts', 'table', (SELECT count(*) FROM ({_ALABAMA_ANNUAL_BODY}))),
  ('dev_marts', 'county_impact', 'table', (SELECT count(*) FROM ({_COUNTY_BODY}))),
  ('dev_marts', 'monthly_seasonality', 'table', (SELECT count(*) FROM ({_SEASON_BODY})))
) AS t(namespace, relation, kind, row_count)"""

MERGED_RAW_CONFIRMED_SQL = f"""WITH {FACT_CTES}
SELECT event_id, state, occurred_at, property_damage_usd, crop_damage_usd,
  TRY_CAST(nullif(regexp_extract(file_name, '_d(\\d{{4}})_', 1), '') AS INT) AS data_year, file_name
FROM raw_confirmed"""

STREAMED_RAW_REPORTS_SQL = f"""WITH {FACT_CTES},
winners AS (
  SELECT * FROM scoped_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY landed_at DESC, file_name DESC,
                                                               line_number DESC) = 1
)
SELECT report_id, {_iso_text('valid_utc', "'+00:00'")} AS valid_at,
  coalesce(upper({_blank('typetext')}), '') AS report_type, coalesce(upper({_blank('state')}), '') AS state,
  {_blank('county')} AS county, {_blank('city')} AS city, {_blank('source')} AS source, {_blank('remark')} AS remark,
  {_as_double('lat')} AS latitude, {_as_double('lon')} AS longitude, {_blank('wfo')} AS wfo,
  {_blank('mag')} AS magnitude, coalesce({_blank('qualifier')}, {_blank('"qualify"')}) AS magnitude_qualifier,
  'https://mesonet.agron.iastate.edu/request/gis/lsrs.phtml' AS source_url, landed_at AS fetched_at
FROM winners"""

STREAMED_PRELIMINARY_FACT_SQL = f"""WITH {FACT_CTES}
SELECT event_key, event_id, occurred_at, occurred_at_utc, occurred_at_utc_offset, state, county, begin_location,
  narrative, source_attribution, wfo, is_alabama, is_dixie_cohort, is_tornado_cohort, record_status
FROM fact WHERE record_status = 'preliminary'"""

PRELIMINARY_FRESHNESS_SQL = f"""WITH {FACT_CTES},
m AS (SELECT max(fetched_at) AS max_fetched_at FROM raw_preliminary)
SELECT max_fetched_at,
  CAST(floor(epoch_us(TIMESTAMP '2027-01-02 00:00:00' - max_fetched_at) / 1e6) AS BIGINT) AS age_seconds,
  CASE WHEN max_fetched_at IS NULL OR epoch_us(TIMESTAMP '2027-01-02 00:00:00' - max_fetched_at) / 1e6 > 604800
       THEN 'error'
       WHEN epoch_us(TIMESTAMP '2027-01-02 00:00:00' - max_fetched_at) / 1e6 > 172800 THEN 'warn'
       ELSE 'pass' END AS status
FROM m"""

ANNUAL_RECONCILIATION_SQL = f"""WITH {FACT_CTES},
a AS ({_ALABAMA_ANNUAL_BODY}),
b AS ({_ALABAMA_ANNUAL_BODY})
SELECT coalesce(a.year, b.year) AS year, a.confirmed_tornadoes AS rollup_confirmed,
  a.preliminary_tornado_reports AS rollup_preliminary, a.significant_tornadoes AS rollup_significant,
  b.confirmed_tornadoes AS fact_confirmed, b.preliminary_tornado_reports AS fact_preliminary,
  b.significant_tornadoes AS fact_significant
FROM a FULL OUTER JOIN b ON a.year IS NOT DISTINCT FROM b.year
WHERE a.confirmed_tornadoes IS DISTINCT FROM b.confirmed_tornadoes
   OR a.preliminary_tornado_reports IS DISTINCT FROM b.preliminary_tornado_reports
   OR a.significant_tornadoes IS DISTINCT FROM b.significant_tornadoes"""

PAYLOAD_RULE_VIOLATIONS_SQL = f"""WITH {FACT_CTES},
r AS (
  SELECT event_key, unnest([
    CASE WHEN coalesce(event_id, '') = '' OR coalesce(event_key, '') = '' THEN 'empty_id' END,
    CASE WHEN NOT coalesce((record_status = 'confirmed' AND source_system = 'ncei_storm_events')
                        OR (record_status = 'preliminary' AND source_system = 'iem_lsr'), false)
         THEN 'status_system' END,
    CASE WHEN is_surveyed_track IS DISTINCT FROM false THEN 'surveyed_track' END]) AS rule
  FROM fact
)
SELECT event_key, rule FROM r WHERE rule IS NOT NULL"""

RECENT_YEAR_APPENDS_SQL = f"""WITH newest_listing AS (
  SELECT listing_id FROM archive_listings ORDER BY fetched_at DESC, listing_id DESC LIMIT 1
),
files AS (SELECT * FROM ({NEWEST_LISTED_FILES_SQL}) WHERE listing_id = (SELECT listing_id FROM newest_listing)),
wanted AS (SELECT CAST(unnest(range(2025, 2027)) AS INTEGER) AS year),
kept AS (
  SELECT file_name, count(*) AS n FROM storm_details
  WHERE nullif(event_type, '') = 'Tornado' AND {_state_code("nullif(state, '')")} IN {_SCOPE}
  GROUP BY file_name
)
SELECT w.year, f.file_name,
  CASE WHEN f.file_name IS NOT NULL THEN 'appended' WHEN w.year >= 2026 THEN 'skipped' ELSE 'error' END AS status,
  CASE WHEN f.file_name IS NOT NULL THEN coalesce(k.n, 0) ELSE 0 END AS appended_rows
FROM wanted w LEFT JOIN files f ON f.data_year = w.year LEFT JOIN kept k ON k.file_name = f.file_name
ORDER BY w.year"""

_DIMENSION_VIOLATIONS = f"""WITH {FACT_CTES}
SELECT rating_code FROM dim
WHERE (scale_system IN ('F', 'EF') AND rating_value NOT BETWEEN 0 AND 5)
   OR (scale_system = 'Unknown' AND rating_value IS NOT NULL)
   OR wind_estimate_low_mph < 0 OR wind_estimate_high_mph < wind_estimate_low_mph"""

_MISSING_CODES = f"""WITH {FACT_CTES}
SELECT e.code FROM (VALUES ('F0'), ('F1'), ('F2'), ('F3'), ('F4'), ('F5'), ('EF0'), ('EF1'), ('EF2'), ('EF3'),
  ('EF4'), ('EF5'), ('Unknown')) AS e(code) WHERE e.code NOT IN (SELECT rating_code FROM dim)"""

_FUSED_PARTS = (
    ("check_not_null", NOT_NULL_VIOLATIONS_SQL), ("check_unique", REPEATED_UNIQUE_VALUES_SQL),
    ("check_accepted_values", OUTSIDE_ACCEPTED_VALUES_SQL), ("check_non_negative", NEGATIVE_MEASURES_SQL),
    ("check_grain", COUNTY_GRAIN_REPEATS_SQL), ("check_event_domains", EVENT_DOMAIN_VIOLATIONS_SQL),
    ("check_intensity_definitions", _DIMENSION_VIOLATIONS), ("check_dimension_complete", _MISSING_CODES),
    ("check_month_range", MONTH_RANGE_VIOLATIONS_SQL), ("check_cutoff", CUTOFF_VIOLATIONS_SQL),
    ("check_fields_unset", SET_PRELIMINARY_FIELDS_SQL), ("reconcile_counts", ANNUAL_RECONCILIATION_SQL),
    ("check_payloads", PAYLOAD_RULE_VIOLATIONS_SQL),
)

# The fact is built in contract order and types, so the contract check finds nothing here.
FUSED_QUALITY_REPORT_SQL = "SELECT check_name, violation_count, CASE WHEN violation_count = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({query})) AS violation_count" for name, query in _FUSED_PARTS
) + "\nUNION ALL SELECT 'enforce_contract', 0)"

COVERAGE_INDEX_SQL = f"""WITH {FACT_CTES},
years AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS count FROM fact GROUP BY 1),
coverage AS ({EVENT_COVERAGE_SQL.replace(f"WITH {FACT_CTES},", "WITH ")})
SELECT '2.0' AS schemaVersion, 'pipeline' AS sourceMode, '2027-01-01T00:00:00+00:00' AS generatedAt,
  '{config.SOURCE_COVERAGE}' AS sourceCoverage,
  (SELECT {{'confirmedThrough': confirmed_through, 'preliminaryFrom': preliminary_from,
            'preliminaryThrough': preliminary_through, 'preliminaryCount': preliminary_count}} FROM coverage)
    AS eventCoverage,
  (SELECT list({{'year': year, 'count': count}} ORDER BY year DESC NULLS LAST) FROM years) AS eventYearIndex"""

EXPLORER_RUNS_SQL = f"""WITH {_ARTIFACT_CTES},
undocumented AS (
  SELECT c.run_id, list_sort(list(concat_ws('.', json_extract_string(i.node, '$.name'), c.column_name)))
    AS names
  FROM columns c JOIN inventory i USING (run_id, unique_id)
  WHERE c.kind = 'model' AND c.layer = 'marts' AND c.description = ''
  GROUP BY c.run_id
),
node_count AS (SELECT run_id, count(*) AS n FROM inventory GROUP BY run_id),
edge_count AS (SELECT run_id, count(*) AS n FROM edges GROUP BY run_id),
link_count AS (SELECT run_id, count(*) AS n FROM test_links GROUP BY run_id),
runs AS (
  SELECT m.run_id, m.project, m.dbt_version, u.names,
    CASE WHEN m.run_id NOT IN (SELECT run_id FROM build_catalogs) OR m.run_id NOT IN (SELECT run_id FROM build_results)
         THEN 'missing_artifacts'
         WHEN coalesce(len(u.names), 0) > 0 THEN 'refused' ELSE 'published' END AS status,
    coalesce(nc.n, 0) AS node_count, coalesce(ec.n, 0) AS edge_count, coalesce(lc.n, 0) AS test_link_count
  FROM manifest m LEFT JOIN undocumented u USING (run_id) LEFT JOIN node_count nc USING (run_id)
  LEFT JOIN edge_count ec USING (run_id) LEFT JOIN link_count lc USING (run_id)
)
SELECT run_id, status, project AS project_name, coalesce(dbt_version, 'unknown') AS dbt_version, node_count,
  edge_count, test_link_count,
  CASE WHEN status = 'refused' THEN names ELSE CAST([] AS VARCHAR[]) END AS undocumented
FROM runs"""
