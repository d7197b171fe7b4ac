"""Reference SQL (DuckDB dialect) for the warehouse queries, over the raw source tables
registered as views under their own names. Each constant states, independently of the
Spark plans, what one query returns; the test suite runs both and compares them.

The constants are assembled from shared common-table expressions (typed and cleaned
arrivals, the parsed label catalog, the cleaned sources and the dimensions).
"""

from __future__ import annotations


def _title(expr: str) -> str:
    """Title case by letter runs."""
    return ("array_to_string(list_transform(regexp_extract_all(" + expr +
            r", '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') "
            "THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")


def _signed(expr: str) -> str:
    """Hemisphere-suffixed coordinate text to a signed number."""
    return (f"(CASE WHEN right({expr}, 1) IN ('S', 'W') THEN -1 ELSE 1 END * "
            f"TRY_CAST(nullif(regexp_extract({expr}, '([0-9]+\\.[0-9]+)', 1), '') AS DOUBLE))")


def _int(expr: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({expr}) AS {kind})"


def _dbl(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


_ARRIVAL_TYPES = [
    ("cicid", "BIGINT"), ("i94yr", "INTEGER"), ("i94mon", "INTEGER"), ("i94cit", "INTEGER"),
    ("i94res", "INTEGER"), ("i94port", None), ("arrdate", "INTEGER"), ("i94mode", "INTEGER"),
    ("i94addr", None), ("depdate", "INTEGER"), ("i94bir", "INTEGER"), ("i94visa", "INTEGER"),
    ("count", "INTEGER"), ("dtadfile", None), ("visapost", None), ("occup", None),
    ("entdepa", None), ("entdepd", None), ("entdepu", None), ("matflag", None),
    ("biryear", "INTEGER"), ("dtaddto", None), ("gender", None), ("insnum", None),
    ("airline", None), ("admnum", "BIGINT"), ("fltno", None), ("visatype", None),
]
_SPARSE = ("occup", "entdepu", "insnum")
_CLEAN_COLS = [c for c, _ in _ARRIVAL_TYPES if c not in _SPARSE]
_Q = {c: f'"{c}"' for c, _ in _ARRIVAL_TYPES}

CONFORMED_ARRIVALS_CTE = "conformed AS (SELECT " + ", ".join(
    (f"{_int(_Q[c], k)} AS {_Q[c]}" if k else _Q[c]) for c, k in _ARRIVAL_TYPES) + " FROM arrivals)"

CLEAN_ARRIVALS_CTE = (
    "clean AS (SELECT " + ", ".join(
        ("upper(i94addr) AS i94addr" if c == "i94addr" else _Q[c]) for c in _CLEAN_COLS)
    + " FROM (SELECT DISTINCT " + ", ".join(_Q[c] for c in _CLEAN_COLS) + " FROM conformed) d"
    + " WHERE NOT (" + " AND ".join(f"{_Q[c]} IS NULL" for c in _CLEAN_COLS) + "))")

_VALUE = r"(?i)^\s*value\s+(\$?[A-Za-z0-9_]+)"
_TRIM = "' ' || chr(13) || chr(10)"

LABEL_CATALOG_CTE = f"""
label_marks AS (
  SELECT line_no, line, regexp_extract_all(line, '(/\\*|\\*/)') AS marks FROM code_label_lines),
label_state AS (
  SELECT line_no, line,
         coalesce(last_value(CASE WHEN len(marks) > 0 THEN marks[len(marks)] END IGNORE NULLS)
                  OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = '/*',
                  false) AS opened
  FROM label_marks),
label_text AS (
  SELECT line_no,
         regexp_replace(CASE WHEN opened THEN '/*' || line ELSE line END, '/\\*.*?(\\*/|$)', '', 'gs') AS txt
  FROM label_state),
label_blocks AS (
  SELECT line_no, txt, CASE WHEN strpos(txt, ';') > 0 THEN 1 ELSE 0 END AS has_semi,
         nullif(regexp_extract(txt, '{_VALUE}', 1), '') AS name
  FROM label_text),
label_runs AS (
  SELECT *, coalesce(sum(has_semi) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS semis_before
  FROM label_blocks),
label_members AS (
  SELECT *,
         last_value(name IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS block,
         last_value(CASE WHEN name IS NOT NULL THEN semis_before END IGNORE NULLS)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_semis
  FROM label_runs),
label_entries AS (
  SELECT line_no, regexp_replace(block, '^\\$', '') AS format,
         string_split(replace(replace(split_part(
             CASE WHEN name IS NOT NULL THEN regexp_replace(txt, '{_VALUE}', '') ELSE txt END, ';', 1),
             chr(9), ''), '''', ''), '=') AS sides
  FROM label_members
  WHERE block IS NOT NULL AND semis_before = block_semis),
label_pairs AS (
  SELECT format, trim(sides[1], {_TRIM}) AS code, trim(sides[2], {_TRIM}) AS label, line_no
  FROM label_entries WHERE len(sides) = 2),
catalog AS (
  SELECT format, code, label FROM (
    SELECT *, row_number() OVER (PARTITION BY format, code ORDER BY line_no DESC) AS rn FROM label_pairs)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM (VALUES ('i94visa', '1', 'Business'), ('i94visa', '2', 'Pleasure'),
                        ('i94visa', '3', 'Student')) v(format, code, label)),
countries AS (
  SELECT country_code, arg_min(country_name, code) AS country_name FROM (
    SELECT TRY_CAST(code AS INTEGER) AS country_code, {_title('label')} AS country_name, code
    FROM catalog WHERE format = 'i94cntyl')
  WHERE country_code IS NOT NULL GROUP BY country_code)"""

_TEMP_DT = ("CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
            "THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END")

CLEAN_TEMPERATURE_CTE = f"""
temp_typed AS (
  SELECT DISTINCT * FROM (
    SELECT {_TEMP_DT} AS dt, {_dbl('AverageTemperature')} AS AverageTemperature,
           {_dbl('AverageTemperatureUncertainty')} AS AverageTemperatureUncertainty,
           City, {_title('Country')} AS Country, Latitude, Longitude
    FROM temperature)
  WHERE dt >= DATE '2010-01-01'
    AND NOT (AverageTemperature IS NULL AND AverageTemperatureUncertainty IS NULL)),
clean_temperature AS (
  SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country,
         {_signed('Latitude')} AS Latitude, {_signed('Longitude')} AS Longitude
  FROM temp_typed)"""

_DEMO_COLS = ["city", "state", "median_age", "male_population", "female_population", "total_population",
              "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", '"count"']

CLEAN_DEMOGRAPHICS_CTE = f"""
demo_typed AS (
  SELECT DISTINCT city, state, {_dbl('median_age')} AS median_age,
         {_int('male_population', 'BIGINT')} AS male_population,
         {_int('female_population', 'BIGINT')} AS female_population,
         {_int('total_population', 'BIGINT')} AS total_population,
         {_int('number_of_veterans', 'BIGINT')} AS number_of_veterans,
         {_int('foreign_born', 'BIGINT')} AS foreign_born,
         {_dbl('average_household_size')} AS average_household_size,
         state_code, race, {_int('"count"', 'BIGINT')} AS "count"
  FROM demographics),
clean_demographics AS (
  SELECT city, state, median_age, male_population, female_population, total_population,
         number_of_veterans, foreign_born, average_household_size, upper(state_code) AS state_code,
         race, "count"
  FROM demo_typed
  WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in _DEMO_COLS)}))"""

_AIR_COLS = ["ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
             "municipality", "gps_code", "iata_code", "local_code", "coordinates"]

CLEAN_AIRPORTS_CTE = f"""
air_typed AS (
  SELECT DISTINCT ident, type, {_title('name')} AS name, {_dbl('elevation_ft')} AS elevation_ft,
         continent, iso_country, iso_region, municipality, gps_code, nullif(iata_code, '0') AS iata_code,
         local_code, nullif(coordinates, '0, 0') AS coordinates
  FROM airports),
clean_airports AS (
  SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality, gps_code,
         iata_code, local_code,
         TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS longitude,
         TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                            THEN substr(coordinates, strpos(coordinates, ',') + 1) END) AS DOUBLE) AS latitude
  FROM air_typed
  WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in _AIR_COLS)}))"""

DIMENSIONS_CTE = f"""
dim_migrant AS (
  SELECT row_number() OVER (ORDER BY biryear ASC NULLS FIRST, gender ASC NULLS FIRST) AS migrant_id,
         biryear AS birth_year, gender
  FROM (SELECT DISTINCT biryear, gender FROM clean)),
dim_status AS (
  SELECT row_number() OVER (ORDER BY entdepa ASC NULLS FIRST, entdepd ASC NULLS FIRST,
                                     matflag ASC NULLS FIRST) AS status_flag_id,
         entdepa AS arrival_flag, entdepd AS departure_flag, matflag AS match_flag
  FROM (SELECT DISTINCT entdepa, entdepd, matflag FROM clean)),
dim_visa AS (
  SELECT row_number() OVER (ORDER BY i94visa ASC NULLS FIRST, visatype ASC NULLS FIRST,
                                     visapost ASC NULLS FIRST) AS visa_id, i94visa, visatype, visapost
  FROM (SELECT DISTINCT i94visa, visatype, visapost FROM clean)),
dim_date AS (
  SELECT date_id, DATE '1960-01-01' + date_id AS date, year(DATE '1960-01-01' + date_id)::INTEGER AS year,
         month(DATE '1960-01-01' + date_id)::INTEGER AS month, day(DATE '1960-01-01' + date_id)::INTEGER AS day,
         (dayofweek(DATE '1960-01-01' + date_id) + 1)::INTEGER AS weekday
  FROM (SELECT arrdate AS date_id FROM clean WHERE arrdate IS NOT NULL
        UNION SELECT depdate FROM clean WHERE depdate IS NOT NULL)),
dim_demographics AS (
  SELECT * FROM (
    SELECT state_code, state, round(avg(median_age), 2) AS median_age,
           CAST(sum(total_population) AS BIGINT) AS total_population,
           CAST(sum(male_population) AS BIGINT) AS male_population,
           CAST(sum(female_population) AS BIGINT) AS female_population,
           CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
           round(avg(average_household_size), 2) AS average_household_size
    FROM clean_demographics GROUP BY state_code, state)
  WHERE NOT (median_age IS NULL AND total_population IS NULL AND male_population IS NULL
             AND female_population IS NULL AND foreign_born IS NULL AND average_household_size IS NULL)),
dim_airport AS (
  SELECT iata_code, ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality,
         gps_code, local_code
  FROM (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY ident) AS rn
        FROM clean_airports WHERE iata_code IS NOT NULL)
  WHERE rn = 1),
dim_country_temperature AS (
  SELECT c.country_code, c.country_name, t.average_temperature, t.average_temperature_uncertainty
  FROM countries c LEFT JOIN (
    SELECT Country, round(avg(AverageTemperature), 2) AS average_temperature,
           round(avg(AverageTemperatureUncertainty), 2) AS average_temperature_uncertainty
    FROM clean_temperature GROUP BY Country) t ON c.country_name = t.Country),
fact AS (
  SELECT c.cicid, c.arrdate AS date_id_arrdate, c.depdate AS date_id_depdate,
         c.i94cit AS country_code_i94cit, c.i94res AS country_code_i94res, c.i94port AS iata_code_i94port,
         c.i94mode, c.i94addr AS state_code_i94addr, v.visa_id, s.status_flag_id, m.migrant_id,
         c.airline, c.admnum, c.fltno
  FROM clean c
  JOIN dim_visa v ON c.i94visa IS NOT DISTINCT FROM v.i94visa AND c.visatype IS NOT DISTINCT FROM v.visatype
                 AND c.visapost IS NOT DISTINCT FROM v.visapost
  JOIN dim_status s ON c.entdepa IS NOT DISTINCT FROM s.arrival_flag
                   AND c.entdepd IS NOT DISTINCT FROM s.departure_flag
                   AND c.matflag IS NOT DISTINCT FROM s.match_flag
  JOIN dim_migrant m ON c.biryear IS NOT DISTINCT FROM m.birth_year AND c.gender IS NOT DISTINCT FROM m.gender)"""

WAREHOUSE_CTES = ",\n".join([CONFORMED_ARRIVALS_CTE, CLEAN_ARRIVALS_CTE, LABEL_CATALOG_CTE,
                             CLEAN_TEMPERATURE_CTE, CLEAN_DEMOGRAPHICS_CTE, CLEAN_AIRPORTS_CTE,
                             DIMENSIONS_CTE])


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


def _pct(part: str, whole: str) -> str:
    return f"round(CASE WHEN {whole} > 0 THEN {part} * 100.0 / {whole} END, 2)"


# ---- sources and cleaners ---------------------------------------------------------------------

CONFORM_ARRIVALS_SQL = _with("SELECT * FROM conformed")
CLEAN_ARRIVALS_SQL = _with("SELECT * FROM clean")
PARSE_LABEL_CATALOG_SQL = _with("SELECT * FROM catalog")
COUNTRY_LOOKUP_SQL = _with("SELECT * FROM countries")
CLEAN_TEMPERATURE_SQL = _with("SELECT * FROM clean_temperature")
CLEAN_DEMOGRAPHICS_SQL = _with("SELECT * FROM clean_demographics")
CLEAN_AIRPORTS_SQL = _with("SELECT * FROM clean_airports")

# ---- dimensions and fact ----------------------------------------------------------------------

DIM_MIGRANT_SQL = _with("SELECT * FROM dim_migrant")
DIM_STATUS_SQL = _with("SELECT * FROM dim_status")
DIM_VISA_SQL = _with("SELECT * FROM dim_visa")
DIM_DATE_SQL = _with("SELECT * FROM dim_date")
DIM_DEMOGRAPHICS_SQL = _with("SELECT * FROM dim_demographics")
DIM_AIRPORT_SQL = _with("SELECT * FROM dim_airport")
DIM_COUNTRY_TEMPERATURE_SQL = _with("SELECT * FROM dim_country_temperature")
FACT_ARRIVALS_SQL = _with("SELECT * FROM fact")
FACT_ARRIVALS_STRICT_JOINS_SQL = _with(
    "SELECT * FROM fact f WHERE f.cicid IN (SELECT cicid FROM clean WHERE i94visa IS NOT NULL AND "
    "visatype IS NOT NULL AND visapost IS NOT NULL AND entdepa IS NOT NULL AND entdepd IS NOT NULL AND "
    "matflag IS NOT NULL AND biryear IS NOT NULL AND gender IS NOT NULL)")
PREVIEW_FACT_SQL = _with("SELECT * FROM fact ORDER BY cicid LIMIT 5")

DIM_DEMOGRAPHICS_CITY_ONCE_SQL = _with("""
SELECT * FROM (
  SELECT state_code, state, round(avg(median_age), 2) AS median_age,
         CAST(sum(total_population) AS BIGINT) AS total_population,
         CAST(sum(male_population) AS BIGINT) AS male_population,
         CAST(sum(female_population) AS BIGINT) AS female_population,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
         round(avg(average_household_size), 2) AS average_household_size
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY city, state_code, state
                                       ORDER BY total_population DESC NULLS LAST, median_age ASC NULLS LAST,
                                                male_population DESC, female_population DESC,
                                                number_of_veterans DESC, foreign_born DESC,
                                                average_household_size DESC) AS rn
          FROM clean_demographics) WHERE rn = 1)
  GROUP BY state_code, state)
WHERE NOT (median_age IS NULL AND total_population IS NULL AND male_population IS NULL
           AND female_population IS NULL AND foreign_born IS NULL AND average_household_size IS NULL)""")

# ---- analyses ---------------------------------------------------------------------------------

_CLIMATE = ("CASE WHEN t.average_temperature IS NULL THEN 'unknown' "
            "WHEN t.average_temperature < 15.0 THEN 'cooler' ELSE 'warmer' END")

ARRIVALS_BY_CLIMATE_SQL = _with(f"""
, per AS (SELECT {_CLIMATE} AS climate, count(*) AS n
          FROM fact f LEFT JOIN dim_country_temperature t ON f.country_code_i94res = t.country_code
          GROUP BY 1),
axis AS (SELECT * FROM (VALUES ('cooler'), ('warmer'), ('unknown')) a(climate))
SELECT climate, CAST(coalesce(n, 0) AS BIGINT) AS arrivals,
       coalesce({_pct('coalesce(n, 0)', 'sum(coalesce(n, 0)) OVER ()')}, 0.0) AS pct
FROM axis LEFT JOIN per USING (climate)""")

ARRIVALS_BY_CLIMATE_AND_MONTH_SQL = _with(f"""
, per AS (SELECT year(DATE '1960-01-01' + f.date_id_arrdate)::INTEGER AS year,
                 month(DATE '1960-01-01' + f.date_id_arrdate)::INTEGER AS month, {_CLIMATE} AS climate,
                 count(*) AS n
          FROM fact f LEFT JOIN dim_country_temperature t ON f.country_code_i94res = t.country_code
          GROUP BY ALL),
months AS (SELECT DISTINCT year, month FROM per),
axis AS (SELECT m.year, m.month, a.climate FROM months m
         JOIN (VALUES ('cooler'), ('warmer'), ('unknown')) a(climate) ON true)
SELECT a.year, a.month, a.climate, CAST(coalesce(p.n, 0) AS BIGINT) AS arrivals,
       {_pct('coalesce(p.n, 0)', 'sum(coalesce(p.n, 0)) OVER (PARTITION BY a.year, a.month)')} AS pct
FROM axis a LEFT JOIN per p ON a.year IS NOT DISTINCT FROM p.year AND a.month IS NOT DISTINCT FROM p.month
                           AND a.climate = p.climate""")

ARRIVALS_BY_RESIDENCE_COUNTRY_SQL = _with(f"""
SELECT p.country_code, t.country_name, t.average_temperature, p.arrivals,
       {_pct('p.arrivals', 'sum(p.arrivals) OVER ()')} AS pct
FROM (SELECT country_code_i94res AS country_code, count(*) AS arrivals FROM fact GROUP BY 1) p
LEFT JOIN dim_country_temperature t ON p.country_code = t.country_code""")

ARRIVALS_BY_PORT_SQL = _with("""
SELECT p.port_code, c.label AS port_name, a.name AS airport_name, a.type AS airport_type, p.arrivals,
       p.air_arrivals
FROM (SELECT iata_code_i94port AS port_code, count(*) AS arrivals, count_if(i94mode = 1) AS air_arrivals
      FROM fact GROUP BY 1) p
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94prtl') c ON p.port_code = c.code
LEFT JOIN dim_airport a ON p.port_code = a.iata_code""")

ARRIVALS_BY_VISA_CLASS_SQL = _with(f"""
SELECT i94visa, visatype,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_name,
       arrivals, posts, {_pct('arrivals', 'sum(arrivals) OVER (PARTITION BY i94visa)')} AS pct_of_class
FROM (SELECT v.i94visa, v.visatype, count(*) AS arrivals, count(DISTINCT v.visapost) AS posts
      FROM fact f JOIN dim_visa v ON f.visa_id = v.visa_id GROUP BY ALL)""")

ARRIVALS_BY_STATE_PER_CAPITA_SQL = _with("""
SELECT p.state_code, p.arrivals, d.total_population,
       CASE WHEN d.total_population > 0 THEN p.arrivals * 100000.0 / d.total_population END AS per_100k,
       CASE WHEN d.total_population > 0 THEN d.fb * 100.0 / d.total_population END AS foreign_born_pct
FROM (SELECT state_code_i94addr AS state_code, count(*) AS arrivals FROM fact
      WHERE state_code_i94addr IS NOT NULL GROUP BY 1) p
LEFT JOIN (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS total_population,
                  sum(foreign_born) AS fb
           FROM dim_demographics GROUP BY state_code) d ON p.state_code = d.state_code""")

MONTHLY_ARRIVALS_BY_MODE_SQL = _with("""
SELECT d.year, d.month, f.i94mode,
       CASE f.i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END
         AS mode_name,
       count(*) AS arrivals
FROM fact f JOIN dim_date d ON f.date_id_arrdate = d.date_id GROUP BY ALL""")

ARRIVALS_BY_WEEKDAY_SQL = _with("""
SELECT w.weekday,
       (SELECT count(*) FROM fact f JOIN dim_date d ON f.date_id_arrdate = d.date_id
        WHERE d.weekday = w.weekday) AS arrivals,
       (SELECT count(*) FROM fact f JOIN dim_date d ON f.date_id_depdate = d.date_id
        WHERE d.weekday = w.weekday) AS departures
FROM (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8)) w""")

STAY_LENGTH_BY_VISA_CLASS_SQL = _with(f"""
SELECT i94visa, count(*) AS records, count(stay) AS stays, avg(stay) AS mean_stay,
       CAST(max(stay) AS INTEGER) AS max_stay, {_pct('count_if(depdate IS NULL)', 'count(*)')} AS open_pct,
       count_if(depdate < arrdate) AS bad_dates
FROM (SELECT *, CASE WHEN depdate >= arrdate THEN depdate - arrdate END AS stay FROM clean)
GROUP BY i94visa""")

TOP_PORTS_PER_AIRLINE_SQL = _with("""
SELECT airline, CAST(rank AS INTEGER) AS rank, port_code, arrivals FROM (
  SELECT airline, port_code, arrivals,
         row_number() OVER (PARTITION BY airline ORDER BY arrivals DESC, port_code ASC) AS rank
  FROM (SELECT airline, iata_code_i94port AS port_code, count(*) AS arrivals FROM fact
        WHERE airline IS NOT NULL AND iata_code_i94port IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3""")

TOP_COUNTRIES_PER_PORT_SQL = _with(f"""
SELECT port_code, CAST(rank AS INTEGER) AS rank, p.country_code, c.country_name, arrivals, share FROM (
  SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, country_code ASC) AS rank,
         {_pct('arrivals', 'sum(arrivals) OVER (PARTITION BY port_code)')} AS share
  FROM (SELECT iata_code_i94port AS port_code, country_code_i94res AS country_code, count(*) AS arrivals
        FROM fact WHERE iata_code_i94port IS NOT NULL AND country_code_i94res IS NOT NULL GROUP BY 1, 2)) p
LEFT JOIN countries c ON p.country_code = c.country_code
WHERE rank <= 5""")

_STATE_NAME = """coalesce(s.label, CASE WHEN {code} IS NOT NULL THEN
  (SELECT label FROM catalog WHERE format = 'i94addrl' AND code = '99') END)"""

PORT_STATE_FLOWS_SQL = _with(f"""
SELECT port_code, CAST(rank AS INTEGER) AS rank, state_code, {_STATE_NAME.format(code='state_code')} AS state_name,
       arrivals, share FROM (
  SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, state_code ASC) AS rank,
         {_pct('arrivals', 'sum(arrivals) OVER (PARTITION BY port_code)')} AS share
  FROM (SELECT iata_code_i94port AS port_code, state_code_i94addr AS state_code, count(*) AS arrivals
        FROM fact WHERE iata_code_i94port IS NOT NULL AND state_code_i94addr IS NOT NULL GROUP BY 1, 2)) p
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94addrl') s ON p.state_code = s.code
WHERE rank <= 3""")

LATE_RECORDS_BY_EXTRACT_MONTH_SQL = _with("""
SELECT i94yr, i94mon, count(*) AS records,
       count_if(year(arrived) * 12 + month(arrived) < i94yr * 12 + i94mon) AS late_arrivals,
       count_if(filed - arrived > 30) AS late_filings,
       count_if(filed IS NULL) AS bad_filed
FROM (SELECT *, DATE '1960-01-01' + arrdate AS arrived,
             CASE WHEN regexp_matches(dtadfile, '^[0-9]{8}$')
                  THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed
      FROM clean)
GROUP BY i94yr, i94mon""")

TEMPERATURE_TREND_BY_COUNTRY_SQL = _with("""
SELECT Country AS country, year(dt)::INTEGER AS year, round(avg(AverageTemperature), 2) AS mean_temperature,
       count(*) AS readings, count(DISTINCT City) AS cities
FROM clean_temperature GROUP BY 1, 2""")

TRAVELLER_AGE_PROFILE_BY_COUNTRY_SQL = _with(f"""
SELECT p.country_code, c.country_name, records, aged, mean_age,
       {_pct('minors', 'aged')} AS minors_pct, {_pct('over65', 'aged')} AS over65_pct
FROM (SELECT i94res AS country_code, count(*) AS records, count(i94bir) AS aged, avg(i94bir) AS mean_age,
             count_if(i94bir < 18) AS minors, count_if(i94bir > 65) AS over65
      FROM clean GROUP BY 1) p
LEFT JOIN countries c ON p.country_code = c.country_code""")

ARRIVALS_BY_STATUS_SQL = _with("""
SELECT s.status_flag_id, s.arrival_flag, s.departure_flag, s.match_flag,
       CASE s.arrival_flag WHEN 'G' THEN 'admitted' WHEN 'O' THEN 'paroled' WHEN 'R' THEN 'departed'
         WHEN 'K' THEN 'lost form or deceased' WHEN 'N' THEN 'apprehended' WHEN 'T' THEN 'overstayed'
         WHEN 'Z' THEN 'adjusted to permanent residence' END AS arrival_word,
       CASE s.departure_flag WHEN 'G' THEN 'admitted' WHEN 'O' THEN 'paroled' WHEN 'R' THEN 'departed'
         WHEN 'K' THEN 'lost form or deceased' WHEN 'N' THEN 'apprehended' WHEN 'T' THEN 'overstayed'
         WHEN 'Z' THEN 'adjusted to permanent residence' END AS departure_word,
       count(*) AS arrivals
FROM fact f JOIN dim_status s ON f.status_flag_id = s.status_flag_id GROUP BY ALL""")

OPEN_ADMISSIONS_BY_COUNTRY_SQL = _with(f"""
SELECT p.country_code, c.country_name, records, open_records, expired,
       {_pct('expired', 'records')} AS expired_pct
FROM (SELECT i94res AS country_code, count(*) AS records, count_if(depdate IS NULL) AS open_records,
             count_if(depdate IS NULL AND until < DATE '2017-01-01') AS expired
      FROM (SELECT *, CASE WHEN regexp_matches(dtaddto, '^[0-9]{{8}}$')
                           THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until FROM clean)
      GROUP BY 1) p
LEFT JOIN countries c ON p.country_code = c.country_code""")

ADMISSION_NUMBER_REUSE_SQL = _with("""
SELECT admnum, count(DISTINCT cicid) AS records, min(DATE '1960-01-01' + arrdate) AS first_arrival,
       max(DATE '1960-01-01' + arrdate) AS last_arrival, count(DISTINCT i94port) AS ports
FROM clean WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(DISTINCT cicid) >= 2""")

PORT_AIRPORT_COVERAGE_SQL = _with(f"""
SELECT (SELECT count(*) FROM catalog WHERE format = 'i94prtl') AS listed_ports,
       count(port) AS used_ports, count_if(matched) AS matched_ports,
       CAST(coalesce(sum(CASE WHEN matched THEN n END), 0) AS BIGINT) AS matched_arrivals,
       coalesce({_pct('coalesce(sum(CASE WHEN matched THEN n END), 0)', 'sum(n)')}, 0.0) AS matched_pct
FROM (SELECT f.port, f.n, a.iata_code IS NOT NULL AND f.port IS NOT NULL AS matched
      FROM (SELECT iata_code_i94port AS port, count(*) AS n FROM fact GROUP BY 1) f
      LEFT JOIN dim_airport a ON f.port = a.iata_code)""")

ARRIVALS_BY_GENDER_AND_AGE_BAND_SQL = _with("""
SELECT m.gender, CAST(floor(m.birth_year / 10) * 10 AS INTEGER) AS cohort, count(*) AS arrivals
FROM fact f JOIN dim_migrant m ON f.migrant_id = m.migrant_id GROUP BY ALL""")

AIRPORTS_BY_COUNTRY_AND_TYPE_SQL = _with("""
SELECT iso_country, type, count(*) AS airfields, count(iata_code) AS with_iata,
       min(elevation_ft) AS min_elevation_ft, max(elevation_ft) AS max_elevation_ft,
       count_if(longitude IS NOT NULL AND latitude IS NOT NULL) AS located
FROM clean_airports GROUP BY 1, 2""")

DECODE_LABELS_SQL = _with(f"""
SELECT c.cicid, p.label AS port_name, m.label AS mode_name,
       {_STATE_NAME.format(code='c.i94addr')} AS state_name, v.label AS visa_name,
       k.country_name AS residence_country
FROM clean c
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94prtl') p ON c.i94port = p.code
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94model') m ON CAST(c.i94mode AS VARCHAR) = m.code
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94addrl') s ON c.i94addr = s.code
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94visa') v ON CAST(c.i94visa AS VARCHAR) = v.code
LEFT JOIN countries k ON c.i94res = k.country_code""")

UNLISTED_CODES_REPORT_SQL = _with("""
SELECT 'port' AS code_kind, i94port AS code, count(*) AS records FROM clean
WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM catalog WHERE format = 'i94prtl') GROUP BY 2
UNION ALL
SELECT 'state', i94addr, count(*) FROM clean
WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM catalog WHERE format = 'i94addrl') GROUP BY 2
UNION ALL
SELECT 'residence', CAST(i94res AS VARCHAR), count(*) FROM clean
WHERE i94res IS NOT NULL AND i94res NOT IN (SELECT country_code FROM countries) GROUP BY 2
UNION ALL
SELECT 'citizenship', CAST(i94cit AS VARCHAR), count(*) FROM clean
WHERE i94cit IS NOT NULL AND i94cit NOT IN (SELECT country_code FROM countries) GROUP BY 2""")

APPROX_DISTINCT_TRAVELLERS_BY_PORT_SQL = _with("""
SELECT i94port AS port_code, count(DISTINCT admnum) AS travellers FROM clean
WHERE i94port IS NOT NULL AND admnum IS NOT NULL GROUP BY 1""")

# ---- profiles of the raw sources -----------------------------------------------------------------

TEMPERATURE_DATE_RANGE_SQL = f"""
SELECT min(dt) AS min_text, max(dt) AS max_text, min(d) AS min_date, max(d) AS max_date,
       count_if(d IS NULL) AS rows_unparsed
FROM (SELECT dt, {_TEMP_DT} AS d FROM temperature)"""

TABLE_SHAPE_SQL = """
SELECT 'arrivals' AS table_name, count(*) AS row_count, 28 AS column_count FROM arrivals
UNION ALL SELECT 'arrival_sample', count(*), 29 FROM arrival_sample
UNION ALL SELECT 'temperature', count(*), 7 FROM temperature
UNION ALL SELECT 'demographics', count(*), 12 FROM demographics
UNION ALL SELECT 'airports', count(*), 12 FROM airports
UNION ALL SELECT 'code_label_lines', count(*), 2 FROM code_label_lines"""

DISTINCT_ROW_CHECK_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS surplus, rows = distinct_rows AS all_unique
FROM (SELECT 'arrivals' AS table_name, (SELECT count(*) FROM arrivals) AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS distinct_rows
      UNION ALL SELECT 'arrival_sample', (SELECT count(*) FROM arrival_sample),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_sample))
      UNION ALL SELECT 'temperature', (SELECT count(*) FROM temperature),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM temperature))
      UNION ALL SELECT 'demographics', (SELECT count(*) FROM demographics),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics))
      UNION ALL SELECT 'airports', (SELECT count(*) FROM airports),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)))"""

_SAMPLE_NUMERIC = [(c, k) for c, k in _ARRIVAL_TYPES if k]
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _sample_value(c: str) -> str:
    return f"CASE WHEN {_Q[c]} IN ({_TOKENS}) THEN NULL ELSE {_Q[c]} END"


READ_ARRIVAL_SAMPLE_SQL = "SELECT " + ", ".join(
    (f"TRY_CAST(trunc(TRY_CAST({_sample_value(c)} AS DECIMAL(38, 10))) AS {k}) AS {_Q[c]}" if k
     else f"{_sample_value(c)} AS {_Q[c]}") for c, k in _ARRIVAL_TYPES) + " FROM arrival_sample"

CHECK_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, '{(k or 'STRING').lower().replace('integer', 'int')}' AS declared_type, "
    f"count({_sample_value(c)}) AS present, "
    + (f"count_if({_sample_value(c)} IS NOT NULL AND TRY_CAST(trunc(TRY_CAST({_sample_value(c)} "
       f"AS DECIMAL(38, 10))) AS {k}) IS NULL)" if k else "0")
    + " AS misfits FROM arrival_sample" for c, k in _ARRIVAL_TYPES)

# ---- warehouse checks -------------------------------------------------------------------------------

CHECK_ROW_COUNTS_SQL = _with("""
SELECT table_name, row_count, row_count >= 1 AS passed FROM (
  SELECT 'migrant' AS table_name, (SELECT count(*) FROM dim_migrant) AS row_count
  UNION ALL SELECT 'status', (SELECT count(*) FROM dim_status)
  UNION ALL SELECT 'visa', (SELECT count(*) FROM dim_visa)
  UNION ALL SELECT 'demographics', (SELECT count(*) FROM dim_demographics)
  UNION ALL SELECT 'airport', (SELECT count(*) FROM dim_airport)
  UNION ALL SELECT 'country_temperature', (SELECT count(*) FROM dim_country_temperature)
  UNION ALL SELECT 'date', (SELECT count(*) FROM dim_date)
  UNION ALL SELECT 'fact_immigration', (SELECT count(*) FROM fact))""")


def _pk(table: str, source: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, count_if({key} IS NULL) AS null_keys, "
            f"count({key}) - count(DISTINCT {key}) AS surplus_keys FROM {source}")


CHECK_PRIMARY_KEYS_SQL = _with(
    "SELECT *, null_keys = 0 AND surplus_keys = 0 AS passed FROM (\n" + "\nUNION ALL\n".join([
        _pk("migrant", "dim_migrant", "migrant_id"), _pk("status", "dim_status", "status_flag_id"),
        _pk("visa", "dim_visa", "visa_id"), _pk("demographics", "dim_demographics", "state_code"),
        _pk("airport", "dim_airport", "iata_code"),
        _pk("country_temperature", "dim_country_temperature", "country_code"),
        _pk("date", "dim_date", "date_id"), _pk("fact_immigration", "fact", "cicid")]) + ")")


def _fk(col: str, table: str, source: str, key: str) -> str:
    return (f"SELECT '{col}' AS fk_column, '{table}' AS ref_table, "
            f"count_if({col} IS NOT NULL AND {col} IN (SELECT {key} FROM {source})) AS matched, "
            f"count_if({col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {source} WHERE {key} IS NOT NULL))"
            f" AS orphans, count_if({col} IS NULL) AS nulls FROM fact")


CHECK_FOREIGN_KEYS_SQL = _with("\nUNION ALL\n".join([
    _fk("date_id_arrdate", "date", "dim_date", "date_id"),
    _fk("date_id_depdate", "date", "dim_date", "date_id"),
    _fk("country_code_i94cit", "country_temperature", "dim_country_temperature", "country_code"),
    _fk("country_code_i94res", "country_temperature", "dim_country_temperature", "country_code"),
    _fk("iata_code_i94port", "airport", "dim_airport", "iata_code"),
    _fk("state_code_i94addr", "demographics", "dim_demographics", "state_code"),
    _fk("visa_id", "visa", "dim_visa", "visa_id"),
    _fk("status_flag_id", "status", "dim_status", "status_flag_id"),
    _fk("migrant_id", "migrant", "dim_migrant", "migrant_id")]))

CHECK_COMPLETENESS_SQL = _with("""
SELECT (SELECT count(*) FROM conformed) AS source_rows,
       (SELECT count(DISTINCT cicid) FROM conformed) AS source_ids,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM (SELECT DISTINCT cicid FROM clean WHERE cicid IS NOT NULL
                              EXCEPT SELECT cicid FROM fact)) AS lost_ids,
       (SELECT count(*) FROM (SELECT DISTINCT cicid FROM clean WHERE cicid IS NOT NULL
                              EXCEPT SELECT cicid FROM fact)) = 0
         AND (SELECT count(*) FROM fact) = (SELECT count(*) FROM clean) AS passed""")

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "conform_arrivals": CONFORM_ARRIVALS_SQL,
    "clean_arrivals": CLEAN_ARRIVALS_SQL,
    "parse_label_catalog": PARSE_LABEL_CATALOG_SQL,
    "country_lookup": COUNTRY_LOOKUP_SQL,
    "clean_temperature": CLEAN_TEMPERATURE_SQL,
    "clean_demographics": CLEAN_DEMOGRAPHICS_SQL,
    "clean_airports": CLEAN_AIRPORTS_SQL,
    "dim_migrant": DIM_MIGRANT_SQL,
    "dim_status": DIM_STATUS_SQL,
    "dim_visa": DIM_VISA_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_demographics": DIM_DEMOGRAPHICS_SQL,
    "dim_demographics_city_once": DIM_DEMOGRAPHICS_CITY_ONCE_SQL,
    "dim_airport": DIM_AIRPORT_SQL,
    "dim_country_temperature": DIM_COUNTRY_TEMPERATURE_SQL,
    "fact_arrivals": FACT_ARRIVALS_SQL,
    "fact_arrivals_strict_joins": FACT_ARRIVALS_STRICT_JOINS_SQL,
    "preview_fact": PREVIEW_FACT_SQL,
    "arrivals_by_climate": ARRIVALS_BY_CLIMATE_SQL,
    "arrivals_by_climate_and_month": ARRIVALS_BY_CLIMATE_AND_MONTH_SQL,
    "arrivals_by_residence_country": ARRIVALS_BY_RESIDENCE_COUNTRY_SQL,
    "arrivals_by_port": ARRIVALS_BY_PORT_SQL,
    "arrivals_by_visa_class": ARRIVALS_BY_VISA_CLASS_SQL,
    "arrivals_by_state_per_capita": ARRIVALS_BY_STATE_PER_CAPITA_SQL,
    "monthly_arrivals_by_mode": MONTHLY_ARRIVALS_BY_MODE_SQL,
    "arrivals_by_weekday": ARRIVALS_BY_WEEKDAY_SQL,
    "stay_length_by_visa_class": STAY_LENGTH_BY_VISA_CLASS_SQL,
    "top_ports_per_airline": TOP_PORTS_PER_AIRLINE_SQL,
    "top_countries_per_port": TOP_COUNTRIES_PER_PORT_SQL,
    "port_state_flows": PORT_STATE_FLOWS_SQL,
    "late_records_by_extract_month": LATE_RECORDS_BY_EXTRACT_MONTH_SQL,
    "temperature_trend_by_country": TEMPERATURE_TREND_BY_COUNTRY_SQL,
    "traveller_age_profile_by_country": TRAVELLER_AGE_PROFILE_BY_COUNTRY_SQL,
    "arrivals_by_status": ARRIVALS_BY_STATUS_SQL,
    "open_admissions_by_country": OPEN_ADMISSIONS_BY_COUNTRY_SQL,
    "admission_number_reuse": ADMISSION_NUMBER_REUSE_SQL,
    "port_airport_coverage": PORT_AIRPORT_COVERAGE_SQL,
    "arrivals_by_gender_and_age_band": ARRIVALS_BY_GENDER_AND_AGE_BAND_SQL,
    "airports_by_country_and_type": AIRPORTS_BY_COUNTRY_AND_TYPE_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "unlisted_codes_report": UNLISTED_CODES_REPORT_SQL,
    "approx_distinct_travellers_by_port": APPROX_DISTINCT_TRAVELLERS_BY_PORT_SQL,
    "temperature_date_range": TEMPERATURE_DATE_RANGE_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "distinct_row_check": DISTINCT_ROW_CHECK_SQL,
    "read_arrival_sample": READ_ARRIVAL_SAMPLE_SQL,
    "check_column_types": CHECK_COLUMN_TYPES_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_completeness": CHECK_COMPLETENESS_SQL,
}


# ---- per-column profiles of the raw sources ----------------------------------------------------

#: Raw source tables and their stored columns with DuckDB types, in stored order.
RAW_COLUMNS = {
    "arrivals": [(c, "DOUBLE" if k else "VARCHAR") for c, k in _ARRIVAL_TYPES],
    "arrival_sample": [("unnamed_0", "VARCHAR")] + [(c, "VARCHAR") for c, _ in _ARRIVAL_TYPES],
    "temperature": [("dt", "VARCHAR"), ("AverageTemperature", "DOUBLE"),
                    ("AverageTemperatureUncertainty", "DOUBLE"), ("City", "VARCHAR"),
                    ("Country", "VARCHAR"), ("Latitude", "VARCHAR"), ("Longitude", "VARCHAR")],
    "demographics": [("city", "VARCHAR"), ("state", "VARCHAR"), ("median_age", "DOUBLE"),
                     ("male_population", "DOUBLE"), ("female_population", "DOUBLE"),
                     ("total_population", "BIGINT"), ("number_of_veterans", "DOUBLE"),
                     ("foreign_born", "DOUBLE"), ("average_household_size", "DOUBLE"),
                     ("state_code", "VARCHAR"), ("race", "VARCHAR"), ("count", "BIGINT")],
    "airports": [("ident", "VARCHAR"), ("type", "VARCHAR"), ("name", "VARCHAR"),
                 ("elevation_ft", "DOUBLE"), ("continent", "VARCHAR"), ("iso_country", "VARCHAR"),
                 ("iso_region", "VARCHAR"), ("municipality", "VARCHAR"), ("gps_code", "VARCHAR"),
                 ("iata_code", "VARCHAR"), ("local_code", "VARCHAR"), ("coordinates", "VARCHAR")],
    "code_label_lines": [("line_no", "BIGINT"), ("line", "VARCHAR")],
}
_SPARK_TYPE = {"DOUBLE": "double", "VARCHAR": "string", "BIGINT": "bigint"}
_PROFILED = ("arrivals", "arrival_sample", "temperature", "demographics", "airports")


def _strict_missing(col: str, kind: str) -> str:
    return f'("{col}" IS NULL OR isnan("{col}"))' if kind == "DOUBLE" else f'"{col}" IS NULL'


def _loose_missing(col: str, kind: str) -> str:
    if kind == "VARCHAR":
        return (f'("{col}" IS NULL OR "{col}" = \'\' OR strpos("{col}", \'None\') > 0 '
                f'OR strpos("{col}", \'NULL\') > 0)')
    return _strict_missing(col, kind)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS col_name, "
    f"round_even(CASE WHEN count(*) > 0 THEN count_if({_strict_missing(c, k)}) * 100.0 / count(*) END, 2) "
    f"AS perc FROM {t}"
    for t in _PROFILED for c, k in RAW_COLUMNS[t])

LOOSE_SPARSE_COLUMNS_SQL = "SELECT table_name, col_name, perc, coalesce(perc > 90, false) AS dropped FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS col_name, "
        f"CASE WHEN count(*) > 0 THEN count_if({_loose_missing(c, k)}) * 100.0 / count(*) END AS perc FROM {t}"
        for t in ("arrivals", "temperature", "demographics", "airports", "arrival_sample")
        for c, k in RAW_COLUMNS[t]) + ")"

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS col_name, {i + 1} AS position, '{_SPARK_TYPE[k]}' AS data_type, "
    f"count_if(NOT {_strict_missing(c, k)}) AS non_null FROM {t}"
    for t in RAW_COLUMNS for i, (c, k) in enumerate(RAW_COLUMNS[t]))

TEMPERATURE_HISTOGRAM_SQL = _with("""
, vals AS (SELECT AverageTemperature AS v FROM clean_temperature WHERE AverageTemperature IS NOT NULL),
stats AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS w, count(*) AS n FROM vals),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
edges AS (SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, lo, hi FROM bins, stats
          WHERE n > 0 AND hi > lo),
counted AS (SELECT e.bin, e.lower, e.upper,
                   (SELECT count(*) FROM vals WHERE v >= e.lower AND (v < e.upper OR (e.bin = 10 AND v <= e.hi)))
                     AS count
            FROM edges e)
SELECT bin, lower, upper, count FROM counted
UNION ALL
SELECT 1, lo, lo, n FROM stats WHERE n > 0 AND hi = lo""")

ARRIVALS_BY_DIMENSION_SQL = _with(f"""
, sliced AS (SELECT t.country_name AS country_code_i94res__country_name, v.i94visa AS visa_id__i94visa,
                    count(*) AS arrivals
             FROM fact f LEFT JOIN dim_country_temperature t ON f.country_code_i94res = t.country_code
                         LEFT JOIN dim_visa v ON f.visa_id = v.visa_id
             GROUP BY ALL)
SELECT *, {_pct('arrivals', 'sum(arrivals) OVER ()')} AS pct FROM sliced""")

EXPORT_WAREHOUSE_CSV_SQL = _with("""
SELECT 'migrant' AS table_name, (SELECT count(*) FROM dim_migrant) AS row_count
UNION ALL SELECT 'status', (SELECT count(*) FROM dim_status)
UNION ALL SELECT 'visa', (SELECT count(*) FROM dim_visa)
UNION ALL SELECT 'demographics', (SELECT count(*) FROM dim_demographics)
UNION ALL SELECT 'airport', (SELECT count(*) FROM dim_airport)
UNION ALL SELECT 'country_temperature', (SELECT count(*) FROM dim_country_temperature)
UNION ALL SELECT 'date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_immigration', (SELECT count(*) FROM fact)""")

_RC_BODY = CHECK_ROW_COUNTS_SQL[len(_with("")):]
_PK_BODY = CHECK_PRIMARY_KEYS_SQL[len(_with("")):]
_FK_BODY = CHECK_FOREIGN_KEYS_SQL[len(_with("")):]

WAREHOUSE_QUALITY_REPORT_SQL = _with(f"""
SELECT 'row_count' AS "check", table_name, CAST(NULL AS VARCHAR) AS column_name, row_count AS value, passed
FROM ({_RC_BODY})
UNION ALL
SELECT 'primary_key', table_name, key_column, null_keys + surplus_keys, passed FROM ({_PK_BODY})
UNION ALL
SELECT 'foreign_key', 'fact_immigration', fk_column, orphans, true FROM ({_FK_BODY})""")

REFERENCE_SQL.update({
    "null_profile": NULL_PROFILE_SQL,
    "loose_sparse_columns": LOOSE_SPARSE_COLUMNS_SQL,
    "column_summary": COLUMN_SUMMARY_SQL,
    "temperature_histogram": TEMPERATURE_HISTOGRAM_SQL,
    "arrivals_by_dimension": ARRIVALS_BY_DIMENSION_SQL,
    "warehouse_quality_report": WAREHOUSE_QUALITY_REPORT_SQL,
    "ingest_label_catalog": PARSE_LABEL_CATALOG_SQL,
})

STAY_LENGTH_BY_PORT_SQL = _with(f"""
SELECT p.port_code, c.label AS port_name, records, stays, mean_stay, max_stay,
       {_pct('open_n', 'records')} AS open_pct
FROM (SELECT i94port AS port_code, count(*) AS records, count(stay) AS stays, avg(stay) AS mean_stay,
             CAST(max(stay) AS INTEGER) AS max_stay, count_if(depdate IS NULL) AS open_n
      FROM (SELECT *, CASE WHEN depdate >= arrdate THEN depdate - arrdate END AS stay FROM clean)
      WHERE i94port IS NOT NULL GROUP BY 1) p
LEFT JOIN (SELECT code, label FROM catalog WHERE format = 'i94prtl') c ON p.port_code = c.code""")

ARRIVALS_BY_AIRPORT_TYPE_SQL = _with(f"""
SELECT airport_type, continent, ports, arrivals, {_pct('arrivals', 'sum(arrivals) OVER ()')} AS pct
FROM (SELECT a.type AS airport_type, a.continent, count(DISTINCT f.iata_code_i94port) AS ports,
             count(*) AS arrivals
      FROM fact f JOIN dim_airport a ON f.iata_code_i94port = a.iata_code GROUP BY 1, 2)""")

REFERENCE_SQL.update({
    "stay_length_by_port": STAY_LENGTH_BY_PORT_SQL,
    "arrivals_by_airport_type": ARRIVALS_BY_AIRPORT_TYPE_SQL,
})

VISITORS_PRESENT_BY_STATE_SQL = _with("""
, stays AS (
  SELECT state_code_i94addr AS state_code, date_id_arrdate AS first_day, date_id_depdate AS last_day
  FROM fact WHERE date_id_arrdate IS NOT NULL AND NOT coalesce(date_id_depdate < date_id_arrdate, false)),
grid AS (
  SELECT state_code, day FROM (SELECT DISTINCT state_code FROM stays),
         (SELECT unnest(range(min(first_day), max(first_day) + 1)) AS day FROM stays))
SELECT g.state_code, DATE '1960-01-01' + CAST(day AS INTEGER) AS date, count(*) FILTER (first_day = day) AS arrivals,
       count(*) FILTER (last_day = day) AS departures,
       count(*) FILTER (first_day <= day AND coalesce(last_day >= day, true)) AS present
FROM grid g JOIN stays s ON g.state_code IS NOT DISTINCT FROM s.state_code GROUP BY 1, day""")

COUNTRY_NAME_OVERRIDES_SQL = _with(f"""
, readings AS (
  SELECT Country, round(avg(AverageTemperature), 2) AS average_temperature FROM (
    SELECT DISTINCT {_TEMP_DT} AS dt, {_dbl('AverageTemperature')} AS AverageTemperature,
           {_dbl('AverageTemperatureUncertainty')} AS AverageTemperatureUncertainty, Region, {_title('Country')} AS Country
    FROM temperature_by_region)
  WHERE dt >= DATE '2010-01-01' AND NOT (AverageTemperature IS NULL AND AverageTemperatureUncertainty IS NULL)
  GROUP BY 1),
matches AS (
  SELECT country_code, country_name, arg_max(Country, length(Country)) AS temperature_country
  FROM (SELECT *, regexp_replace(country_name, '^Invalid: ', '') AS name FROM countries
        WHERE country_name NOT IN (SELECT Country FROM readings))
  JOIN readings ON name = Country OR starts_with(name, Country || ' ') OR starts_with(name, Country || ',')
  GROUP BY 1, 2)
SELECT country_code, country_name, temperature_country, average_temperature,
       CASE WHEN average_temperature < 15 THEN 'cooler' WHEN average_temperature >= 15 THEN 'warmer'
            ELSE 'unknown' END AS climate,
       (SELECT count(*) FROM fact WHERE country_code_i94res = country_code) AS arrivals
FROM matches JOIN readings ON temperature_country = Country""")

REFERENCE_SQL.update({
    "visitors_present_by_state": VISITORS_PRESENT_BY_STATE_SQL,
    "country_name_overrides": COUNTRY_NAME_OVERRIDES_SQL,
})

REFRESH_DASHBOARD_TOTALS_SQL = _with("""
SELECT i94yr, i94mon, grouping(i94res) = 0 AS by_residence, grouping(i94addr) = 0 AS by_state, grouping(i94visa) = 0 AS by_visa,
       i94res, i94addr, i94visa, count(*) AS arrivals, count_if(depdate IS NULL) AS no_departure,
       count(*) FILTER (depdate >= arrdate) AS stays,
       coalesce(sum(CASE WHEN depdate >= arrdate THEN depdate - arrdate END), 0) AS stay_days
FROM clean GROUP BY i94yr, i94mon, CUBE (i94res, i94addr, i94visa)""")

#: Types of the warehouse tables' columns as the data dictionary names them.
_DICTIONARY_TABLES = {
    "migrant": ("dim_migrant", "migrant_id", "migrant_id bigint, birth_year int, gender string"),
    "status": ("dim_status", "status_flag_id", "status_flag_id bigint, arrival_flag string, departure_flag string, match_flag string"),
    "visa": ("dim_visa", "visa_id", "visa_id bigint, i94visa int, visatype string, visapost string"),
    "demographics": ("dim_demographics", "state_code",
                     "state_code string, state string, median_age double, total_population bigint, male_population bigint, "
                     "female_population bigint, foreign_born bigint, average_household_size double"),
    "airport": ("dim_airport", "iata_code",
                "iata_code string, ident string, type string, name string, elevation_ft double, continent string, "
                "iso_country string, iso_region string, municipality string, gps_code string, local_code string"),
    "country_temperature": ("dim_country_temperature", "country_code",
                            "country_code int, country_name string, average_temperature double, "
                            "average_temperature_uncertainty double"),
    "date": ("dim_date", "date_id", "date_id int, date date, year int, month int, day int, weekday int"),
    "fact_immigration": ("fact", "cicid",
                         "cicid bigint, date_id_arrdate int, date_id_depdate int, country_code_i94cit int, "
                         "country_code_i94res int, iata_code_i94port string, i94mode int, state_code_i94addr string, "
                         "visa_id bigint, status_flag_id bigint, migrant_id bigint, airline string, admnum bigint, fltno string"),
}

#: The data dictionary without its descriptions, whose wording is free.
WAREHOUSE_DATA_DICTIONARY_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, '{kind}' AS data_type, "
    f"{chr(39) + 'PK' + chr(39) if column == key else 'NULL'} AS key_role, count({column}) AS non_null, "
    f"count(DISTINCT {column}) AS distinct_values FROM {source}"
    for table, (source, key, columns) in _DICTIONARY_TABLES.items()
    for position, (column, kind) in enumerate((field.split() for field in columns.split(", ")), 1)))

REFERENCE_SQL.update({
    "refresh_dashboard_totals": REFRESH_DASHBOARD_TOTALS_SQL,
})

ARRIVALS_WIDE_SQL = _with("""
SELECT f.cicid, arrival.date AS arrival_date, departure.date AS departure_date,
       citizenship.country_name AS citizenship_country, residence.country_name AS residence_country,
       residence.average_temperature AS residence_temperature, f.iata_code_i94port AS port_code,
       a.name AS airport_name, a.type AS airport_type, a.iso_region AS airport_region, f.i94mode,
       f.state_code_i94addr AS state_code, d.state, d.state_population, d.state_foreign_born,
       v.i94visa, v.visatype, v.visapost, s.arrival_flag, s.departure_flag, s.match_flag, m.birth_year, m.gender,
       f.airline, f.admnum, f.fltno
FROM fact f
LEFT JOIN dim_date arrival ON f.date_id_arrdate = arrival.date_id
LEFT JOIN dim_date departure ON f.date_id_depdate = departure.date_id
LEFT JOIN dim_country_temperature citizenship ON f.country_code_i94cit = citizenship.country_code
LEFT JOIN dim_country_temperature residence ON f.country_code_i94res = residence.country_code
LEFT JOIN dim_airport a ON f.iata_code_i94port = a.iata_code
LEFT JOIN (SELECT state_code, min(state) AS state, CAST(sum(total_population) AS BIGINT) AS state_population,
                  CAST(sum(foreign_born) AS BIGINT) AS state_foreign_born
           FROM dim_demographics GROUP BY state_code) d ON f.state_code_i94addr = d.state_code
JOIN dim_visa v USING (visa_id) JOIN dim_status s USING (status_flag_id) JOIN dim_migrant m USING (migrant_id)""")

REFERENCE_SQL["arrivals_wide"] = ARRIVALS_WIDE_SQL
