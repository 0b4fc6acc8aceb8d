"""Reference SQL for the jobs whose result SQL can state, in DuckDB's dialect.

Each constant is a complete query over the input tables registered as views under their own
names. The tests run them with DuckDB and compare the rows with the Spark jobs; they are an
independent statement of what each job returns, not how Spark computes it. Shared pieces
(station lookup, recoding, rebuilt forecasts and actuals) are common table expressions.
"""

from __future__ import annotations

# Raw weather variable codes, lower-cased, and their canonical names.
_RECODE = """CASE lower({c})
    WHEN 'temp' THEN 'temperature' WHEN 'temperature' THEN 'temperature'
    WHEN 'rh' THEN 'humidity' WHEN 'humidity' THEN 'humidity'
    WHEN 'ws' THEN 'wind_speed' WHEN 'rain' THEN 'rain' END"""

# Leading or trailing Unicode white space: the ASCII controls, NEL and the separator class.
_WHITE = "[\\s\\x{85}\\pZ]"


def _utrim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"


_HOUR_RE = "'([01]?[0-9]|2[0-3]):([0-5][0-9])'"


def _at_hour(date: str, hour: str) -> str:
    return (f"CASE WHEN {date} IS NOT NULL AND regexp_full_match({hour}, {_HOUR_RE}) "
            f"THEN CAST({date} AS TIMESTAMP) + to_hours(CAST(split_part({hour}, ':', 1) AS BIGINT)) "
            f"+ to_minutes(CAST(split_part({hour}, ':', 2) AS BIGINT)) END")


_STATION_LOOKUP = """station_lookup AS (
    SELECT alias, min(name) AS name, min(station_id) AS station_id
    FROM (SELECT unnest(aliases) AS alias, name, station_id FROM weather_stations)
    GROUP BY alias
)"""

RECODE_WEATHER_VARIABLES = f"""
SELECT weather_variable, {_RECODE.format(c='weather_variable')} AS canonical, count(*) AS rows
FROM weather_drops WHERE weather_variable IS NOT NULL GROUP BY weather_variable
"""

LOOKUP_STATION_STRICT = f"""
WITH {_STATION_LOOKUP}
SELECT d.weather_station, l.name, l.station_id
FROM (SELECT DISTINCT weather_station FROM weather_drops WHERE weather_station IS NOT NULL) d
LEFT JOIN station_lookup l ON d.weather_station = l.alias
"""

SELECT_STATIONS = """
SELECT id, station_id, name, country, kind, monthly_start, monthly_end FROM weather_stations
WHERE country = 'KX' AND station_id IS NOT NULL AND name IS NOT NULL AND wmo IS NOT NULL
  AND icao IS NOT NULL AND kind IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND monthly_start IS NOT NULL AND monthly_end IS NOT NULL
"""

PROFILE_FEEDS = """
SELECT kind, type, count(*) AS rows, count(DISTINCT weather_station) AS stations,
       max(datetime) AS newest_datetime, max(file_datetime) AS newest_file_datetime,
       list_sort(list(DISTINCT weather_variable) FILTER (WHERE weather_variable IS NOT NULL)) AS variables
FROM weather_drops GROUP BY kind, type
"""

REPAIR_HALF_HOUR = f"""
WITH r AS (SELECT *, replace(hour, ':03', ':30') AS h2 FROM weather_drops WHERE kind = 'forecast')
SELECT source_file, origin, file_datetime, {_at_hour('date', 'h2')} AS datetime, date, h2 AS hour,
       type, weather_station, station_id, weather_variable, nominal
FROM r
"""

_BACKFILL = """backfill AS (
    SELECT source_file, file_datetime, datetime, date, hour, type, weather_station, station_id,
           weather_variable, nominal
    FROM weather_drops a
    WHERE kind = 'forecast' AND origin = 'archive' AND nominal IS NOT NULL
      AND (file_datetime IS NULL OR CAST(file_datetime AS DATE) NOT IN (
          SELECT DISTINCT CAST(file_datetime AS DATE) FROM weather_drops
          WHERE kind = 'forecast' AND origin IN ('legacy', 'drop') AND file_datetime IS NOT NULL))
)"""

BACKFILL_MISSING_ISSUES = f"WITH {_BACKFILL} SELECT * FROM backfill"


def _flags(src: str) -> str:
    """last_fc, forecast_recency and forecast_days_ap over the rows of ``src``."""
    key = "datetime IS NOT NULL AND type IS NOT NULL AND weather_station IS NOT NULL AND weather_variable IS NOT NULL"
    return f"""
    SELECT *,
      coalesce({key} AND file_datetime IS NOT NULL AND file_datetime = max(file_datetime) OVER (
          PARTITION BY datetime, type, weather_station, weather_variable), false) AS last_fc,
      CASE WHEN {key} AND date IS NOT NULL AND hour IS NOT NULL AND file_datetime IS NOT NULL
           THEN CAST(dense_rank() OVER (PARTITION BY datetime, date, hour, type, weather_station,
                weather_variable ORDER BY file_datetime DESC NULLS LAST) AS INTEGER) END AS forecast_recency,
      CASE WHEN datetime IS NOT NULL AND file_datetime IS NOT NULL
           THEN CAST(greatest(date_diff('day', CAST(file_datetime AS DATE), CAST(datetime AS DATE)), 0) AS INTEGER)
      END AS forecast_days_ap
    FROM {src}"""


FLAG_LATEST_FORECASTS = f"""
WITH r AS (SELECT source_file, origin, file_datetime, datetime, date, hour, type, weather_station,
                  station_id, weather_variable, nominal FROM weather_drops WHERE kind = 'forecast')
{_flags('r')}
"""

_COLLAPSE_KEY = "datetime, date, hour, type, weather_station, weather_variable, nominal, station_id, last_fc"

COLLAPSE_VINTAGES = f"""
WITH r AS (SELECT source_file, origin, file_datetime, datetime, date, hour, type, weather_station,
                  station_id, weather_variable, nominal FROM weather_drops WHERE kind = 'forecast'),
f AS ({_flags('r')})
SELECT {_COLLAPSE_KEY}, max(file_datetime) AS file_datetime FROM f
WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in _COLLAPSE_KEY.split(','))}
GROUP BY {_COLLAPSE_KEY}
"""

_REBUILT_FORECASTS = f"""{_STATION_LOOKUP},
{_BACKFILL},
fc_rows AS (
    SELECT source_file, file_datetime, datetime, date, hour, type, weather_station, station_id,
           weather_variable, nominal
    FROM weather_drops WHERE kind = 'forecast' AND origin IN ('legacy', 'drop')
    UNION ALL SELECT * FROM backfill
),
fc_clean AS (
    SELECT DISTINCT {_at_hour('date', "replace(hour, ':03', ':30')")} AS datetime, date,
           replace(hour, ':03', ':30') AS hour, type, l.name AS weather_station, l.station_id,
           {_RECODE.format(c='weather_variable')} AS weather_variable, nominal, file_datetime
    FROM fc_rows r LEFT JOIN station_lookup l ON r.weather_station = l.alias
    WHERE {_RECODE.format(c='weather_variable')} IS NOT NULL
),
fc_flagged AS ({_flags('fc_clean')}),
fc_filled AS (
    SELECT * REPLACE (max(station_id) OVER (PARTITION BY weather_station) AS station_id)
    FROM fc_flagged
),
fc_collapsed AS (
    SELECT {_COLLAPSE_KEY}, max(file_datetime) AS file_datetime FROM fc_filled
    WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in _COLLAPSE_KEY.split(','))}
    GROUP BY {_COLLAPSE_KEY}
),
rebuilt_forecasts AS (
    SELECT datetime, date, hour, type, weather_station, station_id, weather_variable, nominal,
           file_datetime, last_fc, forecast_recency, forecast_days_ap
    FROM ({_flags('fc_collapsed')})
)"""

REBUILD_FORECASTS = f"WITH {_REBUILT_FORECASTS} SELECT * FROM rebuilt_forecasts"

LATEST_FORECASTS = f"""WITH {_REBUILT_FORECASTS}
SELECT weather_station, station_id, weather_variable, type, datetime, nominal, file_datetime,
       forecast_days_ap
FROM rebuilt_forecasts WHERE last_fc
"""

FORECAST_COVERAGE = f"""WITH {_REBUILT_FORECASTS}
SELECT weather_station, station_id, weather_variable, count(DISTINCT datetime) AS targets,
       count(DISTINCT datetime) FILTER (WHERE forecast_days_ap >= 1) AS ahead,
       count(DISTINCT datetime) FILTER (WHERE forecast_days_ap >= 1) / count(DISTINCT datetime) AS share
FROM rebuilt_forecasts WHERE last_fc GROUP BY ALL
"""

_ACTUAL_KEY = "datetime, date, hour, type, weather_station, station_id, weather_variable"

_REBUILT_ACTUALS = f"""{_STATION_LOOKUP},
act_rows AS (
    SELECT DISTINCT datetime, date, substr(hour, 1, 5) AS hour, type, l.name AS weather_station,
           l.station_id, {_RECODE.format(c='weather_variable')} AS weather_variable, nominal
    FROM weather_drops d LEFT JOIN station_lookup l ON d.weather_station = l.alias
    WHERE kind = 'actual' AND {_RECODE.format(c='weather_variable')} IS NOT NULL
),
rebuilt_actuals AS (
    SELECT {_ACTUAL_KEY}, avg(nominal) AS nominal FROM act_rows
    WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in _ACTUAL_KEY.split(','))}
    GROUP BY {_ACTUAL_KEY} HAVING avg(nominal) IS NOT NULL
)"""

RECONCILE_OBSERVATIONS = f"WITH {_REBUILT_ACTUALS} SELECT * FROM rebuilt_actuals"
REBUILD_ACTUALS = RECONCILE_OBSERVATIONS

_PAIRS = f"""{_REBUILT_FORECASTS},
{_REBUILT_ACTUALS.replace(_STATION_LOOKUP + ',', '', 1)},
actual_means AS (
    SELECT station_id, weather_variable, datetime, avg(nominal) AS actual FROM rebuilt_actuals
    GROUP BY station_id, weather_variable, datetime
),
pairs AS (
    SELECT f.*, a.actual FROM rebuilt_forecasts f
    JOIN actual_means a ON f.station_id = a.station_id AND f.weather_variable = a.weather_variable
     AND f.datetime = a.datetime
    WHERE a.actual IS NOT NULL
)"""

FORECAST_ERROR_BY_LEAD = f"""WITH {_PAIRS}
SELECT station_id, weather_variable, forecast_days_ap, count(*) AS n,
       avg(abs(nominal - actual)) AS mae, avg(nominal - actual) AS bias
FROM pairs GROUP BY station_id, weather_variable, forecast_days_ap
"""

_NUMBER = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"

_OBS_DECODED = f"""names AS (
    SELECT station_id, min(name) AS weather_station FROM weather_stations
    WHERE station_id IS NOT NULL GROUP BY station_id
),
obs_valid AS (
    SELECT payload_id, request_key, fetched_at, body FROM weather_payloads
    WHERE feed IN ('airport', 'station') AND json_valid(body)
),
obs_records AS (
    SELECT payload_id, request_key, fetched_at, 'airport' AS type,
           unnest(from_json(json_extract(body, '$.RESPONSE.AIRPORT.DATA'),
                  '[{{"DATE_TIME": "VARCHAR", "TEMPERATURE": "VARCHAR", "HUMIDITY": "VARCHAR"}}]')) AS r
    FROM obs_valid WHERE json_type(json_extract(body, '$.RESPONSE.AIRPORT.DATA')) = 'ARRAY'
    UNION ALL
    SELECT payload_id, request_key, fetched_at, 'hourly',
           {{'DATE_TIME': r.DATE_TIME, 'TEMPERATURE': r.DRY_TEMPERATURE, 'HUMIDITY': r.RELATIVE_HUMIDITY}}
    FROM (SELECT payload_id, request_key, fetched_at,
                 unnest(from_json(json_extract(body, '$.RESPONSE.HOURLY.DATA'),
                        '[{{"DATE_TIME": "VARCHAR", "DRY_TEMPERATURE": "VARCHAR", "RELATIVE_HUMIDITY": "VARCHAR"}}]')) AS r
          FROM obs_valid WHERE json_type(json_extract(body, '$.RESPONSE.HOURLY.DATA')) = 'ARRAY')
),
obs_long AS (
    SELECT payload_id, request_key, fetched_at, type, r.DATE_TIME AS dt, 'temperature' AS weather_variable,
           r.TEMPERATURE AS raw FROM obs_records
    UNION ALL
    SELECT payload_id, request_key, fetched_at, type, r.DATE_TIME, 'humidity', r.HUMIDITY FROM obs_records
),
decoded_observations AS (
    SELECT payload_id, ts AS datetime, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hour, type,
           n.weather_station, o.station_id, weather_variable, nominal,
           date_trunc('minute', fetched_at) AS file_datetime
    FROM (SELECT *, TRY_CAST(request_key AS BIGINT) AS station_id,
                 CASE WHEN regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}})?')
                      THEN TRY_CAST(replace(dt, 'T', ' ') AS TIMESTAMP) END AS ts,
                 {_NUMBER.format(c='raw')} AS nominal
          FROM obs_long) o
    LEFT JOIN names n ON o.station_id = n.station_id
)"""

DECODE_OBSERVATION_PAYLOADS = f"WITH {_OBS_DECODED} SELECT * FROM decoded_observations"

_FC_DECODED = f"""services AS (
    SELECT hourly_service AS service, 'hourly' AS type, station_id, name AS weather_station
    FROM weather_stations WHERE hourly_service IS NOT NULL
    UNION ALL
    SELECT daily_service, 'daily', station_id, name FROM weather_stations WHERE daily_service IS NOT NULL
),
fc_records AS (
    SELECT p.payload_id, p.fetched_at, s.type, s.station_id, s.weather_station,
           unnest(from_json(json_extract(p.body, '$.RESPONSE.FC.DATA'),
                  '[{{"DATE": "VARCHAR", "HOUR": "VARCHAR", "RAIN": "VARCHAR", "TEMP": "VARCHAR", "RH": "VARCHAR", "WS": "VARCHAR"}}]')) AS r
    FROM weather_payloads p JOIN services s ON p.request_key = s.service
    WHERE p.feed = 'forecast' AND json_valid(p.body)
      AND json_type(json_extract(p.body, '$.RESPONSE.FC.DATA')) = 'ARRAY'
),
fc_long AS (
    SELECT *, 'rain' AS weather_variable, r.RAIN AS raw FROM fc_records WHERE type = 'daily'
    UNION ALL SELECT *, 'temperature', r.TEMP FROM fc_records WHERE type = 'hourly'
    UNION ALL SELECT *, 'humidity', r.RH FROM fc_records WHERE type = 'hourly'
    UNION ALL SELECT *, 'wind_speed', r.WS FROM fc_records WHERE type = 'hourly'
),
fc_dated AS (
    SELECT *, TRY_CAST(try_strptime(r.DATE, '%-d/%-m/%Y') AS DATE) AS d FROM fc_long
),
decoded_forecasts AS (
    SELECT payload_id, {_at_hour('d', 'r.HOUR')} AS datetime, d AS date, r.HOUR AS hour, type,
           weather_station, station_id, weather_variable, {_NUMBER.format(c='raw')} AS nominal,
           date_trunc('minute', fetched_at) AS file_datetime
    FROM fc_dated
)"""

DECODE_FORECAST_PAYLOADS = f"WITH {_FC_DECODED} SELECT * FROM decoded_forecasts"

_OBS_COLS = "datetime, date, hour, type, weather_station, station_id, weather_variable, nominal, file_datetime"

APPEND_NEW_OBSERVATIONS = f"""WITH {_OBS_DECODED},
hist AS (SELECT {_OBS_COLS} FROM decoded_observations WHERE file_datetime < TIMESTAMP '2024-07-01'),
batch AS (SELECT {_OBS_COLS} FROM decoded_observations WHERE NOT (file_datetime < TIMESTAMP '2024-07-01'))
SELECT * FROM (
    SELECT * FROM hist
    UNION ALL
    SELECT * FROM batch b WHERE NOT EXISTS (
        SELECT 1 FROM hist h WHERE h.station_id IS NOT DISTINCT FROM b.station_id
          AND h.weather_variable IS NOT DISTINCT FROM b.weather_variable
          AND h.datetime IS NOT DISTINCT FROM b.datetime)
) WHERE nominal IS NOT NULL
"""

_FC_REPAIRED = f"""fc_repaired AS (
    SELECT {_at_hour('date', "replace(hour, ':03', ':30')")} AS datetime, date,
           replace(hour, ':03', ':30') AS hour, type, weather_station, station_id, weather_variable,
           nominal, file_datetime, payload_id
    FROM decoded_forecasts
)"""

APPEND_CHANGED_FORECASTS = f"""WITH {_FC_DECODED}, {_FC_REPAIRED},
hist AS (SELECT {_OBS_COLS} FROM fc_repaired WHERE file_datetime < TIMESTAMP '2024-07-01'),
batch AS (SELECT {_OBS_COLS} FROM fc_repaired WHERE NOT (file_datetime < TIMESTAMP '2024-07-01'))
SELECT * FROM hist
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM hist h WHERE h.station_id IS NOT DISTINCT FROM b.station_id
      AND h.weather_variable IS NOT DISTINCT FROM b.weather_variable
      AND h.datetime IS NOT DISTINCT FROM b.datetime AND h.nominal IS NOT DISTINCT FROM b.nominal)
"""

STREAM_WEATHER_ACTUALS = f"""WITH {_OBS_DECODED},
r AS (SELECT d.*, p.fetched_at FROM decoded_observations d JOIN weather_payloads p USING (payload_id)
      WHERE nominal IS NOT NULL)
SELECT {_OBS_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, weather_variable, datetime
                                 ORDER BY fetched_at, payload_id) AS rn FROM r)
WHERE rn = 1
"""

STREAM_WEATHER_FORECASTS = f"""WITH {_FC_DECODED}, {_FC_REPAIRED},
r AS (SELECT f.*, p.fetched_at FROM fc_repaired f JOIN weather_payloads p USING (payload_id)),
firsts AS (
    SELECT {_OBS_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, weather_variable, datetime, nominal
                                     ORDER BY fetched_at, payload_id) AS rn FROM r)
    WHERE rn = 1
)
SELECT {_OBS_COLS}, last_fc, forecast_recency, forecast_days_ap FROM ({_flags('firsts')})
"""

_HISTORY_LONG = """history_long AS (
    SELECT r.time AS datetime, s.name AS weather_station, s.station_id, v.weather_variable,
           v.nominal, r.granularity
    FROM station_records r JOIN weather_stations s ON r.station = s.id,
    LATERAL (SELECT * FROM (VALUES ('temp', r.temp, 'hourly'), ('rhum', r.rhum, 'hourly'),
                                   ('wspd', r.wspd, 'hourly'), ('prcp', r.prcp, 'daily'))
             t(weather_variable, nominal, g) WHERE t.g = r.granularity) v
)"""

WEATHER_HISTORY_LONG = f"WITH {_HISTORY_LONG} SELECT * FROM history_long"

EXTRACTION_WINDOW = f"""WITH {_HISTORY_LONG.replace('FROM station_records r', "FROM (SELECT * FROM station_records WHERE time < TIMESTAMP '2024-07-01') r")}
SELECT g.granularity,
       date_trunc('minute', coalesce(max(h.datetime), TIMESTAMP '2015-01-01')) AS start,
       TIMESTAMP '2024-07-01 01:00:00' AS "end"
FROM (VALUES ('hourly'), ('daily')) g(granularity)
LEFT JOIN history_long h ON h.granularity = g.granularity
GROUP BY g.granularity
"""

APPEND_AFTER_HIGH_WATER = """
WITH hist AS (SELECT * FROM station_records WHERE time < TIMESTAMP '2024-07-01'),
batch AS (SELECT * FROM station_records WHERE time >= TIMESTAMP '2024-06-29'),
marks AS (SELECT granularity, max(time) AS mark FROM hist GROUP BY granularity)
SELECT * FROM hist
UNION ALL
SELECT b.* FROM batch b LEFT JOIN marks m ON b.granularity IS NOT DISTINCT FROM m.granularity
WHERE m.mark IS NULL OR b.time > m.mark
"""

UPDATE_WEATHER_HISTORY = f"""WITH {_HISTORY_LONG},
hist AS (SELECT * FROM history_long WHERE datetime < TIMESTAMP '2024-07-01'),
batch AS (SELECT * FROM history_long WHERE datetime >= TIMESTAMP '2024-06-29'),
marks AS (SELECT granularity, max(datetime) AS mark FROM hist GROUP BY granularity)
SELECT * FROM hist
UNION ALL
SELECT b.* FROM batch b LEFT JOIN marks m ON b.granularity IS NOT DISTINCT FROM m.granularity
WHERE m.mark IS NULL OR b.datetime > m.mark
"""

STATION_DAILY_SUMMARY = """
WITH hourly AS (
    SELECT station, CAST(time AS DATE) AS day, min(temp) AS temp_min, max(temp) AS temp_max,
           avg(temp) AS temp_mean, avg(rhum) AS rhum_mean, avg(wspd) AS wspd_mean,
           count(DISTINCT CASE WHEN temp IS NOT NULL THEN date_trunc('hour', time) END) AS hours
    FROM (SELECT DISTINCT * FROM station_records WHERE granularity = 'hourly')
    GROUP BY station, CAST(time AS DATE)
),
daily AS (
    SELECT station, CAST(time AS DATE) AS day, max(prcp) AS prcp FROM station_records
    WHERE granularity = 'daily' GROUP BY station, CAST(time AS DATE)
)
SELECT coalesce(h.station, d.station) AS station, coalesce(h.day, d.day) AS day, temp_min,
       temp_max, temp_mean, rhum_mean, wspd_mean, coalesce(hours, 0) AS hours, prcp
FROM hourly h FULL JOIN daily d ON h.station = d.station AND h.day = d.day
"""

OBSERVATION_GAPS = """
WITH hours AS (
    SELECT DISTINCT station, date_trunc('hour', time) AS h FROM station_records
    WHERE granularity = 'hourly' AND temp IS NOT NULL
),
pairs AS (SELECT station, h, lag(h) OVER (PARTITION BY station ORDER BY h) AS prev FROM hours)
SELECT station, prev + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, h) - 1 AS BIGINT) AS missing_hours
FROM pairs WHERE prev IS NOT NULL AND date_diff('hour', prev, h) - 1 >= 6
"""

# ---------------------------------------------------------------- demand

_FEED = """CASE WHEN len(string_split(source_file, '_')) > 2
    THEN array_to_string(string_split(source_file, '_')[1:len(string_split(source_file, '_')) - 2], '_')
    ELSE '' END"""

TAG_FEED_FROM_FILE = f"""
SELECT source_file, {_FEED} AS feed, count(*) AS rows FROM meter_readings GROUP BY source_file
"""

VALIDATE_METER_READINGS = f"""
SELECT date_time, variables, nominal, excel_sheet, excel_file, source_file, {_FEED} AS feed,
       CAST(date_trunc('month', date_time) AS DATE) AS month
FROM meter_readings
WHERE date_time IS NOT NULL AND variables IS NOT NULL AND nominal IS NOT NULL AND NOT isnan(nominal)
"""

LATE_READING_REPORT = f"""
SELECT {_FEED} AS feed,
       CAST(CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.parquet$', 1) AS INT) * 12
          + CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.parquet$', 2) AS INT)
          - (year(date_time) * 12 + month(date_time)) AS INT) AS lag_months,
       count(*) AS rows
FROM meter_readings
WHERE date_time IS NOT NULL AND regexp_matches(source_file, '_\\d{{4}}_\\d{{2}}\\.parquet$')
GROUP BY ALL
"""

OVERLAP_READING_REPORT = f"""
WITH k AS (
    SELECT {_FEED} AS feed, date_time, variables,
           avg(CASE WHEN isnan(nominal) THEN NULL ELSE nominal END) AS value
    FROM meter_readings WHERE date_time IS NOT NULL AND variables IS NOT NULL
    GROUP BY ALL
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared, avg(abs(a.value - b.value)) AS mean_abs_diff
FROM k a JOIN k b ON a.date_time = b.date_time AND a.variables = b.variables AND a.feed < b.feed
GROUP BY a.feed, b.feed
"""

FEED_COVERAGE_BY_MONTH = f"""
WITH r AS (
    SELECT *, {_FEED} AS feed,
           date_time IS NULL AS no_time,
           date_time IS NOT NULL AND variables IS NULL AS no_label,
           date_time IS NOT NULL AND variables IS NOT NULL AND (nominal IS NULL OR isnan(nominal)) AS no_value,
           coalesce(regexp_matches(source_file, '_\\d{{4}}_\\d{{2}}\\.parquet$')
             AND CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.parquet$', 1) AS INT) * 12
               + CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.parquet$', 2) AS INT)
               > year(date_time) * 12 + month(date_time), false) AS late
    FROM meter_readings
)
SELECT feed, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS readings,
       count(*) FILTER (WHERE NOT no_time AND NOT no_label AND NOT no_value) AS usable,
       count(*) FILTER (WHERE no_time) AS no_time, count(*) FILTER (WHERE no_label) AS no_label,
       count(*) FILTER (WHERE no_value) AS no_value, count(DISTINCT variables) AS labels,
       count(*) FILTER (WHERE late) AS late
FROM r GROUP BY ALL
"""

FILTER_MINING_ROWS = f"""
SELECT date_time, variables, nominal, excel_sheet, excel_file, source_file FROM meter_readings
WHERE {_FEED} = 'mining' AND starts_with(variables, 'Export') AND NOT contains(variables, 'Billed by')
"""

STRIP_PARENTHETICALS = """
SELECT DISTINCT variables, regexp_replace(variables, '\\([^()]*\\)', '', 'g') AS stripped
FROM meter_readings WHERE variables IS NOT NULL
"""

DROP_VOLTAGE_SUFFIX = """
SELECT DISTINCT fullname,
       CASE WHEN contains(fullname, ' ') THEN fullname[1:length(fullname) - strpos(reverse(fullname), ' ')]
            ELSE '' END AS region_name
FROM substations WHERE fullname IS NOT NULL
"""

PARSE_MINE_VALUES = f"""
SELECT datetime, hacienda, variable_symb, nominal, {_NUMBER.format(c='nominal')} * -1000 AS value,
       excel_filename, excel_sheet
FROM mine_readings
WHERE nominal IS NULL OR {_NUMBER.format(c='nominal')} IS NOT NULL
"""

CONTAINS_SITE_JOIN = """
WITH n AS (SELECT DISTINCT hacienda FROM mine_readings WHERE hacienda IS NOT NULL),
hits AS (
    SELECT n.hacienda, g.site_id, g.x, g.y FROM n JOIN site_gazetteer g
    ON contains(lower(g.site_name), lower(n.hacienda)) OR contains(lower(g.district), lower(n.hacienda))
    OR contains(lower(g.province), lower(n.hacienda)) OR contains(lower(g.notes), lower(n.hacienda))
)
SELECT n.hacienda, h.site_id, h.x, h.y FROM n LEFT JOIN hits h ON n.hacienda = h.hacienda
"""

EXACT_LABEL_MATCH = f"""
WITH l AS (SELECT DISTINCT {_FEED} AS feed, excel_sheet, variables FROM meter_readings
           WHERE {_FEED} IN ('harbor', 'valley')),
t AS (SELECT DISTINCT feed, outstation_tag, ss_code FROM tag_dictionary)
SELECT l.feed, l.excel_sheet, l.variables, t.ss_code AS nombrecorto
FROM l LEFT JOIN t ON l.feed = t.feed AND l.variables IS NOT DISTINCT FROM t.outstation_tag
"""

_EDGES = f"""edges AS (
    SELECT DISTINCT * FROM (
        SELECT idubicacion, ubicacionmx, fuenteconeccion AS source, destinoconeccion AS destination,
               nominalvoltage AS voltage FROM grid_lines
        UNION ALL
        SELECT idubicacion, ubicacionmx, string_split(idubicacion, '-')[3],
               string_split(idubicacion, '-')[4], string_split(idubicacion, '-')[2] || ' kV'
        FROM grid_joints)
),
trimmed_edges AS (
    SELECT {_utrim('idubicacion')} AS idubicacion, {_utrim('ubicacionmx')} AS ubicacionmx, {_utrim('source')} AS source,
           {_utrim('destination')} AS destination, {_utrim('voltage')} AS voltage FROM edges
)"""

BUILD_GRID_EDGES = f"WITH {_EDGES} SELECT * FROM trimmed_edges"

GRID_CONNECTED_COMPONENTS = f"""WITH RECURSIVE {_EDGES},
und AS (
    SELECT source AS u, destination AS v FROM trimmed_edges WHERE source IS NOT NULL AND destination IS NOT NULL
    UNION SELECT destination, source FROM trimmed_edges WHERE source IS NOT NULL AND destination IS NOT NULL
),
reach(n, r) AS (
    SELECT u, u FROM und UNION SELECT reach.n, und.v FROM reach JOIN und ON reach.r = und.u
),
comp AS (SELECT n, min(r) AS component FROM reach GROUP BY n)
SELECT n AS node, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

_ROOT_KEY = "nombrecorto, region, fullname, estadoplanificacion, estadomx"

SELECT_REGION_ROOTS = f"""
WITH s AS (SELECT {_utrim('nombrecorto')} AS nombrecorto, {_utrim('region')} AS region, {_utrim('fullname')} AS fullname,
                  {_utrim('estadoplanificacion')} AS estadoplanificacion, {_utrim('estadomx')} AS estadomx,
                  {_utrim('nombreestacion')} AS nombreestacion, {_utrim('v1level')} AS v1level FROM substations)
SELECT {_ROOT_KEY}, count(nombreestacion) AS names,
       NOT (starts_with(region, 'REG-00') OR starts_with(region, 'REG-01') OR starts_with(region, 'REG-02')) AS attributed
FROM s WHERE v1level = '400 kV' AND nombrecorto IS NOT NULL AND region IS NOT NULL AND fullname IS NOT NULL
  AND estadoplanificacion IS NOT NULL AND estadomx IS NOT NULL
GROUP BY {_ROOT_KEY}
"""

NEAREST_SUBSTATION = """
WITH c AS (
    SELECT nombrecorto, idubicacion AS ubicacionid, estadoplanificacion AS planningstatus, region,
           nombreestacion, avg(x) AS cx, avg(y) AS cy FROM substations
    WHERE nombrecorto IS NOT NULL AND idubicacion IS NOT NULL AND estadoplanificacion IS NOT NULL
      AND region IS NOT NULL AND nombreestacion IS NOT NULL
    GROUP BY ALL HAVING avg(x) IS NOT NULL AND avg(y) IS NOT NULL
),
d AS (
    SELECT s.site_id, c.*, (s.x - c.cx) * (s.x - c.cx) + (s.y - c.cy) * (s.y - c.cy) AS d2
    FROM site_gazetteer s, c WHERE s.x IS NOT NULL AND s.y IS NOT NULL
),
best AS (SELECT * FROM d WHERE d2 = (SELECT min(d2) FROM d d1 WHERE d1.site_id = d.site_id))
SELECT s.site_id, s.x, s.y, b.nombrecorto, b.ubicacionid, b.planningstatus, b.region, b.nombreestacion,
       sqrt(b.d2) AS distance
FROM site_gazetteer s LEFT JOIN best b ON s.site_id = b.site_id
"""

CONSTANTS = {name: value for name, value in globals().items()
             if name.isupper() and not name.startswith("_") and isinstance(value, str)
             and name not in ("CONSTANTS",)}


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every job that has one."""
    return {name.lower(): sql for name, sql in CONSTANTS.items()}
