"""DuckDB SQL equivalents of the polling plans."""

from siltwind.plans.history_sql import CLEAN_HISTORY
from siltwind.plans.shared_sql import (
    JSON_OBJECT,
    MEASURES,
    READINGS_WITHOUT_NAN,
    daily_weather,
)

_ZONE = "if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, 'UTC')"

_REPLIES = f"""
SELECT *, json_extract(reply, '$.sensors') AS sensors,
       json_extract(reply, '$.sensors[0].data[*]') AS elements
FROM (SELECT *, {JSON_OBJECT} AS reply FROM sensor_payloads)
"""

_HAS_TIME = "json_type(element, '$.ts') IN ('BIGINT', 'UBIGINT')"

_ELEMENTS = f"""
SELECT payload_id, (place - 1)::INT AS position, station_id, start_ts, fetched_at,
       CASE WHEN {_HAS_TIME} THEN epoch_ms((element ->> 'ts')::BIGINT * 1000) END AS date_time,
       {", ".join(f"(element ->> '{name}')::DOUBLE AS {name}" for name in MEASURES.split(", "))}
FROM (
    SELECT payload_id, station_id, start_ts, fetched_at,
           unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM ({_REPLIES})
)
"""

_POLLED = f"""
SELECT * REPLACE (
    round(hum_out)::INT AS hum_out,
    round(wind_speed_avg)::INT AS wind_speed_avg,
    round(wind_speed_hi)::INT AS wind_speed_hi
)
FROM ({_ELEMENTS})
WHERE date_time IS NOT NULL
"""


def _keep_first_delivery(polled_query: str) -> str:
    return f"""
    SELECT station_id, date_time, {MEASURES}
    FROM ({polled_query})
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date_time ORDER BY fetched_at, payload_id, position
    ) = 1
    """


def _backfill_start_days(readings_table: str) -> str:
    return f"""
    SELECT station_id, time_zone, coalesce(last_day, first_day) AS start_day
    FROM weather_stations
    LEFT JOIN (
        SELECT station_id, max(date_time)::DATE AS last_day FROM {readings_table} GROUP BY 1
    ) USING (station_id)
    """


def _new_readings(readings_table: str) -> str:
    backfill_query = f"""
    SELECT * FROM ({_POLLED}) JOIN ({_backfill_start_days(readings_table)}) USING (station_id)
    WHERE epoch_ms(start_ts * 1000)::DATE BETWEEN start_day AND '2022-11-17'
    """
    return f"FROM ({_keep_first_delivery(backfill_query)}) ANTI JOIN {readings_table} USING (station_id, date_time)"


HIGH_WATER_MARKS = """
SELECT station_id, max(date_time) AS last_time, max(date_time)::DATE AS last_day,
       count(DISTINCT date_time::DATE) AS n_days,
       (DATE '2022-11-18' - max(date_time)::DATE)::INT AS days_behind
FROM weather_stations FULL JOIN weather_readings USING (station_id)
GROUP BY 1
"""

BACKFILL_WINDOWS = f"""
SELECT station_id, midnight::DATE AS fecha,
       epoch(midnight)::BIGINT AS start_ts, start_ts + 86400 AS end_ts,
       epoch(timezone(known_zone, midnight))::BIGINT AS local_start_ts,
       local_start_ts + 86400 AS local_end_ts
FROM (
    SELECT station_id, {_ZONE} AS known_zone,
           unnest(generate_series(start_day, DATE '2022-11-17', INTERVAL 1 DAY)) AS midnight
    FROM ({_backfill_start_days("weather_readings")})
)
"""

FETCHED_WINDOWS = f"""
SELECT station_id, start_ts, windows.end_ts,
       if(payload_id IS NULL, 'missing', 'fetched') AS status, payload_id, body
FROM ({BACKFILL_WINDOWS}) AS windows LEFT JOIN sensor_payloads USING (station_id, start_ts)
QUALIFY row_number() OVER (
    PARTITION BY station_id, start_ts ORDER BY fetched_at DESC, payload_id DESC
) = 1
"""

REPLY_READINGS = f"""
SELECT DISTINCT payload_id, position, station_id, date_time AS utc_time,
       timezone({_ZONE}, timezone('UTC', date_time)) AS local_time, {MEASURES}
FROM ({_ELEMENTS}) LEFT JOIN weather_stations USING (station_id)
"""

REPLY_STATUSES = f"""
SELECT payload_id, station_id, start_ts, count(*) AS n_deliveries, status, n_readings, n_untimed
FROM (
    SELECT *,
           CASE WHEN reply IS NULL THEN 'invalid_json'
                WHEN coalesce(json_array_length(sensors), 0) = 0 THEN 'no_sensors'
                WHEN len(elements) = 0 THEN 'no_data' ELSE 'ok' END AS status,
           coalesce(len([1 FOR element IN elements IF {_HAS_TIME}]), 0)::INT AS n_readings,
           coalesce(len(elements), 0)::INT - n_readings AS n_untimed
    FROM ({_REPLIES})
)
GROUP BY ALL
"""

STORED_AND_POLLED_READINGS = f"""
SELECT 'stored' AS source, station_id, date_time, {MEASURES} FROM ({READINGS_WITHOUT_NAN})
UNION ALL
SELECT 'api', station_id, date_time, {MEASURES} FROM ({_POLLED})
"""

APPENDED_READINGS = f"SELECT * {_new_readings('weather_readings')}"

REBUILT_READINGS = f"""
WITH history AS ({CLEAN_HISTORY})
SELECT station_id, date_time, 'history' AS source, {MEASURES} FROM history
UNION ALL
SELECT station_id, date_time, 'api', {MEASURES} {_new_readings("history")}
"""

FIRST_DELIVERED_READINGS = _keep_first_delivery(_POLLED)

DAILY_WEATHER_OF_REPLIES = daily_weather(
    FIRST_DELIVERED_READINGS, "max(date_time) AS last_time,"
)

_STORED_AND_NEW = f"""
SELECT station_id, date_time, {MEASURES}, false AS is_new FROM weather_readings
UNION ALL
SELECT *, true
FROM ({FIRST_DELIVERED_READINGS}) ANTI JOIN weather_readings USING (station_id, date_time)
"""

REFRESHED_DAYS = f"""
SELECT station_id, fecha, if(n_new < n_readings, 'updated', 'inserted') AS action,
       n_new, n_readings, {MEASURES}
FROM ({daily_weather(_STORED_AND_NEW, "count(*) FILTER (is_new) AS n_new,")})
WHERE n_new > 0
"""
