"""DuckDB SQL equivalents of the readings plans."""

from siltwind.plans.shared_sql import MEASURES, READINGS_WITHOUT_NAN, daily_weather

DAILY_WEATHER = daily_weather("SELECT * FROM weather_readings")

_FORWARD_FILLED_MEASURES = ", ".join(
    f"if(date_time IS NULL, {name}, last_value({name} IGNORE NULLS) OVER series) AS {name}"
    for name in MEASURES.split(", ")
)

FILLED_READINGS = f"""
SELECT * EXCLUDE (n_present), (list_count([{MEASURES}]) - n_present)::INT AS n_filled
FROM (
    SELECT reading_id, station_id, date_time, list_count([{MEASURES}]) AS n_present, {_FORWARD_FILLED_MEASURES}
    FROM ({READINGS_WITHOUT_NAN})
    WINDOW series AS (PARTITION BY station_id ORDER BY date_time NULLS LAST, reading_id)
)
"""

NUMBERED_READINGS = """
SELECT reading_id, station_id, date_time,
       row_number() OVER (ORDER BY date_time NULLS LAST, reading_id) AS row_id,
       row_number() OVER (
           PARTITION BY station_id ORDER BY date_time NULLS LAST, reading_id
       ) - 1 AS station_index
FROM weather_readings
"""

EARLIEST_READINGS = f"""
SELECT (row_number() OVER (ORDER BY date_time NULLS LAST, reading_id) - 1)::INT AS position, *
FROM ({READINGS_WITHOUT_NAN})
QUALIFY position < 5
"""

READING_DAYS = """
SELECT station_id, date_time::DATE AS fecha, max(date_time) AS last_time
FROM weather_readings
WHERE date_time IS NOT NULL
GROUP BY 1, 2
"""

READING_GAPS = """
SELECT station_id, fecha + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - fecha - 1)::INT AS n_days
FROM (
    SELECT *, lead(fecha) OVER (PARTITION BY station_id ORDER BY fecha) AS next_day
    FROM (SELECT DISTINCT station_id, date_time::DATE AS fecha FROM weather_readings)
)
WHERE next_day - fecha > 1
"""

DOUBLE_LOADS = f"""
SELECT station_id, date_time::DATE AS fecha, count(*) AS n_before,
       count(*) FILTER (kept) AS n_after, count(*) FILTER (differs) AS n_conflicts,
       sum(rainfall_mm) FILTER (isfinite(rainfall_mm)) AS rain_before,
       sum(rainfall_mm) FILTER (kept AND isfinite(rainfall_mm)) AS rain_after
FROM (
    SELECT *, row_number() OVER copies = 1 AS kept,
           [{MEASURES}] IS DISTINCT FROM first_value([{MEASURES}]) OVER copies AS differs
    FROM ({READINGS_WITHOUT_NAN})
    WHERE date_time IS NOT NULL
    WINDOW copies AS (PARTITION BY station_id, date_time ORDER BY reading_id)
)
GROUP BY 1, 2
HAVING n_after < n_before
"""

GRACE_PERIOD_COSTS = """
WITH timed AS (
    SELECT station_id, arrived_at, date_time, date_time::DATE AS fecha
    FROM reading_arrivals
    WHERE date_time IS NOT NULL
), days AS (
    SELECT *, unnest([0, 3, 6, 12, 24, 72]) AS grace_hours
    FROM (SELECT DISTINCT station_id, fecha FROM timed)
), closings AS (
    SELECT grace_hours, d.station_id, d.fecha, min(w.arrived_at, 3)[3] AS closed_at
    FROM days d
    LEFT JOIN (FROM timed WHERE fecha <= arrived_at::DATE + 1) w
        ON w.station_id = d.station_id AND w.date_time >= d.fecha + to_hours(24 + grace_hours)
    GROUP BY ALL
), outcomes AS (
    SELECT grace_hours, station_id, fecha, closed_at, count(*) AS received,
           count(*) FILTER (arrived_at > closed_at) AS late
    FROM timed JOIN closings USING (station_id, fecha)
    GROUP BY ALL
)
SELECT grace_hours, station_id, count(*) AS n_days, count(*) FILTER (closed_at IS NULL) AS n_open,
       count(*) FILTER (late > 0) AS n_incomplete, sum(received)::BIGINT AS n_readings,
       sum(late)::BIGINT AS n_late,
       median(trunc(epoch(closed_at) - epoch(fecha + 1)) / 3600) FILTER (late < received)
           AS median_wait_hours
FROM outcomes
GROUP BY ALL
"""
