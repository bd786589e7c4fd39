"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

MEASURES = "temp_out, hum_out, rainfall_mm, wind_speed_avg, wind_speed_hi"

LABEL = "CASE WHEN valor >= 150 AND NOT isnan(valor) THEN 1 ELSE 0 END"

HAS_ALL_MEASURES = " AND ".join(
    f"isfinite({name}::DOUBLE)" for name in MEASURES.split(", ")
)

DAILY_MEASURES = """
    avg(temp_out) FILTER (isfinite(temp_out)) AS temp_out,
    avg(hum_out) AS hum_out,
    sum(rainfall_mm) FILTER (isfinite(rainfall_mm)) AS rainfall_mm,
    avg(wind_speed_avg) AS wind_speed_avg,
    max(wind_speed_hi) AS wind_speed_hi
"""

READINGS_WITHOUT_NAN = """
SELECT * REPLACE (
    if(isnan(temp_out), NULL, temp_out) AS temp_out,
    if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm
)
FROM weather_readings
"""

LABELLED_ARCHIVE = f"SELECT *, {LABEL} AS label FROM model_archive"

JSON_OBJECT = (
    "CASE WHEN json_valid(body) AND ltrim(body, E' \\t\\r\\n')[1] = '{' THEN body END"
)


def nan_to_null(columns: str) -> str:
    """Build a select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns.split(", ")
    )


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, or returns null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def iso_date(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, or returns null if it is invalid."""
    pattern = r"\d{4}-\d{2}-\d{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def daily_weather(readings: str, extra_aggs: str = "") -> str:
    """Build SQL that aggregates the ``readings`` query by station and day."""
    return f"""
    SELECT station_id, date_time::DATE AS fecha, count(*) AS n_readings, {extra_aggs} {DAILY_MEASURES}
    FROM ({readings})
    WHERE date_time IS NOT NULL
    GROUP BY 1, 2
    """


def unpivot(table: str, columns: str = MEASURES) -> str:
    """Build SQL that unpivots ``columns`` into one row per input row and column.

    Each row adds the column's ``name``, index (``place``) and ``value`` (null if not finite).
    """
    return " UNION ALL ".join(f"""
        SELECT *, '{name}' AS name, {index} AS place,
               CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS value
        FROM {table}
        """ for index, name in enumerate(columns.split(", ")))
