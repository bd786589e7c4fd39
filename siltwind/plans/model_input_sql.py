"""DuckDB SQL equivalents of the model input plans."""

from siltwind.plans.laboratory_sql import CLEAN_SAMPLES
from siltwind.plans.polling_sql import DAILY_WEATHER_OF_REPLIES, REBUILT_READINGS
from siltwind.plans.readings_sql import DAILY_WEATHER
from siltwind.plans.shared_sql import (
    HAS_ALL_MEASURES,
    LABEL,
    LABELLED_ARCHIVE,
    MEASURES,
    daily_weather,
    nan_to_null,
)

SAMPLES_WITH_ANY_WEATHER = f"""
SELECT sample_id, station_id, samples.fecha, sitio, {nan_to_null("valor")},
       days.fecha AS weather_date, {MEASURES}
FROM dust_samples AS samples LEFT JOIN ({DAILY_WEATHER}) AS days USING (station_id, fecha)
WHERE NOT limite_deteccion
"""

SAMPLES_WITH_WEATHER = f"""
SELECT sample_id, station_id, fecha, {MEASURES}, valor, sitio
FROM ({SAMPLES_WITH_ANY_WEATHER})
WHERE weather_date IS NOT NULL
"""

LABELLED_SAMPLES = f"SELECT *, {LABEL} AS label FROM ({SAMPLES_WITH_WEATHER})"

TRAINING_ROWS = f"SELECT * EXCLUDE (valor, sitio) FROM ({LABELLED_SAMPLES})"

MODEL_INPUT = f"""
SELECT sample_id, row_number() OVER (ORDER BY fecha, sample_id) - 1 AS position,
       * EXCLUDE (sample_id)
FROM ({SAMPLES_WITH_WEATHER})
"""

MODEL_INPUT_OF_REPLIES = f"""
SELECT sample_id, station_id, fecha, n_readings, {MEASURES}, valor, sitio, {LABEL} AS label
FROM ({CLEAN_SAMPLES}) JOIN ({DAILY_WEATHER_OF_REPLIES}) USING (station_id, fecha)
"""

MODEL_INPUT_FROM_RAW = f"""
SELECT sample_id, station_id, fecha, {MEASURES}, valor, sitio, {LABEL} AS label
FROM ({CLEAN_SAMPLES}) JOIN ({daily_weather(REBUILT_READINGS)}) USING (station_id, fecha)
"""

WEATHER_COVERAGE = f"""
SELECT station_id,
       CASE WHEN limite_deteccion IS NOT FALSE THEN 'flagged' WHEN fecha IS NULL THEN 'no_date'
            WHEN n_readings IS NULL THEN 'no_weather' WHEN {HAS_ALL_MEASURES} THEN 'usable'
            ELSE 'missing_feature' END AS outcome,
       count(*) AS n_samples, sum({LABEL})::BIGINT AS n_exceeding
FROM dust_samples LEFT JOIN ({DAILY_WEATHER}) USING (station_id, fecha)
GROUP BY 1, 2
"""

CLASS_BALANCE = f"""
WITH classes AS (
    SELECT label, count(sample_id) AS size, (3 * count(sample_id) + 5) // 10 AS n_test
    FROM (VALUES (0), (1)) AS labels (label) LEFT JOIN ({LABELLED_ARCHIVE}) USING (label)
    GROUP BY label
), cells AS (
    SELECT 'test' AS split, label, n_test AS n FROM classes
    UNION ALL
    SELECT 'train', label, size - n_test FROM classes
)
SELECT *, (sum(n) OVER (PARTITION BY split))::BIGINT AS split_rows,
       sum(n * label) OVER (PARTITION BY split) / nullif(split_rows, 0) AS positive_rate
FROM cells
"""

DATE_ORDERED_FOLDS = f"""
SELECT sample_id, label, class_rank, (5 * class_rank // size)::INT AS fold_5,
       (10 * class_rank // size)::INT AS fold_10
FROM (
    SELECT *, count(*) OVER (PARTITION BY label) AS size,
           row_number() OVER (PARTITION BY label ORDER BY fecha, sample_id) - 1 AS class_rank
    FROM ({LABELLED_ARCHIVE})
    WHERE {HAS_ALL_MEASURES}
)
"""

_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END AS {name}"
    for name in MEASURES.split(", ")
)

_Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0 * {name}
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in MEASURES.split(", ")
)

SCALED_FEATURES = f"""
SELECT sample_id, {_Z_SCORES}, label
FROM (SELECT sample_id, label, {_FINITE_MEASURES} FROM ({LABELLED_ARCHIVE}))
"""
