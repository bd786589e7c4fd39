"""DuckDB reference queries for the exploration plans."""

from siltwind.plans.history_sql import CLEAN_EXPORTS
from siltwind.plans.laboratory_sql import CLEAN_SAMPLES
from siltwind.plans.model_input_sql import SAMPLES_WITH_ANY_WEATHER
from siltwind.plans.shared_sql import (
    LABELLED_ARCHIVE,
    MEASURES,
    daily_weather,
    unpivot,
    nan_to_null,
)


def _profile(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, position, data_type,
           (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns,
           count(cell) FILTER (data_type != 'double' OR cell NOT LIKE '%nan') AS n_present,
           (SELECT count(*) FROM {table}) - n_present AS n_missing
    FROM (
        SELECT column_name, (row_number() OVER () - 1)::INT AS position,
               replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string')
                   AS data_type
        FROM (DESCRIBE {table})
    )
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::TEXT FROM {table}) ON * INTO NAME column_name VALUE cell
    ) USING (column_name)
    GROUP BY column_name, position, data_type
    """


def _pair_statistics(samples_sql: str, columns: str, by: str = "") -> str:
    return f"""
    WITH samples AS ({samples_sql}), variables AS ({unpivot("samples", columns)})
    SELECT {by} a.name AS x, b.name AS y, count(*) AS n_samples,
           count(a.value + b.value) AS n_pairs,
           count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1 AS x_varies,
           count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1 AS y_varies,
           CASE WHEN x_varies AND y_varies THEN corr(b.value, a.value) END AS correlation,
           CASE WHEN x_varies THEN regr_slope(b.value, a.value) END AS slope,
           CASE WHEN x_varies THEN regr_intercept(b.value, a.value) END AS intercept
    FROM variables AS a JOIN variables AS b USING (sample_id)
    GROUP BY {by} a.name, b.name
    """


def _pair_statistics_by_site(samples_sql: str) -> str:
    site_samples_sql = f"SELECT * FROM ({samples_sql}) WHERE sitio IS NOT NULL"
    return _pair_statistics(site_samples_sql, f"valor, {MEASURES}", "a.sitio,")


def _binned(columns: str) -> str:
    return f"""
    WITH archive AS ({LABELLED_ARCHIVE})
    SELECT sample_id, label, sitio, name, place,
           CASE WHEN lo = hi THEN 0 WHEN value = hi THEN 19
                ELSE floor(20 * (value - lo) / (hi - lo))::INT END AS bin,
           lo + bin * (hi - lo) / 20 AS bin_low
    FROM (
        SELECT *, min(value) OVER same_name AS lo, max(value) OVER same_name AS hi
        FROM ({unpivot("archive", columns)})
        WHERE value IS NOT NULL
        WINDOW same_name AS (PARTITION BY name)
    )
    """


def _pair_grids(hue: str, columns: str) -> str:
    return f"""
    WITH binned AS ({_binned(columns)})
    SELECT a.name AS x, b.name AS y, a.{hue}, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n
    FROM binned AS a JOIN binned AS b ON a.sample_id = b.sample_id AND a.place < b.place
    GROUP BY ALL
    """


TABLE_PROFILES = " UNION ALL ".join(
    map(_profile, ("weather_readings", "dust_samples", "model_archive"))
)

SITE_SERIES = f"""
SELECT sample_id, fecha, {nan_to_null(MEASURES)}, {nan_to_null("valor")}, label
FROM ({LABELLED_ARCHIVE})
WHERE sitio = 'Alto Quenivo (QV1)'
"""

ARCHIVE_WITHOUT_EXTREMES = (
    "SELECT * FROM model_archive WHERE valor <= 400 AND NOT isnan(valor)"
)

FEATURE_CORRELATIONS = f"""
SELECT x, y, n_pairs, correlation FROM ({_pair_statistics(LABELLED_ARCHIVE, f"{MEASURES}, label")})
"""

SITE_CORRELATIONS = f"""
SELECT sitio, x, y, n_pairs, correlation FROM ({_pair_statistics_by_site(SAMPLES_WITH_ANY_WEATHER)})
"""

SITE_TRENDS = f"""
SELECT sitio, x AS measure, n_pairs, slope, intercept, correlation * correlation AS r2
FROM ({_pair_statistics_by_site(SAMPLES_WITH_ANY_WEATHER)})
WHERE y = 'valor' AND x != 'valor'
"""

_RAW_SAMPLES_WITH_ANY_WEATHER = f"""
SELECT * FROM ({CLEAN_SAMPLES}) LEFT JOIN ({daily_weather(CLEAN_EXPORTS)}) USING (station_id, fecha)
"""

SITE_TRENDS_FROM_RAW = f"""
SELECT sitio, x AS measure, n_samples, n_pairs, correlation, slope, intercept
FROM ({_pair_statistics_by_site(_RAW_SAMPLES_WITH_ANY_WEATHER)})
WHERE y = 'valor' AND x != 'valor'
"""

FEATURE_HISTOGRAMS = f"""
SELECT hue, hue_value, name AS feature, bin, bin_low, count(*) AS n
FROM (
    SELECT *, unnest(['label', 'sitio']) AS hue, unnest([label::TEXT, sitio]) AS hue_value
    FROM ({_binned(MEASURES)})
)
WHERE hue_value IS NOT NULL
GROUP BY ALL
"""

FEATURE_PAIR_GRIDS = _pair_grids("label", MEASURES)

SITE_PAIR_GRIDS = f"""
SELECT * FROM ({_pair_grids("sitio", f"{MEASURES}, valor")}) WHERE sitio IS NOT NULL
"""
