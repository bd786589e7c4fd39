"""DuckDB reference queries for the laboratory plans."""

from siltwind.plans.shared_sql import JSON_OBJECT, iso_date, number, nan_to_null

_READABLE_REPLIES = f"""
SELECT * FROM (SELECT *, json_extract({JSON_OBJECT}, '$.results') AS results FROM lab_payloads)
WHERE json_type(results) = 'ARRAY'
"""

_RESULTS = f"""
SELECT *, {iso_date("fecha_text")} AS fecha, {number("valor_text")} AS valor
FROM (
    SELECT payload_id, station_id, matriz, parametro, fetched_at, position::INT AS position,
           (result ->> 'id')::BIGINT AS sample_id,
           result ->> '$.muestra.fecha' AS fecha_text,
           result ->> '$.muestra.punto_de_muestreo_nombre' AS sitio,
           (result ->> 'parametro_por_matriz')::BIGINT AS parametro_por_matriz,
           result ->> 'parametro_nombre' AS parametro_nombre,
           result ->> 'valor' AS display_text,
           result ->> 'representar_valor' AS valor_text,
           (result ->> 'limite_deteccion')::BOOLEAN AS limite_deteccion
    FROM (
        SELECT payload_id, station_id, matriz, parametro, fetched_at,
               unnest(json_extract(results, '$[*]')) AS result,
               unnest(range(json_array_length(results)::BIGINT)) AS position
        FROM ({_READABLE_REPLIES})
    )
)
"""

_PM10_RESULTS = f"SELECT * FROM ({_RESULTS}) WHERE matriz = 8 AND parametro = 308"

_LATEST_RESULTS = f"""
SELECT * FROM ({_PM10_RESULTS})
WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY fetched_at DESC, payload_id DESC, position DESC
) = 1
"""

ALL_RESULTS = f"""
SELECT payload_id, position, station_id, sample_id AS result_id, fecha_text AS fecha, sitio,
       parametro_por_matriz, parametro_nombre, display_text AS valor, valor AS representar_valor,
       limite_deteccion
FROM ({_RESULTS})
"""

LANDED_PAGES = f"""
SELECT station_id, page, payload_id, fetched_at, json_array_length(results)::INT AS n_results, body
FROM ({_READABLE_REPLIES})
WHERE matriz = 8 AND parametro = 308
QUALIFY row_number() OVER (
    PARTITION BY station_id, page ORDER BY fetched_at DESC, payload_id DESC
) = 1
"""

CLEAN_SAMPLES = f"""
SELECT sample_id, station_id, limite_deteccion, valor, fecha, sitio
FROM ({_LATEST_RESULTS})
WHERE NOT limite_deteccion
"""

FETCHED_SAMPLES = f"""
SELECT run, sample_id, station_id, valor, fecha, sitio
FROM (
    SELECT * FROM (SELECT *, unnest(['all', 'range']) AS run FROM ({_PM10_RESULTS}))
    WHERE sample_id IS NOT NULL AND payload_id IN (SELECT payload_id FROM ({LANDED_PAGES}))
      AND (run = 'all' OR fecha BETWEEN '2021-11-01' AND '2023-01-14')
    QUALIFY row_number() OVER (
        PARTITION BY run, sample_id ORDER BY fetched_at DESC, payload_id DESC, position DESC
    ) = 1
)
WHERE NOT limite_deteccion
"""

CURRENT_SAMPLES = f"""
SELECT sample_id, station_id, fetched_at, valor, fecha, sitio
FROM ({_LATEST_RESULTS})
WHERE NOT limite_deteccion
"""

MERGED_SAMPLES = f"""
WITH incoming AS ({_LATEST_RESULTS})
SELECT sample_id, station_id, limite_deteccion, valor, fecha, sitio,
       if(sample_id IN (SELECT sample_id FROM dust_samples), 'updated', 'inserted') AS action
FROM incoming
UNION ALL
SELECT sample_id, station_id, limite_deteccion, {nan_to_null("valor")}, fecha, sitio, 'kept'
FROM dust_samples ANTI JOIN incoming USING (sample_id)
"""

RESULTS_BY_SCOPE = f"""
WITH results AS (
    SELECT payload_id, position, sample_id AS result_id, fecha, sitio, valor FROM ({_PM10_RESULTS})
)
SELECT 'range' AS scope, * FROM results WHERE fecha BETWEEN '2022-01-01' AND '2022-02-01'
UNION ALL
SELECT 'from', * FROM results WHERE fecha >= '2022-01-01'
UNION ALL
SELECT 'sites', * FROM results WHERE sitio IN ('Acopio Velumir (HV1)', 'Loma Zoquine (HV2)')
"""

RESULT_DELAYS = f"""
SELECT station_id, count(*) AS n_results, min(delay)::INT AS min_days,
       quantile_cont(delay, 0.5) AS median_days, max(delay)::INT AS max_days
FROM (
    SELECT station_id, fetched_at::DATE - fecha AS delay
    FROM ({_PM10_RESULTS})
    WHERE sample_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY fetched_at, payload_id, position) = 1
)
WHERE delay IS NOT NULL
GROUP BY station_id
"""

DISTINCT_SITES = """
SELECT sitio, count(*) AS n_samples, count(DISTINCT fecha) AS n_days,
       min(fecha) AS first_day, max(fecha) AS last_day
FROM dust_samples
GROUP BY sitio
"""

MONTHLY_EXCEEDANCE = """
SELECT sitio, date_trunc('month', fecha)::DATE AS month, count(*) AS n_samples,
       count(*) < 3 AS under_sampled, count(usable) AS n_valid,
       count(*) FILTER (usable >= 150) AS n_exceeding,
       avg(usable) AS mean_valor, max(usable) AS max_valor
FROM (
    SELECT *, CASE WHEN NOT limite_deteccion AND isfinite(valor) THEN valor END AS usable
    FROM dust_samples
)
WHERE sitio IS NOT NULL AND fecha IS NOT NULL
GROUP BY 1, 2
"""
