"""DuckDB reference queries for the history plans."""

from siltwind.plans.shared_sql import JSON_OBJECT, daily_weather, iso_date, number

_CELLS = ("out_text", "hum_text", "rain_text", "speed_text", "gust_text")

_TYPED_MEASURES = f"""
    {number("out_text")} AS temp_out,
    try_cast(trunc({number("hum_text")}) AS INT) AS hum_out,
    {number("rain_text")} AS rainfall_mm,
    try_cast(trunc({number("speed_text")}) AS INT) AS wind_speed_avg,
    try_cast(trunc({number("gust_text")}) AS INT) AS wind_speed_hi
"""


def _with_timestamps(source_sql: str, date_expr: str) -> str:
    return rf"""
    SELECT * FROM (
        SELECT *, ({date_expr}) + try_strptime(time_text || 'm', '%I:%M %p')::TIME AS date_time
        FROM ({source_sql})
        WHERE regexp_full_match(time_text, '(0?[1-9]|1[0-2]):[0-5]\d [ap]')
    )
    WHERE date_time IS NOT NULL
    """


def _forward_fill(timestamped_sql: str, lineage_cols: str) -> str:
    fill_exprs = ", ".join(
        f"""(last_value(CASE WHEN {column} IS DISTINCT FROM '---' THEN [{column}] END IGNORE NULLS)
             OVER series)[1] AS {column}"""
        for column in _CELLS
    )
    return f"""
    SELECT {lineage_cols}, station_id, date_time, {_TYPED_MEASURES}
    FROM (
        SELECT {lineage_cols}, station_id, date_time, {fill_exprs}
        FROM ({timestamped_sql})
        WINDOW series AS (PARTITION BY station_id ORDER BY date_time, {lineage_cols})
    )
    """


DOCUMENT_CELLS = f"""
SELECT document_id, cell.key::BIGINT AS row_index, station_id,
       max(cell.value) FILTER (name = 'Date') AS date_text,
       max(cell.value) FILTER (name = 'Time') AS time_text,
       max(cell.value) FILTER (name = 'Out') AS out_text,
       max(cell.value) FILTER (name = 'Hum') AS hum_text,
       max(cell.value) FILTER (name = 'Rain') AS rain_text,
       max(cell.value) FILTER (name = 'Speed') AS speed_text,
       max(cell.value) FILTER (name = 'Speed.1') AS gust_text
FROM (
    SELECT document_id, station_id, entry.key AS name, unnest(map_entries(entry.value)) AS cell
    FROM (
        SELECT document_id, station_id,
               unnest(map_entries(({JSON_OBJECT})::JSON::MAP(TEXT, MAP(TEXT, TEXT)))) AS entry
        FROM history_documents
    )
)
GROUP BY 1, 2, 3
"""

EXPORT_CELLS = r"""
SELECT export_id, line_no, station_id,
       cells[list_position(header, 'Date')] AS date_text,
       nullif(cells[list_position(header, 'Time')], '') AS time_text,
       nullif(cells[list_position(header, 'Out')], '') AS out_text,
       nullif(cells[list_position(header, 'Hum')], '') AS hum_text,
       nullif(cells[list_position(header, 'Rain')], '') AS rain_text,
       nullif(cells[speed], '') AS speed_text,
       nullif(cells[speed + list_position(header[speed + 1:], 'Speed')], '') AS gust_text
FROM (
    SELECT export_id, station_id, string_split(lines[2], chr(9)) AS header,
           list_position(header, 'Speed') AS speed,
           string_split(unnest(lines), chr(9)) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM history_exports)
)
WHERE line_no > 2 AND regexp_full_match(date_text, '\d+/\d+/\d+')
"""

_DOCUMENT_DAY = rf"""
CASE WHEN regexp_full_match(date_text, '-?\d+') THEN epoch_ms(date_text::BIGINT)::DATE
     ELSE {iso_date("date_text")} END
"""

_EXPORT_DAY = r"""
CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{2}') THEN try_strptime(date_text, '%d/%m/%y')
     WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date_text, '%d/%m/%Y')
END::DATE
"""

_ALL_HISTORY = _with_timestamps(DOCUMENT_CELLS, _DOCUMENT_DAY)
_HISTORY_BEFORE_CUTOFF = (
    f"SELECT * FROM ({_ALL_HISTORY}) WHERE date_time < '2022-11-13'"
)

CLEAN_HISTORY = _forward_fill(_HISTORY_BEFORE_CUTOFF, "document_id, row_index")

CLEAN_EXPORTS = _forward_fill(
    _with_timestamps(EXPORT_CELLS, _EXPORT_DAY), "export_id, line_no"
)

DAILY_HISTORY = daily_weather(_forward_fill(_ALL_HISTORY, "document_id, row_index"))

UNFILLED_HISTORY = f"""
SELECT document_id, row_index, station_id, date_time, {_TYPED_MEASURES},
       len([cell FOR cell IN [{", ".join(_CELLS)}] IF cell = '---'])::INT AS n_sentinels
FROM ({_HISTORY_BEFORE_CUTOFF})
"""

CELL_QUALITY = f"""
WITH cells AS (
    SELECT station_id, place,
           unnest(['Out', 'Hum', 'Rain', 'Speed', 'Speed.1']) AS column_name,
           unnest([{", ".join(_CELLS)}]) AS cell
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id ORDER BY date_time, document_id, row_index
        ) AS place
        FROM ({_ALL_HISTORY})
    )
), kinds AS (
    SELECT station_id, column_name,
           CASE WHEN cell IS NULL THEN 'missing' WHEN cell = '---' THEN 'sentinel'
                WHEN {number("cell")} IS NULL THEN 'unreadable' ELSE 'number' END AS kind,
           place - max(CASE WHEN cell = '---' THEN 0 ELSE place END) OVER (
               PARTITION BY station_id, column_name ORDER BY place
           ) AS run_length
    FROM cells
)
SELECT station_id, column_name, count(*) AS n_rows,
       count(*) FILTER (kind = 'number') AS n_number,
       count(*) FILTER (kind = 'sentinel') AS n_sentinel,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'unreadable') AS n_unreadable,
       max(run_length) AS longest_sentinel_run
FROM kinds
GROUP BY 1, 2
"""
