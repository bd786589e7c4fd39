"""Schemas for the input tables, raw payload bodies and job output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct of ``base_fields`` followed by nullable ``fields``, in the order given."""
    return StructType(
        [*base_fields, *(StructField(*field) for field in fields.items())]
    )


# Data types of the five measures in individual readings and in daily aggregates.
READING_MEASURES = {
    "temp_out": DOUBLE,
    "hum_out": INT,
    "rainfall_mm": DOUBLE,
    "wind_speed_avg": INT,
    "wind_speed_hi": INT,
}
DAILY_MEASURES = {**READING_MEASURES, "hum_out": DOUBLE, "wind_speed_avg": DOUBLE}
MEASURES = tuple(READING_MEASURES)
AVERAGED_MEASURES = ("temp_out", "hum_out", "wind_speed_avg")

STATION_DAY_KEYS = ("station_id", "fecha")
STATION_TIME_KEYS = ("station_id", "date_time")

SAMPLES = record(
    sample_id=BIGINT,
    station_id=BIGINT,
    limite_deteccion=BOOLEAN,
    valor=DOUBLE,
    fecha=DATE,
    sitio=STRING,
)

INPUT_TABLES = {
    "weather_stations": record(station_id=BIGINT, time_zone=STRING, first_day=DATE),
    "weather_readings": record(
        reading_id=BIGINT, station_id=BIGINT, date_time=TIMESTAMP, **READING_MEASURES
    ),
    "dust_samples": SAMPLES,
    "model_archive": record(
        sample_id=BIGINT, fecha=DATE, **DAILY_MEASURES, valor=DOUBLE, sitio=STRING
    ),
    "lab_payloads": record(
        payload_id=BIGINT,
        station_id=BIGINT,
        matriz=INT,
        parametro=INT,
        page=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "sensor_payloads": record(
        payload_id=BIGINT,
        station_id=BIGINT,
        start_ts=BIGINT,
        end_ts=BIGINT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "history_documents": record(document_id=BIGINT, station_id=BIGINT, body=STRING),
    "history_exports": record(export_id=BIGINT, station_id=BIGINT, body=STRING),
    "reading_arrivals": record(
        arrival_id=BIGINT,
        station_id=BIGINT,
        arrived_at=TIMESTAMP,
        date_time=TIMESTAMP,
        **READING_MEASURES,
    ),
}

LAB_BODY = record(
    results=ArrayType(
        record(
            id=BIGINT,
            muestra=record(fecha=STRING, punto_de_muestreo_nombre=STRING),
            parametro_por_matriz=BIGINT,
            parametro_nombre=STRING,
            valor=STRING,
            representar_valor=STRING,
            limite_deteccion=BOOLEAN,
        )
    )
)
SENSOR_BODY = record(
    sensors=ArrayType(
        record(data=ArrayType(record(ts=BIGINT, **dict.fromkeys(MEASURES, DOUBLE))))
    )
)
HISTORY_BODY = MapType(STRING, MapType(STRING, STRING))

# origin_id and origin_row track lineage back to the source payload, download or stored row.
READINGS = record(
    station_id=BIGINT,
    date_time=TIMESTAMP,
    source=STRING,
    **READING_MEASURES,
    origin_id=BIGINT,
    origin_row=BIGINT,
)
REJECTS = record(
    station_id=BIGINT,
    origin_id=BIGINT,
    origin_row=BIGINT,
    reason=STRING,
    content=STRING,
)
LANDED_LAB_PAGES = record(
    station_id=BIGINT,
    page=INT,
    payload_id=BIGINT,
    fetched_at=TIMESTAMP,
    n_results=INT,
    body=STRING,
)
# Delivery metadata determines precedence between a stored record and later-arriving versions.
DELIVERY_FIELDS = {"fetched_at": TIMESTAMP, "payload_id": BIGINT, "position": INT}
DELIVERED_RESULTS = record(*SAMPLES, **DELIVERY_FIELDS)
DELIVERED_READINGS = record(
    station_id=BIGINT, date_time=TIMESTAMP, **READING_MEASURES, **DELIVERY_FIELDS
)
LAST_TIMES = record(station_id=BIGINT, date_time=TIMESTAMP)
DAILY_WEATHER = record(
    station_id=BIGINT, fecha=DATE, n_readings=BIGINT, **DAILY_MEASURES
)
DAILY_TOTALS = record(
    *DAILY_WEATHER,
    last_time=TIMESTAMP,
    **{f"{name}_sum": DOUBLE for name in AVERAGED_MEASURES},
    **{f"{name}_count": BIGINT for name in AVERAGED_MEASURES},
)
DAILY_SCORES = record(
    station_id=BIGINT, fecha=DATE, **DAILY_MEASURES, probability=DOUBLE, prediction=INT
)
MODEL_INPUT = record(
    sample_id=BIGINT,
    position=BIGINT,
    station_id=BIGINT,
    fecha=DATE,
    **DAILY_MEASURES,
    valor=DOUBLE,
    sitio=STRING,
)
SPLIT_SETS = record(sample_id=BIGINT, **DAILY_MEASURES, label=INT, split=STRING)

EVALUATION = record(
    split=STRING,
    n_rows=BIGINT,
    n_positive=BIGINT,
    n_correct=BIGINT,
    accuracy=DOUBLE,
    max_depth=INT,
    max_features=INT,
)
FOREST_SEARCH = record(
    max_depth=INT,
    max_features=INT,
    status=STRING,
    n_train=BIGINT,
    fold_accuracy=ArrayType(DOUBLE),
    mean_accuracy=DOUBLE,
    rank=INT,
)
TREE_SEARCH = record(
    draw=INT,
    n_train=BIGINT,
    max_depth=INT,
    max_features=INT,
    min_samples_leaf=INT,
    criterion=STRING,
    mean_accuracy=DOUBLE,
    rank=INT,
    test_accuracy=DOUBLE,
)
BOOSTING_SEARCH = record(
    max_depth=INT,
    n_trees=INT,
    learning_rate=DOUBLE,
    n_train=BIGINT,
    mean_auc=DOUBLE,
    rank=INT,
    train_accuracy=DOUBLE,
    test_accuracy=DOUBLE,
)
