"""Parse laboratory service responses: JSON objects with an array of nested results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import AIR_MATRIX, PM10_PARAMETER
from siltwind.functions.json_text import quote_numbers, with_parsed_object
from siltwind.functions.numbers import parse_number
from siltwind.functions.times import parse_iso_date
from siltwind.schemas import LAB_BODY

ORIGIN = ("payload_id", "position")


def filter_replies(
    replies: DataFrame, matrix: int = AIR_MATRIX, parameter: int = PM10_PARAMETER
) -> DataFrame:
    """Filter responses by the requested matrix and parameter, defaulting to PM10 in air."""
    return replies.filter(
        (F.col("matriz") == matrix) & (F.col("parametro") == parameter)
    )


def parse_reply_bodies(replies: DataFrame) -> DataFrame:
    """Add each response's ``results`` array, or its rejection ``reason`` and raw ``content``."""
    reply = F.col("reply")
    reason = F.when(reply.isNull(), "invalid_json").when(
        reply["results"].isNull(), "no_results"
    )
    return (
        with_parsed_object(
            replies, "reply", quote_numbers(F.col("body"), "valor"), LAB_BODY
        )
        .withColumns(
            {
                "results": reply["results"],
                "reason": reason,
                "content": F.when(reason.isNotNull(), F.col("body")),
            }
        )
        .drop("reply")
    )


def parse_results(replies: DataFrame) -> DataFrame:
    """Explode responses into one row per result, keeping every version.

    ``valor`` and ``fecha`` are typed, and null if ``valor_text`` or ``fecha_text`` cannot be
    parsed. ``valor`` comes from the source field ``representar_valor``; the source's own ``valor``
    is display text and is kept as ``display_text``. Results without an id are rejected, and an
    invalid response yields one rejected row with a null position.
    """
    result = F.col("result")
    is_missing_id = F.col("position").isNotNull() & result["id"].isNull()
    return (
        parse_reply_bodies(replies)
        .select("*", F.posexplode_outer("results").alias("position", "result"))
        .filter(F.col("position").isNotNull() | F.col("reason").isNotNull())
        .select(
            "payload_id",
            "position",
            "station_id",
            "fetched_at",
            result["id"].alias("sample_id"),
            "result.limite_deteccion",
            parse_number(result["representar_valor"]).alias("valor"),
            parse_iso_date(result["muestra"]["fecha"]).alias("fecha"),
            result["muestra"]["punto_de_muestreo_nombre"].alias("sitio"),
            "result.parametro_por_matriz",
            "result.parametro_nombre",
            result["valor"].alias("display_text"),
            result["representar_valor"].alias("valor_text"),
            result["muestra"]["fecha"].alias("fecha_text"),
            F.when(is_missing_id, "no_id").otherwise(F.col("reason")).alias("reason"),
            F.when(is_missing_id, F.to_json(result))
            .otherwise(F.col("content"))
            .alias("content"),
        )
    )
