"""Bootstrap confidence bands around each site's least-squares line.

A site's rows are split into chunks of bounded size that are resampled in separate tasks. Each chunk
derives its draw counts from shared seeds, without coordination, so this is the standard bootstrap
(same sample size, with replacement) however large the site. For a single-chunk site, the resampling
task also computes the band, which avoids shuffling resamples that outnumber the input rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import SEED
from siltwind.functions.numbers import is_finite
from siltwind.operators.ordering import with_row_number
from siltwind.operators.partitioning import repartition_and_group, join_lookup
from siltwind.schemas import MEASURES
from siltwind.storage.scratch import materialize

CHUNK_ROWS = 1_000
SITES_PER_BATCH = 200

MOMENTS = ("x", "y", "xx", "xy")
RESAMPLE_SUMS_SCHEMA = (
    "series string, resample bigint, low double, high double, "
    "x double, y double, xx double, xy double"
)
BAND_SCHEMA = "series string, point int, n_pairs long, x double, fitted double, lower double, upper double"


def trend_bands(
    samples: DataFrame,
    measure: str = "wind_speed_hi",
    n_resamples: int = 1_000,
    n_points: int = 100,
    confidence: float = 0.95,
    seed: int = SEED,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Regress ``valor`` on a measure per site and return the fit with its confidence band.

    Both are evaluated at evenly spaced points. Sites and resamples in which the measure is
    constant cannot be fitted and are dropped.
    """
    x = F.col(measure).cast("double").alias("x")
    y = F.col("valor").alias("y")
    points = samples.select(F.col("sitio").alias("series"), "sample_id", x, y)
    bands = _compute_bands(points, n_resamples, n_points, confidence, seed, chunk_rows)
    return bands.withColumnRenamed("series", "sitio").drop("n_pairs")


def trend_bands_by_measure(
    samples: DataFrame,
    measures: Sequence[str] = MEASURES,
    n_resamples: int = 1_000,
    n_points: int = 100,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``trend_bands`` for every site and ``measure``, with sample size ``n_pairs``."""
    wide_df = materialize(
        samples.select("sitio", "sample_id", "valor", *measures), "samples"
    )
    long_df = wide_df.unpivot(
        ["sitio", "sample_id", F.col("valor").alias("y")], [*measures], "name", "x"
    )
    points = long_df.withColumn("series", F.concat("name", F.lit(":"), "sitio")).drop(
        "name", "sitio"
    )
    bands = _compute_bands(points, n_resamples, n_points, confidence, seed, CHUNK_ROWS)
    key_parts = F.split("series", ":", 2)
    return bands.select(
        key_parts[1].alias("sitio"), key_parts[0].alias("measure"), *bands.columns[1:]
    )


def _compute_bands(
    points: DataFrame,
    n_resamples: int,
    n_points: int,
    confidence: float,
    seed: int,
    chunk_rows: int,
) -> DataFrame:
    is_valid = (
        F.col("series").isNotNull() & is_finite(F.col("x")) & is_finite(F.col("y"))
    )
    points = points.filter(is_valid)
    sites = materialize(_fit_site_lines(points), "site-lines")
    small_sites = sites.filter(F.col("n") <= chunk_rows)
    large_sites = sites.filter(F.col("n") > chunk_rows)
    small_site_points, large_site_points = (
        points.join(large_sites.select("series"), "series", how)
        for how in ("left_anti", "left_semi")
    )
    settings = (n_resamples, n_points, confidence, seed)
    return _compute_bands_unchunked(small_site_points, small_sites, *settings).union(
        _compute_bands_chunked(large_site_points, large_sites, *settings, chunk_rows)
    )


def _compute_bands_unchunked(
    points: DataFrame,
    sites: DataFrame,
    n_resamples: int,
    n_points: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    def compute_site_band(site: dict) -> dict[str, np.ndarray]:
        x, y = (np.subtract(site[name], site[f"{name}_mean"]) for name in "xy")
        stats = _resample(x, y, site["n"], 0, site["n"], n_resamples, site["site_seed"])
        x, y, xx, xy = (stats[name][stats["low"] < stats["high"]] for name in MOMENTS)
        variance = xx - x * x
        slopes = (xy - x * y) / np.where(variance == 0, np.nan, variance)
        return _percentile_band(site, slopes, y - slopes * x, n_points, confidence)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SITES_PER_BATCH):
                sub_batch = batch.slice(offset, SITES_PER_BATCH)
                yield from _bands_to_table(
                    sub_batch,
                    [compute_site_band(site) for site in sub_batch.to_pylist()],
                ).to_batches()

    pairs = F.sort_array(F.collect_list(F.struct("sample_id", "x", "y")))
    return (
        repartition_and_group(points, ["series"])
        .agg(pairs.alias("pairs"))
        .select("series", "pairs.x", "pairs.y", _site_seed(seed))
        .join(sites.hint("shuffle_hash"), "series")
        .mapInArrow(process_batches, BAND_SCHEMA)
    )


def _compute_bands_chunked(
    points: DataFrame,
    sites: DataFrame,
    n_resamples: int,
    n_points: int,
    confidence: float,
    seed: int,
    chunk_rows: int,
) -> DataFrame:
    def compute_site_band(site: pa.Table, fits: pa.Table) -> pa.Table:
        slopes = fits["tilt"].to_numpy()
        intercepts = fits["shift"].to_numpy()
        return _bands_to_table(
            site,
            [
                _percentile_band(
                    site.to_pylist()[0], slopes, intercepts, n_points, confidence
                )
            ],
        )

    points = materialize(points, "large-sites")
    ranked = with_row_number(points, "rank", ["sample_id"], by=["series"])
    centred = join_lookup(ranked, sites, ["series"], "inner").select(
        "series",
        "n",
        "rank",
        F.floor(F.col("rank") / chunk_rows).alias("chunk"),
        _site_seed(seed),
        (F.col("x") - F.col("x_mean")).alias("x"),
        (F.col("y") - F.col("y_mean")).alias("y"),
    )
    partial_sums = repartition_and_group(centred, ["series", "chunk"]).applyInArrow(
        lambda chunk: _resample_chunk(chunk, n_resamples, chunk_rows),
        RESAMPLE_SUMS_SCHEMA,
    )

    x, y = F.col("x"), F.col("y")
    slope = F.try_divide(F.col("xy") - x * y, F.col("xx") - x * x)
    bootstrap_fits = (
        partial_sums.groupBy("series", "resample")
        .agg(
            (F.min("low") < F.max("high")).alias("varies"),
            *(F.sum(name).alias(name) for name in MOMENTS),
        )
        .filter("varies")
        .select("series", slope.alias("tilt"), (y - slope * x).alias("shift"))
    )
    return (
        repartition_and_group(sites, ["series"])
        .cogroup(repartition_and_group(bootstrap_fits, ["series"]))
        .applyInArrow(compute_site_band, BAND_SCHEMA)
    )


def chunk_draw_counts(
    chunk: int, n_rows: int, chunk_rows: int, n_resamples: int, site_seed: int
) -> np.ndarray:
    """Return how many of each resample's ``n_rows`` draws come from the given chunk.

    The chunk range is bisected repeatedly, and each split divides the draws binomially using its
    own deterministic seed. All chunks therefore get their counts from the same multinomial draw.
    """
    draw_counts = np.full(n_resamples, n_rows)
    start, stop = 0, -(-n_rows // chunk_rows)
    while stop - start > 1:
        middle = (start + stop) // 2
        rows_in_range = min(stop * chunk_rows, n_rows) - start * chunk_rows
        rng = np.random.default_rng([site_seed, start, stop])
        left_counts = rng.binomial(
            draw_counts, (middle - start) * chunk_rows / rows_in_range
        )
        if chunk < middle:
            draw_counts, stop = left_counts, middle
        else:
            draw_counts = draw_counts - left_counts
            start = middle
    return draw_counts


def _fit_site_lines(points: DataFrame) -> DataFrame:
    return (
        points.groupBy("series")
        .agg(
            F.count("*").alias("n"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            F.avg("x").alias("x_mean"),
            F.avg("y").alias("y_mean"),
            F.regr_slope("y", "x").alias("slope"),
        )
        .filter(F.col("low") < F.col("high"))
    )


def _site_seed(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("series", F.lit(seed)), 1).alias("site_seed")


def _resample_chunk(table: pa.Table, n_resamples: int, chunk_rows: int) -> pa.Table:
    site, n, chunk, seed = (
        table[name][0].as_py() for name in ("series", "n", "chunk", "site_seed")
    )
    table = table.sort_by("rank")
    x = table["x"].to_numpy()
    y = table["y"].to_numpy()
    stats = _resample(x, y, n, chunk, chunk_rows, n_resamples, seed)
    return pa.table({"series": pa.repeat(site, len(stats["resample"])), **stats})


def _resample(
    x: np.ndarray,
    y: np.ndarray,
    n: int,
    chunk: int,
    chunk_rows: int,
    n_resamples: int,
    seed: int,
) -> dict[str, np.ndarray]:
    """Return a chunk's contribution to each resample's x range and means of x, y, x^2 and xy."""
    draw_counts = chunk_draw_counts(chunk, n, chunk_rows, n_resamples, seed)
    indices = np.random.default_rng([seed, chunk, chunk + 1]).integers(
        len(x), size=draw_counts.sum()
    )
    x, y = x[indices], y[indices]
    resample_ids = np.flatnonzero(draw_counts)
    offsets = (np.cumsum(draw_counts) - draw_counts)[resample_ids]
    means = (np.add.reduceat(values, offsets) / n for values in (x, y, x * x, x * y))
    return {
        "resample": resample_ids,
        "low": np.minimum.reduceat(x, offsets),
        "high": np.maximum.reduceat(x, offsets),
        **dict(zip(MOMENTS, means)),
    }


def _percentile_band(
    site: dict,
    slopes: np.ndarray,
    intercepts: np.ndarray,
    n_points: int,
    confidence: float,
) -> dict[str, np.ndarray]:
    """Compute pointwise percentiles of a site's bootstrap fits; set ``unknown`` if it has none."""
    x = np.linspace(site["low"], site["high"], n_points)
    x_centred = x - site["x_mean"]
    lower = upper = np.zeros(n_points)
    if len(slopes):
        predictions = np.outer(x_centred, slopes)
        predictions += site["y_mean"] + intercepts
        # Sorting rows this short is several times faster than the selection in np.quantile.
        predictions.sort(axis=1)
        tail = (1 - confidence) / 2
        ranks = np.array([tail, 1 - tail]) * (len(slopes) - 1)
        below, above = (
            predictions[:, round_fn(ranks).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        interpolated = below + (above - below) * (ranks % 1)
        lower, upper = np.where(np.isnan(predictions[:, -1:]), np.nan, interpolated).T
    return {
        "point": np.arange(n_points, dtype=np.int32),
        "n_pairs": np.full(n_points, site["n"]),
        "x": x,
        "fitted": site["y_mean"] + site["slope"] * x_centred,
        "lower": lower,
        "upper": upper,
        "unknown": np.full(n_points, len(slopes) == 0),
    }


def _bands_to_table(
    sites: pa.Table | pa.RecordBatch, bands: list[dict[str, np.ndarray]]
) -> pa.Table:
    columns = {
        name: np.concatenate([band[name] for band in bands]) for name in bands[0]
    }
    null_mask = columns.pop("unknown")
    limits = {
        name: pa.array(columns[name], mask=null_mask) for name in ("lower", "upper")
    }
    series = sites["series"].take(np.arange(len(sites)).repeat(len(bands[0]["point"])))
    return pa.table({"series": series} | columns | limits)
