"""Import the model input and its train/test split from pandas column-oriented JSON.

A DataFrame is stored as ``{column: {index: cell}}`` and a Series as ``{index: cell}``; either may
span multiple documents. The row index is the sample id and serves as the join key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from siltwind.functions.numbers import parse_number
from siltwind.functions.times import parse_iso_or_epoch_date
from siltwind.jobs.model_input import overwrite_splits
from siltwind.jobs.screening import quarantine
from siltwind.ml.splits import LABELS, SPLITS
from siltwind.operators.ordering import with_row_number
from siltwind.operators.versions import last_per_key
from siltwind.schemas import DAILY_MEASURES, DATE, DOUBLE, INT, MEASURES, STRING
from siltwind.sources import history_documents
from siltwind.sources.rejects import usable
from siltwind.storage import files
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize

INPUT_COLUMNS = {"fecha": DATE, **DAILY_MEASURES, "valor": DOUBLE, "sitio": STRING}


def import_model_files(lake: Lake, folder: str, whole_files: bool = False) -> DataFrame:
    """Overwrite the model input and the training and test sets from the files under ``folder``.

    The folder holds ``model_input`` and each split's ``<split>_features`` and ``<split>_labels``,
    each a file or a folder of files. A document is one line or, with ``whole_files``, one file.
    Unparseable documents are quarantined, as are indexes missing their features or a label of
    0 or 1. Indexes that appear in multiple documents are deduplicated.

    Returns the stored sets, with each sample's date, value and site from the stored model input.
    """

    def read_documents(name: str) -> DataFrame:
        files.require_path(lake.spark, f"{folder}/{name}", f"{name} files")
        texts = lake.spark.read.text(f"{folder}/{name}", wholetext=whole_files)
        id_columns = {
            "document_id": F.xxhash64("value"),
            "station_id": F.lit(None).cast("bigint"),
        }
        return texts.withColumns(id_columns).withColumnRenamed("value", "body")

    def read_frame(name: str, columns: dict[str, DataType]) -> DataFrame:
        return history_documents.parse_documents(
            read_documents(name), {c: c for c in columns}
        )

    def union_splits(parse) -> DataFrame:
        return reduce(
            DataFrame.union, (parse(s).withColumn("split", F.lit(s)) for s in SPLITS)
        )

    features = union_splits(
        lambda split: read_frame(f"{split}_features", DAILY_MEASURES)
    )
    labels = union_splits(
        lambda split: history_documents.parse_series(
            read_documents(f"{split}_labels"), "label"
        )
    )
    features = _cast_and_deduplicate(
        lake, "feature_files", features, DAILY_MEASURES, "split"
    )
    labels = _cast_and_deduplicate(lake, "label_files", labels, {"label": INT}, "split")
    samples = _cast_and_deduplicate(
        lake, "input_files", read_frame("model_input", INPUT_COLUMNS), INPUT_COLUMNS
    )

    reason = F.when(F.col("document_id").isNull(), "no_features")
    reason = reason.when(F.col("label").isin(*LABELS), None).otherwise("no_label")
    joined = features.join(
        labels.drop("document_id", "station_id"), ["sample_id", "split"], "full"
    )
    joined = joined.withColumns({"reason": reason, "content": F.col("split")})
    valid_rows = usable(
        quarantine(lake, "unpaired_indexes", joined, ("document_id", "sample_id"))
    )

    numbered = with_row_number(
        materialize(samples, "samples"), "position", ["fecha", "sample_id"]
    )
    sample_info = lake.model_input.replace(numbered).select(
        "sample_id", "fecha", "valor", "sitio"
    )
    stored = overwrite_splits(lake, valid_rows).join(sample_info, "sample_id", "left")
    return stored.select(
        "sample_id", "fecha", *MEASURES, "valor", "sitio", "label", "split"
    )


def _cast_and_deduplicate(
    lake: Lake, feed: str, parsed: DataFrame, columns: dict[str, DataType], *keys: str
) -> DataFrame:
    valid_rows = usable(
        quarantine(lake, feed, parsed, history_documents.ORIGIN_COLUMNS)
    )
    typed = valid_rows.withColumns(
        {name: _parse_cell(F.col(name), dtype) for name, dtype in columns.items()}
    )
    samples = typed.withColumnRenamed("row_index", "sample_id")
    return last_per_key(samples, ["sample_id", *keys], ["document_id"])


def _parse_cell(text: Column, dtype: DataType) -> Column:
    if dtype == STRING:
        return text
    return (
        parse_iso_or_epoch_date(text)
        if dtype == DATE
        else parse_number(text).try_cast(dtype)
    )
