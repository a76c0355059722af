"""Tensor tables: one row per sample with a flat float array, its shape and its label, saved as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.tensors import byte_values, complete_image

TENSOR_SCHEMA = "image_id bigint, party string, values array<float>, shape array<int>, label int"


def to_tensor_rows(images: DataFrame) -> DataFrame:
    """Images as tensor rows: bytes to floats 0-255 in stored order, shape [height, width, channels]."""
    return images.select(
        "image_id",
        "party",
        F.transform(byte_values(F.col("pixels")), lambda v: v.cast("float")).alias("values"),
        F.array(F.col("height"), F.col("width"), F.col("channels")).alias("shape"),
        "label",
    )


def export_tensor_table(spark: SparkSession, images: DataFrame, root: str) -> DataFrame:
    """Write complete images as a tensor table and truncated ones, with their byte count, to a quarantine table.

    Returns the tensor table read back from storage.
    """
    complete = complete_image(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"))
    images.filter(~complete).select(
        "image_id", "party", F.length("pixels").alias("bytes"), (F.col("height") * F.col("width") * F.col("channels")).alias("expected")
    ).write.parquet(f"{root}/quarantine")
    to_tensor_rows(images.filter(complete)).write.parquet(f"{root}/tensors")
    return load_tensor_table(spark, f"{root}/tensors")


def load_tensor_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TENSOR_SCHEMA).parquet(path)
