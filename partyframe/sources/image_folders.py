"""Image folders with one sub-folder per class, read with Spark's binary file source.

A class's label is its position in the class list (the sorted folder names
unless a list is given). Greyscale images in binary PGM (``P5``) are decoded
into height, width and raw pixel bytes with built-in expressions; other files
keep their bytes with null shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PGM_HEADER = r"^P5\s+(\d+)\s+(\d+)\s+(\d+)\s"


def scan_image_folders(spark: SparkSession, root: str, classes: Sequence[str] | None = None, pattern: str = "*") -> DataFrame:
    """path, class_name, label, height, width, pixels for every file under ``root/<class>/``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "content")
    )
    named = files.withColumn("class_name", F.element_at(F.split(F.col("path"), "/"), -2))
    if classes is None:
        classes = sorted(r[0] for r in named.select("class_name").distinct().collect())
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("class_name")) - 1
    text = F.decode(F.col("content"), "ISO-8859-1")
    header = F.regexp_extract(text, PGM_HEADER, 0)
    is_pgm = F.length(header) > 0
    return named.select(
        "path",
        "class_name",
        F.when(label >= 0, label.cast("int")).alias("label"),
        F.when(is_pgm, F.regexp_extract(text, PGM_HEADER, 2).cast("int")).alias("height"),
        F.when(is_pgm, F.regexp_extract(text, PGM_HEADER, 1).cast("int")).alias("width"),
        F.when(is_pgm, F.expr("substring(content, length(regexp_extract(decode(content, 'ISO-8859-1'), '^P5\\\\s+\\\\d+\\\\s+\\\\d+\\\\s+\\\\d+\\\\s', 0)) + 1)"))
        .otherwise(F.col("content"))
        .alias("pixels"),
    )


def pgm_bytes(height: int, width: int, pixels: bytes) -> bytes:
    """A binary PGM file: header then row-major 8-bit pixels."""
    return f"P5\n{width} {height}\n255\n".encode("ascii") + pixels
