"""Token ids of a corpus in binary files of Simple-8b words.

A file holds sections, each with the documents of one batch:

- four 64-bit counts: documents, ids, blocks, words
- for each document its key, whether it has one (one byte), and its number of ids
- where each block begins among the words
- the words

All numbers are little-endian. Files are numbered in the order of the keys.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm import simple8b
from partyframe.llm.batches import text_slices
from partyframe.llm.storage import filesystem, materialise
from partyframe.llm.tokens import encoder


def write_token_files(spark: SparkSession, docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text, add ``end_id``, and write the ids to files under ``folder`` in ascending order of ``key``.

    Returns one row for each file: (file, path, ids), where ``file`` gives the
    order. A task that runs again writes a new file, and only the files of finished
    tasks are listed. A null text counts as empty; null keys come first; an empty
    table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, total, out = encoder(vocabulary), np.array([end_id], "<u4").tobytes(), 0, None
        for batch in batches:
            for part in text_slices(batch, "t"):
                if out is None:
                    files, root = filesystem(folder)
                    files.create_dir(root, recursive=True)
                    name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.s8b"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                ids = [x + end for x in tokens.encode(part["t"].to_pylist())]
                numbers = np.frombuffer(b"".join(ids), "<u4")
                words, blocks = simple8b.encode(numbers)
                keys = part["key"]
                out.write(np.array([len(ids), len(numbers), len(blocks), len(words)], "<i8").tobytes())
                out.write(keys.fill_null(0).to_numpy().astype("<i8").tobytes())
                out.write(keys.is_valid().to_numpy(zero_copy_only=False).astype("u1").tobytes())
                out.write(np.array([len(x) // 4 for x in ids], "<i8").tobytes())
                out.write(blocks.astype("<i8").tobytes())
                out.write(words.astype("<u8").tobytes())
                total += len(numbers)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": TaskContext.get().partitionId(), "path": f"{folder}/{name}", "ids": total}], pa.schema([("file", pa.int64()), ("path", pa.string()), ("ids", pa.int64())]))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("t"))
    rows = rows.repartitionByRange("key", F.xxhash64("t")).sortWithinPartitions("key", F.xxhash64("t"))
    return materialise(spark, rows.mapInArrow(write, "file long, path string, ids long"), "token-files")


def read_sections(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, which of them are set, ids in each document, all ids) of each section of a file."""
    files, at = filesystem(path)
    with files.open_input_stream(at, compression=None) as data:
        while len(head := data.read(32)) == 32:
            docs, ids, blocks, words = np.frombuffer(head, "<i8").tolist()
            keys, valid, lengths = np.frombuffer(data.read(8 * docs), "<i8"), np.frombuffer(data.read(docs), "u1"), np.frombuffer(data.read(8 * docs), "<i8")
            starts, packed = np.frombuffer(data.read(8 * blocks), "<i8"), np.frombuffer(data.read(8 * words), "<u8")
            yield keys, valid > 0, lengths, simple8b.decode(packed, starts, ids)


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of each document in the files that ``write_token_files`` listed.

    ``start`` counts the ids of all documents before it, in all files.
    """
    listed, start = [], 0
    for row in files.orderBy("file").collect():  # one small row for each file
        listed.append((row["path"], start))
        start += row["ids"]
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                for keys, valid, lengths, ids in read_sections(path):
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crcs = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64(), mask=~valid), pa.array(at + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())], schema=schema)
                    at += int(ends[-1])

    paths = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
    return paths.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
