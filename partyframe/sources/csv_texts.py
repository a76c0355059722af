"""Whole CSV files held as text, one per row, read with a declared schema.

For files that parties hand over as they are: columns in any order, missing or
extra ones, broken lines. No line is lost. What does not fit the schema becomes
null and is reported, and each file is parsed where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines that a task holds before it hands them on.
BATCH_LINES = 20_000
INTEGER_BITS = {"int": 32, "bigint": 64}
WHOLE_NUMBER = re.compile(r" *[+-]?[0-9]+ *")


def line_splitter(sep: str) -> Callable[[str], list[str] | None]:
    """A function from a line to its fields, or None if a quote stays open or text follows a closing quote."""
    s = re.escape(sep)
    field = re.compile(rf'{s}(?:"((?:[^"]|"")*)"(?={s}|\Z)|(?!")([^{s}]*))')

    def split(line: str) -> list[str] | None:
        if '"' not in line:
            return line.split(sep)
        line, at, fields = sep + line, 0, []
        while at < len(line):
            found = field.match(line, at)
            if found is None:
                return None
            fields.append(found[2] if found[1] is None else found[1].replace('""', '"'))
            at = found.end()
        return fields

    return split


def whole_number(text: str, bits: int) -> int | None:
    """The number, or None if the text is none or it needs more bits."""
    digits = text.strip(" +-").lstrip("0") or "0"
    if not WHOLE_NUMBER.fullmatch(text) or len(digits) > 19:
        return None
    value = -int(digits) if "-" in text else int(digits)
    return value if -(1 << bits - 1) <= value < 1 << bits - 1 else None


def parse_file(content: str, columns: dict[str, int | None], split: Callable[[str], list[str] | None]) -> list[tuple]:
    """(line number, values..., failed) of each data line; ``columns`` gives the bits of numbers, None for text."""
    lines = [(i, line) for i, line in enumerate((x.removesuffix("\r") for x in content.split("\n")), 1) if line]
    header = split(lines[0][1]) or [] if lines else []
    places = [header.index(c) if c in header else None for c in columns]
    rows = []
    for number, line in lines[1:]:
        fields = split(line)
        failed = fields is None or len(fields) != len(header)
        texts = [None if failed or p is None else fields[p] or None for p in places]
        values = [t if t is None or bits is None else whole_number(t, bits) for t, bits in zip(texts, columns.values())]
        failed = failed or any(v is None and t is not None for t, v in zip(texts, values))
        rows.append((number, *values, failed))
    return rows


def read_csv_texts(files: DataFrame, key: str, content: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """One row per data line: ``key``, ``line_no``, the schema's columns, ``failed`` and the file's ``failed_rows``.

    Lines end with LF or CRLF, and ``line_no`` counts all of them from 1. Empty
    lines are skipped and the first other line is the header, which binds columns by
    name: absent ones are null, unknown ones are left out. An empty field is null. A
    whole number may have a sign and spaces around it; anything else, or a number out
    of range, fails and is null. A line whose number of fields differs from the
    header's, or with a broken quote, fails as a whole. The schema may hold text and
    whole numbers (int and bigint). A null or empty file has no lines.
    """
    columns = {c.name: None if isinstance(c.dataType, T.StringType) else INTEGER_BITS[c.dataType.simpleString()] for c in schema}
    out = T.StructType(
        [files.schema[key], T.StructField("line_no", T.LongType()), *schema, T.StructField("failed", T.BooleanType()), T.StructField("failed_rows", T.LongType())]
    )
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_()}
    types = [kinds[c.dataType.simpleString()] for c in out]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=out.names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, rows = line_splitter(sep), []
        for batch in batches:
            for name, text in zip(batch[0], batch[1]):
                lines = parse_file(text.as_py() or "", columns, split)
                failed = sum(line[-1] for line in lines)
                rows += [(name.as_py(), *line, failed) for line in lines]
                if len(rows) >= BATCH_LINES:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)

    return files.select(F.col(key), F.col(content)).mapInArrow(parse, out)
