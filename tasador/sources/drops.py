"""Delivered CSV export files: split each file into records, validate the header
and type the 25 listing columns.

A delivery row holds one whole file (``file_name``, ``arrived_at``,
``content``). Splitting a file into records must respect quoted fields that
hold commas, line breaks and doubled quotes, which no built-in expression can
do on a string column, so a small ``mapInPandas`` step runs Python's ``csv``
module per file and emits one row per record (its fields as an array and its
raw text). Everything else — header checks, mapping fields by header name,
null tokens and numeric casts — is done with built-in Spark expressions.
Files are independent, so the work spreads over the cluster by file.
"""

from __future__ import annotations

import csv
import io
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import config

# Functions of this module run inside Python workers; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "file_name STRING, arrived_at TIMESTAMP, record BIGINT, header ARRAY<STRING>, "
    "fields ARRAY<STRING>, raw STRING"
)
#: What counts as a number; a cast alone would also take NaN, 3d or 12f.
PLAIN_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"
PARSED_COLUMNS = ["file_name", "record", "arrived_at", *config.RAW_COLUMNS]


class _Tap:
    """Line iterator that remembers the lines the csv reader consumed for the current record."""

    def __init__(self, text: str):
        self._lines = iter(io.StringIO(text, newline=""))
        self.taken: list[str] = []

    def __iter__(self):
        return self

    def __next__(self) -> str:
        line = next(self._lines)
        self.taken.append(line)
        return line


def split_records(content: str) -> tuple[list[str], list[tuple[list[str], str]]]:
    """Header names and (fields, raw text) of every record of one CSV file."""
    text = content[1:] if content.startswith("\ufeff") else content
    # Only LF and CRLF end a line. A lone carriage return is part of the text, but the csv module would end the record there.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub("\r(?!\n)", stand_in, text)
    restore = lambda x: x.replace(stand_in, "\r")
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    tap = _Tap(text)
    reader = csv.reader(tap, strict=False)
    header: list[str] | None = None
    records: list[tuple[list[str], str]] = []
    for fields in reader:
        raw = restore("".join(tap.taken).rstrip("\r\n"))
        fields = [restore(f) for f in fields]
        tap.taken.clear()
        if not fields:
            continue
        if header is None:
            header = fields
        else:
            records.append((fields, raw))
    return header or [], records


def _split_files(batches):
    for pdf in batches:
        out = {"file_name": [], "arrived_at": [], "record": [], "header": [], "fields": [], "raw": []}
        for name, arrived, content in zip(pdf["file_name"], pdf["arrived_at"], pdf["content"]):
            header, records = split_records(content or "")
            if not records:
                # A file with a header only still marks the header for validation.
                out["file_name"].append(name)
                out["arrived_at"].append(arrived)
                out["record"].append(0)
                out["header"].append(header)
                out["fields"].append(None)
                out["raw"].append(None)
            for i, (fields, raw) in enumerate(records, start=1):
                out["file_name"].append(name)
                out["arrived_at"].append(arrived)
                out["record"].append(i)
                out["header"].append(header)
                out["fields"].append(fields)
                out["raw"].append(raw)
        yield pd.DataFrame(out)


def first_deliveries(drops: DataFrame) -> DataFrame:
    """One row per file_name: the earliest delivery (ties by drop_id when present)."""
    order = [F.col("arrived_at")] + ([F.col("drop_id")] if "drop_id" in drops.columns else [])
    return (
        drops.groupBy("file_name")
        .agg(F.min_by(F.struct("arrived_at", "content"), F.struct(*order)).alias("_d"))
        .select("file_name", "_d.arrived_at", "_d.content")
    )


def split_deliveries(drops: DataFrame) -> DataFrame:
    """One row per record of every delivered file (record 0 marks a file without records)."""
    return drops.select("file_name", F.col("arrived_at").cast("timestamp"), "content").mapInPandas(
        _split_files, RECORD_SCHEMA
    )


def header_problem(header: Column) -> Column:
    """Why a header is unusable (missing or repeated listing columns), else null."""
    names = F.array(*[F.lit(c) for c in config.RAW_COLUMNS])
    missing = F.array_except(names, header)
    repeated = F.size(header) != F.size(F.array_distinct(header))
    return (
        F.when(F.size(missing) > 0, F.concat(F.lit("header lacks "), F.array_join(missing, ",")))
        .when(repeated, F.lit("header repeats a column"))
        .when(F.size(header) != len(config.RAW_COLUMNS), F.lit("header has an unknown column"))
    )


def _value(field: Column) -> Column:
    """Null tokens (empty, NA, nan) become null; other text is kept exactly."""
    return F.when(~field.isin(config.CSV_NULL_TOKENS), field)


def typed_records(records: DataFrame) -> DataFrame:
    """Map record fields to the 25 listing columns by header name and type them.

    Numeric columns are cast with ``try_cast`` so text that is not a number
    becomes null.
    """
    by_name = F.map_from_arrays(F.col("header"), F.col("fields"))
    cols = []
    for c in config.RAW_COLUMNS:
        value = _value(F.element_at(by_name, F.lit(c)))
        if c in config.NUMERIC_COLUMNS:
            value = F.when(value.rlike(PLAIN_NUMBER), value).try_cast("double")
        cols.append(value.alias(c))
    return records.select("file_name", "record", "arrived_at", *cols)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason``: null for a good record, else why it goes to quarantine."""
    width = F.size(F.col("fields"))
    problem = header_problem(F.col("header"))
    reason = (
        F.when(problem.isNotNull(), problem)
        .when(F.col("fields").isNull(), F.lit(None).cast("string"))
        .when(width != F.lit(len(config.RAW_COLUMNS)),
              F.concat(F.lit("expected 25 fields, found "), width.cast("string")))
    )
    return records.withColumn("reason", reason)


def parse_deliveries(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed records, quarantined records) for a set of deliveries, each file_name once."""
    classified = classify_records(split_deliveries(first_deliveries(drops)))
    good = classified.where(F.col("reason").isNull() & F.col("fields").isNotNull())
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "record", "arrived_at", F.col("raw").alias("raw_record"), "reason"
    )
    return typed_records(good), bad


def read_listing_csv(drops: DataFrame) -> DataFrame:
    """Typed listing records of every delivered file, ordered by arrival, file and record."""
    good, _ = parse_deliveries(drops)
    return good.orderBy("arrived_at", "file_name", "record")

