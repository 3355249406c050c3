"""Helpers for building small test inputs."""

from __future__ import annotations

import csv
import gzip
import io
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}

LOOKUP_SCHEMA = "id string, title string, runtime string"
RESENT_SCHEMA = (
    "user_id string, movie_id string, rating double, ts bigint, resend_id bigint"
)
NOTICE_SCHEMA = "resend_id bigint, day_label string"
CREDITS_SCHEMA = "movie_id string, title string, cast_json string, crew_json string"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, gzip-compressed if its name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def to_csv_line(*fields: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def cast(*entries: Sequence) -> str:
    """Build a JSON cast list from ``(id, order, gender, name)`` tuples. Trailing fields are optional."""
    return json.dumps(
        [dict(zip(("id", "order", "gender", "name"), entry)) for entry in entries]
    )
