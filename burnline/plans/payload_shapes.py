"""Which fields and value types landed responses hold, and since when: a record of format changes."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEN = "path string, json_type string, n long, first_at timestamp_ntz, last_at timestamp_ntz"


def payload_shape_changes(responses: DataFrame) -> DataFrame:
    """One row per (path, type) of a value at any depth, with its first and last sighting.

    '$' is the body itself, '.key' a member and '[]' an element of a list. Bodies that are not JSON as a
    whole are left out, as are those nested deeper than the parser can follow. Each task sums up what it
    sees per batch, so the shuffle carries shapes, not responses.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}

        def not_json(word: str) -> None:
            raise ValueError(word)  # NaN and Infinity

        def shapes(body: str) -> set[tuple[str, str]]:
            found = set()
            open_values = [("$", json.loads(body, parse_int=float, parse_constant=not_json))]
            while open_values:
                path, value = open_values.pop()
                found.add((path, names[type(value)]))
                if isinstance(value, dict):
                    open_values.extend((f"{path}.{key}", v) for key, v in value.items())
                elif isinstance(value, list):
                    open_values.extend((f"{path}[]", v) for v in value)
            return found

        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for at, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                try:
                    found = shapes(body)
                except (ValueError, RecursionError):
                    continue
                for shape in found:
                    n, first, last = seen.get(shape, (0, at, at))
                    seen[shape] = (n + 1, min(first, at), max(last, at))
            rows = [(p.encode("utf-8", "replace").decode(), kind, *counts) for (p, kind), counts in seen.items()]
            types = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us"), pa.timestamp("us")]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["path", "json_type", "n", "first_at", "last_at"],
            )

    seen = responses.where("payload IS NOT NULL AND fetched_at IS NOT NULL").select("fetched_at", "payload").mapInArrow(run, SEEN)
    return seen.groupBy("path", "json_type").agg(
        F.sum("n").alias("response_count"),
        F.min("first_at").alias("first_fetched_at"),
        F.max("last_at").alias("last_fetched_at"),
    )
