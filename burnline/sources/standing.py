"""Standing tables: replaced or changed in one step, while open results stay readable.

A standing table is a folder of Parquet files that are never changed, and of numbered versions. A version
is a small text file that lists the files the table consists of; the highest number counts. A write adds
its files first and its version last. So a write that stops at any point leaves the rows as they were,
and a result that is still open reads the files of its own version to the end.

Read such a table with ``read_standing``, as its folder also holds files of earlier versions. To free
their space, delete what ``superseded_files`` names once no open result needs it. One writer per table at
a time: of two that start from the same version, the second fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnline.session import run_folder
from burnline.sources.tables import grouped_for_write

VERSIONS = "versions"
ROWS = "rows-"  # first part of the names of folders with rows


class Version(NamedTuple):
    number: int
    files: list[str]  # relative to the table's folder


def _on_store(spark: SparkSession, path: str):
    """The file system that ``path`` lies on, and the path for it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    store, folder = _on_store(spark, f"{path}/{VERSIONS}")
    if not store.exists(folder):
        return []
    return sorted(int(f.getPath().getName()) for f in store.listStatus(folder) if f.getPath().getName().isdigit())


def _listed_files(spark: SparkSession, path: str, number: int) -> list[str]:
    store, name = _on_store(spark, f"{path}/{VERSIONS}/{number:010d}")
    stream = store.open(name)
    try:
        return bytes(stream.readAllBytes()).decode().splitlines()
    finally:
        stream.close()


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest complete version of the table at ``path``, or None if there is no table."""
    numbers = _version_numbers(spark, path)
    return Version(numbers[-1], _listed_files(spark, path, numbers[-1])) if numbers else None


def _publish(spark: SparkSession, path: str, files: list[str], before: Version | None) -> None:
    """Make ``files`` the table, in one step, unless another write has come after version ``before``."""
    number = before.number + 1 if before else 1
    store, final = _on_store(spark, f"{path}/{VERSIONS}/{number:010d}")
    _, draft = _on_store(spark, f"{path}/{VERSIONS}/.{uuid.uuid4().hex}")
    stream = store.create(draft)
    stream.write(bytearray("\n".join(files).encode()))
    stream.close()
    if store.exists(final) or not store.rename(draft, final):
        store.delete(draft, False)
        raise RuntimeError(f"another writer has changed the table at {path}; run this write again")


def _relative(uri: str) -> str:
    """A file's name below its table's folder, from its address as Spark gives it."""
    return unquote(uri[uri.rindex(f"/{ROWS}") + 1 :])


def _add_files(df: DataFrame, path: str, partition_by: Sequence[str]) -> list[str]:
    """Write rows beside those of the table, which does not hold them before they are published."""
    folder = f"{path}/{ROWS}{uuid.uuid4().hex[:12]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return sorted(_relative(f) for f in df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles())


def read_standing(
    spark: SparkSession, path: str, schema: T.StructType, files: Sequence[str] | None = None
) -> DataFrame:
    """The rows of the current version of a table, or of some of its ``files`` only."""
    if files is None:
        version = current_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no standing table at {path}")
        files = version.files
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in files])


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), near: Sequence[str] = ()) -> None:
    """Make ``df`` the whole content of the table at ``path``.

    ``partition_by`` columns split the files by folder and are left out of them; rows that are equal in the
    ``near`` columns lie together in few files, which keeps later changes small.
    """
    spark = df.sparkSession
    before = current_version(spark, path)
    grouped = grouped_for_write(df, [*partition_by, *near]) if partition_by or near else df
    _publish(spark, path, _add_files(grouped, path, partition_by), before)


def change_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    changed: DataFrame,
    keys: Sequence[str],
    change: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    near: Sequence[str] = (),
    may_hold: Callable[[str], bool] = lambda file: True,
) -> None:
    """Change the rows whose ``keys`` occur in ``changed``, and leave all files without them as they are.

    ``change`` gets the rows of all files that hold such a key, and returns what takes their place, new
    rows included. ``may_hold`` tells from a file's name whether it needs a look. ``changed`` is read twice,
    so it should be stored. The names of the files found are what reaches the driver.
    """
    before = current_version(spark, path)
    if before is None:
        raise FileNotFoundError(f"no standing table at {path}")
    wanted = changed.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near_by = [f for f in before.files if may_hold(f)]
    hits: set[str] = set()
    if near_by:
        rows = read_standing(spark, path, schema, near_by).select(*keys, F.col("_metadata.file_path").alias("_file"))
        hits = {_relative(r[0]) for r in rows.join(wanted, same, "left_semi").select("_file").distinct().collect()}
    new = grouped_for_write(change(read_standing(spark, path, schema, sorted(hits))), [*partition_by, *near])
    _publish(spark, path, [f for f in before.files if f not in hits] + _add_files(new, path, partition_by), before)


def superseded_files(spark: SparkSession, path: str) -> list[str]:
    """Files of earlier versions that the table at ``path`` no longer consists of."""
    numbers = _version_numbers(spark, path)
    if not numbers:
        return []
    current = set(_listed_files(spark, path, numbers[-1]))
    earlier = {f for n in numbers[:-1] for f in _listed_files(spark, path, n)}
    return [f"{path}/{f}" for f in sorted(earlier - current)]


@contextmanager
def working_copy(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` computed once into the shared folder, for as long as the block lasts."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        store, folder = _on_store(spark, path)
        store.delete(folder, True)
