"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import burnline.llm
from burnline.session import run_folder

# Tasks carry the code of these operators with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(burnline.llm)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The files cut the lineage: later steps never repeat the work, and a lost executor costs only
    its running tasks.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join in which neither side is broadcast.

    Tables with a short row per document compress so well that Spark takes them for small. A broadcast
    would gather one of them in the driver, whose memory must not grow with the corpus.
    """
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a higher-order function refers to inside its lambda may be inlined there by the
    optimizer and then be computed once per element. Binding it as the lambda's own variable
    avoids that.
    """
    return F.transform(F.array(value), body)[0]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder`` (default: environment TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_training_part(doc_id: Column) -> Column:
    """True for the two thirds of documents that models may learn labels from."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def sample_by_label(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by a hash of ``key``.

    The choice depends on the rows alone, so a rerun gives the same sample, and its expected size
    is bounded whatever the size of ``df``. Only the counts per label reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return df.where(F.lit(False))
    space = 1 << 30
    limit = F.create_map(
        *[F.lit(x) for k, n in counts.items() for x in (k, int(space * min(1.0, per_label / n)))]
    )
    return df.where(F.pmod(F.xxhash64(key), F.lit(space)) < F.element_at(limit, F.col(label)))
