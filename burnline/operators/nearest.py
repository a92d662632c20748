"""Nearest-value join: give each probe value the candidate at the least absolute distance.

Pairing every probe with every candidate costs |probes| x |candidates| rows. This operator never
builds pairs. The nearest candidate of a value is always its predecessor or its successor in value
order, so sorting is enough:

1. Reduce candidates to one representative per distinct value (the best by the tie-break) and
   probes to their distinct values. A value held by a third of all rows becomes one row here.
2. Cut the value line into ordered buckets at approximate quantiles of the probe values, so each
   bucket holds a bounded share of the rows. Boundaries only steer the partitioning; they never
   change the answer.
3. For every bucket, carry in the greatest candidate of all earlier buckets and the least of all
   later ones. This runs on one row per bucket.
4. Inside each bucket, sweep in ascending and in descending value order with
   ``last(candidate, ignorenulls)`` windows whose frames end at the current row, giving every probe
   its predecessor and successor.
5. Keep the better of the two by (distance, tie-break columns with NULL last, value).

Shuffles: one to reduce candidates, one to deduplicate probes, one to gather buckets; the
per-bucket edge table has one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def _bucket_bounds(values: DataFrame, col: str, buckets: int, accuracy: int) -> list[float]:
    """Approximate quantile cut points of a column (one small driver result of buckets - 1 values)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = values.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("q")).first()
    cuts = row["q"] if row is not None else None
    return sorted({float(x) for x in (cuts or []) if x is not None})


def _bucketize(df: DataFrame, col: str, bounds: list[float]) -> DataFrame:
    """Add ``_b``, the index of the value bucket of ``col`` (binary search inside the JVM)."""
    if not bounds:
        return df.withColumn("_b", F.lit(0).cast("int"))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol="_bd").transform(df)
    return bucketed.withColumn("_b", F.col("_bd").cast("int")).drop("_bd")


def _q(name: str) -> str:
    """A column name quoted for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def nearest_value_match(
    probes: DataFrame,
    probe_col: str,
    candidates: DataFrame,
    value_col: str,
    tie_break: Sequence[str] = (),
    carry: Sequence[str] = (),
    buckets: int | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """For every distinct non-NULL probe value, the nearest candidate.

    Returns one row per distinct probe value with columns ``probe_col`` (the value), ``distance``,
    ``value_col`` (the candidate's value) and the ``carry`` columns of the chosen candidate.
    Among equally distant candidates the least ``tie_break`` columns win, in order and with NULL
    after every value, then the smaller candidate value. NaN values and NULLs take no part.
    Without candidates the result is empty.

    Expressions are written as SQL text: each is parsed once inside Spark, which keeps the
    building of this plan cheap for the driver however often a job calls it.
    """
    spark = probes.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # 1. One representative per distinct candidate value; distinct probe values.
    cand_value = f"CAST({_q(value_col)} AS DOUBLE)"
    tb = [f"'_tb{i}', named_struct('is_null', {_q(c)} IS NULL, 'v', {_q(c)})" for i, c in enumerate(tie_break)]
    carried_row = (
        "named_struct(" + ", ".join(f"'{c}', {_q(c)}" for c in carry) + ")" if carry else "struct()"
    )
    best = "named_struct(" + ", ".join([*tb, f"'_row', {carried_row}"]) + ")"
    reps = (
        candidates.where(f"{cand_value} IS NOT NULL AND NOT isnan({cand_value})")
        .groupBy(F.expr(cand_value).alias("_v"))
        .agg(F.expr(f"min({best})").alias("_best"))
    )
    probe_value = f"CAST({_q(probe_col)} AS DOUBLE)"
    probe_rows = probes.where(f"{probe_value} IS NOT NULL AND NOT isnan({probe_value})").select(
        F.expr(probe_value).alias("_v")
    )

    # 2. Quantile buckets over the probe rows (row-weighted, so hot values shrink their bucket).
    bounds = _bucket_bounds(probe_rows, "_v", n_buckets, accuracy)
    n_b = len(bounds) + 1
    cand_b = _bucketize(reps, "_v", bounds)
    probe_b = _bucketize(probe_rows.distinct(), "_v", bounds)

    # 3. Carry the nearest candidates of the other buckets into each bucket.
    ext = cand_b.groupBy("_b").agg(
        F.expr("min(struct(_v, _best))").alias("_lo"), F.expr("max(struct(_v, _best))").alias("_hi")
    )
    edges = spark.range(n_b).selectExpr("CAST(id AS INT) AS _b").join(ext, "_b", "left")
    carried = edges.selectExpr(
        "_b",
        "last(_hi, true) OVER (ORDER BY _b ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev",
        "last(_lo, true) OVER (ORDER BY _b DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _next",
    ).selectExpr("_b", "inline(filter(array(_prev, _next), c -> c IS NOT NULL))", "false AS _probe")

    # 4. Sweep each bucket both ways; candidates sort before probes at equal values.
    rows = (
        cand_b.selectExpr("_b", "_v", "_best", "false AS _probe")
        .unionByName(carried)
        .unionByName(probe_b.selectExpr("_b", "_v", "true AS _probe"), allowMissingColumns=True)
    )
    cand = "CASE WHEN NOT _probe THEN struct(_v, _best) END"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    swept = rows.selectExpr(
        "_v",
        "_probe",
        f"last({cand}, true) OVER (PARTITION BY _b ORDER BY _v ASC, _probe ASC {frame}) AS _below",
        f"last({cand}, true) OVER (PARTITION BY _b ORDER BY _v DESC, _probe ASC {frame}) AS _above",
    ).where("_probe")

    # 5. The better of predecessor and successor.
    def ranked(c: str) -> str:
        fields = [f"'distance', abs(_v - {c}._v)"]
        fields += [f"'_tb{i}', {c}._best._tb{i}" for i in range(len(tie_break))]
        fields += [f"'_value', {c}._v", f"'_row', {c}._best._row"]
        return f"CASE WHEN {c} IS NOT NULL THEN named_struct({', '.join(fields)}) END"

    chosen = swept.selectExpr("_v", f"least({ranked('_below')}, {ranked('_above')}) AS _m").where(
        "_m IS NOT NULL"
    )
    return chosen.selectExpr(
        f"_v AS {_q(probe_col)}",
        "_m.distance AS distance",
        f"_m._value AS {_q(value_col)}",
        *[f"_m._row.{_q(c)} AS {_q(c)}" for c in carry],
    )
