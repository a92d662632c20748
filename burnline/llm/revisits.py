"""Resolving not-modified revisits in web archives.

A crawler that meets an unchanged page stores a revisit without content. Each revisit is matched to the
latest earlier full response of the same canonical URL. If the validators agree, the revisit stands for
that response, with the headers that a not-modified answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from burnline.llm.common import stored

# Headers of a 304 answer that replace those of the stored response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port and fragment; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that repeat, the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    again = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])
    last = F.filter(entries, lambda e, i: ~again(e, i))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per revisit: record_id, url_key, captured_at, refers_to, outcome, headers.

    ``captures`` has record_id, url, captured_at, status and headers (a map). Status 200 is a full
    response, 304 a revisit; others are left out, as are rows without URL or time. Outcomes:

    - ``resolved``: the ETags agree (weak comparison) or, without ETags, the modification times do;
    - ``changed``: a validator differs, so the response is not the one that was confirmed;
    - ``unverified``: the two share no validator;
    - ``missing``: there is no earlier full response.

    Only resolved revisits have ``refers_to`` and merged ``headers``. A response of the same moment is
    not earlier; of responses of one moment, that with the largest record_id counts. Repeated rows are
    resolved each. Other columns are ignored; an empty table gives an empty result.

    Captures are dealt to ranges of URL and time, so a URL with a third of all captures spreads over
    many tasks. The last response of each range is carried into those after it.
    """
    spark = captures.sparkSession
    rows = captures.where(F.col("status").isin(200, 304) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()).select(
        canonical_url(F.col("url")).alias("url_key"),
        "captured_at",
        (F.col("status") == 200).alias("full"),
        "record_id",
        _lower_keys(F.col("headers")).alias("headers"),
    )
    order = ["url_key", "captured_at", "full", "record_id"]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    # Per range, the last response of its last URL; a URL that fills whole ranges is carried on.
    last = ranged.groupBy("part").agg(
        F.max("url_key").alias("url"), F.max_by(F.struct("url_key", "record_id", "headers"), F.when(F.col("full"), F.struct(*order))).alias("r")
    )
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    carried = last.select(F.col("part").alias("p"), F.last("r", ignorenulls=True).over(before).alias("carried"))

    in_range = W.partitionBy("part", "url_key").orderBy("captured_at", "full", "record_id").rowsBetween(W.unboundedPreceding, -1)
    seen = ranged.withColumn("own", F.last(response, ignorenulls=True).over(in_range)).where(~F.col("full"))
    from_before = F.when(F.col("carried.url_key") == F.col("url_key"), F.struct("carried.record_id", "carried.headers"))
    matched = seen.join(carried, F.col("part") == F.col("p"), "left").withColumn("response", F.coalesce("own", from_before))

    tag = lambda h: F.regexp_replace(F.element_at(h, "etag"), r"^W/", "")
    when = lambda h: F.element_at(h, "last-modified")
    old, new = F.col("response.headers"), F.col("headers")
    same = F.coalesce(tag(old) == tag(new), when(old) == when(new))
    outcome = (
        F.when(F.col("response").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    )
    renewed = F.map_filter(new, lambda k, v: k.isin(RENEWED))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    return matched.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("refers_to"),
        "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"),
    )
