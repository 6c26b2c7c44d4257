"""Resolves not-modified revisits in web archives to the response they stand for.

A crawler that fetches a page again and gets `304 Not Modified` stores a revisit record without a
body. The latest earlier full response of the same canonical URL holds it, unless the validators
(ETag, Last-Modified) show that another version lay between them.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may update in the stored one (RFC 9110, section 15.4.5).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical_url(url: Column) -> Column:
    """Host and path for comparing: no scheme, leading www., default port, fragment, utm_ parameters
    or final slash; the host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), "#.*$", "")
    host = F.regexp_replace(F.translate(F.regexp_extract(rest, "^[^/?]*", 0), UPPER, LOWER), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(rest, "^[^/?]*([^?]*)", 1)
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(rest, r"\?(.*)$", 1), r"(^|&)utm_[^&]*", ""), "^&", "")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _weak(etag: Column) -> Column:
    return F.regexp_replace(F.trim(etag), "^W/", "")


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row for each revisit: record_id, url (canonical), response_id, outcome and headers.

    records: record_id, warc_type (`response` or `revisit`), target_uri, warc_date (timestamp),
    status (int) and headers (map with names in lower case). A full response has status 200.
    outcome: `resolved`, `changed` if the ETags differ (or, where one lacks, the dates in
    Last-Modified), or `missing` without an earlier response, a URL or a date. Only a resolved
    revisit has headers: the response's, with the revisit's PERMITTED ones in their place. Of
    responses at one time the highest record_id counts. Repeated rows stay.

    Each URL's time is cut into slices, and each slice gets the last response before it, so that
    a URL fetched very often does not lie in one task.
    """
    url = canonical_url(F.col("target_uri"))
    at = F.unix_micros("warc_date")
    full = (F.col("warc_type") == "response") & (F.col("status") == 200)
    events = records.where(full | (F.col("warc_type") == "revisit")).select(
        "record_id", url.alias("url"), at.alias("at"), F.floor(at / (slice_seconds * 1_000_000)).alias("slice"), "headers",
        F.when(full, F.struct(at.alias("at"), F.col("record_id").alias("id"))).alias("key"),
        F.when(full, F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers"))).alias("response"))
    dated = events.where("url IS NOT NULL AND at IS NOT NULL")

    # The last response of each slice, carried to the next slices.
    ends = dated.groupBy("url", "slice").agg(F.max("key").alias("key"), F.max_by("response", "key").alias("response"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url", "slice", F.last("response", ignorenulls=True).over(before).alias("carried"))
    earlier = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("response", "key").over(earlier)
    inside = dated.withColumn("within", latest).where("key IS NULL")
    found = inside.join(carried, ["url", "slice"]).withColumn("found", F.coalesce("within", "carried"))
    undated = events.where("key IS NULL AND (url IS NULL OR at IS NULL)")
    rows = found.select("record_id", "url", "headers", "found").unionByName(
        undated.select("record_id", "url", "headers", F.lit(None).cast(found.schema["found"].dataType).alias("found")))

    new, old = F.col("headers"), F.col("found.headers")
    tags, dates = (_weak(new["etag"]), _weak(old["etag"])), (F.trim(new["last-modified"]), F.trim(old["last-modified"]))
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(F.coalesce(new, F.create_map().cast("map<string,string>")), lambda k, v: k.isin(PERMITTED) & v.isNotNull())
    kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,string>")), lambda k, v: ~F.map_contains_key(updates, k))
    return rows.withColumn("outcome", outcome).select(
        "record_id", "url", F.when(F.col("outcome") != "missing", F.col("found.id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, updates)).alias("headers"))
