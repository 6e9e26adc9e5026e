"""Resolve not-modified captures of web pages to the response they stand for.

A crawler that asks for a page again may be told that it has not changed (status 304) and then
stores no body. Such a revisit is resolved to the latest earlier full response (status 200) of
the same canonical URL, if the validators of both agree; its own headers update the stored ones
where HTTP permits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECONDS_PER_BLOCK = 86_400

# Headers that describe one transfer or the stored body; a 304 response never changes them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
    "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL without scheme, fragment, default port and `utm_` parameters, its host in lower
    case and its parameters sorted; null stays null."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"(?s)^[^?]*\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(
        F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case the last is used."""
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with those of the update that a 304 response may change."""
    allowed = F.map_filter(update, lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(allowed), name))
    return F.map_concat(kept, allowed)


def _latest_full(captures: DataFrame) -> DataFrame:
    """Each revisit with the id of the latest full response before it, as `source_id`.

    Time is cut into days. The last response of earlier days is found from one row per URL and
    day, so only the captures of one URL and day are ordered by one task.
    """
    full = F.when(F.col("status") == 200, F.struct("micros", "capture_id"))
    blocks = captures.withColumn("block", F.floor(F.col("micros") / (SECONDS_PER_BLOCK * 1_000_000)))
    earlier = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy("url_key", "block").agg(F.max(full).alias("latest"))
               .select("url_key", "block", F.max("latest").over(earlier).alias("carried")))
    same_day = Window.partitionBy("url_key", "block").orderBy("micros").rangeBetween(
        Window.unboundedPreceding, -1)
    found = blocks.withColumn("within", F.max(full).over(same_day)).where("status = 304")
    return (found.join(carried, ["url_key", "block"], "left")
            .withColumn("source_id", F.coalesce("within", "carried")["capture_id"])
            .drop("within", "carried", "block", "micros"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per 304 capture: what it stands for, and how that was found.

    `captures` has `capture_id, url, fetched_at, status, headers` (a map) and `body`. Returns
    `capture_id, url_key, source_id, outcome, headers, body`. The outcome is `resolved` if the
    entity tags agree (weakly compared), or else the modification dates; `unverified` if there is
    no validator that both have; `mismatch` if they differ and `orphan` if there is no earlier
    full response. The last two have neither headers nor body. A response of the same instant is
    not earlier; of several at one instant the largest id counts. Captures without URL or time
    are orphans, and null headers count as none. Repeated rows are each resolved; other columns
    are ignored.
    """
    none = F.create_map().cast("map<string,string>")
    rows = captures.select("capture_id", canonical_url(F.col("url")).alias("url_key"),
                           F.unix_micros("fetched_at").alias("micros"), "status",
                           plain_headers(F.coalesce("headers", none)).alias("headers"))
    sources = captures.where("status = 200").select(
        F.col("capture_id").alias("source_id"), F.col("body"),
        plain_headers(F.coalesce("headers", none)).alias("stored")).dropDuplicates(["source_id"])
    usable = rows.where("url_key IS NOT NULL AND micros IS NOT NULL")
    lost = rows.where("status = 304 AND (url_key IS NULL OR micros IS NULL)").select(
        "capture_id", "url_key", "status", "headers", F.lit(None).cast("long").alias("source_id"))
    met = _latest_full(usable).unionByName(lost).join(sources, "source_id", "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], r"^W/", "")

    same_tag = tag("headers") == tag("stored")
    same_date = F.col("headers")["last-modified"] == F.col("stored")["last-modified"]
    agrees = F.coalesce(same_tag, same_date)
    outcome = (F.when(F.col("source_id").isNull(), "orphan").when(agrees, "resolved")
               .when(~agrees, "mismatch").otherwise("unverified"))
    usable_source = F.col("outcome").isin("resolved", "unverified")
    return met.withColumn("outcome", outcome).select(
        "capture_id", "url_key", "source_id", "outcome",
        F.when(usable_source, merged_headers(F.col("stored"), F.col("headers"))).alias("headers"),
        F.when(usable_source, F.col("body")).alias("body"))
