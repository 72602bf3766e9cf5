"""Landed API pages: one row per landed file, split into one row per record.

A landed file sits at ``<feed>/repo=<owner%2Fname>/batch=<n>/[pr_number=<n>/]<page>.json``
and holds a JSON array of records or a single object. Each file is parsed once
into a VARIANT; array elements become rows with their position, so a bad record
never spoils the rest of its page. A file that is not valid JSON becomes one row
without a position.

A file may have landed several times. Its copies are identical; they are combined
after parsing, by path and position, so raw files are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEEDS = ["pulls", "pull_detail", "issues", "reviews", "comments", "releases"]

PATH_PATTERN = r"^([^/]+)/repo=([^/]+)/batch=([0-9]+)/(?:pr_number=([0-9]+)/)?([0-9]+)\.json$"


def _path_part(index: int) -> Column:
    return F.regexp_extract(F.col("path"), PATH_PATTERN, index)


def _nullable_int(text: Column, kind: str) -> Column:
    return F.when(text != F.lit(""), text.try_cast(kind))


def of_feeds(pages: DataFrame, feeds: list[str] | None) -> DataFrame:
    """The files of some feeds; the condition on the path is pushed down to the scan."""
    if feeds is None:
        return pages
    return pages.where(reduce(or_, [F.col("path").startswith(f"{feed}/") for feed in feeds]))


def landed_records(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """One row per record occurrence and copy of its file, the record kept as a VARIANT in ``rec``.

    A file that is not valid JSON gives one row with ``invalid`` true and no position.
    """
    files = of_feeds(pages, feeds).select(
        "path",
        _nullable_int(_path_part(1), "string").alias("feed"),
        F.try_url_decode(_path_part(2)).alias("repo"),
        _nullable_int(_path_part(3), "bigint").alias("batch"),
        _nullable_int(_path_part(4), "bigint").alias("pr_number"),
        _nullable_int(_path_part(5), "int").alias("page"),
        "landed_at",
        F.try_parse_json("content").alias("doc"),
    )
    as_array = F.try_variant_get("doc", "$", "array<variant>")
    records = F.when(F.col("doc").isNotNull(), F.coalesce(as_array, F.array(F.col("doc"))))
    # The outer form keeps invalid files; the other one would also parse every file twice to leave out empty lists.
    split = files.select(
        "path", "feed", "repo", "batch", "pr_number", "page", "landed_at", F.col("doc").isNull().alias("invalid"),
        F.posexplode_outer(records).alias("position", "rec"),
    )
    return split.where(F.col("invalid") | F.col("position").isNotNull())


def invalid_files(pages: DataFrame) -> DataFrame:
    """Files whose content is not valid JSON: path, feed, repo, landed_at; copies counted once."""
    return landed_records(pages).where("invalid").select("path", "feed", "repo", "landed_at").dropDuplicates(["path"])


def read_api_pages(pages: DataFrame) -> DataFrame:
    """Landed files split into records, each record as JSON text with its origin."""
    return landed_records(pages).where(F.col("position").isNotNull()).select(
        "path", "position", "repo", "feed", "batch", "pr_number", "page", "landed_at",
        F.to_json("rec").alias("record"),
    ).dropDuplicates(["path", "position"])
