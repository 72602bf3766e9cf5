"""Find the licence of every file of a source tree.

The header and the notices of a file, or the whole text of a licence file, are compared
with licence texts and notices by the cosine of sparse TF-IDF vectors. A text that names
another version of a licence is not taken for it. Files without a notice of their own
take over the licence of the nearest directory above them that has a licence file.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.licence_texts import TEMPLATES
from repopulse.llm.staging import stage

NOTICE = r"(?i)licen[cs]e|spdx|hereby granted|redistribut|creative commons|public domain"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.\-_].*)?$"
COMMENT = r"(?:#+|//+|/\*+|\*+/?|--+|;+|%+|<!--)"
HEADER = rf"^(?:\s*{COMMENT}[^\n]*(?:\n|$))+"  # the comment that a file begins with
VERSION = (
    r"(?:\bversion |\bv\.? ?|gpl[- ]v?|mpl[- ]|apache[- ]|licen[cs]e,? v?|\b(?:by|sa|nc|nd)[- ]|attribution[a-z-]* )"
    r"(\d{1,2}(?:\.\d+)?)(?!\d)"
)
SIMILAR = 0.6


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda t: t != "")


def _versions(text: Column) -> Column:
    """The licence versions that a text names, ``2.0`` as ``2``."""
    found = F.regexp_extract_all(F.lower(text), F.lit(VERSION), F.lit(1))
    return F.transform(found, lambda v: F.regexp_replace(v, r"\.0$", ""))


def _template_terms(spark) -> tuple[DataFrame, int]:
    rows = [(f"{licence}/{i}", licence, text) for licence, texts in TEMPLATES.items() for i, text in enumerate(texts)]
    texts = spark.createDataFrame(rows, "template string, licence string, text string")
    versions = _versions(F.col("text")).alias("versions")
    return texts.select("template", "licence", versions, F.explode(_terms(F.col("text"))).alias("term")), len(rows)


def _notice_terms(notices: DataFrame) -> DataFrame:
    """One row for each term of a notice: ``notice``, ``named`` (its versions) and ``term``.

    The versions are found before the terms become rows; beside ``explode`` the whole
    text would be searched again for every term.
    """
    found = notices.select("notice", _versions(F.col("text")).alias("named"), _terms(F.col("text")).alias("terms"))
    return found.select("notice", "named", F.explode("terms").alias("term"))


def _weights(terms: DataFrame, keys: list[str], rarity: DataFrame, unknown: float) -> DataFrame:
    """Unit TF-IDF vectors: keys, term and weight; terms no template has are as rare as can be."""
    counted = terms.groupBy(*keys, "term").agg(F.count("*").alias("times"))
    return counted.join(rarity, "term", "left").withColumn(
        "weight", F.col("times") * F.coalesce("rarity", F.lit(unknown))
    )


def notice_licences(notices: DataFrame) -> DataFrame:
    """The best licence of each notice: ``notice`` (its key), ``licence`` and ``score``, from 0.6 on.

    ``notices`` has ``notice`` and ``text``. Of equal scores the licence first by name
    wins.
    """
    terms, count = _template_terms(notices.sparkSession)
    found_in = F.countDistinct("template")
    rarity = terms.groupBy("term").agg((F.log((1 + F.lit(count)) / (1 + found_in)) + 1).alias("rarity"))
    unknown = log(1 + count) + 1
    templates = _weights(terms, ["template", "licence", "versions"], rarity, unknown)
    lengths = templates.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    templates = templates.join(lengths, "template").select(
        "licence", "template", "versions", "term", (F.col("weight") / F.col("length")).alias("share")
    )
    own = stage(_weights(_notice_terms(notices), ["notice", "named"], rarity, unknown).select("notice", "named", "term", "weight"), "notice_terms")
    lengths = own.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        own.join(templates, "term")
        .where((F.size("named") == 0) | (F.size("versions") == 0) | F.arrays_overlap("named", "versions"))
        .groupBy("notice", "template", "licence")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    )
    scored = products.join(lengths, "notice").withColumn("score", F.col("product") / F.col("length"))
    best = F.min(F.struct((-F.round("score", 9)).alias("low"), "licence")).alias("best")
    return (
        scored.where(F.col("score") >= SIMILAR)
        .groupBy("notice")
        .agg(best)
        .select("notice", "best.licence", (-F.col("best.low")).alias("score"))
    )


def _own_licences(files: DataFrame) -> DataFrame:
    """path, licence and score of files with a notice.

    Compared are the whole text of a licence file, the comment at the head of any other,
    and each paragraph and line that mentions a licence; the best match counts. Equal
    notices are compared once.
    """
    text = F.regexp_replace("text", rf"(?m)^[ \t]*{COMMENT}[ \t]?", "")
    header = F.regexp_replace(F.regexp_extract("text", HEADER, 0), rf"(?m)^[ \t]*{COMMENT}[ \t]?", "")
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), text).otherwise(header)
    notices = F.concat(F.array(whole), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    lines = files.where(F.col("text").rlike(NOTICE)).select("path", F.explode(notices).alias("text"))
    lines = lines.where(F.col("text").rlike(NOTICE)).withColumn("text", F.trim("text")).distinct()
    lines = stage(lines.select("path", F.sha2("text", 256).alias("notice"), "text"), "notices")
    known = stage(notice_licences(lines.select("notice", "text").dropDuplicates(["notice"])), "known")
    best = F.min(F.struct((-F.col("score")).alias("low"), "licence")).alias("best")
    found = lines.select("path", "notice").join(known, "notice").groupBy("path").agg(best)
    return found.select("path", "best.licence", (-F.col("best.low")).alias("score"))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file: path, licence, score and licence_from.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; other columns are
    ignored. Rows with equal paths are one file, rows without a path are left out.
    ``licence_from`` is the file's own path, the licence file it inherits from, or
    null, with licence and score, when there is neither. If a directory has several
    licence files the first by name counts. Null and empty texts have no notice.
    """
    files = files.where(F.col("path").isNotNull())
    own = stage(_own_licences(files.select("path", "text")), "own_licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    paths = files.select("path").distinct().withColumn("folder", folder)
    given = (
        own.withColumn("folder", folder)
        .where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
        .groupBy("folder")
        .agg(F.min(F.struct("path", "licence", "score")).alias("given"))
    )
    given = stage(given.select(F.col("folder").alias("above"), "given"), "given")
    # Each directory looks once, however many files it has.
    parts = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    nearest = (
        paths.select("folder").distinct().select("folder", depth)
        .withColumn("above", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "given")).alias("nearest"))
    )
    nearest = stage(nearest.select("folder", "nearest.given"), "nearest")
    own = own.withColumnRenamed("licence", "own_licence").withColumnRenamed("score", "own_score")
    return (
        paths.join(own, "path", "left")
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("own_licence", "given.licence").alias("licence"),
            F.coalesce("own_score", "given.score").alias("score"),
            F.when(F.col("own_licence").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("licence_from"),
        )
    )
