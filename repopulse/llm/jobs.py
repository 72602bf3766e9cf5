"""Ready-to-run jobs over a folder of tables: ``job(spark, root)`` reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import (
    alignment,
    decontamination,
    mixture,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeated_lines,
    token_counts,
    top_k,
    warc,
    whitening,
)
from repopulse.llm.staging import stage
from repopulse.session import new_run_dir
from repopulse.sources.tables import table_path


# What archive_pages and nearest_embeddings return, worked out without their methods.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END
        AS first_page
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN first_page = page_id THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN first_page <> page_id THEN first_page END AS refers_to
FROM firsts
"""
NEAREST_EMBEDDINGS_SQL = """
WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 256) AS BIGINT)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        CAST(list_sum(list_transform(list_zip(q.vector, v.vector), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM scaled q JOIN scaled v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector)
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as WARC archives, equal pages once, and list what the archives hold.

    Lengths and digests of stored payloads are worked out from what was read back.
    """
    folder = new_run_dir(spark, "warc")
    warc.write_warc(warc.page_records(_table(spark, root, "pages"), lambda df: stage(df, "repeated_pages")), folder)
    records = warc.read_warc(spark, folder)
    stored = F.col("payload").isNotNull()
    return records.select(
        F.substring_index("record_id", ":", -1).try_cast("bigint").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("bigint").alias("refers_to"),
    )


def pseudonymize_documents(spark: SparkSession, root: str, key: str = "replace this key") -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymize(_table(spark, root, "documents"), key)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark questions, also re-parameterised ones."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixture.words_taken(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))


def count_document_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the model defaults to the one in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, root, "documents"), model_path)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches, by inner product of components in steps of 1/256, of every 50th embedding."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, root, "embeddings").where(usable).select("vec_id", scaled.alias("vector"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with lines that repeat in the collection reduced to one occurrence."""
    return repeated_lines.remove_repeated_lines(_table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading components of every embedding, in steps of 1/64, scaled to variance 1.

    ``deviation`` is exact; Spark reports an overflow if it leaves the range of a long.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint") + 1_000_000)
    guarded = F.when(whitening.usable("embedding"), steps)  # a filter alone may run after the conversion
    vectors = _table(spark, root, "embeddings").select("vec_id", guarded.alias("vector")).where("vector IS NOT NULL")
    model = whitening.fit(vectors)
    projected = whitening.project(vectors, model, "vec_id")
    error = whitening.identity_error(projected)
    n = F.lit(model.count).cast("bigint")
    sums = F.array(*[F.lit(s).cast("bigint") for s in model.sums]).cast("array<bigint>")
    gaps = F.zip_with("vector", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap * gap)
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    rows = projected.select("vec_id", deviation.alias("deviation"), "whitened")
    numbered = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened"))
    return numbered.select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("position")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer defaults to the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or _tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_path, end_id=1)
    length = F.octet_length("tokens") / 4
    return pieces.select(
        "doc_id", "start", length.cast("bigint").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def align_document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual their links are.

    The tokenizers lie in ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(
        _table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    rows = stage(rows, "aligned")
    scores = ["n_links", "n_best", "count_sum"]
    scored = rows.drop("links").join(alignment.link_counts(rows), "row", "left").fillna(0, scores)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", *scores, "groups_sha256")
