"""The flat text layout of the pull-request table.

In the flat form list columns are JSON array text and times are ISO-8601 UTC
text, as a row store without array or timestamp types keeps them. Export and
import are column expressions, so either direction is one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions.time import iso_text, parse_api_time

LIST_COLUMNS = ["labels", "assignees"]
TIME_COLUMNS = ["created_at", "updated_at", "closed_at", "merged_at", "first_response_at", "last_fetched_at"]


def export_flat_table(pull_requests: DataFrame) -> DataFrame:
    """Every column of the PR table as text-friendly values.

    Lists become JSON arrays (``'[]'`` when null or empty); times become
    ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, null staying null.
    """
    cols = []
    for field in pull_requests.schema.fields:
        c = field.name
        if c in LIST_COLUMNS:
            cols.append(F.coalesce(F.to_json(F.col(c)), F.lit("[]")).alias(c))
        elif c in TIME_COLUMNS:
            cols.append(iso_text(c).alias(c))
        else:
            cols.append(F.col(c))
    return pull_requests.select(*cols)


def write_flat_table(flat: DataFrame, folder: str) -> None:
    """Write the flat table as JSON lines, one row per line with nulls, so that files can be split."""
    flat.write.option("ignoreNullFields", False).json(folder)


def read_flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flat text back with every column as a string."""
    return spark.read.schema(", ".join(f"`{c}` string" for c in schemas.PULL_REQUESTS.fieldNames())).json(folder)


def import_flat_table(flat: DataFrame) -> DataFrame:
    """Type a flat PR table: lists from JSON text, times from ISO text, other columns cast.

    A list cell that is null, empty, malformed or not a JSON list gives ``[]``; a
    time that does not parse gives null.
    """
    cols = []
    for field in schemas.PULL_REQUESTS.fields:
        c = field.name
        if c not in flat.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(c))
        elif c in LIST_COLUMNS:
            parsed = F.try_variant_get(F.try_parse_json(F.col(c)), "$", "array<string>")
            cols.append(F.coalesce(parsed, F.array().cast("array<string>")).alias(c))
        elif c in TIME_COLUMNS:
            cols.append(parse_api_time(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c).try_cast(field.dataType).alias(c) if dict(flat.dtypes)[c] == "string"
                        else F.col(c).cast(field.dataType).alias(c))
    return flat.select(*cols)
