"""Tag feeds: Parquet files, or JSON-lines files read with a fixed schema.

A feed row is `did, tags, os`: a device id as the upstream wrote it, a comma-separated
tag string and an OS code. Parquet feeds are read with their stored schema. JSON-lines
feeds are checked line by line; a line is loadable only if it is exactly one JSON object
whose `did` is a non-empty string, whose `tags` is a string, null or absent, and whose
`os` is an integer within 64 bits, null or absent. Other fields are ignored. A line with
bytes that are not UTF-8 is no JSON object. Lines that
fail are set aside with the first reason that applies, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge.functions import is_valid_key, low_int32, normalize_id, outside_int32, split_tags
from tagmerge.sources.text_lines import read_text_lines

FEED_SCHEMA = T.StructType(
    [
        T.StructField("did", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("os", T.LongType()),
    ]
)

# Reasons a JSON line cannot be loaded, in the order they are tested.
NOT_OBJECT = "not_object"
BAD_DID = "bad_did"
BAD_TAGS = "bad_tags"
BAD_OS = "bad_os"

# Reasons a feed row is rejected or altered by a load.
NULL_DID = "null_did"
EMPTY_DID = "empty_did"
OS_WRAPPED = "os_wrapped"

# Variant type names a field may have to be loadable; VOID is a JSON null.
_ALLOWED_TYPES = {"did": ("STRING",), "tags": ("STRING", "VOID"), "os": ("BIGINT", "VOID")}


def read_parquet_feed(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a Parquet feed, exactly as stored."""
    return spark.read.parquet(path)


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON-lines text with the feed schema and tell each line's fate.

    Adds `blank` (empty or white space only, skipped by readers and loads),
    `readable` (one JSON object whose fields have the schema's types), `reason` (why a
    load rejects the line, NULL for a loadable one; a load also needs a non-empty id)
    and the fields of FEED_SCHEMA, decoded from the line (\\u escapes resolved, nothing
    else changed) and NULL unless the line is readable.
    """
    line = F.col("line")
    blank = line.rlike(r"^\s*$")
    # Only the feed's own fields are decoded, so that others may repeat or hold anything.
    v = F.from_json(line, "did variant, tags variant, os variant, _corrupt_record string", {"allowSingleQuotes": "false"})
    # Parsers accept a valid prefix: the line must be one element of a list, and what follows
    # it in an enclosing object must still be found.
    exactly_one = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == F.lit(1)
    ends = F.get_json_object(F.concat(F.lit('{"v":'), line, F.lit(',"_end":1}')), "$._end") == F.lit("1")
    intact = F.col("_v._corrupt_record").isNull()
    is_object = F.is_valid_utf8(line) & intact & F.coalesce(exactly_one & ends, F.lit(False)) & line.rlike(r"^\s*\{")
    fields = {name: F.col(f"_v.{name}") for name in _ALLOWED_TYPES}
    types = {name: F.schema_of_variant(fields[name]) for name in fields}
    did_text = F.try_variant_get(fields["did"], "$", "string")
    did_not_text = fields["did"].isNull() | (types["did"] != F.lit("STRING"))
    bad_tags = fields["tags"].isNotNull() & ~types["tags"].isin(*_ALLOWED_TYPES["tags"])
    bad_os = fields["os"].isNotNull() & ~types["os"].isin(*_ALLOWED_TYPES["os"])
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("_is_object"), F.lit(NOT_OBJECT))
        .when(did_not_text | (did_text == F.lit("")), F.lit(BAD_DID))
        .when(bad_tags, F.lit(BAD_TAGS))
        .when(bad_os, F.lit(BAD_OS))
    )
    readable = ~F.col("blank") & F.col("_is_object") & ~did_not_text & ~bad_tags & ~bad_os
    parsed = lines.withColumns({"blank": blank, "_v": v}).withColumn("_is_object", is_object)
    parsed = parsed.withColumns({"reason": reason, "readable": F.coalesce(readable, F.lit(False))})
    values = {
        f.name: F.when(F.col("readable"), F.variant_get(fields[f.name], "$", f.dataType.simpleString()))
        for f in FEED_SCHEMA
    }
    return parsed.withColumns(values).drop("_v", "_is_object")


def loadable_lines(classified: DataFrame) -> DataFrame:
    """Lines a load merges: readable, with a non-empty id."""
    return classified.where(~F.col("blank") & F.col("reason").isNull()).drop("blank", "reason", "readable")


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that a load cannot merge, with their file, number, text and reason."""
    return classified.where(~F.col("blank") & F.col("reason").isNotNull()).select(
        "source_file", "line_no", F.make_valid_utf8("line").alias("line"), "reason"
    )


def read_json_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines feed files: (readable rows with file and line number, the other lines).

    A readable line may still carry an empty id, which a load rejects like any feed row
    with an empty id. Unreadable non-blank lines come back with their reason.
    """
    classified = classify_feed_lines(read_text_lines(spark, path, "source_file"))
    good = classified.where(F.col("readable")).select("source_file", "line_no", *FEED_SCHEMA.fieldNames())
    bad = classified.where(~F.col("blank") & ~F.col("readable"))
    return good, bad.select("source_file", "line_no", F.make_valid_utf8("line").alias("line"), "reason")


def prepare_feed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The loader's shape: normalised `did`, split `tag` list and `os`, plus `keep` columns."""
    return df.select(
        normalize_id("did").alias("did"), split_tags("tags").alias("tag"), F.col("os"), *[F.col(k) for k in keep]
    )


def to_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records `did, os, tag`: a prepared feed with `os` cut to its low 32 bits."""
    return df.select("did", low_int32("os").alias("os"), "tag", *keep)


def feed_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepare a raw feed and type it: the rows a load merges, bad keys included."""
    return to_records(prepare_feed(df, keep), keep)


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(is_valid_key("did"))


def feed_problems(df: DataFrame) -> DataFrame:
    """Feed rows a load rejects (NULL or '' did) or alters (os beyond 32 bits), with the reason."""
    did, os = F.col("did"), F.col("os")
    reason = (
        F.when(did.isNull(), F.lit(NULL_DID))
        .when(did == F.lit(""), F.lit(EMPTY_DID))
        .when(os.isNotNull() & outside_int32(os), F.lit(OS_WRAPPED))
    )
    return df.select("seq", "did", "tags", "os", reason.alias("reason")).where(F.col("reason").isNotNull())
