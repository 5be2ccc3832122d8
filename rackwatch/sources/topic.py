"""Parsing telemetry messages (key/value records of the telemetry topic).

``parse_telemetry`` is lenient: every message becomes one 13-column row and
a bad field becomes NULL on its own.  ``parse_strict`` requires all 13
fields, coerces numeric strings, and sends every failing message to a
reject table with its reason.  Both are column expressions over the
message, so they run inside whole-stage codegen on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.config import KEY_COLUMNS, METRICS, TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, WIRE_SCHEMA

# ISO-8601 reading times: date, 'T', hours and minutes, optional seconds and
# fraction, then 'Z', a numeric offset or nothing (read as UTC).
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z"
)
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
_NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$|^[+-]?NaN$"



def parse_iso_timestamp(text: Column) -> Column:
    """ISO text to a timestamp; NULL for any other form or impossible time.

    Minutes without seconds get ':00', and text without a zone is read as
    UTC whatever the session time zone.
    """
    with_seconds = F.regexp_replace(
        text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})($|[Z+-])", "$1:00$2"
    )
    zoned = F.concat(with_seconds, F.when(text.rlike(_HAS_ZONE), F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast(T.TimestampType()))


def value_text(value: Column | None = None) -> Column:
    """The message value as UTF-8 text."""
    value = F.col("value") if value is None else value
    return value.cast(T.StringType())


def telemetry_struct(value: Column | None = None) -> Column:
    """Typed struct of the 13 fields, parsed leniently from a message value."""
    value = F.col("value") if value is None else value
    return F.from_json(value_text(value), WIRE_SCHEMA)


def parse_telemetry(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to the 13 typed telemetry columns, one row per message.

    Fields are matched by exact name and extra fields ignored.  A metric
    that is absent, JSON null, a string or any non-number type is NULL; a
    NULL, empty, non-object or truncated value gives a row of NULLs.
    ``keep`` names message columns (``partition``, ``offset``, ...) to
    carry along in front of the telemetry columns.
    """
    parsed = feed.select(*keep, telemetry_struct().alias("_m"), value_text().alias("_text"))
    return parsed.select(
        *keep,
        parse_iso_timestamp(F.col("_m.timestamp")).alias("timestamp"),
        F.col("_m.server_id").alias("server_id"),
        F.col("_m.rack_id").alias("rack_id"),
        *[_number(m) for m in METRICS],
    )


def _number(metric: str) -> Column:
    """The parsed metric, unless it is the text "NaN" or "Infinity".

    Spark reads these strings as numbers.  Only for such values is the
    message looked at again.
    """
    value = F.col(f"_m.{metric}")
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    quoted = F.col("_text").rlike(rf'(?<!\\)"{metric}"\s*:\s*"')
    return F.when(~(odd & quoted) | value.isNull(), value).alias(metric)


_NOT_A_STRING = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|\{.*|\[.*)$"


def strict_metric(raw: Column) -> Column:
    """A JSON number, or a string whose trimmed text is a decimal number.

    ``raw`` is the field's text from a map parse: a number's text, a
    string's content, or a bare NaN written back as ``"NaN"``.
    """
    text = F.when(raw == '"NaN"', F.lit("NaN")).otherwise(F.trim(raw))
    return F.when(text.rlike(_NUMERIC_TEXT), text.try_cast(T.DoubleType()))


def strict_parse_columns(feed: DataFrame) -> DataFrame:
    """Adds the strictly parsed 13 columns and a ``reject_reason`` column.

    ``reject_reason`` is NULL for accepted messages; otherwise it lists
    every fault: not a JSON object, missing or null fields, fields of the
    wrong type, or an unreadable timestamp.

    The payload is tokenised once into a map of field texts, which carries
    every field's value; a variant parse of the same text tells JSON strings
    from other types for the ID fields.  A bare NaN or infinity, which the variant
    parser refuses, is read as null there.  What it refuses for another reason falls
    back to the shape of the field's text.
    """
    text = value_text()
    finite = F.regexp_replace(text, r":\s*[+-]?(?:NaN|INF|Infinity)\s*(?=[,}])", ":null")
    df = feed.select(
        "*",
        F.from_json(text, T.MapType(T.StringType(), T.StringType())).alias("_obj"),
        F.coalesce(F.try_parse_json(text), F.try_parse_json(finite)).alias("_v"),
    )

    def raw(c: str) -> Column:
        return F.try_element_at(F.col("_obj"), F.lit(c))

    def is_json_string(c: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{c}", "variant"))
        by_shape = ~raw(c).rlike(_NOT_A_STRING)
        return raw(c).isNotNull() & F.when(F.col("_v").isNotNull(), kind == "STRING").otherwise(by_shape)

    metrics = {m: strict_metric(raw(m)) for m in METRICS}
    ts = parse_iso_timestamp(raw("timestamp"))
    # every fault of a message, in field order; each check appears once
    problems = F.array_compact(
        F.array(
            *[F.when(raw(c).isNull(), F.lit(f"missing or null {c}")) for c in TELEMETRY_COLUMNS],
            *[
                F.when(raw(c).isNotNull() & ~is_json_string(c), F.lit(f"not a string {c}"))
                for c in ("timestamp", "server_id", "rack_id")
            ],
            *[F.when(raw(m).isNotNull() & metrics[m].isNull(), F.lit(f"not a number {m}")) for m in METRICS],
            F.when(raw("timestamp").isNotNull() & ts.isNull(), F.lit("unreadable timestamp")),
        )
    )
    reason = F.when(F.col("_obj").isNull(), F.lit("not a JSON object")).otherwise(
        F.nullif(F.array_join(problems, ", "), F.lit(""))
    )
    return df.select(
        *feed.columns,
        ts.alias("_ts"),
        raw("server_id").alias("_server_id"),
        raw("rack_id").alias("_rack_id"),
        *[metrics[m].alias(f"_{m}") for m in METRICS],
        reason.alias("reject_reason"),
    )


def parse_strict(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (accepted telemetry rows, rejected messages).

    Accepted rows have the 13 typed columns.  Rejected rows keep
    ``partition``, ``offset``, the raw ``value`` and a ``reason``.
    Accepted plus rejected equals the input.

    Each side is a generator over one conditional array rather than a
    filter on the derived reason: a filter would be pushed below the parse
    with the parse expressions substituted into it, repeating the JSON
    parsing many times per row.
    """
    df = strict_parse_columns(feed)
    row = F.struct(
        F.col("_ts").alias("timestamp"),
        F.col("_server_id").alias("server_id"),
        F.col("_rack_id").alias("rack_id"),
        *[F.col(f"_{m}").alias(m) for m in METRICS],
    )
    accepted = df.select(
        F.inline(
            F.when(F.col("reject_reason").isNull(), F.array(row)).otherwise(
                F.array().cast(T.ArrayType(TELEMETRY_SCHEMA))
            )
        )
    )
    rejected_row = F.struct("partition", "offset", "value", F.col("reject_reason").alias("reason"))
    rejected = df.select(
        F.inline(
            F.when(F.col("reject_reason").isNotNull(), F.array(rejected_row)).otherwise(
                F.array().cast(T.ArrayType(_REJECT_TYPE))
            )
        )
    )
    return accepted, rejected


_REJECT_TYPE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def producer_values(headers: Column | None = None) -> Column:
    """All ``producer`` header values of a message, as text (NULL headers: NULL)."""
    headers = F.col("headers") if headers is None else headers
    found = F.filter(headers, lambda h: h["key"] == F.lit("producer"))
    return F.transform(found, lambda h: h["value"].cast(T.StringType()))


def payload_keys(value: Column | None = None) -> Column:
    """Top-level field names of a JSON object payload; NULL if not an object."""
    value = F.col("value") if value is None else value
    return F.map_keys(F.from_json(value_text(value), T.MapType(T.StringType(), T.StringType())))


__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "KEY_COLUMNS",
    "parse_iso_timestamp",
    "parse_strict",
    "parse_telemetry",
    "payload_keys",
    "producer_values",
    "strict_parse_columns",
    "telemetry_struct",
    "value_text",
]
