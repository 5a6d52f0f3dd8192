"""The bar topic's message codec: JSON values keyed by symbol.

Encoding writes each bar as a JSON object (symbol, ts_utc in ISO-8601 UTC,
prices, volume, seq) with NaN written as null.  Decoding parses the value as
a VARIANT, so malformed text, arrays and wrongly typed fields are recognised
without any Python code; a message decodes only when it is an object with a
text ``symbol`` and a ``ts_utc`` carrying a zone.  Everything else is set
aside in quarantine with its partition, offset and raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import nan_to_null, time_bucket, utc_date
from marketlake.functions.exprs import MICROS_PER_DAY, MICROS_PER_MINUTE
from marketlake.schemas import PRICE

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# ISO-8601 times with a zone: extended or basic, seconds and fraction optional, zone as Z, +HH, +HHMM or +HH:MM.
ISO_WITH_ZONE = (
    r"^(\d{4})(?:-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:[.,](\d+))?)?|(\d\d)(\d\d)T(\d\d)(\d\d)(?:(\d\d)(?:[.,](\d+))?)?)"
    r"(?:Z|([+-]\d\d)(?::?(\d\d))?)$"
)
NUMERIC_KINDS = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"
MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "broker_ts", "key", "value")


def encode_bars(bars: DataFrame) -> DataFrame:
    """One message per bar: ``key`` is the symbol, ``value`` the bar as JSON text."""
    body = F.struct(
        F.col("symbol"),
        F.col("ts_utc"),
        *(nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "volume")),
        F.col("seq"),
    )
    value = F.to_json(body, {"timestampFormat": ISO_UTC, "timeZone": "UTC", "ignoreNullFields": "false"})
    return bars.select(F.col("symbol").alias("key"), value.alias("value"))


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _number(v: Column, name: str, dtype: str) -> Column:
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(
        _kind(field).rlike(NUMERIC_KINDS), F.try_variant_get(v, f"$.{name}", dtype)
    )


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 time with a zone names, to the microsecond; NULL for any other text."""
    part = lambda *groups: F.concat(*[F.regexp_extract(text, ISO_WITH_ZONE, g) for g in groups])
    filled = lambda column, width: F.rpad(column, width, "0")
    plain = F.concat(part(1), F.lit("-"), part(2, 8), F.lit("-"), part(3, 9), F.lit("T"), part(4, 10), F.lit(":"), part(5, 11),
                     F.lit(":"), filled(part(6, 12), 2), F.lit("."), filled(part(7, 13), 6),
                     F.when(part(14) == "", F.lit("+00")).otherwise(part(14)), F.lit(":"), filled(part(15), 2))
    return F.when(text.rlike(ISO_WITH_ZONE), F.try_to_timestamp(plain, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded bar fields and an ``_ok`` flag.

    Prices become DECIMAL(18,6) and volume a whole BIGINT, both rounded half
    away from zero; a missing, null or non-numeric field is NULL, and so is a number too large for its type.
    """
    v = F.try_parse_json("value")
    parsed = messages.withColumn("_v", v)
    v = F.col("_v")
    symbol_field = F.try_variant_get(v, "$.symbol", "variant")
    ts_text = F.when(
        _kind(F.try_variant_get(v, "$.ts_utc", "variant")) == "STRING",
        F.try_variant_get(v, "$.ts_utc", "string"),
    )
    ts = iso_instant(ts_text)
    volume = _number(v, "volume", "decimal(38,18)")
    decoded = parsed.withColumns(
        {
            "_is_object": F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False)),
            "_symbol_ok": F.coalesce(_kind(symbol_field) == "STRING", F.lit(False)),
            "symbol": F.try_variant_get(v, "$.symbol", "string"),
            "ts_utc": ts,
            **{c: _number(v, c, "decimal(18,6)").cast(PRICE) for c in ("open", "high", "low", "close")},
            "volume": F.round(volume, 0).try_cast("bigint"),
            "seq": _number(v, "seq", "bigint"),
        }
    )
    ok = F.col("_is_object") & F.col("_symbol_ok") & F.col("ts_utc").isNotNull()
    return decoded.withColumn("_ok", ok).drop("_v", "_is_object", "_symbol_ok")


DECODED_COLUMNS = (
    "topic_partition", "msg_offset", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "seq",
)


def decoded_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("_ok").select(*DECODED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_ok")).select(*MESSAGE_COLUMNS)


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded bars, quarantined messages); together they cover every message once."""
    parsed = parse_messages(messages)
    return decoded_rows(parsed), quarantined_rows(parsed)


def topic_batch_id(broker_ts: Column | str, minutes: int = 5) -> Column:
    """The staging batch of a message: ``topic-`` and the UTC start of its broker-time window.

    Built from epoch arithmetic, so the label does not depend on the session
    time zone; ids sort in time order.
    """
    start = time_bucket(broker_ts, minutes)
    minute_of_day = (F.pmod(F.unix_micros(start), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    hours = F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0")
    mins = F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.lit("topic-"), F.date_format(utc_date(start), "yyyyMMdd"), hours, mins)
