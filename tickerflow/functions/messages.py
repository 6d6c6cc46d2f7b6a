"""Quote messages: encoding board quotes to JSON and decoding the topic.

A topic message's ``data`` is base64 of UTF-8 JSON such as
``{"ticker":"VIX","price":19800,"time":"2023-09-04 11:00:11"}``; ``time`` is
local exchange wall-clock time (UTC+7) without a zone.

Decoding runs entirely in JVM expressions: a strict base64 check, UTF-8
validation of the decoded bytes, a strict JSON parse into a VARIANT, and
typed field checks on the variant.  The first failing step names the reject
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard base64 alphabet with at most two trailing pad characters; the
#: length must also be a multiple of four.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"
#: The only accepted quote time layout.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
#: Variant types that hold numbers.
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOATING = ["FLOAT", "DOUBLE"]

REJECT_REASONS = ["bad_base64", "bad_utf8", "bad_json", "bad_fields"]

#: Spark's JSON reader accepts these unless told otherwise; JSON does not.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_document(text: Column) -> Column:
    """``text`` as a VARIANT if it is exactly one JSON document, else NULL.

    The reader stops after the first complete document and ignores what follows.
    Inside an array everything counts: trailing text breaks the array, and a second
    document makes it longer.  Only text with a closing bracket can end that array
    itself, so such text must also be good as the value of a field.

    If an object repeats a key, the last one counts (:func:`tickerflow.session.prepare`).
    """
    wrapped = F.from_json(F.concat(F.lit('{"d":['), text, F.lit("]}")), "d array<variant>", STRICT_JSON)
    value = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string", STRICT_JSON)["d"]
    whole = ~F.contains(text, F.lit("]")) | value.isNotNull()
    return F.when((F.size(wrapped["d"]) == 1) & whole, F.get(wrapped["d"], F.lit(0)))


def variant_field(v: Column, name: str) -> Column:
    """The field ``name`` of a variant object, itself a variant (NULL if absent)."""
    return F.call_function("variant_get", v, F.lit(f"$.{name}"), F.lit("variant"))


def variant_type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def is_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def as_string(v: Column) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))


def whole_number(v: Column) -> Column:
    """A JSON number with no fractional part (``19800.0`` counts) as BIGINT, else NULL.

    Strings, booleans and nulls give NULL, as do values outside 64 bits.
    """
    typ = variant_type(v)
    numeric = typ.isin(*_INTEGRAL, *_FLOATING) | typ.startswith("DECIMAL")
    exact = F.call_function("try_variant_get", v, F.lit("$"), F.lit("decimal(38,18)"))
    whole = exact == F.floor(exact)
    return F.when(numeric & whole, exact.try_cast("bigint"))


def local_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; NULL unless exactly that layout and valid."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def decode_messages(messages: DataFrame, data: str = "data") -> DataFrame:
    """Adds ``ticker, price, time, reason`` decoded from column ``data`` (which is dropped).

    Good messages have ``reason`` NULL; rejects have NULL quote fields.  The
    steps are separate projections so that each costly step (base64 decode,
    JSON parse, field extraction) is evaluated once per row; the JSON text is
    parsed once, by :func:`one_document`, and the JSON types of its fields then
    decide the field checks.
    """
    keep = [c for c in messages.columns if c != data]
    step1 = messages.select(*keep, (F.col(data).rlike(BASE64_PATTERN) & (F.length(data) % 4 == 0)).alias("_b64"),
                            F.col(data).alias("_data"))
    step2 = step1.select(*keep, "_b64", F.when(F.col("_b64"), F.unbase64("_data")).cast("string").alias("_text"))
    step3 = step2.select(*keep, "_b64", "_text",
                         F.coalesce(F.call_function("is_valid_utf8", F.col("_text")), F.lit(False)).alias("_utf8"))
    step4 = step3.select(*keep, "_b64", "_utf8", F.when(F.col("_utf8"), one_document(F.col("_text"))).alias("_j"))
    step5 = step4.select(
        *keep, "_b64", "_utf8",
        F.coalesce(variant_type(F.col("_j")).startswith("OBJECT"), F.lit(False)).alias("_json"),
        *(variant_field(F.col("_j"), name).alias(alias) for name, alias in (("ticker", "_tv"), ("price", "_pv"), ("time", "_timev"))))
    step6 = step5.select(
        *keep, "_b64", "_utf8", "_json",
        F.when(is_string(F.col("_tv")), as_string(F.col("_tv"))).alias("_ticker"),
        whole_number(F.col("_pv")).alias("_price"),
        F.when(is_string(F.col("_timev")), local_time(as_string(F.col("_timev")))).alias("_time"))
    fields_ok = F.col("_ticker").isNotNull() & F.col("_price").isNotNull() & F.col("_time").isNotNull()
    reason = (F.when(~F.col("_b64"), F.lit("bad_base64"))
              .when(~F.col("_utf8"), F.lit("bad_utf8"))
              .when(~F.col("_json"), F.lit("bad_json"))
              .when(~fields_ok, F.lit("bad_fields")))
    step7 = step6.select(*keep, "_ticker", "_price", "_time", reason.alias("reason"))
    good = F.col("reason").isNull()
    decoded = F.struct(F.when(good, F.col("_ticker")).alias("ticker"),
                       F.when(good, F.col("_price")).alias("price"),
                       F.when(good, F.col("_time")).alias("time"), F.col("reason").alias("reason"))
    # Emitting the result through a generator keeps later filters on the
    # decoded columns above the decoding: Catalyst pushes filters through
    # projections by inlining them, which would repeat the parse per filter.
    return step7.select(*keep, F.inline(F.array(decoded)))


def quote_json(ticker: Column, price: Column, time: Column) -> Column:
    """Compact UTF-8 JSON ``{"ticker":T,"price":P,"time":"yyyy-MM-dd HH:mm:ss"}``.

    Keys in that order, NULL price written as ``null`` (never omitted),
    non-ASCII characters left unescaped.
    """
    record = F.struct(ticker.alias("ticker"), price.cast("bigint").alias("price"),
                      F.date_format(time, "yyyy-MM-dd HH:mm:ss").alias("time"))
    return F.to_json(record, {"ignoreNullFields": "false"})


def encode_message(value: Column) -> Column:
    """Base64 of the UTF-8 bytes of ``value``, on one line."""
    return F.regexp_replace(F.base64(F.encode(value, "UTF-8")), r"[\r\n]", "")
