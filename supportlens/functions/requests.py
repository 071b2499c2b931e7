"""Validation of prediction request bodies.

A body is valid when it parses as JSON, its top level is an object and its
'text' key (exact case) holds a string; the empty string is valid and extra
keys are ignored. Bodies are parsed into Spark's VARIANT type, which keeps
JSON types exactly, so a number is never read as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON standard only: no text in single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reasons given to rejected bodies.
REASON_NULL = "payload is null"
REASON_EMPTY = "payload is empty"
REASON_NOT_JSON = "payload is not valid JSON"
REASON_NOT_OBJECT = "top level is not a JSON object"
REASON_NO_TEXT = "no 'text' key"
REASON_TEXT_NOT_STRING = "'text' is not a string"


def parse_request(payload: Column) -> Column:
    """struct<valid boolean, text string, reason string> for one request body.

    The parser stops after the first JSON value, so the body is read inside a
    list and inside an object: text after it then breaks one of the two or
    gives the list more elements. Both readings accept repeated keys.
    """
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<struct<text:variant>>", STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"p":'), payload, F.lit("}")), "struct<p:struct<text:variant>>", STRICT_JSON)
    text = listed[0]["text"]
    valid = F.coalesce(
        (F.size(listed) == 1)
        & (F.schema_of_variant(text) == "STRING")
        & (F.schema_of_variant(nested["p"]["text"]) == "STRING"),
        F.lit(False),
    )
    body = F.try_parse_json(payload)
    text_type = F.schema_of_variant(F.try_variant_get(body, "$.text", "variant"))
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(payload.isNull(), F.lit(REASON_NULL))
        .when(F.trim(payload) == "", F.lit(REASON_EMPTY))
        .when(body.isNull(), F.lit(REASON_NOT_JSON))
        .when(~F.schema_of_variant(body).startswith("OBJECT"), F.lit(REASON_NOT_OBJECT))
        .when(text_type.isNull(), F.lit(REASON_NO_TEXT))
        .when(text_type != "STRING", F.lit(REASON_TEXT_NOT_STRING))
        .otherwise(F.lit(REASON_NOT_JSON))
    )
    value = F.when(valid, F.try_variant_get(text, "$", "string"))
    return F.struct(valid.alias("valid"), value.alias("text"), reason.alias("reason"))


def is_valid_request(payload: Column) -> Column:
    return parse_request(payload)["valid"]
