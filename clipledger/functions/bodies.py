"""Strict parsing of JSON response bodies from the site's API.

``from_json`` alone is too permissive for saved responses: it accepts trailing text and returns partial
results for malformed objects. Each body is therefore parsed as the first element of an array, with a
sentinel as the second. The array and the sentinel use a random field name, so a body cannot close the
array or forge the sentinel. The sentinel appears at index 1 only if the body is exactly one JSON value.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipledger.functions.values import or_default, or_empty_list

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def _parse_with_sentinel(body: Column, *fields: str) -> Column:
    """Parse into a ``[body, sentinel]`` array and the corrupt-record field ``misfit``, which is null on success."""
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{', '.join([f'{_SENTINEL_FIELD} BOOLEAN', *fields])}>>, misfit STRING"
    return F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )


def _has_sentinel(parsed: Column) -> Column:
    return F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]


def is_json_object(body: Column) -> Column:
    """Return whether the body is exactly one valid JSON object. The result is never null."""
    return or_default(
        body.rlike(r"\A\s*\{") & _has_sentinel(_parse_with_sentinel(body)), False
    )


def parse_body(body: Column, schema: str) -> Column:
    """Parse the body into a struct with the given schema, or return null if it is not a valid JSON object."""
    return F.when(is_json_object(body), F.from_json(body, schema, _STRICT_JSON_OPTIONS))


def parse_body_items(body: Column, item_schema: str) -> Column:
    """Parse the body's ``items`` into an array of structs with the given schema.

    Return an empty array for a valid JSON object with no items, and null if the body is not a valid
    JSON object. A body that matches the schema is validated and parsed in one pass. On a schema
    mismatch it is reparsed item by item, so that one bad item does not drop or shift the others.
    """
    envelope = _parse_with_sentinel(body, f"items ARRAY<STRUCT<{item_schema}>>")
    raw_items = or_empty_list(
        F.from_json(body, "items ARRAY<STRING>", _STRICT_JSON_OPTIONS)["items"]
    )
    fallback_items = F.transform(
        raw_items, lambda item: F.from_json(item, item_schema, _STRICT_JSON_OPTIONS)
    )

    def extract_items(parsed: Column) -> Column:
        payload = F.get(parsed[_SENTINEL_FIELD], 0)
        matches_schema = (
            parsed["misfit"].isNull() & _has_sentinel(parsed) & payload.isNotNull()
        )
        return F.when(matches_schema, or_empty_list(payload["items"])).when(
            is_json_object(body), fallback_items
        )

    # Bind the envelope to a lambda variable so it is evaluated once rather than on every field access.
    return F.transform(F.array(envelope), extract_items)[0]


def is_quota_error(status: Column, body: Column) -> Column:
    """Return whether a request failed because the API quota was exceeded. The result is never null."""
    return or_default((status == 403) & body.contains("quotaExceeded"), False)


def extract_error_reason(body: Column) -> Column:
    """Extract the reason for the first error in an error response."""
    errors = parse_body(body, "error STRUCT<errors ARRAY<STRUCT<reason STRING>>>")[
        "error"
    ]["errors"]
    return F.get(errors, 0)["reason"]
