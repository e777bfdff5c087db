"""Strict decoding of JSON text against declared schemas.

A document is valid only if its entire text is well formed. Numbers and their string forms are equivalent.
A missing or mistyped field becomes null without affecting other fields. For duplicate keys, the last value
is used. `from_json` does not enforce these rules (it ignores trailing text, and returns an object where a
string was declared), so documents are parsed as variants, which preserve each value's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from hourloom.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_no_pushdown,
    bind_once,
)
from hourloom.functions.numbers import parse_user_id

_WHITESPACE = " \t\r\n"
_END_SENTINEL = "hourloom: end of document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# JSON text up to this size always fits in a single variant.
VARIANT_BYTES = 16 * 2**20


def _starts_with_brace(text: ColumnOrName) -> Column:
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")


def may_exceed_variant_limit(text: ColumnOrName) -> Column:
    """Return whether the text may be too large for a single variant."""
    return F.octet_length(text) > VARIANT_BYTES


def _raise_if_oversized(parsed: Column, text: ColumnOrName) -> Column:
    """Fail the job if an oversized, well-formed document could not be parsed, rather than treat it as malformed."""
    is_well_formed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    message = F.format_string(
        "cannot decode a well-formed JSON document of %d bytes", F.octet_length(text)
    )
    return F.coalesce(
        parsed,
        F.when(may_exceed_variant_limit(text) & is_well_formed, F.raise_error(message)),
    )


def with_json_object(df: DataFrame, name: str, text: ColumnOrName) -> DataFrame:
    """Parse `text` into the variant column `name`, which is null unless `text` is a single well-formed JSON object.

    As a side effect, the session is set to allow duplicate keys in variants, which Spark otherwise treats as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. The sentinel is the second element only if there is no trailing text.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_fully_parsed = F.try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    parsed_df = df.withColumn(
        name, F.when(_starts_with_brace(text), _raise_if_oversized(wrapped, text))
    )
    return with_column_no_pushdown(
        parsed_df,
        name,
        F.when(is_fully_parsed, F.try_variant_get(name, "$[0]", "variant")),
    )


def parse_large_json(text: ColumnOrName, type_ddl: str) -> Column:
    """Parse a JSON object of any size as `type_ddl`, a struct or map type that splits it across several variants."""
    wrapped = F.concat(F.lit('{"frame":['), text, F.lit(f'],"{_END_SENTINEL}":true}}'))
    schema = f"frame array<{type_ddl}>, `{_END_SENTINEL}` boolean, flaw string"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    )

    def unwrap(outer: Column) -> Column:
        return F.when(
            outer[_END_SENTINEL]
            & outer["flaw"].isNull()
            & (F.size(outer["frame"]) == 1),
            outer["frame"][0],
        )

    return F.when(
        _starts_with_brace(text), _raise_if_oversized(bind_once(parsed, unwrap), text)
    )


def deduplicate_map_entries(parts: str) -> Column:
    """Return the entries of a map from `parse_large_json`, which retains duplicate keys, with each key's last value."""
    sorted_keys = F.sort_array(
        F.transform(
            F.map_keys(parts), lambda key, i: F.struct(key.alias("key"), i.alias("at"))
        )
    )

    def keep_last_per_key(indexed_keys: Column) -> Column:
        return F.filter(
            indexed_keys,
            lambda item, i: ~F.get(indexed_keys, i + 1)["key"].eqNullSafe(item["key"]),
        )

    def to_entry(item: Column) -> Column:
        return F.struct(
            item["key"].alias("key"), F.map_values(parts)[item["at"]].alias("value")
        )

    return F.transform(bind_once(sorted_keys, keep_last_per_key), to_entry)


def get_field(value: ColumnOrName, name: str) -> Column:
    """Return a field of a variant, or null if the variant is not an object or the field is missing."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def get_array(value: ColumnOrName, path: str = "$") -> Column:
    """Return the array of variants at `path`, or null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def as_map(value: ColumnOrName) -> Column:
    """Convert a variant object to a map from key to variant. Any other type returns null."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_text(value: ColumnOrName) -> Column:
    """Convert a variant string or number to a string. Any other type returns null."""
    dtype = F.schema_of_variant(value)
    text = as_column(value).cast("string")
    # A variant renders 5.0 as 5, which would then be mistaken for an integer.
    decimal_text = F.regexp_replace(text, r"\A-?[0-9]{1,18}\z", "$0.0")
    return F.when(dtype.isin("STRING", "BIGINT", "DOUBLE"), text).when(
        dtype.startswith("DECIMAL"), decimal_text
    )


def decode(value: ColumnOrName, schema: DataType) -> Column:
    """Convert a variant to `schema`, with null for any value that does not match its declared type."""
    match schema:
        case StringType():
            return as_text(value)
        case LongType():
            return parse_user_id(as_text(value))
        case VariantType():
            return as_column(value)
        case ArrayType():
            return F.transform(
                get_array(value), lambda item: decode(item, schema.elementType)
            )
        case StructType():
            return F.struct(
                *[
                    decode(get_field(value, f.name), f.dataType).alias(f.name)
                    for f in schema
                ]
            )
    raise TypeError(f"cannot decode JSON as {schema.simpleString()}")
