"""Strict JSON Lines parsing: each line must contain exactly one JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from commitlake.schemas import BOOLEAN, STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

# The envelope's only key. A line without this string cannot override the key or spoof the sentinel.
_SENTINEL_FIELD = "values_of_line"


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or all whitespace. Most lines short-circuit on a leading `{`."""
    return ~F.startswith(line, F.lit("{")) & ~F.regexp_like(line, F.lit(r"\S"))


def may_contain_word(line: Column | str, word: str) -> Column:
    """Return false only if no string in the line can equal `word` (ASCII letters), even escaped."""
    has_escaped_letter = F.contains(line, F.lit(r"\u00")) & F.rlike(
        line, F.lit(r"\\u00[4-7]")
    )
    return F.contains(line, F.lit(word)) | has_escaped_letter


def parse_object(line: Column | str, schema: StructType | MapType) -> Column:
    """Parse a line, returning null unless it is exactly one complete JSON object.

    A type mismatch nulls only the affected field or array element. On its own, `from_json` accepts
    trailing text and returns partial rows for some syntax errors. To detect this, the line is
    wrapped in an array and followed by a sentinel, which is the second element only if the line
    holds exactly one value. The few lines that are flagged as corrupt or could spoof the sentinel
    fall back to a slower second parse.

    The result is a single-row generator, which stops the optimizer from inlining the parsing into
    every filter on a parsed field. Use it as a top-level column of a `select`.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, *record(**{_SENTINEL_FIELD: STRING})])
        if is_struct
        else schema
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        line,
        F.lit(f',{{"{_SENTINEL_FIELD}":"end"}}]}}'),
    )
    parsed = _from_json(
        envelope, record(**{_SENTINEL_FIELD: ArrayType(element_type)}, doubtful=STRING)
    )

    def unwrap_envelope(result: Column) -> Column:
        value = F.get(result[_SENTINEL_FIELD], 0)
        sentinel = F.get(result[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        fast_path_value = F.when(
            sentinel.isNotNull(),
            value.dropFields(_SENTINEL_FIELD) if is_struct else value,
        )
        needs_reparse = result["doubtful"].isNotNull() | may_contain_word(
            line, _SENTINEL_FIELD
        )
        return F.when(needs_reparse, _validate_and_parse(line, schema)).otherwise(
            fast_path_value
        )

    return F.explode(F.transform(F.array(parsed), unwrap_envelope))


def _validate_and_parse(line: Column | str, schema: StructType | MapType) -> Column:
    """Validate the JSON syntax, then parse array elements individually.

    Trailing text can be valid inside an array or an object, but never both. A masked copy of the
    line, in which no string starts with a brace, distinguishes objects from JSON-like strings.
    """
    valid_in_array, valid_in_object = (
        _from_json(
            F.concat(F.lit(prefix), line, F.lit(suffix)), record(closed=BOOLEAN)
        )["closed"]
        for prefix, suffix in (
            ('{"line":[', '],"closed":true}'),
            ('{"line":', ',"closed":true}'),
        )
    )
    line_variants = F.array(line, F.regexp_replace(line, r'"(\{|\\u007[bB])', '"x'))
    parsed = F.transform(
        line_variants, lambda text: _from_json(text, _with_string_elements(schema))
    )
    value = F.transform(
        F.array(parsed), lambda pair: _parse_elements(pair[0], pair[1], schema)
    )
    return F.when(
        F.rlike(line, F.lit(r"^\s*\{")) & valid_in_array & valid_in_object, value[0]
    )


def _with_string_elements(data_type: DataType) -> DataType:
    """Return the type with each array of structs replaced by an array of strings."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _with_string_elements(field.dataType) for field in data_type}
        )
    return ArrayType(STRING) if _is_struct_array(data_type) else data_type


def _parse_elements(value: Column, masked_value: Column, data_type: DataType) -> Column:
    def parse_element(text: Column, masked_text: Column) -> Column:
        return F.when(
            masked_text.startswith("{"), _from_json(text, data_type.elementType)
        )

    if _is_struct_array(data_type):
        return F.zip_with(value, masked_value, parse_element)
    parsed = value
    for field in data_type if isinstance(data_type, StructType) else ():
        if _with_string_elements(field.dataType) != field.dataType:
            parsed_field = _parse_elements(
                value[field.name], masked_value[field.name], field.dataType
            )
            parsed = parsed.withField(field.name, parsed_field)
    return parsed


def _is_struct_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def _from_json(text: Column, schema: DataType) -> Column:
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)
