"""Helpers for JSON with an unknown schema, using Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    schema_of_variant,
    size,
    str_to_map,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from quayside.functions.parsing import matches_fully

# Maps each Spark variant type to its JSON type and a compatible column type.
_VARIANT_TYPES = {
    "OBJECT": ("object", "string"),
    "ARRAY": ("array", "string"),
    "STRING": ("string", "string"),
    "BIGINT": ("number", "bigint"),
    "DECIMAL": ("number", "double"),
    "DOUBLE": ("number", "double"),
    "BOOLEAN": ("boolean", "boolean"),
    "VOID": ("null", None),
}

# Accept only standard JSON, with no limit on nesting depth or value length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_NEXT_BRACKET_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+[\[\]{}]'


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one variant-compatible JSON value.

    Variants do not support duplicate object keys or nesting of about 1,000 levels or more.

    Spark stops parsing after the first value and would accept ``[1] junk``. To detect trailing
    content, the text is wrapped in an array whose second and last element must be a sentinel: its own hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (
            get(elements, 1).try_cast("string") == sentinel
        )
        return when(is_valid, get(elements, 0))

    return _evaluate_once(array_elements(wrapped), unwrap_if_valid)


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, even if a variant cannot represent it.

    Only a single JSON value parses both as an object member's value and inside an array.
    """
    sentinel = xxhash64(text).cast("string")

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"skipped":{prefix}'),
            text,
            lit(f'{suffix},"seal":'),
            sentinel,
            lit("}"),
        )
        return from_json(wrapped, "seal string", _STRICT_JSON_OPTIONS)[
            "seal"
        ].eqNullSafe(sentinel)

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def extract_raw_objects(array_text: Column) -> Column:
    """Extract the raw text of each object element in a valid JSON array by tracking bracket depth."""

    def scan_segment(state: Column, segment: Column) -> Column:
        bracket = right(segment, lit(1))
        position = state["place"] + 1
        depth = state["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        is_boundary = ((bracket == "{") & (depth == 2)) | (
            (bracket == "}") & (depth == 1)
        )
        boundaries = when(
            is_boundary, array_append(state["edges"], position)
        ).otherwise(state["edges"])
        return struct(
            position.alias("place"), depth.alias("depth"), boundaries.alias("edges")
        )

    def extract_objects(segments: Column) -> Column:
        def slice_objects(boundaries: Column) -> Column:
            def build_object_text(start: Column, index: Column) -> Column:
                object_segments = F.slice(
                    segments, start + 1, get(boundaries, index + 1) - start
                )
                return when(index % 2 == 0, concat_ws("", lit("{"), object_segments))

            return array_compact(transform(boundaries, build_object_text))

        initial_state = expr(
            "named_struct('place', 0, 'depth', 0, 'edges', cast(array() AS array<int>))"
        )
        return aggregate(
            segments,
            initial_state,
            scan_segment,
            lambda state: slice_objects(state["edges"]),
        )

    return _evaluate_once(
        regexp_extract_all(array_text, lit(_NEXT_BRACKET_PATTERN), 0), extract_objects
    )


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def object_members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, without inspecting its members."""
    return value.try_cast("struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    return _lookup_by_variant_type(
        value, {name: type_name for name, (type_name, _) in _VARIANT_TYPES.items()}
    )


def infer_column_type(value: Column) -> Column:
    """Infer the value's column type: bigint, double, boolean or string. Returns null for a JSON null."""
    return _lookup_by_variant_type(
        value, {name: column_type for name, (_, column_type) in _VARIANT_TYPES.items()}
    )


def extract_path(record: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at a JSON path such as ``$.address.city``, or null if it is missing or cannot be cast.

    Integral types require a JSON integer or a string of digits: ``7.0`` and ``true`` are not valid IDs.
    """
    if not isinstance(data_type, IntegralType):
        return try_variant_get(record, path, data_type.simpleString())
    text = try_variant_get(record, path, "string")
    variant_type = schema_of_variant(try_variant_get(record, path, "variant"))
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & matches_fully(text, "[0-9]++")
    )
    return when(is_integer, text.try_cast(data_type))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return get(transform(array(value), func), 0)


def _lookup_by_variant_type(value: Column, mapping: dict[str, str | None]) -> Column:
    lookup_map = str_to_map(
        lit(",".join(f"{name}:{result}" for name, result in mapping.items() if result))
    )
    return try_element_at(
        lookup_map, regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    )
