"""Parse stored API responses into rows.

A responses DataFrame has the columns ``response_id``, ``fetched_at``, ``http_status`` and ``payload``.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    parse_json,
    posexplode_outer,
    sort_array,
    struct,
    to_date,
    transform,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StringType

from quayside.functions.json_values import (
    infer_column_type,
    array_elements,
    is_object,
    is_valid_json,
    json_type,
    extract_path,
    object_members,
    extract_raw_objects,
    parse_document,
)
from quayside.operators.fields import expand_fields, typed_text
from quayside.operators.sizing import ensure_parallelism
from quayside.sources.delivery import Delivery
from quayside.storage.day_folders import DAY_PARTITION_COLUMNS, LANDED_ON
from quayside.storage.scratch import materialize, materialize_and_measure

PARSER_LIMIT_REASON = (
    "valid JSON, but a record repeats a key or is too deep or too large to parse"
)

_LEVELS_PER_PASS = 4


class JsonField(NamedTuple):
    """A column to extract from each record. ``path`` defaults to the top-level key of the same name."""

    name: str
    data_type: DataType = StringType()
    path: str | None = None

    def of(self, record: Column) -> Column:
        """Extract this field from a JSON object."""
        return extract_path(
            record, self.path or f"$['{self.name}']", self.data_type
        ).alias(self.name)


def is_http_success(status: Column) -> Column:
    """Return whether an HTTP status is 2xx or 3xx; false if the status is null (no response)."""
    return coalesce(status.between(200, 399), lit(False))


def with_documents(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``document`` for successful responses and a rejection ``reason`` for unusable ones.

    A page that is valid JSON but cannot be parsed as a whole is not rejected. Its document is null,
    and ``loose_records`` holds the raw JSON text of its objects instead.
    """
    document = col("document")
    status = col("http_status")
    payload = col("payload")
    is_page = payload.rlike(r"\A\s*\[")
    reason = (
        when(status.isNull(), "no answer")
        .when(
            ~is_http_success(status),
            concat(lit("refused with status "), status.cast("string")),
        )
        .when(document.isNull() & ~is_valid_json(payload), "not valid JSON")
        .when(~payload.rlike(r"\A\s*[\[{]"), "neither an array nor an object")
        .when(document.isNull() & ~is_page, PARSER_LIMIT_REASON)
    )
    return (
        ensure_parallelism(responses_df)
        .withColumn(
            "document",
            _prevent_inlining(when(is_http_success(status), parse_document(payload))),
        )
        .withColumn("reason", _prevent_inlining(reason))
        .withColumn(
            "loose_records",
            when(
                document.isNull() & col("reason").isNull(), extract_raw_objects(payload)
            ),
        )
    )


def page_elements() -> Column:
    """Return a page's elements, with null for any that cannot be parsed. Use after :func:`with_documents`."""
    return coalesce(
        array_elements(col("document")), transform("loose_records", try_parse_json)
    )


def split_records(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per JSON ``record``, with its ``position``.

    An array yields its object elements. An object is one record, even if it only wraps an array, and
    is flagged with ``is_single``. Each rejected response or record yields a row with a ``reason`` and
    the rejected text in ``payload``, which is null on all other rows. Empty pages and non-object
    elements yield rows with neither a record nor a reason.
    """
    document = col("document")
    element = col("element")
    elements = arrays_zip(
        when(is_object(document), array(document))
        .otherwise(page_elements())
        .alias("value"),
        coalesce("loose_records", array()).alias("text"),
    )
    unparsed_text = when(element["value"].isNull(), element["text"])
    output_columns = {
        "record": when(is_object(element["value"]), element["value"]),
        "reason": when(unparsed_text.isNotNull(), PARSER_LIMIT_REASON).otherwise(
            col("reason")
        ),
        "payload": coalesce(unparsed_text, "payload"),
    }
    return (
        with_documents(responses_df)
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .withColumn("is_single", is_object(document))
        .select("*", posexplode_outer(elements).alias("position", "element"))
        .withColumns(output_columns)
        .drop("document", "loose_records", "element")
    )


def build_api_delivery(
    responses_df: DataFrame, source: str, fields: Sequence[JsonField] = ()
) -> Delivery:
    """Build a delivery from API responses, tagging each record with its fetch date and ``response_id``.

    In addition to the declared ``fields``, every top-level key becomes a column. Nested objects and
    arrays are kept as JSON text. A single-object response also gets a column for each nested
    leaf, such as ``geo.lat``. Unusable responses and records become the delivery's rejects. A day
    with only rejects does not overwrite the data previously landed for it.
    """
    record = col("record")
    declared_keys = [field.name for field in fields if field.path is None]
    undeclared_fields = map_filter(
        object_members(record), lambda key, _: ~key.isin(declared_keys)
    )
    values = struct(
        *[field.of(record) for field in fields],
        transform_values(
            undeclared_fields, lambda _, value: _as_typed_text(value)
        ).alias("_undeclared"),
    )
    parsed_df = split_records(responses_df).select(
        "response_id",
        "http_status",
        "payload",
        "reason",
        when(record.isNotNull(), values).alias("values"),
        when(col("is_single"), _extract_leaves(record)).alias("_leaves"),
        to_date("fetched_at").alias(LANDED_ON),
    )
    successful_days = collect_set(when(col("reason").isNull(), col(LANDED_ON)))
    parsed_df, days = _materialize_flattened(parsed_df, successful_days)
    records_df = parsed_df.dropna(subset="values").select(
        "response_id", "values.*", "_leaves", LANDED_ON
    )
    rejects_df = parsed_df.dropna(subset="reason").drop("values", "_leaves")
    return Delivery(
        source,
        expand_fields(
            _with_dotted_fields(records_df), "_undeclared", DAY_PARTITION_COLUMNS
        ),
        days,
        rejects_df,
    )


def flatten_objects(responses_df: DataFrame) -> DataFrame:
    """Flatten each JSON object payload into one row per leaf, with its dotted ``path``.

    Arrays are treated as leaves. Each row has the leaf's ``kind``, ``text`` and inferred ``column_type``.
    """
    document = col("document")
    objects_df = with_documents(
        responses_df.filter(col("payload").rlike(r"\A\s*\{"))
    ).filter(is_object(document))
    flattened_df, _ = _materialize_flattened(
        objects_df.select("response_id", _extract_leaves(document).alias("_leaves"))
    )
    return flattened_df.select("response_id", inline("_leaves"))


def pivot_leaves(leaves_df: DataFrame) -> DataFrame:
    """Pivot the output of :func:`flatten_objects` to one row per response and one column per path.

    If a response has several leaves with the same path, the one with the greatest text is used.
    """
    leaf_maps_df = (
        leaves_df.repartition("response_id")
        .groupBy("response_id", "path")
        .agg(F.max(typed_text(col("text"), col("column_type"))).alias("leaf"))
        .groupBy("response_id")
        .agg(map_from_entries(collect_list(struct("path", "leaf"))).alias("_leaves"))
    )
    return expand_fields(materialize(leaf_maps_df, "json-objects"), "_leaves")


def _extract_leaves(value: Column, path: Column | None = None) -> Column:
    """Flatten a JSON object by up to ``_LEVELS_PER_PASS`` levels, returning deeper objects unexpanded."""

    def make_node(node_path: Column, node_value: Column) -> Column:
        return struct(node_path.alias("path"), node_value.alias("value"))

    def expand_node(parent: Column) -> Column:
        members = map_entries(object_members(parent["value"]))
        children = transform(
            members,
            lambda member: make_node(
                concat_ws(".", parent["path"], member["key"]), member["value"]
            ),
        )
        return coalesce(children, array(parent))

    def describe_leaf(leaf: Column) -> Column:
        leaf_value = leaf["value"]
        details = {
            "kind": json_type(leaf_value),
            "text": leaf_value.try_cast("string"),
            "column_type": infer_column_type(leaf_value),
        }
        return struct(
            leaf["path"].alias("path"),
            *[detail.alias(name) for name, detail in details.items()],
        )

    nodes = array(make_node(lit(path).cast("string"), value))
    for _ in range(_LEVELS_PER_PASS):
        nodes = flatten(transform(nodes, expand_node))
    return transform(nodes, describe_leaf)


def _materialize_flattened(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` in passes until ``_leaves`` holds no objects; also return the first pass's ``metric``."""
    has_nested = array_contains("_leaves.kind", "object").eqNullSafe(True)
    pass_metrics = struct(bool_or(has_nested), lit(metric))
    flattened_dfs = []
    metric_values = []

    def expand_leaf(leaf: Column) -> Column:
        nested_leaves = _extract_leaves(parse_json(leaf["text"]), leaf["path"])
        return when(leaf["kind"] == "object", nested_leaves).otherwise(array(leaf))

    while True:
        df, (any_nested, metric_value) = materialize_and_measure(
            df, "json-rows", pass_metrics
        )
        metric_values.append(metric_value)
        if not any_nested:
            return reduce(DataFrame.unionByName, flattened_dfs, df), metric_values[0]
        flattened_dfs.append(df.filter(~has_nested))
        df = df.filter(has_nested).withColumn(
            "_leaves", flatten(transform("_leaves", expand_leaf))
        )


def _with_dotted_fields(records_df: DataFrame) -> DataFrame:
    """Merge the nested ``_leaves`` into the ``_undeclared`` map. Top-level keys take precedence on collision."""

    def should_include(leaf: Column, index: Column) -> Column:
        is_duplicate = leaf["path"].eqNullSafe(get("_leaves", index + 1)["path"])
        return (
            leaf["path"].contains(".")
            & ~is_duplicate
            & ~map_contains_key("_undeclared", leaf["path"])
        )

    def to_map_entry(leaf: Column) -> Column:
        return struct(leaf["path"], typed_text(leaf["text"], leaf["column_type"]))

    dotted_fields = map_from_entries(
        transform(F.filter("_leaves", should_include), to_map_entry)
    )
    all_fields = coalesce(map_concat("_undeclared", dotted_fields), "_undeclared")
    return (
        records_df.withColumn("_leaves", sort_array("_leaves"))
        .withColumn("_undeclared", all_fields)
        .drop("_leaves")
    )


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark does not inline its expression into every filter on it."""
    return explode(array(value))


def _as_typed_text(value: Column) -> Column:
    return typed_text(value.try_cast("string"), infer_column_type(value))
