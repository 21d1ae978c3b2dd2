"""Schema drift detection, for checking warehouse tables against a spec before writing to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from viewlake.storage.tables import TableSpec

# Spark type names mapped to their warehouse metadata equivalents, where the two differ.
_METADATA_TYPES = {"bigint": "long", "timestamp": "timestamptz"}


def detect_schema_drift(
    tables: DataFrame, spec: TableSpec, partition_source: str = "event_ts"
) -> DataFrame:
    """Report how each table's columns, properties and partitioning differ from ``spec``.

    The expected partitioning is a day transform on the ``partition_source`` column. Unnamed entries
    are ignored, and duplicate names resolve to the first entry. A table accepts appends unless a
    column is missing, has a mismatched type or is required.
    """
    expected_types = {
        column.name: _METADATA_TYPES.get(
            spark_type := column.dataType.simpleString(), spark_type
        )
        for column in StructType.fromDDL(spec.columns)
        if column.name != spec.partition_column
    }
    fields = col("fields")
    settings = col("settings")
    actual_names = map_keys(fields)
    expected_names = lit(list(expected_types))
    type_mismatches = [
        when(
            fields[name].isNotNull() & ~fields[name].field_type.eqNullSafe(expected),
            name,
        )
        for name, expected in expected_types.items()
    ]
    changed_properties = [
        when(~settings[key].prop_value.eqNullSafe(expected), key)
        for key, expected in spec.properties.items()
    ]
    required = map_keys(
        map_filter(fields, lambda _, field: field.is_required.eqNullSafe(True))
    )
    partition = get("partition_fields", 0)
    partitioning_matches = (
        (size("partition_fields") == 1)
        & (partition.field_name == spec.partition_column)
        & (partition.transform_name == "day")
        & (partition.source_id == fields[partition_source].field_id)
    )
    missing = array_except(expected_names, actual_names)
    incompatible_columns = array_compact(
        concat(missing, array(*type_mismatches), required)
    )
    lookup_maps = {
        "fields": _index_first_by_key("schema_fields", "field_name"),
        "settings": _index_first_by_key("table_properties", "prop_key"),
    }
    return tables.withColumns(lookup_maps).select(
        "table_ref",
        _to_sorted_csv(missing).alias("missing_columns"),
        _to_sorted_csv(array(*type_mismatches)).alias("mistyped_columns"),
        _to_sorted_csv(array_except(actual_names, expected_names)).alias(
            "extra_columns"
        ),
        _to_sorted_csv(required).alias("required_columns"),
        _to_sorted_csv(array(*changed_properties)).alias("changed_properties"),
        partitioning_matches.eqNullSafe(True).alias("partitioning_matches"),
        (size(incompatible_columns) == 0).alias("accepts_appends"),
    )


def _index_first_by_key(column: str, key: str) -> Column:
    """Convert an array of structs to a map on ``key``, keeping the first entry for each key."""
    entries = col(column)
    deduplicated = F.filter(
        entries, lambda e, i: array_position(entries[key], e[key]) == i + 1
    )
    return map_from_arrays(deduplicated[key], deduplicated)


def _to_sorted_csv(names: Column) -> Column:
    return concat_ws(",", sort_array(names))
