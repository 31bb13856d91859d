"""Parse a JSON string column into typed, validated columns."""

from pyspark.sql import DataFrame

from waymeter.execution import with_pushdown_barrier
from waymeter.functions.strict_json import (
    JsonType,
    parse_nested_object,
    extract_tokens,
    parse_json_object,
)

FieldSchema = dict[str, JsonType | dict[str, JsonType]]


def parse_json_records(df: DataFrame, json_col: str, schema: FieldSchema) -> DataFrame:
    """Add ``valid`` and one column per field, flattening nested fields to ``<object>_<field>``.

    A record is valid if it is exactly one JSON object in which every ``schema`` field is missing,
    null or of the declared type. Extra fields are ignored. Invalid records get null in every field.
    """
    tokenized = with_pushdown_barrier(
        df, "_tokens", extract_tokens(parse_json_object(json_col), list(schema))
    )
    checks = ["_tokens IS NOT NULL"]
    columns: dict[str, tuple[JsonType, str]] = {}
    for index, (name, field_type) in enumerate(schema.items()):
        token = f"_tokens[{index}]"
        if isinstance(field_type, JsonType):
            columns[name] = field_type, token
            continue
        tokenized = with_pushdown_barrier(
            tokenized,
            f"_{name}",
            extract_tokens(parse_nested_object(token), list(field_type)),
        )
        checks.append(f"({token} IS NULL OR _{name} IS NOT NULL)")
        for nested_index, (nested_name, nested_type) in enumerate(field_type.items()):
            columns[f"{name}_{nested_name}"] = nested_type, f"_{name}[{nested_index}]"

    # Convert fields of the same type together to keep the query plan small for wide records.
    conversions, values = [], {}
    for type_index, field_type in enumerate(
        dict.fromkeys(field_type for field_type, _ in columns.values())
    ):
        names = [name for name in columns if columns[name][0] == field_type]
        tokens = f"array({', '.join(columns[name][1] for name in names)})"
        converted = f"_values.col{type_index + 1}"
        conversions.append(
            f"transform({tokens}, token -> {field_type.convert('token')})"
        )
        checks.append(
            f"size(array_compact({tokens})) = size(array_compact({converted}))"
        )
        for index, name in enumerate(names):
            values[name] = f"coalesce({converted}[{index}], {field_type.default})"
    typed = with_pushdown_barrier(
        tokenized, "_values", f"struct({', '.join(conversions)})"
    )
    return with_pushdown_barrier(typed, "valid", " AND ".join(checks)).selectExpr(
        *df.columns,
        "valid",
        *(f"if(valid, {values[name]}, NULL) AS `{name}`" for name in columns),
    )
