"""Parse games from archive JSON.

Fields are parsed as variants and then cast to their declared types. This separates two failure
modes: malformed JSON invalidates the whole document, while a type mismatch nulls only that field.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    forall,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    lower,
    map_keys,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from gamelake.schemas import BOOLEAN, GAME, INT, LONG, STRING, schema

# A game is represented as either a struct of the declared fields or a map of all its fields.
GAME_VARIANT_SCHEMA = schema(**dict.fromkeys(GAME.names, VariantType()))
VARIANT_MAP_TYPE = MapType(STRING, VariantType())

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# The sentinel key is random so that a body cannot spoof the end of the envelope.
END_SENTINEL = uuid4().hex

# Maps each declared type to the schema_of_variant type name it accepts.
ACCEPTED_VARIANT_TYPES = {
    STRING: "STRING",
    INT: "BIGINT",
    LONG: "BIGINT",
    BOOLEAN: "BOOLEAN",
}


def file_games(files: DataFrame, members: DataType = GAME_VARIANT_SCHEMA) -> Column:
    """Parse games from each file's ``body``; null unless it is a single JSON array of objects."""
    return _parse_json_body(files, ArrayType(members), _require_all_objects)


def response_games(responses: DataFrame) -> Column:
    """Parse games from each response ``body`` of the form ``{"games": [...]}``; null if invalid.

    A missing ``games`` key is treated as an empty month, but ``"games": null`` is invalid.
    """

    def extract_games(response: Column) -> Column:
        is_games_key_missing = response.isNotNull() & ~array_contains(
            json_object_keys("body"), "games"
        )
        return when(
            response["games"].isNotNull(), _require_all_objects(response["games"])
        ).when(is_games_key_missing, array())

    return _parse_json_body(
        responses, schema(games=ArrayType(VARIANT_MAP_TYPE)), extract_games
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. Spark exposes this only as a session setting."""
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


def extract_game_fields(game: Column) -> list[Column]:
    """Extract one typed column per field in the ``GAME`` schema."""
    return [
        _typed(game[field.name], field.dataType).alias(field.name)
        for field in GAME.fields
    ]


def extract_game_field(game: Column, name: str) -> Column:
    """Extract a single game field, cast to its declared type."""
    return _typed(game[name], GAME[name].dataType)


def json_type(value: Column) -> Column:
    """Classify a variant as ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(value.isNull() | (type_name == "void"), "null")
        .otherwise("number")
    )


def _parse_json_body(
    df: DataFrame, body_type: DataType, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse ``body`` and apply ``postprocess``; null unless it is exactly one ``body_type`` value."""
    allow_duplicate_json_keys(df.sparkSession)
    # Spark stops parsing after the first value, so wrap it in an envelope to detect trailing text.
    envelope = concat(
        lit('{"parts":{"body":'), "body", lit(f',"{END_SENTINEL}":null}}}}')
    )
    envelope_schema = schema(parts=MapType(STRING, body_type), malformed=STRING)
    parsed = from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS)

    def validate_and_unwrap(result: Column) -> Column:
        has_expected_keys = map_keys(result["parts"]) == lit(["body", END_SENTINEL])
        return when(
            result["malformed"].isNull() & has_expected_keys,
            postprocess(result["parts"]["body"]),
        )

    # Bind the result to a lambda argument so repeated references do not re-parse the JSON.
    return transform(array(parsed), validate_and_unwrap)[0]


def _require_all_objects(games: Column) -> Column:
    return when(forall(games, isnotnull), games)


def _typed(value: Column, target_type: DataType) -> Column:
    actual_type = schema_of_variant(value)
    if not isinstance(target_type, StructType):
        return when(
            actual_type == ACCEPTED_VARIANT_TYPES[target_type],
            value.try_cast(target_type),
        )
    typed_fields = [
        _typed(variant_get(value, f"$.{field.name}", "variant"), field.dataType).alias(
            field.name
        )
        for field in target_type.fields
    ]
    return when(actual_type.startswith("OBJECT"), struct(*typed_fields))
