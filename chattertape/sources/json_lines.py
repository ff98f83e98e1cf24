"""Strict parsing of JSON lines.

``from_json`` is too permissive for validation: it coerces ``7`` to the string ``"7"`` and ignores
trailing content after the first value. This module parses each line once into a variant, which
preserves each value's JSON type, and never coerces a value from one JSON type to another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chattertape import schemas
from chattertape.functions.text import is_blank

# Maps the first three letters of a variant's SQL type to its JSON type. JSON null has no entry.
_JSON_TYPE_MAP = """map('STR', 'string', 'BIG', 'integer', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')"""

# The JSON types accepted for each column type. An integer must fit in 64 bits.
_ACCEPTED_JSON_TYPES = {
    schemas.STRING: "('string')",
    schemas.LONG: "('integer')",
    schemas.DOUBLE: "('integer', 'number')",
    schemas.BOOLEAN: "('boolean')",
}


def _json_type_expr(field: StructField) -> str:
    sql_type = f"schema_of_variant(_object.{field.name})"
    return f"try_element_at({_JSON_TYPE_MAP}, left({sql_type}, 3)) AS {field.name}"


def _type_check_expr(field: StructField) -> str:
    return f"kinds.{field.name} IN {_ACCEPTED_JSON_TYPES[field.dataType]}"


def _value(field: StructField) -> str:
    cast_expr = f"CAST(_object.{field.name} AS {field.dataType.simpleString()})"
    return f"if({_type_check_expr(field)}, {cast_expr}, NULL) AS {field.name}"


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``json_line`` column, keeping every row and adding these columns:

    * ``shape``: ``blank``, ``malformed`` (not exactly one JSON value), ``not_object`` or
      ``object``;
    * ``kinds``: a struct with the JSON type of each field of ``schema``, null if the field is
      null or missing;
    * each field of ``schema``, null unless its value has the expected JSON type.

    A line that is not valid UTF-8 is malformed. For duplicate keys, the last value is used.
    """
    # Spark reads this setting at execution time, so it must stay set after this call returns.
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("json_line")
    # The parser stops after the first value. To detect trailing text, wrap the line in an array
    # with its hash as a sentinel second element, which the line itself cannot forge.
    line_hash = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), line_hash.cast("string"), F.lit("]")
    )
    parsed_df = lines_df.withColumn(
        "_pair", F.try_parse_json(F.when(F.is_valid_utf8(line), wrapped))
    )

    fields_ddl = ", ".join(f"{name}: variant" for name in schema.names)
    as_object = F.try_variant_get("_pair", "$[0]", f"struct<{fields_ddl}>")
    parsed_df = parsed_df.withColumn(
        "_whole", F.try_variant_get("_pair", "$[1]", "long") == line_hash
    )
    parsed_df = parsed_df.withColumn("_object", F.when(F.col("_whole"), as_object))

    json_types = F.struct(*(F.expr(_json_type_expr(field)) for field in schema))
    shape = (
        F.when(F.col("_object").isNotNull(), "object")
        .when(F.col("_whole"), "not_object")
        .when(is_blank(line), "blank")
        .otherwise("malformed")
    )
    # Use a generator so these columns are evaluated once. A plain projection would be inlined
    # into every downstream filter, re-parsing the line for each column reference.
    generator = F.inline(
        F.array(F.struct(shape.alias("shape"), json_types.alias("kinds"), "_object"))
    )
    value_exprs = map(_value, schema)
    return (
        parsed_df.select(*lines_df.columns, generator)
        .selectExpr("*", *value_exprs)
        .drop("_object")
    )


def conforms_to(schema: StructType) -> Column:
    """Check that a parsed line is an object whose fields are null, missing or correctly typed."""
    type_checks = [f"coalesce({_type_check_expr(field)}, true)" for field in schema]
    return F.expr(" AND ".join(["shape = 'object'", *type_checks]))


def is_invalid() -> Column:
    """Check whether a parsed line is neither blank nor a valid raw table record."""
    return ~conforms_to(schemas.RAW_RECORD) & (F.col("shape") != "blank")


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank("json_line"))


def parse_records(
    lines_df: DataFrame, schema: StructType = schemas.RAW_RECORD
) -> DataFrame:
    """Parse landed lines and flag each as ``valid`` or ``invalid``; blank lines are neither.

    The flags depend only on the eight raw record fields, even if ``schema`` includes more.
    """
    flags = {"valid": conforms_to(schemas.RAW_RECORD), "invalid": is_invalid()}
    return parse_json_lines(lines_df, schema).withColumns(flags)


def parse_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``id``, which is null unless the line is an object with a string in that field."""
    return parse_json_lines(lines_df, schemas.fields(id=schemas.STRING))


def load_json(
    lines_df: DataFrame, schema: StructType = schemas.RAW_RECORD
) -> DataFrame:
    """Expand ``json_line`` into columns, dropping unknown fields. A malformed line fails the job.

    This is the fast path for lines already validated by :func:`parse_records`.
    """
    record = F.from_json("json_line", schema, {"mode": "FAILFAST"})
    return (
        lines_df.withColumn("_record", record)
        .select("*", "_record.*")
        .drop("json_line", "_record")
    )
