"""JSON text to typed values.

Indicator objects arrive as JSON text whose values may be integers, floats,
booleans, strings, nulls, lists, objects or the non-standard tokens ``NaN``
and ``Infinity``. A value counts as a number when it is a finite JSON number
or a boolean (true is 1.0, false is 0.0); the text ``"12.5"`` does not.

Parsing goes to ``map<string, variant>`` so that the JSON type of every value
survives: a bare cast would turn the string ``"12.5"`` into 12.5.

Of a key that an object repeats, the last value counts. Spark's variants need a session setting
for that (:func:`keep_last_of_repeated_keys`); without it, objects that repeat a key can't be read.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) that count as numbers.
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN")

# Strings have no length limit of their own, and only double quotes delimit them.
JSON_OPTIONS = {
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
    "mode": "PERMISSIVE",
}


# Key of the object that is put behind a text to see whether the text ends where its value does.
END = ":end"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects inside variants repeat a key, as JSON readers commonly do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_value(text: Column | str, schema: str) -> Column:
    """The one JSON object that ``text`` consists of, as ``schema`` (a map or struct type); null if it is anything else.

    A parser stops after the first value and ignores what follows. So the text is read as the first element of an array
    whose second one holds a hash of the text: a text can close the array early, but it can't contain its own hash.
    """
    text = F.col(text) if isinstance(text, str) else text
    own = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), own.cast("string"), F.lit("}]"))
    if schema.startswith("struct<"):
        schema = f"{schema[:-1]},`{END}`:bigint>"
    values = F.from_json(wrapped, f"array<{schema}>", JSON_OPTIONS)
    end = F.get(values, F.lit(1))[END]
    end = end if schema.startswith("struct<") else F.try_variant_get(end, "$", "bigint")
    return F.when((F.size(values) == 2) & (end == own), F.get(values, F.lit(0)))


def indicator_map(text: Column | str) -> Column:
    """Parse JSON object text into ``map<string, variant>``; null unless it is an object."""
    return single_value(text, "map<string,variant>")


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as one JSON object (possibly empty)."""
    return indicator_map(text).isNotNull()


def variant_number(value: Column) -> Column:
    """A variant's value as a finite double when it is a JSON number or boolean, else null."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    numeric_kind = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(numeric_kind & finite, number)


def indicator_number(parsed: Column, name: str | Column) -> Column:
    """Numeric value of one key of a parsed indicator map; the key matches exactly."""
    key = F.lit(name) if isinstance(name, str) else name
    return variant_number(F.try_element_at(parsed, key))


def json_number(text: Column | str, name: str) -> Column:
    """Numeric value of one top-level key of JSON object text (null when missing or not a number)."""
    return indicator_number(indicator_map(text), name)
