"""Column expressions of the availability model.

These are the per-row formulas of the clean layer: bike-type counts parsed
from the feed's JSON text, the two rates over bikes + docks, and the state
flags. They are plain Spark SQL expressions and run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat.functions.timeutil import flag

# A station counts as critical when fewer than this share of its docks is free.
CRITICAL_FREE_SHARE = 0.2


# Only standard JSON: Spark's reader also takes single quotes and NaN unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (object, array, string, number, literal).

    The text is parsed as the first of two array elements, the second being
    its own hash. Anything after a complete value, a closing bracket
    included, keeps the hash from being read as the second of two.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object."""
    return F.coalesce(text.rlike("^[ \\t\\r\\n]*\\{"), F.lit(False)) & is_json_value(text)


def json_int_sum(elements: Column, key: str) -> Column:
    """Sum of the JSON-integer values of the top-level ``key`` over the objects of an ``array<variant>``.

    Other elements, other types of value and absent keys add 0.
    """
    def value(element: Column) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(element, f"$.{key}", "variant"))
        return F.when(kind == "BIGINT", F.try_variant_get(element, f"$.{key}", "int"))

    return F.coalesce(F.aggregate(elements, F.lit(0), lambda acc, e: acc + F.coalesce(value(e), F.lit(0))), F.lit(0))


def bike_type_elements(types_text: Column) -> Column:
    """The elements of the bike-types JSON text (NULL unless it is exactly one JSON array)."""
    return F.when(is_json_value(types_text), F.from_json(types_text, "array<variant>", STRICT_JSON))


# The feed's two usual shapes of the bike-types list, matched on the raw text
# by one pattern: [{"mechanical":M,"ebike":E}] and [{"mechanical":M},{"ebike":E}],
# with JSON whitespace between tokens and M, E JSON integers.
_WS = "[ \\t\\r\\n]*"
_INT = "(-?(?:0|[1-9][0-9]*))"
USUAL_SHAPES = (
    f'^{_WS}\\[{_WS}\\{{{_WS}"mechanical"{_WS}:{_WS}{_INT}{_WS}'
    f'(?:,|\\}}{_WS},{_WS}\\{{){_WS}"ebike"{_WS}:{_WS}{_INT}{_WS}\\}}{_WS}\\]{_WS}$'
)


def usual_shape_pair(types_text: Column) -> Column:
    """``"M,E"`` when the text has one of the two usual shapes, else the text itself.

    One regular-expression pass per row; compute it in its own column so
    both counts reuse it.
    """
    return F.regexp_replace(types_text, USUAL_SHAPES, "$1,$2")


def bike_type_counts(types_text: Column, pair: Column) -> tuple[Column, Column]:
    """Mechanical and electric bike counts from the bike-types JSON text.

    Each count sums, over the objects of the JSON array, their JSON-integer
    ``mechanical`` (or ``ebike``) values; other value types and absent keys
    add 0, and text that is not a JSON array gives 0 and 0. ``pair`` is
    :func:`usual_shape_pair` of the same text: the two usual shapes and the
    empty list are read from it, and only other texts are parsed as JSON.
    """
    t = types_text
    matched = pair != t
    out = []
    for index, key in ((0, "mechanical"), (1, "ebike")):
        fast = F.coalesce(F.split(pair, ",").getItem(index).try_cast("int"), F.lit(0))
        general = json_int_sum(bike_type_elements(t), key)
        out.append(F.when(t == "[]", F.lit(0)).when(matched, fast).otherwise(general))
    return out[0], out[1]


def rate(part: Column, total: Column) -> Column:
    """``part / total`` when ``total > 0``, else 0.0."""
    return F.when(total > 0, F.try_divide(part.cast("double"), total)).otherwise(F.lit(0.0))


def is_critical(docks: Column, total: Column) -> Column:
    """1 when the station has docks and under 20% of them are free."""
    return flag((total > 0) & (F.try_divide(docks.cast("double"), total) < CRITICAL_FREE_SHARE))


def json_flag(text: Column) -> Column:
    """A feed flag given as 0/1 or true/false (read as text) mapped to 1/0.

    Anything else, and a missing value, gives 0.
    """
    t = F.lower(F.trim(text))
    return (
        F.when(t == "true", F.lit(1))
        .when(t == "false", F.lit(0))
        .otherwise(F.coalesce(t.try_cast("int"), F.lit(0)))
    )


def json_count(text: Column) -> Column:
    """A feed count read as text, as an int; missing, NULL or non-numeric gives 0."""
    return F.coalesce(F.trim(text).try_cast("int"), F.lit(0))


def has_creditcard(methods_text: Column) -> Column:
    """1 when the rental-methods JSON list holds exactly ``CREDITCARD``, else 0."""
    methods = F.from_json(methods_text, "array<string>")
    return flag(F.coalesce(F.array_contains(methods, "CREDITCARD"), F.lit(False)))
