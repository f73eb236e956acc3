"""JSON bodies held as text columns: arrays of records and arrays of values.

Bodies are parsed into Spark's VARIANT type, which tells an object from an
array, a string, a number or a JSON null, and decodes ``\\u`` escapes. Each
body is parsed on its own, so one malformed body never spoils its neighbours
(unlike a multi-line JSON file scan, where one bad record marks the whole
file as corrupt). Everything stays JVM-side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text) -> Column:
    """VARIANT of a JSON text, null when the text is null or not valid JSON as a whole.
    The parser stops after the first value. What follows it shows once the text is put
    into an array and into an object: no rest can be valid in both. A text that starts an
    array and has no closing bracket before its end can't have a rest, and is parsed once."""
    body = F.col(text) if isinstance(text, str) else text
    in_array, in_object = (F.try_parse_json(F.concat(F.lit(a), body, F.lit(b))) for a, b in (("[", "]"), ('{"":', "}")))
    whole = body.startswith("[") & (F.instr(body, "]") == F.length(body))
    return (F.when(whole, F.try_parse_json(body))
             .when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant")))


def kind(variant) -> Column:
    """JSON kind of a variant: 'ARRAY', 'OBJECT', 'STRING', 'NULL', a number
    type name, or null for a SQL null."""
    v = F.col(variant) if isinstance(variant, str) else variant
    # One expression that names the variant once: in filters, each mention parses again.
    name = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    return F.replace(name, F.lit("VOID"), F.lit("NULL"))


def elements(variant) -> Column:
    """The elements of a JSON array variant as ``array<variant>``."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, "$", "array<variant>")


def records(variant, ddl: str) -> Column:
    """The elements of a JSON array variant as structs with the fields in ``ddl``, each as
    :func:`field` gives it; null for an element that is no object. Reads all fields at once."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, "$", f"array<struct<{ddl}>>")


def field(variant, name: str, ddl_type: str) -> Column:
    """A top-level field of a JSON object variant, cast to ``ddl_type``; null
    when the key is missing, holds JSON null, or cannot be cast."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, f"$.{name}", ddl_type)

