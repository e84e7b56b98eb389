"""People records: JSON Lines bodies with a name and an age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every number that stands as the value of a key "age".
AGE_NUMBER = r'"age"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def json_scan(records: DataFrame) -> DataFrame:
    """One row per distinct record with its fields.

    ``age`` is set only when the JSON value is an integer; ``age_raw`` is the
    value's text as written, without quotes; ``is_corrupt`` marks empty bodies and
    bodies that are not one JSON object, whose fields are then null.
    """
    distinct = records.dropDuplicates(["record_id"])
    # A parser stops after the first value.  As the only item of a list, a body
    # with more text after its object is no valid JSON or has a second item.
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = distinct.select("record_id", "body", doc.alias("doc"))
    v = F.col("doc")
    item = lambda path: F.try_variant_get(v, path, "variant")
    ok = F.schema_of_variant(item("$[0]")).startswith("OBJECT") & item("$[1]").isNull()
    age_type = F.schema_of_variant(item("$[0].age"))
    name_type = F.schema_of_variant(item("$[0].name"))
    # Parsed numbers lose their spelling, so the number is looked up in the body.
    value = F.get_json_object(F.col("body"), "$.age")
    written = F.filter(F.regexp_extract_all("body", F.lit(AGE_NUMBER), F.lit(1)),
                       lambda text: text.try_cast("double") == value.try_cast("double"))
    is_number = ~age_type.isin("STRING", "BOOLEAN", "VOID") & ~age_type.startswith("OBJECT") & ~age_type.startswith("ARRAY")
    return parsed.select(
        "record_id",
        F.when(ok & (name_type == "STRING"), F.try_variant_get(v, "$[0].name", "string")).alias("name"),
        F.when(ok & (age_type == "BIGINT"), F.try_variant_get(v, "$[0].age", "bigint")).alias("age"),
        F.when(ok, F.coalesce(F.when(is_number, F.get(written, 0)), value)).alias("age_raw"),
        (~F.coalesce(ok, F.lit(False))).alias("is_corrupt"))
