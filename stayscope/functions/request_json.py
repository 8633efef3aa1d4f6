"""The scoring service's request format: ``{"inputs": [record, ...]}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.functions.values import in_range_sql
from stayscope.schema import (
    CUSTOMER_TYPES,
    FORM_LIMITS,
    CATEGORY_LEVELS,
    REQUEST_FIELDS,
)

# Parse fields as variants to distinguish the number 35 from the string "35".
RECORD_TYPE = f"struct<{', '.join(f'{name}: variant' for name in REQUEST_FIELDS)}>"
RECORDS_TYPE = f"array<{RECORD_TYPE}>"
REQUEST_SCHEMA = f"inputs {RECORDS_TYPE}"

FIELD_LIMITS = {
    **FORM_LIMITS,
    **{
        f"{category}_index": (0, len(levels) - 1)
        for category, levels in CATEGORY_LEVELS.items()
    },
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_numeric_fields(record: Column) -> Column:
    """Cast a record's fields to double, returning null for any that is not a JSON number."""

    def to_double(field: Column) -> Column:
        is_string_or_boolean = F.schema_of_variant(field).isin("STRING", "BOOLEAN")
        return F.when(~is_string_or_boolean, field.try_cast("double"))

    return F.struct(*(to_double(record[name]).alias(name) for name in REQUEST_FIELDS))


def parse_request_records(body_col: str) -> Column:
    """Parse the numeric fields of each ``inputs`` record. Return null for a malformed body."""
    # Spark's parsers stop after the first value. Wrap the body in an array to reject trailing text.
    is_single_value = F.expr(f"json_array_length(concat('[', {body_col}, ', 0]')) = 2")
    by_schema = F.from_json(body_col, REQUEST_SCHEMA, _STRICT_JSON)["inputs"]
    # from_json rejects the whole array for one invalid element; a variant cast nulls only that one.
    by_variant = F.try_variant_get(F.try_parse_json(body_col), "$.inputs", RECORDS_TYPE)
    # Variants reject duplicate keys, so fall back to parsing each element's JSON text separately.
    raw_records = F.from_json(body_col, "inputs array<string>", _STRICT_JSON)["inputs"]
    by_text = F.transform(
        raw_records, lambda text: F.from_json(text, RECORD_TYPE, _STRICT_JSON)
    )
    return F.when(
        is_single_value,
        F.transform(
            F.coalesce(by_schema, by_variant, by_text), _extract_numeric_fields
        ),
    )


def first_invalid_field() -> Column:
    """Return the first field that is missing, out of range or not an integer where required."""
    cases = []
    for name in REQUEST_FIELDS:
        is_valid = in_range_sql(name, *FIELD_LIMITS[name])
        if CUSTOMER_TYPES.get(name) != "double":
            is_valid += f" AND {name} = rint({name})"
        cases.append(f"WHEN ({is_valid}) IS NOT TRUE THEN '{name}'")
    return F.expr(f"CASE {' '.join(cases)} END")


def build_request_body() -> Column:
    """Build a single-record JSON request body from the ``REQUEST_FIELDS`` columns."""
    return F.to_json(F.struct(F.array(F.struct(*REQUEST_FIELDS)).alias("inputs")))
