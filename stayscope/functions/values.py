"""Missing-value checks, categorical encoding and scoring form validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.schema import (
    CUSTOMER_TYPES,
    FEATURES,
    FORM_LIMITS,
    INDICATORS,
    CATEGORY_LEVELS,
    NUMERIC_COLUMNS,
)


def _is_finite_sql(col_name: str) -> str:
    # Spark orders NaN above infinity, so the two comparisons exclude it as well.
    return f"(`{col_name}` > double('-inf') AND `{col_name}` < double('inf'))"


def _is_known_level_sql(category: str) -> str:
    return f"{category} IN {CATEGORY_LEVELS[category]}"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN {_is_finite_sql(col_name)} THEN `{col_name}` END")


def is_finite(col_name: str) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    return F.expr(f"`{col_name}` IS NOT NULL AND {_is_finite_sql(col_name)}")


def has_numeric_attributes() -> Column:
    """Check that all numeric attributes are non-null and finite. Never returns null."""
    checks = [f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS]
    checks += [
        _is_finite_sql(name)
        for name in NUMERIC_COLUMNS
        if CUSTOMER_TYPES[name] == "double"
    ]
    return F.expr(" AND ".join(checks))


def has_known_levels() -> Column:
    """Check that every categorical column exactly matches a known level. Never returns null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {_is_known_level_sql(name)}"
            for name in CATEGORY_LEVELS
        )
    )


def is_complete() -> Column:
    """Check that the row has all the attributes required for scoring."""
    return has_numeric_attributes() & has_known_levels()


def has_label() -> Column:
    return F.expr("churn IS NOT NULL AND churn IN (0, 1)")


def encode_category(category: str, source_col: str | None = None) -> Column:
    """Encode a known level as its fixed index, and any other value as null.

    The level is read from ``source_col``, which defaults to the ``category`` column.
    """
    cases = " ".join(
        f"WHEN '{level}' THEN {code}"
        for code, level in enumerate(CATEGORY_LEVELS[category])
    )
    return F.expr(f"CASE {source_col or category} {cases} END")


def level_name(category: str) -> Column:
    """Decode the category's ``_index`` column to its level name."""
    cases = " ".join(
        f"WHEN {code} THEN '{level}'"
        for code, level in enumerate(CATEGORY_LEVELS[category])
    )
    return F.expr(f"CASE {category}_index {cases} END")


def encode_form_gender() -> Column:
    """Apply the form's binary gender encoding: 0 for 'Male', 1 for anything else."""
    return F.expr("CASE gender WHEN 'Male' THEN 0 ELSE 1 END")


def encode_attributes() -> list[Column]:
    """Return the ten attributes as doubles, with categorical columns index-encoded."""
    encoded_cols = [
        encode_category(name).cast("double").alias(name) for name in CATEGORY_LEVELS
    ]
    return [
        *(F.expr(f"double({name}) AS {name}") for name in NUMERIC_COLUMNS),
        *encoded_cols,
    ]


def feature_sql(feature: str) -> str:
    """Return the SQL expression that derives a model feature from the raw attributes."""
    if feature not in INDICATORS:
        return feature
    category, level = INDICATORS[feature]
    return f"int({category} <=> '{level}')"


def feature_columns() -> list[Column]:
    return [F.expr(f"{feature_sql(name)} AS {name}") for name in FEATURES]


def in_range_sql(col_name: str, low: float, high: float | None) -> str:
    """Return a SQL predicate checking that a value is finite and within inclusive bounds."""
    upper_check = "< double('inf')" if high is None else f"<= {high}"
    return f"{col_name} >= {low} AND {col_name} {upper_check}"


def form_refuses(attribute: str) -> Column:
    """Check whether the attribute is missing, outside the form's limits or an unknown level."""
    limits = FORM_LIMITS.get(attribute)
    is_valid = (
        in_range_sql(attribute, *limits) if limits else _is_known_level_sql(attribute)
    )
    return F.expr(f"({is_valid}) IS NOT TRUE")


def form_validation_error(attribute: str) -> Column:
    """Return the attribute's form validation error code, or null if the value is valid."""
    if attribute in CATEGORY_LEVELS:
        return F.expr(
            f"""CASE WHEN {attribute} IS NULL THEN 'missing'
                     WHEN NOT {_is_known_level_sql(attribute)} THEN 'unknown_level' END"""
        )
    low, high = FORM_LIMITS[attribute]
    too_high = "" if high is None else f"WHEN {attribute} > {high} THEN 'too_high'"
    return F.expr(
        f"""CASE WHEN {attribute} IS NULL OR NOT {_is_finite_sql(attribute)} THEN 'missing'
                 WHEN {attribute} < {low} THEN 'too_low' {too_high} END"""
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns in a single-row generator to block predicate pushdown.

    The optimizer would otherwise copy an expensive expression into every filter on its result.
    """
    return F.inline(F.array(F.struct(*columns)))


def safe_partition_value(value: Column) -> Column:
    """Convert free text to a unique partition value that is safe on any file system.

    Simple lowercase identifiers are unchanged. Other values become a readable slug plus a hash.
    """
    slug = F.right(F.regexp_replace(F.lower(value), "[^a-z0-9_]+", "_"), F.lit(60))
    is_safe = value.rlike(r"\A[a-z][a-z0-9_]{0,99}\z")
    return F.when(is_safe, value).otherwise(F.concat_ws("-", slug, F.md5(value)))
