"""Customer record schema: columns, category levels and the scoring form's validation limits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LABEL = "churn"
SPLITS = ("train", "test")

# Columns of a customer export with their types, in the order of the cleaned tables.
CUSTOMER_TYPES = {
    "customerid": "bigint",
    "age": "int",
    "gender": "string",
    "tenure": "int",
    "usage_frequency": "int",
    "support_calls": "int",
    "payment_delay": "int",
    "subscription_type": "string",
    "contract_length": "string",
    "total_spend": "double",
    "last_interaction": "int",
    "churn": "int",
}

# Deduplication key: rows that match on these columns are duplicates, regardless of customer ID.
RECORD_COLUMNS = tuple(name for name in CUSTOMER_TYPES if name != "customerid")

NUMERIC_COLUMNS = (
    "age",
    "tenure",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "total_spend",
    "last_interaction",
)

# Known levels of each categorical column. Each level is encoded as its index.
CATEGORY_LEVELS = {
    "gender": ("Male", "Female"),
    "subscription_type": ("Basic", "Standard", "Premium"),
    "contract_length": ("Monthly", "Quarterly", "Annual"),
}
CATEGORICAL_COLUMNS = tuple(CATEGORY_LEVELS)
ATTRIBUTES = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS

# One-hot encoded features, mapped to their source column and level.
INDICATORS = {
    "gender_female": ("gender", "Female"),
    "gender_male": ("gender", "Male"),
    "subscription_type_basic": ("subscription_type", "Basic"),
    "subscription_type_standard": ("subscription_type", "Standard"),
    "subscription_type_premium": ("subscription_type", "Premium"),
    "contract_length_monthly": ("contract_length", "Monthly"),
    "contract_length_quarterly": ("contract_length", "Quarterly"),
    "contract_length_annual": ("contract_length", "Annual"),
}
FEATURES = NUMERIC_COLUMNS + tuple(INDICATORS)

# Fields of a scoring request record, in the order they are sent and validated.
REQUEST_FIELDS = (
    "age",
    "tenure",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "total_spend",
    "gender_index",
    "last_interaction",
    "subscription_type_index",
    "contract_length_index",
)

# Inclusive (min, max) ranges accepted by the scoring form. None means unbounded.
FORM_LIMITS = {
    "age": (18, 90),
    "tenure": (0, 72),
    "usage_frequency": (0, 50),
    "support_calls": (0, 20),
    "payment_delay": (0, 30),
    "total_spend": (0, None),
    "last_interaction": (0, 365),
}

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
METRICS = ("accuracy", "precision_score", "recall", "f1_score")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if the DataFrame is missing any required column."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the columns: {', '.join(missing)}")
