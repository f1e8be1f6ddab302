"""The fixed code lists of the vendor, rate-code and payment-type dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstar.schemas import DIM_PAYMENT_TYPE_SCHEMA, DIM_RATECODE_SCHEMA, DIM_VENDOR_SCHEMA

# Meter vendor codes and their names.
VENDORS = {0: "Unknown", 1: "Creative Mobile Technologies", 2: "VeriFone Inc."}

# Rate codes and their descriptions.
RATECODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Unknown",
}

# Payment type codes and their descriptions; 0 and 5 both read 'Unknown'.
PAYMENT_TYPES = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Codes a raw trip must carry to be loaded.
KNOWN_VENDOR_IDS = sorted(VENDORS)
KNOWN_RATECODE_IDS = sorted(RATECODES)
KNOWN_PAYMENT_TYPES = sorted(PAYMENT_TYPES)


def code_list_sql(codes: dict[int, str], schema) -> str:
    """A SELECT over an inline VALUES list of the codes and their labels."""
    key, label = schema.fieldNames()
    rows = ", ".join(f"({int(k)}, '{v.replace(chr(39), chr(39) * 2)}')"
                     for k, v in sorted(codes.items()))
    return f"SELECT CAST(k AS INT) AS {key}, CAST(v AS STRING) AS {label} FROM VALUES {rows} AS t(k, v)"


def _literal_table(spark: SparkSession, codes: dict[int, str], schema) -> DataFrame:
    """A code list as an inline VALUES table (a local relation, no job to build it)."""
    return spark.sql(code_list_sql(codes, schema))


CODE_LISTS = {
    "dim_vendor": (VENDORS, DIM_VENDOR_SCHEMA),
    "dim_ratecode": (RATECODES, DIM_RATECODE_SCHEMA),
    "dim_payment_type": (PAYMENT_TYPES, DIM_PAYMENT_TYPE_SCHEMA),
}


def dim_vendor(spark: SparkSession) -> DataFrame:
    """The vendor dimension (3 rows) as a literal DataFrame."""
    return _literal_table(spark, VENDORS, DIM_VENDOR_SCHEMA)


def dim_ratecode(spark: SparkSession) -> DataFrame:
    """The rate-code dimension (7 rows) as a literal DataFrame."""
    return _literal_table(spark, RATECODES, DIM_RATECODE_SCHEMA)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """The payment-type dimension (7 rows) as a literal DataFrame."""
    return _literal_table(spark, PAYMENT_TYPES, DIM_PAYMENT_TYPE_SCHEMA)


def code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The three code dimensions by table name."""
    return {
        "dim_vendor": dim_vendor(spark),
        "dim_ratecode": dim_ratecode(spark),
        "dim_payment_type": dim_payment_type(spark),
    }
