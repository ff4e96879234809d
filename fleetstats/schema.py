"""Declared schemas of the published results.

Published results are read back with these schemas rather than inferred
ones, so counts stay ``bigint`` and an empty model list stays empty text.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_VAULT_FAILURES = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("failure_count", T.LongType()),
    ]
)

TOP_MODELS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("failures_count", T.LongType()),
    ]
)

TOP_VAULTS = T.StructType(
    [
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("total_failures", T.LongType()),
        T.StructField("unique_models", T.StringType()),
    ]
)

POWER_ON_HOURS_SUMMARY = T.StructType(
    [
        T.StructField("failure", T.LongType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("25th_percentile", T.DoubleType()),
        T.StructField("50th_percentile", T.DoubleType()),
        T.StructField("75th_percentile", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

RESULT_SCHEMAS = {
    "daily_vault_failures": DAILY_VAULT_FAILURES,
    "daily_vault_failures_iso": DAILY_VAULT_FAILURES,
    "top_models": TOP_MODELS,
    "top_vaults": TOP_VAULTS,
    "power_on_hours_summary": POWER_ON_HOURS_SUMMARY,
}

#: The columns that identify a record of each result.
RESULT_KEYS = {
    "daily_vault_failures": ["date", "vault_id"],
    "daily_vault_failures_iso": ["date", "vault_id"],
    "top_models": ["model"],
    "top_vaults": ["vault_id"],
    "power_on_hours_summary": ["failure"],
}
