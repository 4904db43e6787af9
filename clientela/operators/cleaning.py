"""Cleaning steps: sentinels, currency text and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.currency import parse_amount
from clientela.operators.joins import join_on
from clientela.operators.quantiles import group_medians
from clientela.workspace import checkpointed


def quarantine_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals the sentinel ``value``."""
    return df.where(F.col(column) == F.lit(value))


def drop_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is not the sentinel; rows where it is null are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def sentinel_to_null(df: DataFrame, column: str, value=0) -> DataFrame:
    """Replace a placeholder value (age 0 of children's accounts) by null."""
    col = F.col(column)
    return df.withColumn(column, F.when(col == F.lit(value), F.lit(None)).otherwise(col).cast(df.schema[column].dataType))


def parse_currency_column(df: DataFrame, column: str, zero_for_missing: bool = True) -> DataFrame:
    """Replace currency text by its amount; unparseable text becomes 0 (or null)."""
    amount = parse_amount(column)
    if zero_for_missing:
        amount = F.coalesce(amount, F.lit(0.0))
    return df.withColumn(column, amount)


def impute_median(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fill nulls of each column with its exact median within the ``by`` group.

    Columns become double (an integer column filled with 1.5 would truncate).
    A column that is all null in a group stays null.  The medians table holds
    one row per group (a monthly cut) and is broadcast to the rows.
    """
    by = list(by)
    medians = checkpointed(group_medians(df, by, columns, prefix="__med_"))
    if by:
        joined = join_on(df, F.broadcast(medians), by, "left")
    else:
        joined = df.crossJoin(F.broadcast(medians))
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}")))
    return joined.drop(*[f"__med_{c}" for c in columns]).select(*df.columns)
