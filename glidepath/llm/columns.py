"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return F.col(_quote_identifier(name))


def utf8_text_col(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings and invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def fingerprint(*values: Column) -> Column:
    """Return a 128-bit hash to use as a compact key for long values. Null is distinct from every other value."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(
        F.xxhash64(F.lit(0), *parts).alias("high"),
        F.xxhash64(F.lit(1), *parts).alias("low"),
    )


def qualified_columns(df: DataFrame, replacements: dict[str, Column]) -> list[Column]:
    """Return the columns of `df` with `replacements` applied, qualified to avoid ambiguous names after a join."""
    return [
        (
            replacements[name].alias(name)
            if name in replacements
            else qualified_col(df, name)
        )
        for name in df.columns
    ]


def qualified_col(df: DataFrame, name: str) -> Column:
    """Return the named column bound to `df`, so it stays unambiguous after a join."""
    return df[_quote_identifier(name)]
