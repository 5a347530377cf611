"""Column helpers shared by the document operators. A document is a row with a ``doc_id`` and a ``text``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

KEY_TYPE = "struct<place long, text_hash long>"

_MAX_DOC_ID = 2**63 - 1

# Oversample by this many rows so that a small sample does not come out empty.
_OVERSAMPLE_ROWS = 50


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the id (nulls last), then a hash of the text.

    The key is never null, and only rows with the same id and the same text share it.
    """
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return F.struct(sort_id.alias("place"), xxhash64("text").alias("text_hash"))


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def pack_columns(name: str) -> Column:
    """Pack all columns into one struct so that they pass through an operator regardless of their names."""
    return F.struct("*").alias(name)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once and add the named fields as columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def bounded_sample(
    df: DataFrame,
    row_count: int,
    max_rows: int,
    keys: Sequence[str],
    *columns: Column | str,
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``row_count`` input rows by a hash of ``keys`` and select ``columns``.

    Rows are filtered before the columns are evaluated and before any shuffle.
    """
    if row_count <= max_rows:
        return df.select(*columns)
    score = pmod(xxhash64(lit("sample"), *keys), lit(2**52)) / 2**52
    score_col = temp_column_name()
    sampled = df.where(score < (max_rows + _OVERSAMPLE_ROWS) / row_count).select(
        *columns, score.alias(score_col)
    )
    return sampled.orderBy(score_col).limit(max_rows).drop(score_col)
