"""Five-word shingles as DataFrame columns, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5


def with_shingles(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds column ``name``: a 64-bit hash for each five-word shingle of column
    ``text``, in order and with repeats. Words are runs of letters and digits,
    in lower case. One to four words make one shingle; a null or wordless text
    has none. The work is done in three projections, so that the words are
    split once and not again for every shingle."""
    words, count = f"_words_of_{name}", f"_count_of_{name}"
    split = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    hashed: Column = F.transform(F.array_remove(split, ""), lambda w: F.xxhash64(w))
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col(count) - (WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(F.col(words), i, F.lit(WORDS))),
    )
    return (
        df.withColumn(words, hashed)
        .withColumn(count, F.size(words))
        .withColumn(name, F.when(F.col(count) > 0, shingles).otherwise(F.array().cast("array<long>")))
        .drop(words, count)
    )
