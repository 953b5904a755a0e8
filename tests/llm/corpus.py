"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import skew
from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build (doc_id, text) rows, plus ``extra_cols`` to test column name collisions in operators."""
    docs_df = make_df(spark, "doc_id long, text string", rows)
    return docs_df.withColumns({name: F.lit("own") for name in extra_cols})


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def track_salted_keys(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Lower the hot key thresholds and return a set that collects key columns as they're salted."""
    salted_cols = set()
    original_scatter = skew.HotKeys.scatter

    def scatter_spy(hot_keys: skew.HotKeys, df: DataFrame, name: str) -> DataFrame:
        if max(hot_keys.pieces.values(), default=1) > 1:
            salted_cols.update(hot_keys.keys)
        return original_scatter(hot_keys, df, name)

    monkeypatch.setattr(skew.HotKeys, "scatter", scatter_spy)
    for name, value in {
        "SAMPLED_SHARE": 1.0,
        "HOT_SIZE": 0.01,
        "PIECE_SIZE": 0.01,
    }.items():
        monkeypatch.setattr(skew, name, value)
    return salted_cols


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words of two to seven letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]
