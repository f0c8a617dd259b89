"""Rows that the tests make up, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "r", "st", "mp", "l") for c in ("a", "er", "ing", "o", "y")]


def prose(seed: int, n_words: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    return random.Random(seed).choices(VOCABULARY, k=n_words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with an extra column whose name operators might use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")


# Made up for the tests: null, empty, blank, non-Latin and control characters, a special token, repeats.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "It's  done.\r\n\r\n  Twice   over!", "naïve Straße – 中文字符 ß 😀‍", "x\x1cy \x1f z", "é ́a",
    "<|endoftext|>a <|startoftext|> <|endoftext|", "}{!?;12²Ⅷ  b", "word " * 5000, "a" * 3000, "The end.", "The end.",
]
