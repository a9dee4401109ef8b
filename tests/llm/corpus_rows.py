"""Small documents for the corpus tests; all texts are made up for them."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, row string"


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé", "ß", "ñu"]
    line = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))
    return line.capitalize() + "."


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """One document per text, with further columns whose names operators also use."""
    sources = sources or [None] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), -1, 99, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def odd_texts(seed: int = 1, n: int = 40) -> list[str | None]:
    """Null, empty, blank and very long texts, exact copies, and texts without letters, among ordinary ones."""
    rng = random.Random(seed)
    own = [prose(rng, rng.randint(1, 120)) for _ in range(n)]
    return [None, "", " \n\t ", "word", "Two words", "### $$$ %%%", "a\x1cb\u00a0c\u2003d  e\r\n\x0bf", "漢字 かな 한글 текст²3", own[0], own[0], own[1] + " end", "x" * 50_000, prose(rng, 20_000), *own]
