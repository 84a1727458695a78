"""Small tables for the training-data tests.  All texts are made up of invented words."""

import random

DOCS = "doc_id bigint, text string, lang string, mark int, lines string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Documents with ids from 1, and two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(k, t, "xx", 7, "own") for k, t in enumerate(texts, 1)], DOCS)
