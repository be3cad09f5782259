"""Small tables with odd rows for the corpus operators; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, gone int"


def documents(spark, rows):
    """``documents`` from (id, text) or (id, text, source), with an extra column and names that operators use themselves."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None, 7) for r in rows]
    df = spark.createDataFrame(full, SCHEMA)
    return df.withColumnsRenamed({"gone": "score"})


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(n))
