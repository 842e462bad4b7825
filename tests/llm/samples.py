"""Small invented tables for the corpus operators, with the odd rows they must bear."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table; extra ``columns`` get a constant, also under names operators use inside."""
    rows = [(i, t, None if i % 3 else "en", None if i % 5 == 4 else f"s{i % 5}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name, value in columns.items():
        from pyspark.sql import functions as F

        df = df.withColumn(name, F.lit(value))
    return df


def prose(seed, words, vocabulary=400):
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [
    None, "", " \t\n", "one", "one two", "ONE\u000btwo", "a  b   c", "x y z  ", "\n\nline\n\n", "café üß \U0001f600" * 3,
    prose(1, 400), prose(1, 400), prose(2, 9000), "z" * 30_000, "don't it's  'll <|endoftext|> end",
]
CLASHING = {"id": 7, "count": 1, "band": 3, "size": 9, "rank": 2, "score": 0.5, "s": "x", "sequence_id": 4, "kept": False, "words": 5, "taken": 8, "copy": 2}
