"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa

SYLLABLES = "ba be di fo gu ka le mi no pu ra se ti vo wu za é ñu".split()


def generate_words(seed, length):
    """Return a list of `length` random synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)]


def text(seed, length):
    return " ".join(generate_words(seed, length))


def replace_random_words(words, num_edits, seed):
    """Join `words` into a string, replacing `num_edits` of them at random."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(edited_words)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` pairs or plain texts, which use their index as id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([body for _, body in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df, *names):
    """Add columns whose names may collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))
