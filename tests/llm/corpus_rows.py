"""Small document tables with odd rows. All texts are made up for the tests."""

import random

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, source string, KEPT string, score string, n_lines string, rest string, copies string"


def words(rng, n, letters="abcdefghijklmnop"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts():
    """(id, text) rows: copies, near copies, shared lines and passages, blanks, nulls, repeats and one long text."""
    rng = random.Random(7)
    shared = words(rng, 60)
    line = "A Line That Many Documents Hold"
    base = [words(rng, 80) for _ in range(12)]
    rows = [(i + 10, t) for i, t in enumerate(base)]
    rows += [(40 + i, base[0]) for i in range(6)]
    rows += [(50 + i, f"{words(rng, 5)} {shared} {words(rng, 7)}") for i in range(5)]
    rows += [(60 + i, f"{words(rng, 9)}\n  {line.upper() if i % 2 else line}\t\nshort\n{words(rng, 9)}\n") for i in range(5)]
    rows += [(70, None), (71, ""), (72, " \t\n"), (73, "\n\n"), (74, "one"), (75, "one Two"), (76, "é" * 150), (77, "é" * 150)]
    rows += [(80, "be " * 400), (81, words(rng, 6000)), (82, base[3] + " more"), (82, "same id, other text"), (82, "same id, other text")]
    return rows + [(None, base[1]), (None, "no id at all, seen once"), (None, None), (5, base[2])]


def documents(spark, rows=None):
    """The rows as a table that also has columns named like the operators' results."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([Row(i, t, None, "x", "y", "z", "r", "c") for i, t in rows], SCHEMA)


def by_text(rows):
    """Rows in an order that nulls don't disturb."""
    return sorted(map(tuple, rows), key=lambda r: tuple(str(v) for v in r))
