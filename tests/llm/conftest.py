import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string, kept int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_rows() -> list[tuple]:
    """Invented documents: word salad in two made-up languages, copies, and odd rows."""
    draw = random.Random(5)
    north = ["talo", "metsa", "jarvi", "kivi", "lumi", "poika", "tytto", "koira", "kissa", "vesi"]
    south = ["casa", "bosque", "lago", "piedra", "nieve", "perro", "gato", "agua", "flor", "cielo"]
    rows = []
    for i in range(40):
        words = north if i % 2 else south
        text = " ".join(draw.choice(words) + str(draw.randrange(30)) * (draw.random() < 0.2) for _ in range(80))
        rows.append((i, text, "n" if i % 2 else "s", f"src{i % 3}"))
    rows.append((50, rows[3][1], "n", "src0"))  # an exact copy
    rows.append((51, rows[4][1] + " end", "s", None))  # a near copy
    rows += [(60, None, None, None), (61, "", "n", "src1"), (62, " \n\t ", "s", "src1"), (63, "12 34 !!", None, "src2"),
             (64, "Talo", "n", "src2"), (None, rows[5][1], "n", "src0"), (None, None, None, None),
             (65, "x" * 50_000, "s", "src1"), (66, "lumi kivi " * 20_000, "n", "src1"),
             (7, rows[7][1], "n", "src1"), (8, "another text under a used id", "s", "src1")]
    return [(*r, len(r[1] or ""), "clash", "clash", 3) for r in rows]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
