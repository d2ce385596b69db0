"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, shard string, row int"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ré") for b in ("ta", "so", "ri", "dun", "vek")]


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(words))


def corpus(seed: int = 3) -> list[tuple]:
    """Plain, copied, nearly copied, overlapping, periodic, empty and null texts, with repeated rows and ids."""
    draw = random.Random(seed)
    texts = [sentence(draw, draw.randint(1, 300)) for _ in range(30)]
    passage = sentence(draw, 90)
    near = texts[0].split()
    near[len(near) // 2] = "changed"
    texts += [texts[0], texts[1], " ".join(near), passage, f"{sentence(draw, 40)}\n{passage}\t{sentence(draw, 7)}",
              passage + " " + passage, "ab " * 400, "x" * 1500, "", None, None, "  \n\t ", "one", "ça va"]
    rows = [(i, text, draw.choice(["web", "books", None]), "own", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[3], (5, "another text under a known id", "web", None, None), (None, passage, None, None, 1)]
