"""Small tables of documents for the tests, with odd rows.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PARTS = ["ba", "lo", "mi", "ré", "tu", "san", "qu", "e", "ö", "漢字", "X", "7"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(PARTS) for _ in range(rng.randint(1, 4))) for _ in range(words)) + "."


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts with exact and near copies, shared passages, nulls, empty and white-space texts, and repeated rows."""
    rng = random.Random(seed)
    shared = [sentence(rng, rng.randint(12, 40)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "\n", "x" * 5000]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.15 and len(texts) > 8:
            texts.append(rng.choice(texts[6:]))
        elif kind < 0.3 and len(texts) > 8:
            words = (rng.choice(texts[6:]) or "").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        else:
            lines = [sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 8))]
            if rng.random() < 0.5:
                lines.insert(rng.randint(0, len(lines)), rng.choice(shared))
            texts.append("\n".join(lines))
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[1], rows[1]]
