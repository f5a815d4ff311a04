"""Secrets that no fixed pattern names.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import string

from starmart.llm import secrets

WORDS = "the river of stone and window for a letter in garden by winter summer paper silver".split()


def settings(rng: random.Random, name: str, signs: str, count: int) -> list[str]:
    texts = []
    for _ in range(count):
        value = "".join(rng.choices(signs, k=40))
        texts.append(f"{' '.join(rng.choices(WORDS, k=20))}\n{name} = \"{value}\"\n{' '.join(rng.choices(WORDS, k=20))}")
    return texts


def test_settings_of_other_names_are_found(spark):
    rng = random.Random(6)
    known = settings(rng, "token", "0123456789abcdef", 120)
    other = [t for name in ("credential", "auth") for t in settings(rng, name, string.ascii_letters + string.digits, 50)]
    clean = [" ".join(rng.choices([*WORDS, "12", "3.5%", "2024-01-09", "A4", "Mr.", "x=1"], k=60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*known, *clean])), "doc_id long, text string")
    field = secrets.learn_secrets(docs)

    def found(texts: list[str]) -> int:
        """Texts in which the field finds just the value."""
        return sum([text[a:b] for a, b, _ in secrets.learned_spans(text, field)] == [text.split('"')[1]]
                   for text in texts)

    assert found(known) >= 114 and found(other) >= 80
    assert not any(secrets.learned_spans(text, field) for text in clean)
    spans = {r.doc_id: {s.kind for s in r.spans} for r in secrets.secret_spans(docs).collect()}
    assert all(spans[i] == ({"assign", "hex", "learned"} if i < 120 else set()) for i in range(320))
