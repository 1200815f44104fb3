"""Which texts the language model rejects."""

from __future__ import annotations

import random

import pyarrow as pa

from sightline.llm import language

# Invented languages: the syllables of their words.
SYLLABLES = {
    "one": "ba be lo ra ti mon sel", "two": "ka ke lo ru ti gor sen", "three": "za xe lu ra ty mok sul", "four": "ba ke lu ro ti gor sul",
}


def texts(name: str, seed: int, size: int) -> list[str]:
    rng, parts = random.Random(seed), SYLLABLES[name].split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(size)) for _ in range(100)]


def test_known_texts_stay_and_unknown_languages_go():
    known = ["one", "two", "three"]
    model = language.fit(pa.array([t for x in known for t in texts(x, 1, 120) + texts(x, 2, 30)]), [x for x in known for _ in range(200)])
    for size in (30, 120):
        for name in known:
            found = list(model.score(pa.array(texts(name, 3, size))))
            assert sum(x[2] for x in found) <= 10 and {x[0] for x in found} == {name}
        assert sum(x[2] for x in model.score(pa.array(texts("four", 4, size)))) >= 90
