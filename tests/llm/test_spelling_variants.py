"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martlake.llm import spelling_variants


def one_edit(a, b) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_index_finds_exactly_the_words_one_edit_away():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 8))).encode("latin-1") for _ in range(400)})
    query, word = spelling_variants.PositionIndex(words).one_edit_away(words + [b"z" * 30, b""])
    found = list(zip(query.tolist(), word.tolist()))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i, a in enumerate(words + [b"z" * 30, b""]) for j, b in enumerate(words) if one_edit(a, b)}


@pytest.mark.parametrize("group_words", [8192, 20])
def test_variants_match_brute_force(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", group_words)
    rng = random.Random(2)
    base = ["".join(rng.choices("abÉé", k=rng.randint(7, 9))) for _ in range(250)]
    texts = [" ".join(base[int(rng.paretovariate(0.5)) % 250] for _ in range(60)) for _ in range(300)]
    texts += ["variant " * 2 + "variants " * 20 + "avariants " * 200, None, "", "Short words", "ABCDEFGH" * 2000, "ABCDEFGH" * 2000, "its'elsewhere1Elsewhere×ELSEWHERE"]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    out = spelling_variants.group_variants(table)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = {(w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}
    rows = list(map(tuple, out.collect()))
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[1] and r[1] != r[2] for r in rows)  # some chain is longer than one step
    assert spelling_variants.group_variants(table.limit(0)).count() == 0
