"""Token alignment against a plain version that walks both token lists of each text."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from martlake.llm import token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: list[str | None], paths: list[str]) -> list[tuple]:
    table = token_alignment.WordAlignments(*paths)
    whole = Tokenizer.from_file(paths[0])
    whole.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = table.b.encode(text) if text else []
        data = (b"".join(table.a_bytes[i] for i in a), b"".join(table.b_bytes[i] for i in b))
        if not text or data != (f" {text}".encode(),) * 2:
            a, b = [], []
        ends: dict = {}
        for side, ids, size in ((0, a, table.a_size), (1, b, table.b_size)):
            for i, end in zip(ids, np.cumsum(size[ids]).tolist() if ids else []):
                ends.setdefault(end, {})[side] = i
        groups, open_group, links = [], ([], []), []
        for end in sorted(ends):
            for side, i in ends[end].items():
                open_group[side].append(str(i))
            if len(ends[end]) == 2:
                groups.append("|".join(map(",".join, open_group)))
                open_group = ([], [])
                links.append((ends[end][0], ends[end][1]))
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    return [(a, b, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g) for a, b, x, g in rows]


def test_alignment_matches_a_plain_walk(spark, paths):
    texts = [
        None, "", " ", "\n", "One word", "a  b", " x", "x ", "a\tb\n\n c\n", "It's Fine, isn't it?\nYes.", "naïve café — 12.50 €",
        "<s> <|endoftext|> </s>", "lower\u2581line", "f(x);\r\ng(y);\r h\r", "x\x1cy !\x1c z\xa0\u3000w", "日本語 テスト 🙂", "a" * 3000,
        "unbelievable " * 400, "One word", " \r", "end;\r"]
    rows = [(i, t, "z") for i, t in enumerate(texts)]
    out = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string, groups string"), *paths)
    assert out.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r)[1:] for r in out.orderBy("doc_id").collect()] == plain(texts, paths)
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_overlapping_intervals_are_paired_within_groups():
    start, end, side, group = token_alignment.coalesce(np.array([2, 3, 1, 4]), np.array([1, 4, 1, 2, 2]))
    assert group.tolist() == [0, 0, 1, 2, 0, 0, 1, 2, 2]
    i, j = token_alignment.overlaps(start[:4], end[:4], start[4:], end[4:])
    expected = [(i, j) for i in range(4) for j in range(5) if start[i] < end[4 + j] and start[4 + j] < end[i]]
    assert list(zip(i.tolist(), j.tolist())) == expected
