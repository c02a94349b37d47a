"""Corpus operators against brute force, on small tables made here that include odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from martlake.llm import (
    boosted_rules,
    chat_format,
    credential_scan,
    language_contrast,
    line_dedup,
    packing,
    simhash_anchors,
    site_quality,
    source_mixing,
    spot_signatures,
)
from martlake.llm.components import connected_components
from martlake.llm.statistics import repeated_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, evidence string"


def corpus(n: int = 120, seed: int = 7) -> list[tuple]:
    """Invented documents: near copies, repeated rows, NULLs, empty and long texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(300))]
    texts: list[str | None] = [None, "", " \n\t", "One", "Éa éa éa", "x " * 5000]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.3:
            words = (rng.choice(texts[6:]) or "").split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(5, 200))
            for k in range(15, len(words), 15):
                words[k] += ".\n"
        texts.append(" ".join(words))
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "c", None]), None if t is None else len(t), "x", "y")
            for i, t in enumerate(texts)]
    return rows + [rows[10], rows[10], (None, texts[12], "en", "a", 1, "x", "y")]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for n in range(0, 60):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(n)]
        windows = [tuple(words[i:i + 3]) for i in range(n - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(words) == len(covered)


def test_trees_learn_and_keep_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = boosted_rules.fit_trees(x[:2000], y[:2000], falling=(0,))
    assert (((model.score(x[2000:]) > 0) == y[2000:]).mean()) > 0.97
    # noise labels: the score still never rises along the constrained feature
    noisy = boosted_rules.fit_trees(x, rng.integers(0, 2, 3000).astype(float), falling=(0,))
    line = np.tile(x[:50], (40, 1))
    line[:, 0] = np.repeat(np.linspace(0, 1, 40), 50)
    assert (np.diff(noisy.score(line).reshape(40, 50), axis=0) <= 1e-9).all()


def test_quality_rules_and_site_quality_cover_every_row(spark, documents, no_documents, rows):
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)] + [(None, 1, 0), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    for table, n in ((documents, len(rows)), (no_documents, 0)):
        model = boosted_rules.fit_quality_trees(table, labels)
        out = boosted_rules.apply_quality_rules(table, model).collect()
        assert len(out) == n and all(r["kept"] is not None for r in out)
        assert all(r["base_failed"] for r in out if r["n_words"] < 50)
        evidence = site_quality.fit_document_evidence(table, labels)
        judged = site_quality.classify_documents(table, evidence, F.col("source"), F.col("lang")).collect()
        kept = site_quality.keep_good_documents(table, evidence, F.col("source"), F.col("lang"))
        assert len(judged) == n and kept.columns == table.columns
        assert kept.count() == sum(r["kept"] for r in judged)


def test_quality_counts_match_brute_force(spark, documents, rows):
    # text made up for the test, with symbols, repeated lines and rare white space
    odd = [(900, "a#b *\n$ %\n\na#b *\n \x0b\n \x0b\n&|<> é é\r\nx\r\nx", None, None, 1, "x", "y")]
    table = documents.union(spark.createDataFrame(odd, SCHEMA))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    out = boosted_rules.apply_quality_rules(table, boosted_rules.fit_quality_trees(table, labels)).collect()
    expected = []
    for r in rows + odd:
        text = r[1] or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        expected.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))))
    assert Counter(expected) == Counter(tuple(r[:5]) for r in out)


def test_site_shares_leave_the_judged_document_out(spark):
    rng = random.Random(2)
    made = [(i, h, p, rng.gauss(level, 1.0)) for i, (h, p, level) in enumerate(
        [("big", "p", 3.0)] * 60 + [("big", None, 0.0)] * 30 + [("bad", "p", -3.0)] * 50 + [(None, "q", -3.0), ("tiny", "p", -3.0)])]
    docs = spark.createDataFrame(made, "id long, host string, path string, evidence double")
    sites = site_quality.sum_sites(docs, 0.4)
    out = site_quality.with_probability(docs, sites, F.col("host"), F.col("path"), F.col("evidence"), "share", "probability")
    good = {i: 1 / (1 + np.exp(-(e + 0.4))) for i, _, _, e in made}
    for r in out.collect():
        share, strength = 1 / (1 + np.exp(-0.4)), 1.0
        for level, k in ((0, sites.host_strength), (1, sites.path_strength), (2, None)):
            others = [good[i] for i, h, p, _ in made if i != r["id"] and (h, p)[:level] == (r["host"], r["path"])[:level]]
            share, strength = (sum(others) + strength * share) / (len(others) + strength), k
        assert r["share"] == pytest.approx(share)
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-r["evidence"]) * (1 - share) / share))
    shares = {r["host"]: r["share"] for r in out.where("path = 'p'").collect()}
    assert shares["bad"] < shares["tiny"] < shares["big"]


def test_language_contrast_prefers_target_like_texts(spark, no_documents):
    made = [(i, " ".join(random.Random(i).choices(["red", "green", "blue"] if i % 2 else ["one", "two", "six"], k=30)))
            for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    model = language_contrast.fit_contrast(docs, docs.where("doc_id < 30 and doc_id % 2 = 1").select("text"), frequent_words=10)
    scores = {r["doc_id"]: r["score"] for r in language_contrast.score_documents(docs, model).collect()}
    assert scores[99] is None
    assert max(scores[i] for i in range(31, 60, 2)) < min(scores[i] for i in range(30, 60, 2))
    assert language_contrast.score_documents(no_documents, model).count() == 0


def test_rare_words_count_by_their_share_of_the_class(spark):
    rng = random.Random(4)
    names = [f"name{k:02d}" for k in range(40)]  # all of one spelling class
    # equally many documents use the first and the last names; only the first are in the target
    made = [(i, " ".join(["the"] * 5 + rng.choices(names[:20] if i % 2 else names[20:], k=40))) for i in range(80)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    target = docs.where("doc_id < 60 and doc_id % 2 = 1").select("text")
    model = language_contrast.fit_contrast(docs, target, frequent_words=1)
    table = model.words.collect()
    assert sorted(bytes(r["word"]).decode() for r in table) == names
    for side in ("target_word", "background_word"):
        assert sum(np.exp(-r[side]) for r in table) == pytest.approx(1)
    counts = collections.Counter(w for _, text in made for w in text.split()[5:])
    for r in table:
        assert np.exp(-r["background_word"]) == pytest.approx(counts[bytes(r["word"]).decode()] / 3200)
    scores = {r["doc_id"]: r["score"] for r in language_contrast.score_documents(docs, model).collect()}
    assert max(scores[i] for i in range(61, 80, 2)) < min(scores[i] for i in range(60, 80, 2))
    # words looked up by a join score like those that the tasks know
    for listed in (0, 15):
        joined = language_contrast.fit_contrast(docs, target, frequent_words=1, listed_words=listed)
        assert len(joined.classes.codes) <= 1 + listed
        again = {r["doc_id"]: r["score"] for r in language_contrast.score_documents(docs, joined).collect()}
        assert again == pytest.approx(scores)


def brute_simhash(text: str) -> int:
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(items, linked) -> dict:
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(items, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in items}


def test_simhash_groups_match_brute_force(documents, no_documents, rows):
    prints = {r[1]: brute_simhash(r[1] or "") for r in rows}
    groups = brute_groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    first: dict = {}
    for r in rows:
        if r[0] is not None:
            root = groups[prints[r[1]]]
            first[root] = min(first.get(root, r[0]), r[0])
    expected = sorted((str(r[0]), f"{prints[r[1]]:016x}", first[groups[prints[r[1]]]]) for r in rows)
    out = simhash_anchors.near_duplicate_groups(documents).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in out) == expected
    kept = simhash_anchors.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(first.values())
    assert simhash_anchors.near_duplicate_groups(no_documents).count() == 0


def test_anchor_links_find_every_close_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash_anchors, "CELL_HOMES", 8)  # so that crowded anchors are split
    rng = random.Random(5)
    prints = {rng.getrandbits(63) for _ in range(60)}
    for p in list(prints)[:25]:
        for _ in range(rng.randint(1, 20)):
            for b in rng.sample(range(63), rng.randint(1, 5)):
                p ^= 1 << b
            prints.add(p)
    links = simhash_anchors.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = brute_groups(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == expected


def test_mix_meets_targets_and_reruns_agree(documents, no_documents, rows):
    out = source_mixing.mix_sources(documents).collect()
    again = source_mixing.mix_sources(documents.repartition(5)).collect()
    assert sorted(map(repr, out)) == sorted(map(repr, again))
    assert len(out) == len(rows)
    size = sum(r["size"] for r in out)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in out}
    assert sum(t for t, _ in targets.values()) == pytest.approx(min(1.5 * size, 2 * size))
    for source, (target, words) in targets.items():
        assert target <= 2 * words + 1e-6
        own = [r for r in out if r["source"] == source]
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
        # off by less than the largest document
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    mixed = source_mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(WORDS.findall(r["text"] or "")) for r in mixed.collect()) == sum(r["taken"] for r in out)
    assert source_mixing.mix_sources(no_documents).count() == 0


def test_targets_are_dealt_by_weight_until_sources_are_full(spark):
    sizes = {"a": 100, "b": 1000, "c": 30, "d": 500, None: 5}
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    plan = source_mixing.mix_plan(rows, source_mixing.cycled_weights(rows)).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    targets: dict = {}
    while True:  # fill up sources one after the other
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        level = left / sum(w for s, w in weights.items() if s not in targets)
        over = [s for s, w in weights.items() if s not in targets and level * w > 2 * sizes[s]]
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
    targets |= {s: level * w for s, w in weights.items() if s not in targets}
    assert {r["_source"]: r["target"] for r in plan} == pytest.approx(targets)


def test_formatted_chats_read_back(spark):
    # chat turns made up for the test, full of control strings
    nasty = ["<|turn|>user<|text|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<", "|x|>", "", None, "a\n<\\\\|next|>b", "é[\\INST]"]
    turns = [(1, i, ["user", "assistant", "assistant", None][i % 4], t) for i, t in enumerate(nasty * 2)]
    turns += [(2, 0, "assistant", "hi"), (2, 0, "assistant", "hi"), (None, None, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    for r in formatted.collect():
        assert r["formatted"].count("<|turn|>") == r["formatted"].count("<|end|>") and "[INST]" not in r["formatted"]
    for r in chat_format.format_digest(formatted).collect():
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == r["conv_id"]))
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{t}\n" for _, a, t in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_linked_credentials_need_their_complement():
    # credentials made up for the test
    token, user = "Zx9" + "aB3dE6gH" * 4, "client_id = shop-4711"
    kinds = lambda text: [str(s).split(":")[0] for s in credential_scan.linked_spans(text, credential_scan.plain_spans(text))]
    assert kinds(f"key {token} here") == [] and kinds(f"{user} alone") == []
    assert kinds(f"{user}\n{token}\nhttps://api.example.com/v1") == ["identifier", "secret", "endpoint"]
    assert kinds(f"{user}\nAuthorization: Bearer {token * 9}\nhttps://api.example.com/v1") == ["identifier", "secret", "endpoint"]
    assert kinds(f"{user} <img src='data:image/png;base64,{token * 9}'>") == []
    assert kinds(f"{user}\n\n{token}") == []
    assert kinds(f"{user} {'word ' * 100} {token}") == []
    text = 'é password = "hunter22" AKIA' + "Q" * 16 + " " + "0f" * 12 + ' token=abc'
    assert [str(s) for s in credential_scan.plain_spans(text)] == ["assign:2:22", "access:24:44", "hex:45:69"]


def test_credential_table_counts_and_digests_spans(spark, no_documents):
    # credentials made up for the test
    made = [(1, 'é password = "hunter22" AKIA' + "Q" * 16 + " " + "0f" * 12), (2, None), (3, ""), (3, ""),
            (4, "client_id = shop-4711\n" + "Zx9" + "aB3dE6gH" * 4)]
    out = credential_scan.scan_credentials(spark.createDataFrame(made, "doc_id long, text string")).collect()
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    base = "assign:2:22,access:24:44,hex:45:69"
    assert sorted(map(tuple, out)) == [
        (1, 1, 1, 1, digest(base), base), (2, 0, 0, 0, digest(""), ""), (3, 0, 0, 0, digest(""), ""), (3, 0, 0, 0, digest(""), ""),
        (4, 0, 0, 0, digest(""), "identifier:0:21,secret:22:57")]
    assert credential_scan.scan_credentials(no_documents).count() == 0


def test_compared_versions_have_the_likeness_of_their_spots(spark):
    text = "the river rose over its banks and the bridge fell in the night"
    made = [(1, text, text, None), (2, text, text.replace("bridge", "tower"), text), (3, None, "", "the end")]
    table = spark.createDataFrame(made, "doc_id long, text string, edited_text string, next_text string")
    one, two, three = spot_signatures.compare_versions(table).orderBy("doc_id").collect()
    assert one["fingerprint"] == one["edited_fingerprint"] == two["fingerprint"] != two["edited_fingerprint"]
    # "river rose", "bridge fell" and "night" follow common words, and one of them differs
    assert (one["near_edited"], one["near_next"], two["near_edited"], two["near_next"]) == (1, 0, 0.5, 1)
    assert (three["n_chars"], three["fingerprint"], three["near_edited"], three["near_next"]) == (0, "", 1, 0)
    assert two["edited_sha256"] == hashlib.sha256(made[1][2].encode()).hexdigest()
    assert spot_signatures.compare_versions(table.limit(0)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, documents, tmp_path):
    # labels made up for the test: documents of more than 20 characters are good
    labels = documents.where("doc_id is not null").selectExpr("doc_id", "int(n_chars > 20) as quality", "0 as toxic")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and {r["doc_id"] for r in out} <= {r["doc_id"] for r in documents.select("doc_id").collect()}
    used = Counter()
    for r in out:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 2048
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns


def test_spot_groups_join_near_copies_only(spark, documents, no_documents, rows):
    out = {r["doc_id"]: r for r in documents.select("doc_id", spot_signatures.spots(F.col("text")).alias("s")).collect()}
    sets = {d: frozenset(r["s"]) for d, r in out.items() if d is not None}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    groups = brute_groups(sorted(sets), lambda a, b: alike(sets[a], sets[b]))
    found = {r["doc_id"]: r["component_id"] for r in spot_signatures.near_copies(documents).collect()}
    assert {d: found[d] for d in sets} == groups
    assert spot_signatures.near_copies(no_documents).count() == 0


def test_common_spots_are_looked_up_last(spark):
    sets = spark.createDataFrame([(1, [1, 5, 9]), (2, [1, 5]), (3, [1]), (4, [])], "id long, spots array<int>")
    ranked = {r["id"]: r["ranked"] for r in spot_signatures.rarest_first(sets).collect()}
    assert ranked == {1: [9, 5, 1], 2: [5, 1], 3: [1]}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcd é", k=rng.randint(18, 26))) for _ in range(25)]
    for line in list(lines):
        for _ in range(3):
            edited = list(line)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(edited))
                edited[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
            lines.append("".join(edited))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 4] + ["", "short", f"short{i}", " \t"]) for i in range(0, len(lines), 4)] + ["", None, lines[0]]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, dropped string")
    stays: dict[str, bool] = {}
    expected = []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
            elif line not in stays:
                near = (s for s, k in stays.items() if k and min(len(s), len(line)) >= 12 and abs(len(s) - len(line)) <= 2)
                stays[line] = not any(edit_distance(s, line) <= 2 for s in near)
                kept += [line] * stays[line]
        expected.append(None if text is None else "\n".join(kept))
    out = line_dedup.drop_repeated_lines(docs, min_chars=12)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == expected
    counts = {r["doc_id"]: r["n_dropped"] for r in line_dedup.dropped_line_counts(docs, min_chars=12).collect()}
    assert sum(counts.values()) > 20 and counts[len(texts) - 1] == 1


def test_short_lines_repeat_and_differ_by_edits(spark):
    docs = spark.createDataFrame([(1, "Menu\nAll rights reserved.\n\nOne"), (2, "Menu\nAll right reserved\n\nTwo")],
                                 "doc_id long, text string")
    texts = [r["text"] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert texts == ["Menu\nAll rights reserved.\n\nOne", "\nTwo"]


def test_chains_of_edits_keep_a_line_near_every_dropped_one(spark):
    lines = ["a very long line", "a very long linexx", "a very long linexxyy", "a very long linexxyyzz", "a very long linexxyyzzxx"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    left = [r["text"] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert left == [lines[0], "", lines[2], "", lines[4]]


def test_lines_with_different_numbers_never_meet(spark):
    import datetime

    lines = ["Chapter One, page 1", "Chapter One, page 2", "Chapter One page 2.", "Invoice 12 34 paid", "Invoice 1 234 paid"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    assert [r["n_dropped"] for r in line_dedup.dropped_line_counts(docs).orderBy("doc_id").collect()] == [0, 0, 1, 0, 0]
    start = datetime.datetime(2025, 1, 1)
    stamps = spark.createDataFrame(
        [("\n".join(str(start + datetime.timedelta(minutes=i)) for i in range(1000)),)], "text string").selectExpr("1 as doc_id", "text")
    distinct = line_dedup.distinct_lines(stamps, 2, 9)
    assert distinct.count() == 1000 and line_dedup.similar_lines(distinct, 2).count() == 0


def test_copied_documents_leave_no_scrap(spark):
    page = "Menu\n\nThe river rose over its banks in the night and took the old bridge.\nRead more\n"
    docs = spark.createDataFrame([(1, page), (2, page), (3, None), (4, "Menu\nAnother story")], "doc_id long, text string")
    left = corpus_pipeline.dedup_lines(spark, docs, "")
    assert sorted(map(tuple, left.collect())) == [(1, page), (3, None), (4, "Another story")]


def test_packing_covers_all_tokens_without_gaps(documents, no_documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.Tokenizer.from_file(path)
    sizes = [len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows]
    out = packing.pack_documents(documents, path, capacity=512).collect()
    assert sum(r["length"] for r in out) == sum(sizes)
    pieces = []
    for r in rows:
        ids = [*whole.encode(r[1] or "", add_special_tokens=False).ids, 0]
        pieces += [(r[0], i, 512 * i, len(p), zlib.crc32(np.array(p, "<u4").tobytes()))
                   for i, p in enumerate(ids[k:k + 512] for k in range(0, len(ids), 512))]
    assert Counter(pieces) == Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in out)
    by_sequence: dict = {}
    for r in out:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    rooms: list[int] = []  # plain best fit, the longest first
    for n in sorted((r["length"] for r in out), reverse=True):
        room = min((x for x in rooms if x >= n), default=None)
        if room is None:
            rooms.append(512 - n)
        else:
            rooms[rooms.index(room)] -= n
    assert len(by_sequence) <= len(rooms)
    assert packing.pack_documents(no_documents, path).count() == 0


def test_word_table_gives_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = packing.WordIds(path)
    text = "It's Fine. THE end., <|endoftext|> <|ENDOFTEXT|> Éa. b é x!. 12. ΣΑΣ. a,b, ... ÉÇA×2÷ x\0y isn't.. ﬁ-1"
    words = text.encode().split()
    table.learn(set(words))
    ids = np.frombuffer(b"".join(map(table.__getitem__, words)), "<u4").tolist()
    assert ids == table.tokenizer.encode(text, add_special_tokens=False).ids


def test_islands_never_do_worse_than_best_fit():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(200, 1500, 400))[::-1].copy()
    start = packing._packed(lengths, np.arange(400), 2048)
    best = packing.evolve(lengths, [], 2048, seed=1, children=40)
    assert best.max() <= start.max() and np.bincount(best, lengths).max() <= 2048
