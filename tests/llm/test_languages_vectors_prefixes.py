"""Language identification, vector codes and the prefix tree against held-out texts and brute force.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from claimscope.llm import languages, prefix_tree, vector_codes

# Made-up languages: each has its own syllables and one shared one.
SYLLABLES = {"aa": ["ka", "to", "mi", "sun"], "bb": ["éle", "oux", "mi", "que"], "cc": ["шо", "ди", "mi", "на"]}


def sentence(lang: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def reader():
    draw = random.Random(4)
    return languages.train([(sentence(lang, draw, 12), lang) for lang in SYLLABLES for _ in range(80)], steps=120)


def test_held_out_languages(spark, reader):
    draw = random.Random(5)
    cases = [(sentence(lang, draw, n), lang) for lang in SYLLABLES for n in (2, 5, 300, 20_000)]
    texts = [t for t, _ in cases] + [None, "", "123 !?", cases[0][0]]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lettered string, score double")
    found = {r["doc_id"]: r for r in languages.identify(docs.repartition(3), reader).collect()}
    assert [found[i]["lang_pred"] for i in range(len(texts))] == [lang for _, lang in cases] + ["und"] * 3 + ["aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[0]["lettered"] == "x"
    assert found[0]["score"] == pytest.approx(found[len(texts) - 1]["score"], abs=1e-5)


def test_gradient_matches_differences(reader):
    rng = np.random.default_rng(0)
    small = languages.ByteReader.fresh(["a", "b", "c"], rng, units=3)
    small.weights = {k: v.astype(np.float64) for k, v in small.weights.items()}
    x, there = rng.integers(97, 100, (6, 4)).astype(np.uint8), np.ones((6, 4))
    there[4:, 1] = there[1:, 2] = 0
    label = np.array([0, 1, 2, 1])

    def loss() -> float:
        total = 0.0
        for i in range(4):
            n = int(there[:, i].sum())
            logits = np.tile(small.weights["bias"], (n, 1))
            for way in ("on", "back"):
                h, w = np.zeros(3), {k: small.weights[f"{way}_{k}"] for k in ("in", "gates", "new", "out")}
                for t in range(n) if way == "on" else reversed(range(n)):
                    given = w["in"][x[t, i]]
                    update, reset = np.split(1 / (1 + np.exp(-(given[:6] + h @ w["gates"]))), 2)
                    h = (1 - update) * np.tanh(given[6:] + reset * (h @ w["new"])) + update * h
                    logits[t] += h @ w["out"]
            total -= (logits[:, label[i]] - np.log(np.exp(logits).sum(1))).sum()
        return total / there.sum()

    grads = small.gradient(x, there, label)
    for name, at in (("on_in", (98, 4)), ("back_in", (99, 7)), ("on_gates", (1, 5)), ("back_new", (2, 0)), ("on_out", (0, 2)), ("bias", (1,))):
        kept, values = small.weights[name][at], []
        for shift in (1e-5, -1e-5):
            small.weights[name][at] = kept + shift
            values.append(loss())
        small.weights[name][at] = kept
        assert grads[name][at] == pytest.approx((values[0] - values[1]) / 2e-5, abs=2e-5), name


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert languages.sample_passages(docs) == [] and languages.train([]) is None
    assert languages.identify(docs, None).first()["lang_pred"] == "und"


def plain_codes(rows, parts=8, size=16, rounds=6):
    """Codes and errors by comparing every part with every entry."""
    usable = sorted((key, [math.floor(4096 * x) for x in v]) for key, v in rows
                    if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(usable[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for _, v in usable] for k in range(parts)]
    books = [c[:size] for c in cut]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            groups: dict[int, list] = {}
            for part in cut[k]:
                groups.setdefault(closest(part, book)[1], []).append(part)
            books[k] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = [[closest(part, books[k]) for part in cut[k]] for k in range(parts)]
    return {key: ([f[i][1] for f in found], sum(f[i][0] for f in found)) for i, (key, _) in enumerate(usable)}, books


@pytest.mark.parametrize("count", [5, 300])
def test_vector_codes_match_full_comparison(spark, scratch, count):
    draw = random.Random(count)
    centres = [[draw.gauss(0, 0.3) for _ in range(16)] for _ in range(20)]
    rows = [(i, [float(np.float32(x + draw.gauss(0, 0.05))) for x in draw.choice(centres)]) for i in range(count)]
    rows += [(1000 + i, [0.5] * 16) for i in range(count // 3)]  # copies, and ties between equal entries
    rows += [(2000, None), (2001, [None] + [0.1] * 15), (2002, [math.nan] * 16), (2003, [math.inf] * 16)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, error string").repartition(4)
    codes, books = vector_codes.encode(table, scratch)
    expected, expected_books = plain_codes(rows)
    assert {r["vec_id"]: (r["entries"], r["error"]) for r in codes.collect()} == expected
    assert [book.tolist() for book in books] == expected_books


def test_vector_codes_of_nothing(spark, scratch):
    codes, books = vector_codes.encode(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), scratch)
    assert codes.count() == 0 and books == []


def plain_tree(convs):
    """Nodes by listing every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs_here in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(c) == len(m) + 1 and c[:len(m)] == m for c in below)]
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.append((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here), len(children),
                    len(leaves), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_turns", [1, 7, 100_000])
def test_prefix_tree_matches_all_beginnings(spark, scratch, block_turns):
    draw = random.Random(8)
    said = [("user", "hello"), ("bot", "hello"), ("user", "é🙂"), ("", "")]
    convs = {i: [draw.choice(said) for _ in range(draw.randrange(5))] for i in range(60)}
    convs |= {100 + i: [said[0], said[1], said[0]] for i in range(40)} | {200: [said[0]] * 50}
    rows = [(c, t, role or None, text or None, "x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    nodes = prefix_tree.build(turns.repartition(5), scratch, ids, block_turns)
    assert sorted(map(tuple, nodes.collect()), key=repr) == plain_tree(convs)


def test_prefix_tree_of_nothing(spark, scratch):
    assert prefix_tree.build(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), scratch).count() == 0
