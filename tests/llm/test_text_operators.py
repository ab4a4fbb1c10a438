"""Text operators against brute force, round trips and the libraries they stand in for.

All texts, pages and ids here are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm import (archives, byte_bpe, decontamination, main_text, near_duplicates, quality_rules, repeats,
                            sharding, token_files)
from claimscope.llm.blocks import Fingerprints
from claimscope.llm.html_blocks import blocks
from claimscope.llm.jobs import tokenizer_file
from claimscope.llm.suffix_array import suffix_array

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ту") for b in ("ra", "st", "un", "vel", "x")]
ODD_TEXTS = [None, "", " \n\t ", "a", "one two three", "a" * 5000, "é日本🙂 " * 80, "\x00 <unk> ▁ </s> <|endoftext|>", "I'll, don't!",
             # Capitals whose marks only the small letter composes with, and some that compose in both cases.
             "H\u0331amza, J\u030c. T\u0308 W\u030a Y\u030a H\u0323\u0331 A\u030a THE\u0301 End CAFÉ"]


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, copies, near copies and a passage shared by texts that differ around it."""
    base, shared = [passage(i, 120) for i in range(6)], passage(99, 45)
    near = [re.sub(r"(\S+ ){3}", "", b, count=1) for b in base] + [b.replace(" ", "  ", 3) for b in base[:3]]
    around = [f"{passage(200 + i, 20)} {shared} {passage(300 + i, 20)}" for i in range(12)]
    return ODD_TEXTS + base + base[:2] + near + around + ["ab" * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3).cache()


def test_suffix_array_sorts_suffixes():
    draw = random.Random(1)
    for _ in range(500):
        text = [draw.randrange(draw.choice((1, 2, 9))) for _ in range(draw.randrange(25))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("max_pieces", [repeats.MAX_PIECES, 2])
def test_repeated_text_matches_brute_force(docs, texts, max_pieces):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    got = {r.doc_id: bytes(r.kept_bytes) for r in repeats.remove_repeats(docs, max_pieces=max_pieces).collect()}
    for i, b in enumerate(raw):
        lost = {k for at in range(len(b) - 199) if seen[b[at:at + 200]] > 1 for k in range(at, at + 200)}
        assert got[i] == bytes(c for k, c in enumerate(b) if k not in lost), i


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_links_missed_by_stars_are_found(spark):
    """One bucket of sets with much text in common: all links between its components, and no others, come out."""
    draw, common = np.random.default_rng(5), np.arange(1, 61, dtype=np.uint64) * np.uint64(2**40 + 7)
    sets = []
    for i in range(40):
        own = draw.integers(2**63, size=draw.integers(1, 40), dtype=np.uint64)
        sets.append(np.unique(np.concatenate([common[:draw.integers(1, 61)], own])))
        for _ in range(i % 3):  # near copies, more and less alike
            sets.append(np.unique(np.concatenate([draw.permutation(sets[-1])[draw.integers(8):], own[:2] + np.uint64(1)])))
    shared = lambda a, b: len(np.intersect1d(a, b))
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if 100 * shared(a, b) >= 75 * (len(a) + len(b) - shared(a, b))}
    members = spark.createDataFrame([(i, 1) for i in range(len(sets))], "node long, bucket long")
    table = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "node long, shingles binary")
    alone = spark.createDataFrame([], "node long, component long")
    got = [(max(r), min(r)) for r in near_duplicates._missed(members, alone, table).collect()]
    assert len(want) > 20 and sorted(got) == sorted(want)
    bits = [near_duplicates.parities(s).view(np.uint64) for s in sets]
    assert all(sum(int(x).bit_count() for x in bits[i] ^ bits[j]) <= len(np.setxor1d(a, b))
               for i, a in enumerate(sets) for j, b in enumerate(sets))


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 1])
def test_leaks_match_brute_force(spark, docs, texts, broadcast_bytes):
    items = [("b", passage(0, 30).upper()), ("b", passage(0, 12)), ("a", "Two; THREE"), (None, passage(3, 15)), ("c", None), ("d", "..")]
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for name, text in items:
        w = split(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(name or "")
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r.leak for r in decontamination.find_leaks(docs, table, broadcast_bytes).collect()}
    for i, t in enumerate(texts):
        w, hit, names = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        runs = got[i]["hit_words"]
        assert {k for a, b in zip(runs[::2], runs[1::2]) for k in range(a, b)} == hit
        assert (got[i]["n_words"], got[i]["items"]) == (len(w), sorted(names))
    clean = decontamination.remove_leaks(docs, table, broadcast_bytes)
    assert clean.columns == docs.columns
    assert all(d["hit_words"] == [] for (d,) in decontamination.find_leaks(clean, table).select("leak").collect())


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in byte_bpe.encode_texts(docs, tokens).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = token_files.pack(ranks[:n])
        assert token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n).tolist() == ranks[:n].tolist()


def test_token_files_round_trip_in_order(spark, docs, texts, scratch):
    definition = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_str(definition)
    known.encode_special_tokens = True
    token_files.write_tokens(docs, f"{scratch}/ids", definition, end_id=1, block_ids=500)
    read = token_files.read_tokens(spark, f"{scratch}/ids").join(token_files.file_starts(spark, f"{scratch}/ids"), "file")
    start = 0
    for r in read.orderBy("doc_id").collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.file_start + r.start_in_file == start
        start += len(ids)


def test_quality_measures_and_rules(spark, docs, texts):
    for r in quality_rules.with_measures(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        fives = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        many = {x for x, n in collections.Counter(fives).items() if n > 1}
        covered = {k for i, x in enumerate(fives) if x in many for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    good = [passage(i, 60) for i in range(120)]
    junk = [passage(i, 60).replace(" ", " #$ ") for i in range(500, 560)]
    rows = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    held_out = F.col("doc_id") % 3 == 0
    labels = rows.where(~held_out).select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    judged = quality_rules.judge(rows, labels).where(held_out)
    assert judged.where(F.col("kept") != (F.col("doc_id") < 120)).count() == 0
    assert quality_rules.learn_rules([]) == []


def test_archives_convert_and_read_back(spark, scratch):
    pages = [(5, "x" * 150), (3, "x" * 150), (9, "x" * 150), (1, "small"), (2, "small"), (4, None), (6, "é\r\n\r\nWARC/1.1 " * 30)]
    rows = spark.createDataFrame([(i, f"http://e.example/a b/{i}", h) for i, h in pages], "key long, url string, html string")
    for version in (1, 2):
        arc = archives.arc_record(F.col("url"), F.lit("20200102030405"), F.col("html"), version)
        archives.write_warc(archives.mark_revisits(archives.convert(rows.select("key", arc.alias("arc")))), f"{scratch}/w{version}")
        read = {r.key: r for r in archives.read_warc(spark, f"{scratch}/w{version}").collect()}
        assert {k: r.refers_to for k, r in read.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
        assert all(bytes(read[i].payload) == (h or "").encode() for i, h in pages if i not in (5, 9))
        assert all(r.payload_bytes == len((dict(pages)[k] or "").encode()) for k, r in read.items())
        assert read[1].date == "2020-01-02T03:04:05Z"
    with pytest.raises(ValueError):
        list(archives.parse_arc(b"http://e.example 0.0.0.0 2020 text/html 99\nshort"))


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"))
    placed = sharding.number_slots(sharding.place(rows, sharding.ShardTree.even(24)), ["doc_id"], group_rows=50).toPandas()
    assert set(placed[placed.shard != placed.grown_shard].grown_shard) == {24}
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    assert placed.groupby("shard").size().min() > 120


def test_main_text_on_held_out_pages():
    def page(i: int) -> str:
        menu = "".join(f"<li><a href=/{k}>{w}</a>" for k, w in enumerate(passage(i, 5).split()))
        body = "".join(f"<p>{passage(i * 50 + k, 30)} &amp; <b>more.</b><br>" for k in range(4))
        return (f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul>{menu}</ul></nav>"
                f"<article>{body}</article><div class='comments'><p>{passage(i + 7, 25)}</p></div><footer>(c) {i}</footer>")
    model = main_text.train([page(i) for i in range(40)])
    pages = [page(i) for i in range(100, 130)]
    expected = ["\n".join(f"{passage(i * 50 + k, 30)} & more." for k in range(4)) for i in range(100, 130)]
    assert main_text.main_texts(model, [blocks(p) for p in pages]) == expected
    assert main_text.main_texts(model, [[], blocks("<p")]) == ["", main_text.main_texts(model, [blocks("<p")])[0]]


@pytest.mark.parametrize("body, wrapper", [
    ("<body class='has-sidebar'>", "<div>"), ("<body class='sidebar menu-open' id=header>", "<div>"),
    ("<body>", "<div class='content-sidebar-wrap'>"), ("<body>", "<div id='page' class='layout has-sidebar with_footer'>"),
    ("<body>", "<form id='page-form'>"), ("<body>", "<div class='sticky-header'>")])
def test_main_text_in_wrappers_named_after_other_parts(body, wrapper):
    def page(i: int) -> str:
        menu = "".join(f"<li><a href=/{k}>{w}</a>" for k, w in enumerate(passage(i, 5).split()))
        text = "".join(f"<p>{passage(i * 50 + k, 30)}.</p>" for k in range(4))
        return (f"<html>{body}{wrapper}<nav><ul>{menu}</ul></nav><main class='content has-sidebar'>{text}</main>"
                f"<div class='sidebar'><div class='content'><p>{passage(i + 7, 25)}</p></div></div><footer>(c) {i}</footer>")
    assert [main_text.marked(b) for b in blocks(page(1))] == [False] * 5 + [True] * 4 + [False] * 2
    model = main_text.train([page(i) for i in range(40)])
    expected = ["\n".join(f"{passage(i * 50 + k, 30)}." for k in range(4)) for i in range(100, 130)]
    assert main_text.main_texts(model, [blocks(page(i)) for i in range(100, 130)]) == expected


@pytest.mark.parametrize("icon", ["<svg-icon name='menu'></svg-icon>", "<template-card></template-card>", "<object-view/>",
                                  "<svg/>", "<svg class='a>b' viewBox=\"0 0 1 1\" />", "<SVG\n/>",
                                  "<svg><path d='M0'/>no</svg>", "<script src='a'/>no</script>", "<style>no</style>"])
def test_text_after_icons_is_kept(icon):
    page = f"<body><header>{icon}</header><article><p>The text.</p><svg width='1'><text>no</text></svg><p>More.</p></article>"
    assert [b.text for b in blocks(page)] == ["The text.", "More."]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, item_id string, quality int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.remove_leaks(none, none).count() == 0
    assert quality_rules.judge(none, none).count() == 0
    assert main_text.train([]) is not None
    token_files.write_tokens(none, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_patterned_words_have_different_fingerprints():
    """Two words of 4,096 letters that sums modulo a power of two can't tell apart."""
    pattern = [bin(i).count("1") % 2 for i in range(4096)]
    flat = np.array([97 + b for b in pattern] + [98 - b for b in pattern], np.uint8)
    a, b = Fingerprints(flat).spans(np.array([0, 4096]), np.array([4096, 8192]))
    assert a != b
    again = Fingerprints(np.concatenate([flat[:3], flat])).spans(np.array([3]), np.array([4099]))
    assert again[0] == a


def test_messy_pages_stay_small():
    """Thousands of unclosed elements share their paths, and a long table is no measure for the pages beside it."""
    deep = blocks("<div class='a'>x " * 20_000)
    assert len(deep) == 20_000 and deep[-1].path.around is deep[-2].path
    rows = blocks("<table>" + "<tr><td>a</td><td>b</td></tr>" * 5_000 + "</table>")
    model = main_text.Labeller.fresh(np.random.default_rng(0))
    tracemalloc.start()
    together = main_text.main_texts(model, [rows, deep] + [blocks("<p>hi there</p>")] * 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert together[2:] == main_text.main_texts(model, [blocks("<p>hi there</p>")]) * 60
