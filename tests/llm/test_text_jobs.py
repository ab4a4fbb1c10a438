"""What the text jobs return for whole tables, against plain-Python computations of every value."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from claimscope.llm import byte_bpe, jobs

sha = lambda data: hashlib.sha256(data).hexdigest()
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in table(odd, "documents")}


def by_id(frame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_are_numbered_without_gaps_and_grow_only_into_the_new_one(spark, odd, texts):
    got = by_id(jobs.shard_documents(spark, odd))
    assert {i: (r["size"], r["text_crc32"]) for i, r in got.items()} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = collections.defaultdict(list)
    for r in got.values():
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_measures(spark, odd, texts):
    got = by_id(jobs.judge_quality(spark, odd))
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = collections.defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        repeated = {k + d for at in windows.values() if len(at) > 1 for k in at for d in range(5)}
        lines = collections.Counter(x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), sum(lines.values()) - len(lines), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want
        assert not (r["base_failed"] and r["kept"])


def test_benchmark_leaks(spark, odd, texts):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = collections.defaultdict(set)
    for item in table(odd, "benchmark"):
        w = split(item["text"])
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item["item_id"]))
    got = by_id(jobs.find_benchmark_leaks(spark, odd))
    for i, t in texts.items():
        w, hit, items = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        assert tuple(got[i])[1:6] == (len(w), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit))


def test_repeated_text(spark, odd, texts):
    data = {i: t.encode() for i, t in texts.items()}
    starts = collections.Counter(hash(b[k:k + 200]) for b in data.values() for k in range(len(b) - 199))
    got = by_id(jobs.remove_repeated_text(spark, odd))
    for i, b in data.items():
        kept, spans, end = bytearray(), 0, 0  # covered up to ``end``
        for k in range(len(b)):
            if k + 200 <= len(b) and starts[hash(b[k:k + 200])] > 1:
                spans += k > end or end == 0
                end = k + 200
            if k >= end:
                kept.append(b[k])
        assert tuple(got[i])[1:5] == (len(b), len(b) - len(kept), spans, sha(kept)), i


def test_near_duplicates(spark, odd, texts):
    sets, holders = {}, collections.defaultdict(set)
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
        for s in sets[i]:
            holders[s].add(i)
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j, shared in collections.Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * shared >= 75 * (len(s) + len(sets[j]) - shared):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    got = by_id(jobs.find_near_duplicates(spark, odd))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def test_archived_pages(spark, odd):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in table(odd, "pages")}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    want = {}
    for i, p in payloads.items():
        again = len(p) >= 100 and first[p] != i
        want[i] = (len(p), sha(p), "revisit" if again else "response", first[p] if again else None)
    assert {i: tuple(r)[1:] for i, r in by_id(jobs.archive_pages(spark, odd), "page_id").items()} == want


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


@needs_tokenizers
def test_token_ids_and_their_text(spark, odd, texts):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    tokens = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines())
    ranks = tokens if isinstance(tokens, dict) else {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = by_id(jobs.encode_documents(spark, odd))
    for i, t in texts.items():
        ids = library.encode_ordinary(t)
        assert tuple(got[i])[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(t.encode()))


@needs_tokenizers
def test_token_files(spark, odd, texts):
    library, start = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json")), 0
    got = by_id(jobs.write_token_files(spark, odd))
    for i in sorted(texts):
        ids = library.encode(texts[i], add_special_tokens=False).ids + [1]
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)


def test_pipeline_stages_take_effect_and_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").cache()
    good = corpus_pipeline.keep_good_text(spark, docs, odd)
    kept = {r["doc_id"] for r in jobs.judge_quality(spark, odd).where("kept").collect()}
    assert set(by_id(good)) == kept and 0 < len(kept) < docs.count()
    one = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, odd)
    assert set(by_id(one)) == set(by_id(jobs.find_near_duplicates(spark, odd).where("kept")))
    whole = by_id(docs)
    for stage, changed in ((corpus_pipeline.remove_repeated_passages, jobs.remove_repeated_text(spark, odd).where("n_removed > 0")),
                           (corpus_pipeline.remove_benchmark_passages, jobs.find_benchmark_leaks(spark, odd).where("contaminated"))):
        left = by_id(stage(spark, docs, odd))
        assert set(left) == set(whole)
        shorter = {i for i, r in left.items() if len(r["text"] or "") < len(whole[i]["text"] or "")}
        assert shorter and shorter <= set(by_id(changed))
        assert all(r["n_chars"] in (None, len(r["text"] or "")) for r in left.values())
    assert good.columns == one.columns == list(corpus_pipeline.COLUMNS)
