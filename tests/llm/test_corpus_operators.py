"""Corpus operators against brute force, on small texts made up for the tests."""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lineworks.llm import (
    decontamination, digest_index, host_trust, kd_sharding, near_duplicates, quality_resampling, repeated_passages, source_mixing,
    suffix_dedup, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, shard string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random prose with exact copies, near copies, shared passages, nulls, an empty, a blank and a very long text."""
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))
    base, passage = prose(120), prose(40)
    texts = [prose(rng.randint(1, 200)) for _ in range(40)] + [None, None, "", " \t\n", "one", prose(20_000)]
    texts += [base] * 12 + [base.replace(" ", "\n")]
    for changes in (1, 1, 1, 2, 2, 3, 4, 8):
        near = base.split(" ")
        for at in rng.sample(range(len(near)), changes):
            near[at] = "changed"
        texts.append(" ".join(near))
    texts += [f"{prose(30)}\n{passage} {prose(9)}" for _ in range(6)] + ["a a a " * 60]
    sources = ["big"] * 5 + ["a", "b", None]
    return [(i, t, "en", rng.choice(sources), len(t or ""), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_token_counts_match_the_tokenizers_library(spark, docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["<|endoftext|> a<|endoftext|>", "aaaaaaaaaaaaa     x\x1c\x1d y", "it's we'LL 12345 ½ ٣", "日本語 🙂🙂", "\n\n  \n x", "  "]
    texts = [r[1] for r in rows] + odd
    expected = [len(e.ids) for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(df, file).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_digest_index_keeps_the_first_document_over_batches(spark, docs, rows, empty, out_dir):
    index = f"file://{out_dir}/index"
    by_text = collections.defaultdict(list)
    for r in rows:
        by_text[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    first = {r.doc_id: r for r in digest_index.deduplicate(docs, index, buckets=4).collect()}
    for text, ids in by_text.items():
        for i in ids:
            assert (first[i].keep_id, first[i].group_size, first[i].kept) == (min(ids), len(ids), i == min(ids))
            assert bytes(first[i].digest) == hashlib.sha256(text.encode()).digest()
    later = spark.createDataFrame([(900, rows[0][1]), (901, "new  text"), (902, "new text"), (None, "no id")], "doc_id long, text string")
    second = {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(later, index, buckets=4).collect()}
    assert second == {900: (0, False), 901: (901, True), 902: (901, False), None: (None, True)}
    assert digest_index.deduplicate(empty, index, buckets=4).count() == 0
    with pytest.raises(ValueError):
        digest_index.deduplicate(later, index, buckets=8)


def test_mix_meets_targets(docs, rows, empty):
    mix = source_mixing.mix_sources(docs.filter("length(text) < 5000"))
    got = mix.collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix.repartition(5).collect()), key=str)
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    for source, words_wanted in target.items():
        assert abs(taken[source] - words_wanted) <= largest[source]
    assert source_mixing.mix_sources(empty).count() == 0
    assert source_mixing.take_mixture(docs).columns == docs.columns


def _linked(rows, percent):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        w = [x.translate(lower) for x in words(text)]
        sets[i] = {tuple(w[a : a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return sets, label


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicates_match_all_pairs(monkeypatch, docs, rows, empty, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)
    sets, label = _linked(rows, 85)
    for r in near_duplicates.near_duplicate_groups(docs, 85).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(docs, rows, empty):
    some = docs.filter("length(text) < 5000 OR text IS NULL")
    got = kd_sharding.shard_documents(some, n_shards=5).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == some.count() and set(size) == set(range(5))
    assert max(size.values()) - min(size.values()) <= 3 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_sharding.shard_documents(empty, n_shards=4).count() == 0
    twice = kd_sharding.with_shards(docs.unionAll(docs), n_shards=3)
    assert twice.count() == 2 * len(rows) and set(twice.columns) == set(docs.columns)


def test_repeated_passages_match_brute_force(docs, rows, empty):
    width = 12
    seen = collections.Counter()
    for _, text, *_ in rows:
        w = words(text)
        seen.update(tuple(w[a : a + width]) for a in range(len(w) - width + 1))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, width).collect()}
    for i, text, *_ in rows:
        w = words(text)
        gone = {a + k for a in range(len(w) - width + 1) if seen[tuple(w[a : a + width])] > 1 for k in range(width)}
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), kept)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_added_sketches_never_count_too_low():
    rng = np.random.default_rng(3)
    tasks = [rng.integers(0, 3000, 900).astype(np.uint64) for _ in range(6)]
    parts = []
    for keys in tasks:
        sketch = repeated_passages.Sketch(4096)
        sketch.add(keys % np.uint64(2), keys)
        parts.append(sketch.take())
        assert sketch.take() == {}
    every = np.concatenate(tasks)
    for s in range(2):
        keys, n = np.unique(every[every % np.uint64(2) == s], return_counts=True)
        again = repeated_passages._count_min(4096)(keys, None, [p[s] for p in parts])
        assert again[n > 1].all() and again[n == 1].mean() < 0.1


@pytest.mark.parametrize("length", [50, 33])
def test_repeated_strings_match_brute_force(docs, rows, empty, length):
    first = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for a in range(len(data) - length + 1):
            first.setdefault(data[a : a + length], i)
    got = {r.doc_id: r for r in suffix_dedup.remove_earlier_strings(docs, length).collect()}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - length + 1):
            if first[data[a : a + length]] < i:
                gone[a : a + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), gone.sum(), spans, kept)
    assert suffix_dedup.remove_earlier_strings(empty).count() == 0


def test_copies_of_a_text_are_not_gathered_in_one_task(monkeypatch, spark):
    find_repeats = suffix_dedup._find_repeats

    def few_passages(length):
        find = find_repeats(length)

        def checked(batches):
            batches = list(batches)
            assert sum(b.num_rows for b in batches) <= 10
            return find(iter(batches))

        return checked

    monkeypatch.setattr(suffix_dedup, "_find_repeats", few_passages)
    text, short = " ".join(f"copied{i}" for i in range(30)), "too short to count"
    made = [(i, text) for i in range(5, 400)] + [(5, text), (None, text), (None, text), (3, "x" + text[:80]), (500, short), (501, short)]
    got = suffix_dedup.remove_earlier_strings(spark.createDataFrame(made, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 999, r.n_spans, bytes(r.kept).decode()) for r in got)
    first = [(3, 0, "x" + text[:80]), (5, 1, text[80:]), (5, 1, text[80:])]
    assert kept == first + [(i, 1, "") for i in range(6, 400)] + [(500, 0, short), (501, 0, short), (999, 1, ""), (999, 1, "")]


def test_merged_transforms_find_strings_across_shards(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SHARD_BYTES", 300)
    rng = random.Random(1)
    shared = bytes(rng.choices(b"ab", k=200))
    texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 300))) + shared[rng.randint(0, 99) :] for _ in range(12)]
    holder, first = suffix_dedup.first_holders(texts, np.arange(12), 40)
    for t, text in enumerate(texts):
        for a in range(len(text) - 39):
            assert holder[first[t] + a] == min(k for k, other in enumerate(texts) if text[a : a + 40] in other)


def test_holders_by_parts_equal_those_found_at_once(monkeypatch):
    rng = random.Random(2)
    seed = bytes(rng.choices(b"abcd", k=30))
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 20))) + seed + bytes(rng.choices(b"ab", k=rng.randint(20, 40))) for _ in range(900)]
    at_once, _ = suffix_dedup.first_holders(texts, np.arange(900)[::-1], 50)
    monkeypatch.setattr(suffix_dedup, "_GROUP_BYTES", 9000)
    assert np.array_equal(suffix_dedup.first_holders_by_parts(texts, np.arange(900)[::-1], 50)[0], at_once)


def test_a_page_that_many_documents_share_is_spread_over_tasks(monkeypatch, spark):
    find_repeats = suffix_dedup._find_repeats

    def small_shares(length):
        find = find_repeats(length)

        def checked(batches):
            batches = list(batches)
            size = collections.Counter()
            for b in batches:
                for group, body in zip(b["group"].to_pylist(), b["body"].to_pylist()):
                    size[group] += len(body)
            # Of a page of 4,000 bytes, a group has a block of 256 and the strings that reach over its ends.
            assert max(size.values(), default=0) <= 3000 * (256 + 2 * 50)
            return find(iter(batches))

        return checked

    monkeypatch.setattr(suffix_dedup, "_find_repeats", small_shares)
    page = " ".join(f"shared{i * i}" for i in range(330))
    made = [(i, f"own beginning {i * 7919} {page} own end {i * 104729}") for i in range(3000)]
    got = suffix_dedup.remove_earlier_strings(spark.createDataFrame(made, "doc_id long, text string")).collect()
    seen = {}
    for i, text in made:
        for a in [*range(40), *range(len(text) - 90, len(text) - 49)]:
            seen.setdefault(text[a : a + 50], i)
    for r in got:
        text = made[r.doc_id][1]
        own = [a for a in range(40) if seen[text[a : a + 50]] == r.doc_id]
        tail = [a for a in range(len(text) - 90, len(text) - 49) if seen[text[a : a + 50]] == r.doc_id]
        begin, end = (max(own, default=-1) + 1, min(tail, default=len(text) - 49) + 49) if r.doc_id else (0, 0)
        assert bytes(r.kept).decode() == text[:begin] + text[end:]


def test_quality_sampling_rejects_unlabelled_bad_text(spark, empty):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    made = []
    for i in range(3000):
        text, kind = rng.choices(vocabulary, k=rng.randint(20, 80)), rng.choice(["good", "good", "good", "rude", "stuck"])
        if kind == "rude":  # a made-up insult
            text[3] = text[9] = "zzyzx"
        made.append((i, " ".join([text[0]] * 40 if kind == "stuck" else text), kind))
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != "stuck"), int(k == "rude")) for i, _, k in made[:1200]] + [(7, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_resampling.resample(docs, labels).collect()}
    unseen = made[1200:]
    right = sum((i in kept) == (k == "good") for i, _, k in unseen)
    assert right >= 0.97 * len(unseen) and 5000 in kept
    assert quality_resampling.resample(docs, labels.limit(0)).count() == docs.count()
    assert quality_resampling.resample(empty, labels).columns == empty.columns


def test_quality_sampling_keeps_unlabelled_copies_and_long_texts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=50)) for _ in range(600)]
    made = [(i, t + " zzyzx" * (i % 4 == 0)) for i, t in enumerate(texts)]  # a made-up insult
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    copied = " ".join(f"copied{i}" for i in range(60))
    docs = spark.createDataFrame(made + [(i, copied) for i in range(1000, 1100)], "doc_id long, text string")
    # Clean texts of up to 2,000,000 different words, none of them in a labelled text.
    sizes = spark.createDataFrame([(2000 + i, 10**i) for i in range(1, 7)] + [(2007, 2 * 10**6)], "doc_id long, n long")
    docs = docs.unionAll(sizes.selectExpr("doc_id", "concat_ws(' ', transform(sequence(1, n), x -> concat('w', x)))"))
    kept = {r.doc_id for r in quality_resampling.resample(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(600) if i % 4} | set(range(1000, 1100)) | set(range(2001, 2008))


def test_tiling_finds_whole_and_reordered_items(spark, docs, empty):
    rng = random.Random(5)
    item = ["".join(rng.choices("klmnoé", k=6)) for _ in range(30)]
    swapped = " ".join(item[15:]) + " and then " + " ".join(item[:15]).upper()
    texts = [" ".join(item), swapped, " ".join(item[:12]), None, "", "x " * 50 + " ".join(item) + " y" * 50]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "a b c d e f"), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: [(m.item_id, m.coverage) for m in r.matches] for r in decontamination.benchmark_matches(df, items).collect()}
    assert got == {0: [(1, 1.0)], 1: [(1, 1.0)], 2: [], 3: [], 4: [], 5: [(1, 1.0)]}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(df, items).collect()) == [2, 3, 4]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontamination.benchmark_matches(empty, items).count() == 0


def _tiles(text, item, least=5):
    """Greedy string tiling by trying every pair of places."""
    free, tiles = ([True] * len(text), [True] * len(item)), []
    while True:
        best = None
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free[0][i + n] and free[1][j + n]:
                    n += 1
                if n >= least:
                    best = min(best or (0,), (-n, i - j, i, j))
        if best is None:
            return tiles
        n, _, i, j = best
        tiles.append((i, j, -n))
        free[0][i : i - n], free[1][j : j - n] = [False] * -n, [False] * -n


def test_tiles_equal_those_of_all_pairs():
    rng = random.Random(11)
    for _ in range(150):
        kinds = rng.choice([1, 2, 3, 30])
        text, item = ([rng.randrange(kinds) for _ in range(rng.randrange(n))] for n in (40, 30))
        item = item[:9] + text[5 : rng.randrange(6, 30)] + item[9:]
        hashes = [np.array(x, np.uint64) * np.uint64(0x9E3779B97F4A7C15) for x in (text, item)]
        assert decontamination.tile(*hashes) == _tiles(text, item)


def test_tiling_of_repeated_words_needs_little_memory():
    tracemalloc.start()
    found = decontamination.Benchmark([1], ["a " * 400_000 + "b"]).covered(pa.array(["a " * 500_000, "a"]), 0.8)
    assert [[m["item_id"] for m in f] for f in found] == [[1], []]
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_distrust_travels_along_a_chain_of_hosts(spark):
    link = lambda n: f'<a href="http://h{n}.org/">next</a>'
    pages = [(n, f"http://h{n}.org/", link(n + 1) if n < 40 else None) for n in range(41)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = host_trust.judge_pages(frame, [host_trust.Rule("h40.org", "/", False)]).collect()
    assert len(got) == 41 and {r.verdict for r in got} == {"block"}
    assert host_trust.judge_pages(frame.limit(0), [host_trust.Rule("h40.org", "/", False)]).count() == 0


def test_rules_decide_first_and_links_decide_the_rest(spark):
    rule = host_trust.Rule
    rules = [rule("com", "/", True), rule("bad.com", "/", False), rule("ok.bad.com", "/x/", True)]
    link = lambda *hosts: "".join(f'<a class="l" href="https://{h}/p">l</a>' for h in hosts)
    pages = [
        (1, "http://WWW.Bad.com/x?q#f", ""), (2, "https://ok.bad.com/x/1", ""), (3, "https://notbad.com/", link("fine.org")),
        (4, "http://farm.org/a", link("bad.com", "www.bad.com")), (5, "http://fine.org/?a=/b", None), (6, None, None), (7, "no scheme", ""),
        (8, "http://alone.org", link("alone.org")),
    ]
    got = host_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("www.bad.com", "/x", "bad.com/", "block"), 2: ("ok.bad.com", "/x/1", "ok.bad.com/x/", "allow"),
        3: ("notbad.com", "/", "com/", "allow"), 4: ("farm.org", "/a", None, "block"), 5: ("fine.org", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("alone.org", "", None, "allow"),
    }


def test_pipeline_stages_take_effect(spark, docs, rows, out_dir):
    import corpus_pipeline

    item = " ".join(f"w{i}" for i in range(20))
    leak = spark.createDataFrame([(500, f"some text {item}", "en", "a", 1, "x", "y")], SCHEMA)
    docs.unionAll(leak).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    result = corpus_pipeline.run(spark, out_dir).collect()
    _, label = _linked(rows, 80)
    ids = {r.doc_id for r in result}
    assert ids and 500 not in ids and all(label[i] == i for i in ids) and all(r.shard is not None for r in result)
