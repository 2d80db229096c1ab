"""Text operators against plain Python versions, over small rows that include nulls, empty and repeated
ones, and columns whose names clash with those the operators use."""

import collections
import functools
import glob
import hashlib
import itertools
import math
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tubeledger.llm import pieces
from tubeledger.llm.components import fewer_links
from tubeledger.llm.language import identified, learn_languages
from tubeledger.llm import language_model
from tubeledger.llm.language_model import PRIOR, head_grams, score_texts
from tubeledger.llm.line_chunks import chunks, remove_repeated_chunks
from tubeledger.llm.mixing import mix, training_order
from tubeledger.llm.repeated_spans import remove_repeated_spans
from tubeledger.llm.sharding import add_shard, assign, sized, slot_map, slot_sizes
from tubeledger.llm.shingle_join import join_by_shingles, neighbours, one_of_each_group, points
from tubeledger.operators.components import components
from tubeledger.session import table_location

SCHEMA = "doc_id long, text string, lang string, source string, n string, score string, cleaned string, _bucket int"


def _texts():
    """Made-up texts of random words: copies, near copies, a shared passage and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]

    def text(n):
        return " ".join(rng.choice(words) + rng.choice(["", "", ".", "\n"]) for _ in range(n))

    passage = text(60)
    texts = [text(rng.randint(1, 150)) for _ in range(40)]
    near = texts[7].split(" ")
    near[len(near) // 2] = "changed"
    return texts + [texts[3], texts[3].upper(), " ".join(near), text(20) + " " + passage + " " + text(9), passage,
                    None, "", "  \n\t", "one", "One", "é ü x", "a\x00b", "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "n", None, "c", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2], (None, "without an id at all", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_components_of_random_graphs(spark):
    rng = random.Random(11)
    links = [(1000 * g + rng.randrange(300), 1000 * g + rng.randrange(300)) for g in range(5) for _ in range(60 * (g + 1))]
    label = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    spread = spark.createDataFrame(links, "a long, b long").repartition(16)
    for graph in (spread, fewer_links(spread)):
        assert {r.node: r.component for r in components(graph).collect()} == label
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_neighbourhoods_hold_all_similar_sets_but_no_chance_meetings(spark):
    draw = random.Random(8)
    sets = [{5, *draw.sample(range(1000, 10**9), draw.randint(60, 120))} for _ in range(200)]
    for i, (a, b) in enumerate(itertools.pairwise(sets)):  # each shares one rare shingle with the next, and all share 5
        a.add(100 + i)
        b.add(100 + i)
    for copies in (2, 5, 40):
        base = draw.sample(range(1000, 10**9), 90)
        sets += [{*draw.sample(base, draw.randint(76, 90)), *draw.sample(range(1000, 10**9), 3)} for _ in range(copies)]
    rare = [(x, node, len(s)) for node, s in enumerate(sets) for x in sorted(s)[:len(s) // 3 + 1]]
    links = neighbours(spark.createDataFrame(rare + rare[:50], "shingle long, node long, n int"))
    found = {r.node: r.component for r in components(links).collect()}
    similar = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 7 * len(sets[i] & sets[j]) >= 3 * (len(sets[i]) + len(sets[j]))]
    assert len(similar) > 300
    assert all(found[i] == found[j] for i, j in similar)
    assert min(found) >= 200


def test_sets_that_only_share_their_rarest_shingles_are_no_neighbours(spark):
    draw = random.Random(9)
    common = draw.sample(range(1000), 25)
    sets = [sorted({*common, *draw.sample(range(1000, 10**9), 65)}) for _ in range(2)]
    sets += [sets[0][:-1], sets[1][:-2]]  # each similar to one of the first two
    hashes, bounds = np.array(sum(sets, []), np.uint64), np.cumsum([0, *map(len, sets)])
    rare = spark.createDataFrame([(x, node, len(s)) for node, s in enumerate(sets) for x in s[:len(s) // 3 + 1]], "shingle long, node long, n int")
    at = spark.createDataFrame(list(enumerate(map(bytearray, points(hashes, bounds)))), "node long, point binary")
    assert {(max(r.a, r.b), min(r.a, r.b)) for r in neighbours(rare, at).collect()} == {(2, 0), (3, 1)}


def test_shingle_groups_match_all_pairs(docs, empty):
    rows = docs.select("doc_id", "text").collect()

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = collections.defaultdict(list)
    for r, g in zip(rows, group):
        ids[g].append(r.doc_id)
    want = collections.Counter((r.doc_id, len(s), min((x for x in ids[g] if x is not None), default=None))
                               for r, s, g in zip(rows, sets, group))
    found = join_by_shingles(docs)
    assert collections.Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == want
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("text is not null and trim(text) <> ''").count() >= len(set(group)) - 4
    assert join_by_shingles(empty).count() == one_of_each_group(empty).count() == 0


def _same_spans(df):
    """Whether the words left are those that a count of all windows of 35 words leaves."""
    rows = df.select("doc_id", "text").collect()
    seen = collections.Counter(tuple(w[i:i + 35]) for r in rows for w in [_words(r.text)] for i in range(len(w) - 34))
    want = collections.Counter()
    for r in rows:
        w = _words(r.text)
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[r.doc_id, len(w), len(gone), hashlib.sha256(b" ".join(x for i, x in enumerate(w) if i not in gone)).hexdigest()] += 1
    got = remove_repeated_spans(df).select("doc_id", "cleaned.words", "cleaned.removed", F.sha2(F.col("cleaned.text").cast("binary"), 256))
    return collections.Counter(map(tuple, got.collect())) == want


def test_repeated_spans_match_every_window(docs, empty):
    assert _same_spans(docs)
    assert remove_repeated_spans(empty).count() == 0


def test_repeated_spans_where_copies_branch_off(spark):
    """Made-up passages, copied many times, cut short, with changed words, and repeated within a text."""
    rng = random.Random(9)
    passages, texts = [[f"p{i}w{rng.randrange(90)}" for _ in range(150)] for i in range(3)], []
    for _ in range(150):
        words = list(rng.choice(passages))[rng.choice([0, 0, 30]):rng.choice([60, 110, 150])]
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(4)}"
        texts.append(" ".join(words * rng.choice([1, 1, 1, 2])))
    assert _same_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_repeated_line_chunks_stay_at_their_first_place(spark, empty):
    lines = [f"line {i}" for i in range(40)]
    a, b = "\n".join(lines), "\n".join(["new first line", *lines])  # shifted by one line
    rows = [(1, a), (2, b), (3, "only one line"), (4, "only one line"), (5, None), (6, "")]
    got = {r.doc_id: r.cleaned for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == a and got[1].removed == 0
    assert got[2].removed > 25 and got[2].text.startswith("new first line")
    assert got[3].text == got[4].text == "only one line" and got[5].text is None and got[6].text == ""
    assert remove_repeated_chunks(empty).count() == 0
    assert [x for s, e in chunks(a) for x in range(s, e)] == list(range(40))


def test_every_passage_of_two_lines_stays_at_its_first_place_only(spark):
    rng = random.Random(8)
    passages = [[f"passage {i} line {j}" for j in range(2 + i % 6)] for i in range(30)]
    texts = []
    for i in range(120):  # made-up lines around each passage, others at every place
        own = [f"own {i} {j}" for j in range(9)]
        at = rng.randrange(10)
        texts.append([*own[:at], *passages[i % 30], *own[at:], rng.choice(["", "common last line"])])
    texts += [texts[4], texts[50], ["x"], ["x"]]
    first, want = {}, []
    for i, lines in enumerate(texts):
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if first.setdefault(pair, (i, k)) != (i, k):
                gone |= {k, k + 1}
        want.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.cleaned.text for r in remove_repeated_chunks(table).collect()}
    assert [got[i] for i in range(len(texts))] == want and got[120] == got[121] == ""


def test_scores_match_plain_counts_and_the_model_is_normalised(docs, empty):
    training = docs.where("doc_id % 3 > 0")

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts = collections.Counter(t for r in training.collect() for t in tokens(r.text))
    total = sum(counts.values())
    got = score_texts(docs, training).collect()
    want = {r.doc_id: tokens(r.text) for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        t = want[r.doc_id]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[x] > 0 for x in t), total)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    assert score_texts(empty, empty).count() == 0


def test_scoring_deletes_its_tables_of_grams(spark, docs):
    def kept():
        return set(glob.glob(f"{table_location(spark, 'intermediate')}/*/*gram*/*"))

    before = kept()
    assert score_texts(docs, docs).count() == docs.count()
    assert kept() == before


def test_scores_use_every_pair_and_triple_that_recurs(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(3000 * rng.random() ** 2)}" for _ in range(rng.randint(1, 60))) for _ in range(300)]  # made up
    texts += [f"{a} seldom seen {b}" for a, b in zip(texts, texts[7:] + texts[:7])]
    sentences = [[*t.split(), None] for t in texts]
    seen = collections.Counter(tuple(s[i:i + n]) for s in sentences for n in (1, 2, 3) for i in range(len(s) - n + 1))
    below = sum(map(len, sentences)) + sum(len(g) == 1 for g in seen) + 1
    arcs = collections.defaultdict(list)
    for g, n in seen.items():
        if len(g) > 1 and n > 1:
            arcs[g[:-1]].append(g[-1])

    @functools.cache
    def left(state):
        return (1 - sum(after(state, w) for w in arcs[state])) / (1 - sum(after(state[1:], w) for w in arcs[state]))

    @functools.cache
    def after(state, word):
        if not state:
            return (seen[word,] + 1) / below
        if seen[*state, word] > 1:
            return (seen[*state, word] + PRIOR * after(state[1:], word)) / (seen[state] + PRIOR)
        return (left(state) if arcs.get(state) else 1) * after(state[1:], word)

    table = spark.createDataFrame(list(enumerate([*texts, "never w1 met"])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(table, table.where(f"doc_id < {len(texts)}")).collect()}
    for i, s in enumerate([*sentences, ["never", "w1", "met", None]]):
        assert got[i] == pytest.approx(sum(math.log10(after(tuple(s[max(0, k - 2):k]), w)) for k, w in enumerate(s)), abs=1e-6)


def test_grams_are_counted_in_a_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_GRAMS", 500)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(50 * rng.random() ** 2)}" for _ in range(rng.randint(0, 40))) for _ in range(400)]  # made up
    table = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3)
    pairs = collections.Counter(p for t in [*texts, ""] for p in zip(t.split(), [*t.split(), None][1:]))
    sent = table.mapInArrow(language_model._grams(2, 5), "block long, history binary, suffix binary, n binary")
    assert sent.count() < len(pairs) / 10 and {r.block for r in sent.collect()} == set(range(5))
    got = sent.groupBy("block").applyInArrow(language_model._recurring, "history long, suffix long, n long").collect()
    assert sorted(r.n for r in got) == sorted(n for n in pairs.values() if n > 1)


def test_most_frequent_grams_are_found_without_a_sort(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_GRAMS", 1000)
    weights = spark.range(20_000).selectExpr("xxhash64(id) AS gram", "CASE WHEN id < 700 THEN 9 + id ELSE 2 END AS n", "1 AS word", "0.5D AS base", "0D AS more")
    monkeypatch.setattr(type(weights), "orderBy", None)  # one task would end up with all candidates
    head = head_grams(weights)
    frequent = {r.gram % 2**64 for r in weights.where("n > 2").collect()}
    assert frequent <= set(head.grams.tolist()) and 900 < len(head.grams) < 1100
    assert len(head_grams(weights.limit(10)).grams) == 10 and len(head_grams(weights.limit(0)).grams) == 0


def test_mix_meets_targets(docs, empty):
    got = mix(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    by = collections.defaultdict(list)
    for r in got:
        by[r.source].append(r)
        assert 0 <= r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    for rows in by.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.02 * rows[0].target + 1
        assert rows[0].target <= 2 * rows[0].source_size + 1e-6
    assert training_order(docs, mix(docs)).columns == docs.columns
    assert mix(empty).count() == 0


def test_shards_are_even_gapless_and_grow_into_the_new_one(docs, empty):
    rows = sized(docs)
    first = slot_map(slot_sizes(rows), 4)
    got = assign(rows, first).collect()
    places = collections.defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(got) == docs.count()
    before = {r.virtual_slot: r.shard for r in first.collect()}
    after = {r.virtual_slot: r.shard for r in add_shard(first).collect()}
    assert after.keys() == before.keys() and all(s in (before[k], 4) for k, s in after.items()) and 4 in after.values()
    assert assign(sized(empty), slot_map(slot_sizes(sized(empty)), 4)).count() == 0


def test_languages_of_held_out_texts(spark, docs, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(table.where("doc_id % 4 > 0"))
    held = table.where("doc_id % 4 = 0").select("lang", identified("text", model).alias("x"))
    assert held.where("lang = x.lang_pred").count() / held.count() > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(identified("text", model).alias("x")).collect()
    assert {(r.x.lang_pred, r.x.score) for r in odd} == {("und", 0.0)}
    assert learn_languages(docs.where("false")).languages == []


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(2)

    def text(letters):  # made-up words
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(40))

    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(text(alphabets[lang]), lang) for lang, n in (("aa", 3000), ("bb", 1500), ("cc", 3)) for _ in range(n)]
    model = learn_languages(spark.createDataFrame(rows + 3000 * [rows[0]], "text string, lang string"), sample=200, rows=20_000)
    assert model.languages == ["aa", "bb", "cc"]
    for lang, letters in alphabets.items():
        assert model.predict([text(letters) for _ in range(50)])[0] == [lang] * 50


def test_encoding_in_a_task_gives_memory_back_and_starts_no_threads(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    released = []
    monkeypatch.setattr(pieces.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    texts = [pa.array(["some words", None, ""]), pa.array([], pa.string()), pa.array(["more words"])]
    got = list(pieces.encode_batches(iter(texts), pieces.model_bytes()))
    assert [len(x) for x in got] == [3, 0, 1] and len(released) == 4
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_pieces_agree_with_the_original_library_and_decode(spark, docs, data_root):
    data = pieces.model_bytes()
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect() if r.text]
    odd = ["", " ", "  a  b ", "\n\n x", "日本 語🎉", "▁a ▁ b", "a" * 5000, "\tq\x00", "<s> </s> <unk> <0x0A>"]
    assert pieces.differing(texts + odd, data) == []
    rows = docs.select("text", pieces.encoded("text", data).alias("x")).withColumn("back", pieces.decoded("x.tokens", data)).collect()
    assert all(r.back == r.text and r.x.restored == (None if r.text is None else True) for r in rows)
