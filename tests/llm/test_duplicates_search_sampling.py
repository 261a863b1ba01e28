"""Exact duplicates, lexical search and resampling against brute-force versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from weekwise.llm import exact_duplicates, importance_sampling, lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, digest string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def made_up_docs(seed, n=400):
    """Texts of invented words with copies, empty and null ones, a very long one and clashing column names."""
    pick = random.Random(seed)
    vocabulary = ["the", "of", "Zug", "été", "x1", "naïve", "東京", *[f"w{i}" for i in range(60)]]
    texts = [" ".join(pick.choices(vocabulary, [60, 40, 5, 4, 3, 2, 2, *[1] * 60], k=pick.randrange(1, 60))) for _ in range(n)]
    texts += ["same text"] * 150 + ["Same TEXT", "", None, "...", " ".join(pick.choices(vocabulary, k=30_000))] + texts[:40]
    pick.shuffle(texts)
    return [(3 * i + 1, text, 7, "own") for i, text in enumerate(texts)]


def test_cuckoo_table_adds_removes_and_grows():
    pick = random.Random(5)
    table, digests = exact_duplicates.CuckooTable(1), [pick.randrange(-(2**63), 2**63) for _ in range(3000)]
    assert all(map(table.add, digests)) and not any(map(table.add, digests))
    assert table.mask > 0 and sorted(table.live()) == sorted(digests)
    assert all(map(table.remove, digests[:1000])) and not table.remove(digests[0])
    assert [table.slot(d) >= 0 for d in digests] == [False] * 1000 + [True] * 2000
    assert all(map(table.add, digests[:1000]))


def test_cuckoo_table_keeps_unlike_digests_with_one_mark_apart():
    table, alike = exact_duplicates.CuckooTable(1), [(5 << 48) + (i << 20) for i in range(40)]
    assert all(map(table.add, alike)) and all(table.slot(d) >= 0 for d in alike)
    assert table.slot((5 << 48) + (41 << 20)) == -1


def test_index_remembers_digests_between_calls(spark):
    def table(values):
        return spark.createDataFrame([(v,) for v in values], "digest long")

    def hits(index):
        return sorted(h for row in index.collect() for h in row["hits"])

    index = exact_duplicates.update_index(exact_duplicates.empty_index(table([])), table([1, 2, 3, 3, None]), shards=4).checkpoint()
    assert hits(index) == [3]
    index = exact_duplicates.update_index(index, table([1, 9]), shards=4, remove=True).checkpoint()
    assert hits(index) == [1]
    assert hits(exact_duplicates.update_index(index, table([1, 2, 4]), shards=4)) == [2]


def test_exact_duplicates_match_brute_force(spark):
    docs = made_up_docs(1)
    lowered = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t, *_ in docs}
    groups = {}
    for i, text in lowered.items():
        groups.setdefault(text, []).append(i)
    want = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in lowered.items()]
    table = spark.createDataFrame(docs, DOCS).repartition(5)
    assert sorted(map(tuple, exact_duplicates.exact_duplicates(table).collect())) == sorted(want)
    kept = exact_duplicates.drop_exact_duplicates(table)
    assert kept.columns == table.columns and kept.count() == len(groups)


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert got == {(1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (2, 2, 1, True)}


def brute_force_ranking(docs, queries, k):
    found = [(i, Counter(words(t))) for i, t, *_ in docs]
    n_docs, length = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holders = Counter(term for _, c in found for term in c)
    for item, text in queries:
        scores = []
        for i, c in found:
            m = 25 + 75 * c.total() * n_docs // length
            parts = [
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in Counter(words(text)).items()
                if c[t]
            ]
            scores.append((-sum(parts), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0)


def test_ranking_matches_brute_force(spark):
    docs = made_up_docs(2)
    queries = [(1, "the of w1 w2 W3"), (2, "東京, été! x1 x1 x1"), (3, None), (4, "nowhere to be found"), (5, "the the same"), (6, docs[0][1] or "the")]
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    got = lexical_search.rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_ranking(docs, queries, 10))


@pytest.mark.parametrize(("run", "short"), [(1024, 128), (16, 500), (100, 0)])
def test_walking_skips_no_document_that_can_compete(monkeypatch, run, short):
    monkeypatch.setattr(lexical_search, "RUN_DOCS", run)
    monkeypatch.setattr(lexical_search, "SHORT_LIST", short)
    pick = random.Random(9)
    docs = [(i, 20, {t: pick.randrange(1, 4) for t in range(12) if pick.random() < (0.9 if t < 3 else 0.02 * t)}) for i in range(3000)]
    postings = lexical_search.Postings(docs, np.array([1, 3, 9, *[100 * t for t in range(3, 12)]]), 3000, 60_000)
    lists = postings.lists({t: 1 + t % 2 for t in range(12)})
    total = np.zeros(3000, np.int64)
    for at, scores in lists:
        total[at] += scores
    best = lexical_search.Best(10)
    lexical_search.search_block(lexical_search.accumulate(lists), postings.ids, best)
    want = sorted(zip((-total).tolist(), range(3000), strict=True))[:10]
    assert list(zip((-best.scores).tolist(), best.ids.tolist(), strict=True)) == want


def brute_force_sample(docs, target, longest, percent=10, buckets=10_000):
    def hashed(text):
        w = words(text)
        return [crc32(" ".join(w[k : k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(w) - n + 1)]

    s, t = Counter(h for d in docs for h in hashed(d[1])), Counter(h for text in target for h in hashed(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows, eligible = [], []
    for i, text, *_ in docs:
        found = hashed(text)
        noise = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
        if len(words(text)) >= 20:
            eligible.append((-rows[-1][3], i))
    rank = {i: n for n, (_, i) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1)}
    return [(*row, rank.get(row[0])) for row in rows]


@pytest.mark.parametrize(("longest", "head"), [(1, 50_000), (1, 3), (3, 20)])
def test_sample_matches_brute_force_whatever_words_are_frequent(spark, longest, head):
    docs, target = made_up_docs(3), ["w1 w2 w3 the x1", None, "東京 w1 w2"]
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = importance_sampling.resample(table, wanted, longest=longest, head=head)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_sample(docs, target, longest))


def test_empty_tables_give_no_rows(spark):
    none, one = spark.createDataFrame([], "doc_id long, item_id long, text string"), spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert exact_duplicates.exact_duplicates(none).collect() == []
    assert lexical_search.rank_documents(none, one).collect() == lexical_search.rank_documents(one, none).collect() == []
    assert importance_sampling.resample(none, one).collect() == []
    assert importance_sampling.resample(one, none).collect()[0]["rank"] is None
