"""Prefix trees, similar texts and periodic runs, compared with brute force on small made-up rows."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import conversations, minhash, periodic, repeats


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_runs_equal_brute_force(letters):
    random.seed(letters)
    for _ in range(40):
        texts = []
        for _ in range(4):
            words = []
            while len(words) < random.choice([0, 30, 400]):
                unit = [b"%d" % random.randrange(letters) for _ in range(random.choice([1, 2, 5, 8, 9, 16, 33, 64]))]
                inner = unit[:2] * random.randint(3, 20) + unit[2:5]
                words += random.choice([unit, unit * 4 + unit[:3], inner * 3 + inner[:7]])
            texts.append(words)
        assert periodic._text_runs(texts) == [brute_runs(words) for words in texts]


def test_runs_of_odd_rows(spark):
    rows = [(1, None, 7), (1, "", 7), (None, "a " * 30, 8), (2, "Ä b c " * 9 + "end", 9), (2, "one two", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = sorted(((r.doc_id or 0, r.collapsed, [tuple(run) for run in r.runs]) for r in periodic.periodic_runs(docs).collect()))
    assert got == [(0, "a", [(0, 30, 1)]), (1, "", []), (1, "", []), (2, "one two", []), (2, "Ä b c Ä b c Ä b c Ä b c Ä b c Ä b c Ä b c Ä b c Ä b c end", [])]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def brute_tree(turns):
    members = {}
    for conv, own in sorted(turns.items()):
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    children = Counter(key[:-1] for key in members if key)
    leaves, saved = Counter(), Counter()
    for key, own in members.items():
        words = len(key[-1][1].split()) if key else 0
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += children[key] == 0
            saved[key[:depth]] += (len(own) - 1) * words
    up = lambda key: members[key[:-1]][0] if key else None
    return sorted((own[0], len(key), up(key) or 0, len(own), children[key], leaves[key], saved[key]) for key, own in members.items())


def test_tree_equals_brute_force_over_several_bands(spark):
    # Made-up chats; heights of 700 turns need three levels of bands, and half of all chats are copies.
    random.seed(1)
    long = [("user", f"turn {k}") for k in range(700)]
    turns = {c: long[: random.choice([1, 15, 16, 17, 255, 256, 257, 700])] + [("user", str(c % 3))] * (c % 4) for c in range(1, 13)}
    turns |= {c: [("user", "hello"), ("assistant", "")] for c in range(13, 26)} | {26: []}
    rows = [(c, t, role, text or None, "clash") for c, own in turns.items() for t, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string").repartition(5)
    extra = spark.createDataFrame([(26,), (None,)], "conv_id bigint")
    tree, ends = conversations.prefix_tree(table, extra)
    assert sorted((r[0], r[1], r[2] or 0, *r[3:]) for r in tree.collect()) == brute_tree(turns)
    assert sorted(r.member for r in ends.collect()) == sorted(turns)


def test_tree_of_nothing_and_of_null_turns(spark):
    table = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a"), (None, 0, "user", "b")], "conv_id bigint, turn int, role string, text string")
    tree, _ = conversations.prefix_tree(table)
    assert sorted((r.depth, r.n_leaves) for r in tree.collect()) == [(0, 1), (1, 1), (2, 1)]
    tree, ends = conversations.prefix_tree(table.limit(0))
    assert tree.count() == 0 and ends.count() == 0


def groups_by_brute_force(rows, shingle, percent):
    sets = [(i, set(minhash.shingle_set(text, shingle).tolist())) for i, text in rows]
    group = list(range(len(sets)))
    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[x] != group[y]:
                group = [group[y] if g == group[x] else g for g in group]
    return sorted((i, len(own), min(sets[y][0] for y, g in enumerate(group) if g == group[x])) for x, (i, own) in enumerate(sets))


def test_similar_texts_equal_all_pairs(spark):
    # Made-up texts: one passage with few words changed in very many copies, texts that share only a part, and none.
    random.seed(2)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(90):
        words = list(base)
        for _ in range(random.choice([0, 1, 2, 3, 4, 5, 8])):
            words[random.randrange(120)] = f"x{random.randrange(400)}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(base[:60] + [f"y{i}_{k}" for k in range(i)])) for i in range(40)]
    rows += [(200, ""), (201, None), (202, " \n"), (203, "Two WORDS"), (204, "two words"), (205, rows[3][1].upper())]
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id bigint, text string, component int").repartition(4)
    for shingle, percent in ((3, 85), (5, 80)):
        got = minhash.similar_texts(docs, shingle=shingle, percent=percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == groups_by_brute_force(rows, shingle, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_similar_texts_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "g h i"), (None, "a b c d e f"), (None, "alone here"), (5, "g h i"), (5, "g h i"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in minhash.similar_texts(docs, shingle=3).collect())
    assert got == [(0, 1, 0, True), (0, 4, 1, False), (1, 1, 1, True), (1, 4, 1, True), (5, 1, 1, False), (5, 1, 1, False), (6, 0, 6, True)]
    assert minhash.similar_texts(docs.limit(0)).count() == 0


def test_shingles_are_told_apart_by_order_and_number():
    sets = [minhash.shingle_set(text, 3) for text in ("a b", "b a", "a b a", "a a b", "A B")]
    assert len({own.tobytes() for own in sets[:4]}) == 4 and np.array_equal(sets[0], sets[4])


def test_grouping_windows_takes_little_more_memory_than_they_do():
    rng = np.random.default_rng(4)
    n = 400_000
    a, b = (np.tile(rng.integers(0, 2**32, n // 2, dtype=np.uint64) * np.uint64(2**31 + 1), 2) for _ in range(2))
    held = [(a, b.astype(np.uint32), np.arange(n), np.arange(n, dtype=np.int32))]
    tracemalloc.start()
    sent = [0, 0]
    for batch in repeats._grouped_in_shares(held, 5):
        for row in batch.select(["a", "first"]).to_pylist():
            sent[row["a"] is None] += len(row["first"]) // 4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sent == [n // 2, n // 2]
    assert peak < 2 * sum(column.nbytes for column in held[0])
