"""Operators on texts, compared with brute force, public libraries and exact round trips."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe, language, licenses, mixing, quality, queries, repeats, simhash, token_count, toxicity

# Made-up texts for the tests: odd spacing, scripts, copies, and texts without words.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
TEXTS = [
    "The quick brown fox's den,  with\ttabs\n\n and 12 lines… déjà vu 日本語 🎉 end ",
    PASSAGE + " and some more words",
    "before " + PASSAGE + " after",
    PASSAGE + " and some more words",
    "",
    None,
    " \n\t ",
    "x" * 3000 + " " + "ab " * 700,
    "ΑΣ ΣΑΣ I'LL <|endoftext|> ok\x1c\x85　wide",
    "same line here\nsame line here\nother\n" + "a b c d e f g h " * 6,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", None, "b"][i % 3], "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, words string, id int").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_the_library_and_decodes(docs):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pattern = bpe.SPLIT_PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    got = by_id(bpe.encode_documents(docs, path, round_trip=True))
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(got[i]["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text or "")
        assert got[i]["decoded"] == (text or "").encode() and got[i]["n_tokens"] == len(ids)
        assert "".join(bpe.codec(path).decode_stream(ids)) == (text or "")


def test_encoding_does_not_depend_on_earlier_words():
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(5)
    # Made-up words over few letters share their openings; the long ones repeat themselves.
    words = ["".join(random.choice(list("aeinrst"), size)) * times for size in range(1, 14) for times in (1, 2, 9) for _ in range(20)]
    machine = bpe.Transducer(ranks)
    for _ in range(3):
        for word in words:
            assert machine.word(word.encode()) == library.encode_ordinary(word), word
    machine.reset()
    assert machine.word(words[-1].encode()) == library.encode_ordinary(words[-1])


def test_token_counts_equal_the_library(docs):
    path = queries.tokenizer_file("word_bpe_49k.json")
    library, got = Tokenizer.from_file(path), by_id(token_count.count_tokens(docs, path))
    for i, text in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_repeats_equal_brute_force(docs):
    got, seen = by_id(repeats.remove_repeats(docs)), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert got[i]["kept"] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
    assert got[3]["kept"] == "" and got[2]["kept"] == "before after"
    cut = by_id(repeats.cut_repeats(docs))
    assert cut[0]["text"] == TEXTS[0] and cut[2]["text"] == "before after" and cut[5]["text"] is None
    assert cut[2]["words"] == "clash"


def test_quality_equals_brute_force(docs):
    got = by_id(quality.measure_quality(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words, runs = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        covered = {k + m for v in runs.values() if len(v) > 1 for k in v for m in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i])[1:6] == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == {i for i, r in got.items() if r["kept"]}


def naive_fingerprint(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    got = by_id(simhash.near_duplicates(docs))
    assert all(got[i]["fingerprint"] % 2**64 == naive_fingerprint(t) for i, t in enumerate(TEXTS))
    assert got[3]["component_id"] == 1 and got[5]["component_id"] == got[6]["component_id"] == 4


def test_links_find_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(3)
    marks = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40)}
    for base in list(marks)[:20]:
        for n in range(5):
            flips = sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            marks.add(int(np.uint64(base % 2**64 ^ flips).astype(np.int64)))
    rows = [(m, i) for i, m in enumerate(sorted(marks))]
    found = {frozenset(r) for r in simhash.near_links(spark.createDataFrame(rows, "fingerprint bigint, rep bigint")).collect()}
    want = {frozenset((i, j)) for m, i in rows for n, j in rows if i < j and ((m ^ n) % 2**64).bit_count() <= 3}
    assert found == want and want


def test_filed_fingerprints_are_never_broadcast(spark):
    # A fingerprint is filed over thirty times, which estimated sizes of a short table ignore.
    marks = spark.range(100).select(F.col("id").alias("fingerprint"), F.col("id").alias("rep"))
    plan = simhash.near_links(marks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mix_reaches_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", "c", None][min(3, i * i % 11)]) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(df).toPandas()
    assert got.equals(mixing.mix_sources(df).toPandas()) or sorted(got.doc_id) == sorted(range(2000))
    by = got.assign(taken=got["size"] * got.times).groupby("source", dropna=False)
    by = by.agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), least=("times", "min"), most=("times", "max"))
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 and (abs(by.taken - by.target) <= 7).all()
    assert (by.target <= 3 * by["size"] + 1e-6).all() and (by.most - by.least <= 1).all() and by.most.max() <= 3


def test_languages_by_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.document_languages(spark, data).where("held_out").toPandas().merge(
        spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").toPandas()
    )
    assert (got.lang_pred == got.lang).mean() > 0.97
    parser = language.Parser({"x": "hello there", "y": "bonjour monsieur"})
    assert parser.predict([None, "12 !", "hello", "monsieur"])[0] == ["und", "und", "x", "y"]


def test_phrases_are_greedy_longest_matches():
    sample, text = "abracadabra", "cadabrabraxab"
    parser, phrases, at = language.Parser({"x": sample}), 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    assert parser.phrases([parser.codes(text)])[0, 0] == phrases


def test_misspelled_terms():
    # Invented words stand for a lexicon.
    matcher = toxicity.Matcher(["blorgen", "zork"], frozenset(["glorgen"]))
    near = ["blorgen", "blorgn", "bloorgen", "blorgem", "zork"]
    assert all(map(matcher.matches, near)) and not any(map(matcher.matches, ["glorgen", "zor", "blogn", "", "zorks"]))


def test_terms_with_a_letter_replaced_or_parted_by_a_mark():
    # Invented words stand for a lexicon.
    scorer = toxicity.Scorer(["blorgen", "zork"], frozenset(["blor'gen"]))
    for text in ("you blo7gen", "a bl*rgen!", "Blor-gen.", "blorgen-like", "x-blo_gen"):
        assert scorer.features(text) == (np.log1p(1), 0), text
    assert scorer.features('they said "bl@rgen" once') == (0, np.log1p(1))
    assert scorer.features("blor'gen bl**gen z-ork blo gen") == (0, 0)


def test_toxicity_by_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = queries.document_toxicity(spark, data).where("held_out").toPandas()
    got = got.merge(spark.read.parquet(f"{data}/labels.parquet").toPandas())
    assert got.score.between(0, 1).all() and (got.predicted == got.toxic).mean() > 0.97


def test_licenses_ignore_case_spelling_and_owner(spark):
    mit = licenses.KNOWN_TEXTS[-1][1]
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ")), (2, "text\nlicenced under the MIT licence\nmore")]
    rows += [(3, mit + " and more"), (4, None), (5, "")]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {i: (r["license"], r["notices"]) for i, r in got.items()} == {
        1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []),
    }


def test_whole_licenses_with_title_and_owner(spark):
    whole = {name: text for name, text in reversed(licenses.whole_licenses())}
    mit, bsd = licenses.KNOWN_TEXTS[-1][1], whole["BSD-3-Clause"]
    rows = [("MIT", f"{title}\n\n{owner}\n\n{mit}") for title in ("MIT License", "The MIT License (MIT)") for owner in ("Copyright Somebody", "(c) Some Body\nAll rights reserved.")]
    rows += [("ISC", "ISC License\n\nCopyright (c) 2020, Somebody\n\n" + licenses.KNOWN_TEXTS[-2][1])]
    rows += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright Somebody\n" + re.sub(r"(?m)^\d\.", " *", bsd).replace("the copyright holder nor", "Somebody nor"))]
    rows += [(name, re.sub(r"(?<=\S)\n(?=\S)", " ", text)) for name, text in whole.items()]
    rows += [(None, whole["GPL-3.0"] + "\nand more"), (None, "MIT License\n"), (None, "Copyright Somebody\n")]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    got = by_id(licenses.scan_licenses(df))
    assert [got[i]["license"] for i in range(len(rows))] == [name for name, _ in rows]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause"} < set(whole)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for operator in (repeats.remove_repeats, simhash.near_duplicates, quality.measure_quality, mixing.mix_sources, licenses.scan_licenses):
        assert operator(none).count() == 0
    assert bpe.encode_documents(none, path).count() == 0
    assert language.identify_languages(docs, language.learn_languages(none.withColumn("lang", docs.text))).count() == len(TEXTS)


def test_languages_are_learned_from_whole_texts(spark):
    # Every training text opens with the same made-up English notice, longer than what is drawn from it.
    notice = "please read this common notice before the text that follows it, which is kept as it was sent to us. " * 6
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    opened = docs.where(~queries.held_out()).withColumn("text", F.concat(F.lit(notice), "text"))
    held = docs.where(queries.held_out() & F.col("lang").isNotNull() & (F.length("text") > 100))
    found = language.identify_languages(held, language.learn_languages(opened)).join(held.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.97


def test_windows_travel_in_few_bytes():
    rng = np.random.default_rng(0)
    n = 200_000
    a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for _ in range(2))
    ids, first = np.sort(rng.integers(0, 2000, n)), rng.integers(0, 5000, n)
    sent = repeats._grouped([(a, b, ids, first)], 3).to_pylist()
    assert sum(len(zlib.compress(b"".join(row[name] for name in ("a", "b", "ids", "first")), 1)) for row in sent) < 16 * n
    got = {(i, f) for row in sent for i, f in zip(repeats._from_planes(row["ids"], np.int64), repeats._from_planes(row["first"], np.int32))}
    assert got == set(zip(ids.tolist(), first.tolist()))
    counters = np.sort(rng.integers(0, 1 << 14, 5000))
    packed = repeats._unary(counters)
    assert len(packed) < 5000 * 5 / 8 and (repeats._from_unary(packed) == counters).all()
