"""Operators on small tables built here, against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dqlake.llm.common import stored
from dqlake.llm.components import connected_components
from dqlake.llm.exact_dedup import exact_duplicates
from dqlake.llm.language_model import score_documents
from dqlake.llm.licenses import license_notices
from dqlake.llm.line_dedup import dedup_lines
from dqlake.llm.near_dup import _signatures, linked, maybe_linked, near_duplicates, parity_sketch, shingle_sets
from dqlake.llm.packing import load_tokenizer, near_equal_windows, pack, tokenized_pieces
from dqlake.llm.personal_data import find_personal_data, pattern_spans, reconciled, rewritten, train_tagger
from dqlake.llm.quality import fit_votes, good_documents, judge, votes, with_measures
from dqlake.llm.sampled_pieces import PieceSampler, sampled_pieces
from dqlake.llm.sharding import shard

SCHEMA = "doc_id long, text string, kept string, _text int"
WORDS = "river stone cloud amber field winter lantern quiet harbour meadow copper violet thunder orchard ember".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed")
    texts = [None, "", "  \n ", "one", "one two", base, base, near, near.upper(), prose(2, 300), "ü 漢字 \t x", prose(3, 40) + "\n" + prose(4, 30), prose(5, 20) + "\n" + prose(4, 30)]
    return [(i, t, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs, empty, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    lead = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lead[b] = min(lead[a], lead[b])
    got = {tuple(r) for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert got == {(i, len(s), lead[i]) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_sketches_never_part_linked_sets():
    texts = [prose(s, 80) for s in range(4)]
    texts += [" ".join(w for k, w in enumerate(t.split()) if k % 40 != s) for t in texts for s in range(5)]
    sets = shingle_sets(texts, 3)
    exact = linked(sets, 80)
    loose = maybe_linked(np.array([len(s) for s in sets]), [parity_sketch(s) for s in sets], 80)
    assert len(set(exact)) == 4
    assert all(loose[i] == loose[k] for i, k in enumerate(exact))


def test_similar_sets_share_a_signature_and_others_rarely_do():
    rng = np.random.default_rng(5)

    def keys(hashes):
        return set(_signatures(np.unique(hashes), 80).tolist())

    for size in [1, 2, 5, 9, 10, 18, 27, 40, 63, 64, 90, 200, 450, 1000] * 20:
        own = rng.integers(0, 2**64, size, dtype=np.uint64)
        lost = rng.integers(0, size // 9 + 1)
        new = rng.integers(0, 2**64, (size - 9 * lost // 5) // 9 if lost else size // 4, dtype=np.uint64)
        other = np.concatenate([own[lost:], new])
        if 100 * (size - lost) >= 80 * (size + len(new)):
            assert keys(own) & keys(other)
    unrelated = Counter(k for _ in range(300) for k in keys(rng.integers(0, 2**64, 500, dtype=np.uint64)))
    assert sum(n > 1 for n in unrelated.values()) < 10


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(10, 30)] + [(3, 3), (2, 1), (1, 2)], "a long, b long")
    want = {(k, 10) for k in range(10, 31)} | {(1, 1), (2, 1)}
    assert {tuple(r) for r in connected_components(edges).collect()} == want


def test_repeated_lines_leave_later_documents(docs, empty, rows):
    got = {r["doc_id"]: r for r in dedup_lines(docs).collect()}
    assert got[12]["text"] == rows[12][1].split("\n")[0] and got[12]["lines_dropped"] == 1
    assert got[6]["text"] == "" and got[7]["text"] == "" and got[5]["text"] == rows[5][1]
    assert got[0]["text"] == "" and got[2]["text"] == rows[2][1] and got[2]["kept"] == "clash"
    assert dedup_lines(empty).count() == 0


def test_lines_that_only_begin_alike_stay(spark):
    lines = ["https://example.com/reports/2024/annual", "https://example.org/forum/thread-77", "Responsibilities", "Responsibility", "春天的河水流过安静的石桥和田野", "春天的河水流过安静的石桥边有一座古老的灯塔", "one", "on"]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(lines)], SCHEMA)
    assert {r["doc_id"]: r["text"] for r in dedup_lines(table).collect()} == dict(enumerate(lines))


def test_chains_of_similar_lines_are_one_component(spark):
    draw, lines = random.Random(6), []
    for n in range(60):
        words = prose(100 + n, 40).split()
        for _ in range(5):
            lines.append(" ".join(words))
            at = draw.randrange(38)
            words[at : at + 2] = [f"new{draw.randrange(10**6)}", f"other{draw.randrange(10**6)}"]
    sets = [{t[k : k + 5] for k in range(len(t) - 4)} for t in lines]
    lead = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if lead[a] != lead[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((lead[a], lead[b]))
                lead = [low if k == high else k for k in lead]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(lines)], SCHEMA)
    assert {r["doc_id"] for r in dedup_lines(table).collect() if r["text"]} == set(lead)


def test_measures_and_verdicts(spark, docs, empty, rows):
    for r in with_measures(docs).collect():
        text = rows[r["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (r["n_distinct"], r["n_stutters"]) == (len(set(words)), sum(a == b for a, b in zip(words, words[1:])))
    good = [(k, prose(k, 90), "", 0) for k in range(40)]
    bad = [(100 + k, " ".join(w + "###" for w in prose(k, 60).split()), "", 0) for k in range(8)] + [(200, "a b " * 40, "", 0), (201, None, "", 0)]
    table = spark.createDataFrame(good + bad, SCHEMA)
    assert {r["doc_id"] for r in good_documents(table).collect()} == set(range(40))
    assert judge(with_measures(empty)).count() == 0


def test_a_noisy_rule_is_outvoted():
    """Made-up votes: three rules that are right in 95 of 100 rows, and one that tosses a coin."""
    draw, rows = random.Random(4), []
    for _ in range(4000):
        good = draw.random() < 0.8
        right = [(1 if good else -1) * (1 if draw.random() < 0.95 else -1) for _ in range(3)]
        rows.append((good, (*right, draw.choice((-1, 1)))))
    quality = fit_votes(Counter(p for _, p in rows), [[0, 1, 2, 3]])
    verdicts = sum((quality[p] >= 0.5) == good for good, p in rows) / len(rows)
    must_pass = sum((-1 not in p) == good for good, p in rows) / len(rows)
    assert verdicts > 0.97 and must_pass < 0.7
    assert quality[1, 1, 1, -1] > 0.9 and quality[-1, -1, -1, 1] < 0.1


def test_verdicts_are_as_right_as_a_filter_that_all_rules_must_pass(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    judged = judge(stored(with_measures(spark.read.parquet(f"{base}/documents.parquet")), "judged"))
    judged = judged.where("not base_failed").join(labels, F.col("doc_id") == F.col("id"))
    rules = [v for kind in votes().values() for v in kind.values()]
    rows = judged.select("label", "kept", (F.least(*rules) >= 0).alias("passed")).collect()
    right = {c: sum(r[c] == (r["label"] == 1) for r in rows) / len(rows) for c in ("kept", "passed")}
    assert right["kept"] >= max(0.98, right["passed"])


def test_unseen_votes_get_a_verdict(spark, docs, empty):
    assert judge(with_measures(docs), learn_from=with_measures(empty)).where("kept is null or quality is null").count() == 0


def test_pieces_are_whole_and_windows_fit(docs, empty, rows):
    pieces = tokenized_pieces(docs, window=64)
    tokenizer = load_tokenizer()
    ids = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids == {i: [*tokenizer.encode_ordinary(t or ""), 1] for i, t, *_ in rows}
    placed = pack(pieces.drop("ids"), 64).toPandas()
    for _, window in placed.sort_values("offset").groupby("sequence_id"):
        assert window["length"].sum() <= 64
        assert window["offset"].tolist() == [0, *window["length"].cumsum().tolist()[:-1]]
    assert pack(tokenized_pieces(empty).drop("ids")).count() == 0


def test_tokens_equal_those_of_the_tokenizers_library(rows):
    tokenizers = pytest.importorskip("tokenizers")
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = load_tokenizer()
    for text in [t for _, t, *_ in rows if t] + ["don't  stop\n\n 12345 x y \U0001f600"]:
        assert own.encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


def test_differencing_evens_windows_out():
    draw = random.Random(3)
    lengths = [draw.randrange(1, 500) for _ in range(300)]
    sums = [sum(lengths[i] for i in w) for w in near_equal_windows(lengths, 2048)]
    assert sum(sums) == sum(lengths) and max(sums) <= 2048 and max(sums) - min(sums) < 20
    assert near_equal_windows([], 10) == [] and sorted(near_equal_windows([6, 6, 6], 10)) == [[0], [1], [2]]


def test_patterns_and_trained_tagger():
    text = "mail a.b@c.example.org or +1 (202) 555-0134, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111."
    assert [(k, text[s:e]) for k, s, e in pattern_spans(text)] == [(0, "a.b@c.example.org"), (1, "10.0.0.25"), (2, "4111 1111 1111 1111"), (3, "+1 (202) 555-0134")]
    assert reconciled([(0, 0, 10, 5.0), (1, 5, 20, 9.0), (0, 20, 25, 1.0)]) == [(0, 20, 25), (1, 5, 20)]
    draw, windows = random.Random(4), []
    for n in range(900):
        head, tail = prose(n, 3)[: draw.randrange(1, 20)] + " ", " " + prose(n + 1, 4)
        value = f"{draw.choice(WORDS)}.{draw.randrange(99)}@{draw.choice(WORDS)}.example.org"
        value = rewritten(0, value, 0) if n % 2 else value
        if n % 3 == 0:
            windows.append(((head + tail)[:88], "0" * len((head + tail)[:88])))
        else:
            whole = head + value + tail
            windows.append((whole[:88], ("0" * len(head) + "1" * len(value) + "0" * len(tail))[:88]))
    tagger = train_tagger(pd.DataFrame(windows[:800], columns=["text", "tags"]), steps=150)
    hidden = [t for t, tags in windows[800:] if "1" in tags and " at " in t]
    plain = [t for t, tags in windows[800:] if "1" not in tags]
    assert np.mean([bool(s) for _, s in find_personal_data(hidden, tagger)]) > 0.8
    assert np.mean([bool(s) for _, s in find_personal_data(plain, tagger)]) < 0.1
    assert train_tagger(pd.DataFrame({"text": ["x"], "tags": ["0"]})) is None


def test_language_model_is_a_distribution_and_learns(spark, empty):
    rows = [(k, prose(k, 60), "", 0) for k in range(40)] + [(90, None, "", 0), (91, "zzzz qqqq", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in score_documents(table, F.col("doc_id") < 30).collect()}
    seen = Counter(w for i, t, *_ in rows if i < 30 for w in [*t.split(), "\n"])
    total = sum(seen.values())
    for i, text, *_ in rows:
        tokens = [*(text or "").split(), "\n"]
        want = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert got[i]["base_score"] == pytest.approx(want) and got[i]["n_known"] == sum(w in seen for w in tokens)
    per_byte = {i: got[i]["score"] / (len(text or "") + 1) for i, text, *_ in rows}
    assert all(per_byte[i] > 2 * per_byte[91] / 3 and per_byte[i] > np.log10(1 / 256) / 3 for i in range(30, 40))
    single = spark.createDataFrame([(k, chr(k), "", 0) for k in range(33, 65)] + [(0, "", "", 0)], SCHEMA)
    chances = [10 ** r["score"] for r in score_documents(single, F.lit(True)).collect()]
    assert 0 < sum(chances) <= 1
    assert score_documents(empty, F.lit(True)).count() == 0


def test_rare_contexts_count_in_a_large_text(spark, monkeypatch):
    rare = "quixotic zephyr"
    rows = [(0, "ab " * 400_000, "", 0), (1, rare, "", 0), (2, rare, "", 0), (3, rare[::-1], "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in score_documents(table, F.col("doc_id") < 2).collect()}
    assert scores[1] == pytest.approx(scores[2]) and scores[2] > scores[3] / 2
    monkeypatch.setattr("dqlake.llm.language_model.COMMON_GRAMS", 3)
    joined = {r["doc_id"]: r["score"] for r in score_documents(table, F.col("doc_id") < 2).collect()}
    assert joined == pytest.approx(scores)


def test_licences_and_plain_text(spark, empty):
    texts = ["Some words here\nLicensed under the Apache License, Version 2.0.", "GNU General Public License, version 3", "the harbour was under the version of events", None]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    assert {(r["doc_id"], r["line_no"], r["family"]) for r in license_notices(table).collect()} == {(0, 1, "apache-2.0"), (1, 0, "gpl")}
    assert license_notices(empty).count() == 0


def test_every_licence_of_a_line_is_found(spark):
    texts = [
        "Use it under the Apache License, Version 2.0, or the MIT license.",
        f"{prose(1, 900)} Licensed under the MIT License. {prose(2, 900)} Licensed under CC BY-SA 4.0 {prose(3, 500)}",
        "Licensed under the GNU Lesser General Public License version 3",
        f"{prose(4, 27)} licensed under the GNU Lesser General Public License version 3 {prose(5, 90)}",
    ]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    want = {(0, "apache-2.0"), (0, "mit"), (1, "mit"), (1, "cc-by-sa"), (2, "lgpl"), (3, "lgpl")}
    assert sorted((r["doc_id"], r["family"]) for r in license_notices(table).collect()) == sorted(want)


def test_shards_fit_and_hold_every_row(docs, empty, rows):
    found = shard(docs.union(docs), limit=3000).toPandas()
    assert len(found) == 2 * len(rows)
    sizes = found.groupby("shard")["bytes"].agg(["sum", "count"])
    assert (sizes["sum"] <= 3000).all() or sizes[sizes["sum"] > 3000]["count"].max() <= 2
    names = sorted(found["shard"].unique())
    assert not any(b.startswith(a) for a in names for b in names if a != b)
    assert shard(empty).count() == 0


def test_sampled_pieces_are_reproducible_and_lossless(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, again = (sampled_pieces(d, path).toPandas().set_index("doc_id") for d in (docs, docs.repartition(3)))
    assert first["lossless"].all()
    assert all(list(again["ids"][i]) == list(ids) for i, ids in first["ids"].items())
    sampler = PieceSampler(path)
    odd = ["a ▁ b", "\x00\t\r\n", "x" * 500, " " * 5]
    for seed in range(3):
        assert [sampler.decode(ids) for ids in sampler.encode(odd, np.full(4, seed))] == odd
    assert len({tuple(sampler.encode(["harbour meadow thunder"], np.array([s]))[0]) for s in range(20)}) > 1
    assert sampled_pieces(empty, path).count() == 0


def test_digest_of_a_carried_column(docs, rows):
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    for r in exact_duplicates(docs, carry={"digest": digest}).collect():
        assert r["digest"] == hashlib.sha256((rows[r["doc_id"]][1] or "").encode()).hexdigest()


def test_look_alike_licences_are_told_apart(spark):
    want = {
        "Made available under the terms of the Eclipse Public License 2.0": "epl-2.0",
        "Licensed under the GNU Affero General Public License, version 3.": "agpl",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "Licensed under the Artistic License 2.0": None,
        "Released under the Example Software Foundation License": None,
        "The history of the license and of the general public": None,
    }
    plain = [(100 + k, prose(k, 30), "", 0) for k in range(20)]
    table = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(want)] + plain, SCHEMA)
    found = {r["doc_id"]: r["family"] for r in license_notices(table).collect()}
    assert found == {k: family for k, family in enumerate(want.values()) if family}
