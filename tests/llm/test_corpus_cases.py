"""Cases that broke operators once, and the whole pipeline on a small table. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dqlake.llm.packing import TextIds
from dqlake.llm.personal_data import pattern_spans, redact
from dqlake.llm.sampled_pieces import PieceSampler
from dqlake.llm.sharding import shard, write_shards

WORDS = "river stone cloud amber field winter lantern quiet harbour meadow copper violet thunder orchard ember".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing", "ly"]) + (".\n" if i % 12 == 11 else "") for i in range(n))


def test_long_runs_of_zeros_in_an_address():
    text = "0" * 5000 + "1.1.1.1 and 0.0.0.000 and 1.2.3.0256"
    assert [s for s in pattern_spans(text) if s[0] == 1] == [(1, 0, 5007), (1, 5012, 5021)]


def test_ids_of_marks_and_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    whole, ids_of = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), TextIds(folder)
    for text in ["a <|endoftext|> b<|endoftext|>", " " * 1_200_000 + "x", "\n" * 60_000, " " * 49_999 + "y"]:
        assert ids_of(text) == whole.encode(text, add_special_tokens=False).ids


def test_small_texts_beside_a_huge_one_share_shards(spark):
    docs = spark.createDataFrame([(0, "x" * 1_000_000)] + [(i, "y" * 100) for i in range(1, 200)], "doc_id long, text string")
    rows = shard(docs, limit=30_000).collect()
    assert len(rows) == 200
    held = {}
    for r in rows:
        held[r.shard] = held.get(r.shard, 0) + r.bytes
    assert len(held) <= 20 and sum(n > 30_000 for n in held.values()) == 1
    # No split without need: two halves together always exceed the limit.
    for name in held:
        if name:
            assert sum(n for other, n in held.items() if other.startswith(name[:-1])) > 30_000


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(1, "a" * 50, "old"), (1, "b" * 50, "old"), (None, "c" * 50, None), (2, None, None), (2, None, None)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), str(tmp_path / "shards"), 60)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r.doc_id or 0, r.text or "") for r in back.collect()) == sorted((i or 0, t or "") for i, t, _ in rows)


def test_runs_of_spaces_can_be_one_piece():
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "a      b  c " + " " * 200 + "\n  d"
    found = [sampler.encode([text], np.array([seed]))[0] for seed in range(40)]
    assert {sampler.decode(ids) for ids in found} == {text}
    drawn = {sampler.pieces[i] for ids in found for i in ids}
    assert any(len(p) > 2 and not p.strip() for p in drawn)


def test_redaction_leaves_other_columns_alone(spark):
    docs = spark.createDataFrame([(9007199254740993, "write to ann@example.org now"), (None, None)], "doc_id long, text string")
    assert {tuple(r) for r in redact(docs).collect()} == {(9007199254740993, "write to [email] now"), (None, None)}


@pytest.fixture(scope="module")
def table():
    texts = [prose(i, 60 + i) for i in range(40)]
    texts += [texts[3], texts[4].replace("river", "rivers", 1), None, "", "too short", "buy " * 200, texts[5] + " ann@example.org"]
    return [(i, t, "clash", len(t or "")) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_keep_columns_and_clean_documents(spark, table, rows):
    docs = spark.createDataFrame(table if rows == "all" else [], "doc_id long, text string, lines_dropped string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.stored(after, "test-stage")
    left = {r.doc_id: r for r in docs.collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
    if rows == "all":
        assert set(range(40)) - set(left) == set()
        assert not set(left) & {40, 42, 43, 44, 45}
        assert all(r.lines_dropped == "clash" and r.n_chars == len(r.text) for r in left.values())
    else:
        assert not left
