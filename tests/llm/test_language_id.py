"""The byte network on invented languages. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from dqlake.llm import language_id
from dqlake.llm.language_id import ByteNetwork, identify_languages, labelled_texts, predict, train_network, windows_of

PARTS = {"aa": ["tion", "er", "the", "ing", "st"], "bb": ["lich", "ung", "ß", "ein", "keit"], "cc": ["ção", "ões", "nh", "que", "ar"]}


def text_in(language: str, seed: int, words: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(PARTS[language], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text_in(lang, i, 5 + i % 90), lang, "clash") for i in range(300) for lang in PARTS]
    rows += [(900, None, "aa", "clash"), (901, "", "bb", None), (902, "123 :: 45", "cc", None), (903, text_in("aa", 3, 9), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def network(docs):
    return train_network(labelled_texts(docs.where("doc_id % 4 != 2")))


def test_held_out_texts_are_recognised(docs, network):
    found = identify_languages(docs, network)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = found.collect()
    held = [r for r in rows if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in rows if r.doc_id in (900, 901, 902)}
    assert odd == dict.fromkeys((900, 901, 902), ("und", 0.0))


def test_one_network_for_every_run_and_order_of_rows(docs, network):
    again = train_network(labelled_texts(docs.where("doc_id % 4 != 2").repartition(7, "text")))
    assert np.array_equal(again.kernels, network.kernels)


def test_probabilities_equal_a_plain_convolution(network):
    windows = windows_of((text_in("bb", 1, 60) + "É漢").encode())
    got = network.probabilities(windows, network.pairs())
    for row, want in zip(windows, got, strict=True):
        widest = len(network.kernels)
        responses = [sum(network.kernels[k, row[at + k]] for k in range(widest)) for at in range(len(row) - widest + 1)]
        hidden = np.maximum(np.max(responses, axis=0) + network.offsets, 0)
        odds = np.exp(hidden @ network.weights + network.prior)
        assert np.allclose(odds / odds.sum(), want, atol=1e-4)


def test_long_texts_count_in_full_and_batches_change_nothing(network, monkeypatch):
    long = text_in("aa", 1, 30) + " " + text_in("cc", 2, 20_000)
    texts = [long, text_in("bb", 1, 4), None, text_in("aa", 1, 400)]
    got = predict(texts, network, network.pairs())
    assert [lang for lang, _ in got] == ["cc", "bb", "und", "aa"]
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 1)
    assert [lang for lang, _ in predict(texts, network, network.pairs())] == [lang for lang, _ in got]


def test_learning_lowers_the_error():
    windows = np.concatenate([windows_of(text_in(lang, i, 25).encode())[:1] for i in range(40) for lang in PARTS])
    labels = np.tile(np.arange(3), 40)
    network = ByteNetwork(list(PARTS))
    before = network.probabilities(windows, network.pairs())[np.arange(120), labels].mean()
    network.learn(windows, labels)
    assert before < 0.5 < 0.95 < network.probabilities(windows, network.pairs())[np.arange(120), labels].mean()


def test_without_labels_all_texts_are_unknown(docs):
    nothing = labelled_texts(docs.where("lang is null"))
    assert train_network(nothing) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.where("false"), None).count() == 0
