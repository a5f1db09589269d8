"""The filter audit against a plain run of every order. All texts are made up for the tests."""

from itertools import permutations

import pytest

from dqlake.llm.filter_audit import audit_filters

PROSE = " ".join(f"word{i}" for i in range(220))


def _fails(rows, i):
    doc_id, text, _ = rows[i]
    text = text or ""
    words = text.split()
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any((t or "") == text and d < doc_id for d, t, _ in rows),
    }


def _by_hand(rows, good, toxic):
    out = {}
    fails = [_fails(rows, i) for i in range(len(rows))]
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                before, left = left, [i for i in left if not fails[i][f]]
                shares[f] += len(gone)
                redundant = sum(fails[i][f] for i in own if i not in before)
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own)
                ids = [rows[i][0] for i in gone]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, alone, len(good & set(ids)), len(toxic & set(ids))]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shares[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", "few words", PROSE, PROSE, "same " * 250, "SHOUT " * 100 + PROSE, PROSE + " | #", PROSE + " é漢", "same " * 250, "A&B", PROSE]
    return [(i, t, ("en", "fr", None, "")[i % 4]) for i, t in enumerate(texts)]


def test_every_order_and_step_equals_a_plain_run(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, part string, _bits int")
    good, toxic = {3, 4, 8, 11}, {2, 7}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(2, 12)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == _by_hand(rows, good, toxic)
    assert len(got) == 3 * 600


def test_without_labels_or_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).where("good_lost + toxic_lost > 0").count() == 0
    assert audit_filters(docs.where("false"), labels).count() == 0
