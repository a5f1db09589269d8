"""Find licence notices: a trained paragraph classifier proposes a family, its templates confirm it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, text_of

#: Names of each licence in notices, in lower case without punctuation.
NAMES = {
    "apache-2.0": ["apache license version 2 0", "apache 2 0 license", "apache software license version 2 0"],
    "mit": ["mit license", "mit license mit"],
    "gpl": ["gnu general public license version 3", "gnu general public license version 2", "gnu general public license gpl"],
    "agpl": ["gnu affero general public license version 3", "affero general public license"],
    "lgpl": ["gnu lesser general public license version 3", "gnu lesser general public license version 2 1", "gnu library general public license"],
    "bsd": ["bsd 3 clause license", "bsd 2 clause license", "bsd license"],
    "mpl-2.0": ["mozilla public license 2 0", "mozilla public license v 2 0", "mozilla public license version 2 0"],
    "epl-2.0": ["eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license version 2 0"],
}
#: Longer texts that stand in files instead of a name.
BODIES = {
    "apache-2.0": ["you may not use this file except in compliance with the license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "gpl": [
        "gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "agpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"],
    "lgpl": ["gnu lesser general public license version 3", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "epl-2.0": ["this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"],
    "proprietary": ["all rights reserved", "copyright all rights reserved no part may be reproduced without written permission"],
}
#: Short identifiers, as in "SPDX-License-Identifier: MIT".
IDENTIFIERS = {
    "apache-2.0": "apache 2 0", "mit": "mit", "gpl": "gpl 3 0", "agpl": "agpl 3 0", "lgpl": "lgpl 3 0", "bsd": "bsd 3 clause", "mpl-2.0": "mpl 2 0", "epl-2.0": "epl 2 0",
}
#: Parts of Creative Commons licences in short and in full; a licence is "by" with some of the others.
PARTS = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
for _code in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
    _short, _full = _code.replace("-", " "), " ".join(PARTS[x] for x in _code.split("-"))
    NAMES[f"cc-{_code}"] = [f"cc {_short} 4 0", f"creative commons {_full} 4 0 international license"]
    IDENTIFIERS[f"cc-{_code}"] = f"cc {_short} 4 0"
#: Licences without a family of their own; their notices teach the unknown class.
OTHERS = [
    "academic free license version 3 0", "artistic license 2 0", "common development and distribution license version 1 0", "european union public license version 1 2",
    "microsoft public license", "open software license version 3 0", "boost software license version 1 0", "sil open font license version 1 1", "zlib license", "isc license",
]
FRAMES = ["licensed under the {}", "released under the {}", "distributed under the terms of the {}", "licensed under {}", "licensed under a {}"]
#: Phrases kept wholly out of training; the probabilities are tempered on them.
HELD_OUT_FRAMES = ["this work is available under the {}", "you may use it under the {} see the file for details", "its code is covered by the {}"]


def _notices(frames: list[str], names: dict[str, list[str]]) -> dict[str, list[str]]:
    return {family: [frame.format(name) for frame in frames for name in own] for family, own in names.items()}


_FRAMED = _notices(FRAMES, NAMES)
#: Usual notices of each family.
TEMPLATES = {
    family: _FRAMED.get(family, []) + BODIES.get(family, []) + [f"spdx license identifier {x}" for x in [IDENTIFIERS.get(family)] if x]
    for family in (*NAMES, "proprietary")
}
FAMILIES = ("unknown", *TEMPLATES)
#: Paragraphs of the table that serve as examples of the unknown class, at most.
UNKNOWN_SAMPLE = 2000
MIN_PROBABILITY = 0.5
#: Share of a template's word pairs, in the same order or not, that a paragraph must hold.
MIN_OVERLAP = 0.6
#: Longer lines are read in windows of this many word pairs, each half over the one before.
WINDOW = 60
#: Word pairs of which a notice must hold one, because families share most of their other words. A full stop ends a text.
TELLING = {
    "apache-2.0": re.compile("apache (license|software|2)|this file"),
    "mit": re.compile("mit license|identifier mit|hereby granted"),
    "gpl": re.compile(r"(?!lesser |affero |library )\w+ general|identifier gpl"),
    "agpl": re.compile("affero general|identifier agpl"),
    "lgpl": re.compile("(lesser|library) general|identifier lgpl"),
    "bsd": re.compile(r"bsd (\d|license)|binary forms"),
    "mpl-2.0": re.compile("mozilla public|identifier mpl"),
    "epl-2.0": re.compile("eclipse public|identifier epl"),
    "cc-by": re.compile(r"(by|attribution) (\d+|international|license|\.)"),
    "cc-by-sa": re.compile("(by|attribution) (sa|sharealike)"),
    "cc-by-nc": re.compile(r"(nc|noncommercial) (\d+|international|license|\.)"),
    "cc-by-nd": re.compile("(by|attribution) (nd|noderivatives)"),
    "cc-by-nc-sa": re.compile("(nc|noncommercial) (sa|sharealike)"),
    "cc-by-nc-nd": re.compile("(nc|noncommercial) (nd|noderivatives)"),
    "proprietary": re.compile("rights reserved"),
}

_TOKEN = re.compile(r"[^\W_]+")


def _pairs(text: str) -> list[str]:
    words = _TOKEN.findall(text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


class LicenseModel:
    """Multinomial logistic regression over word pairs; only pairs of the templates have weights.

    The probabilities are tempered on phrases kept wholly out of training, so that "unknown" means what it says.
    """

    def __init__(self, unknown: list[str], seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.templates = {family: [set(_pairs(t)) for t in ts] for family, ts in TEMPLATES.items()}
        self.index = {p: i for i, p in enumerate(sorted({p for ts in TEMPLATES.values() for t in ts for p in _pairs(t)}))}

        def rows(notices: dict[str, list[str]], others: list[str], copies: int) -> tuple[np.ndarray, np.ndarray]:
            """Notices with a few words missing, and texts of the unknown class."""
            texts = [(" ".join(w for w in t.split() if draw.random() > 0.05), FAMILIES.index(f)) for f, ts in notices.items() for t in ts for _ in range(copies)]
            texts += [(t, 0) for t in others]
            return np.stack([self._row(_pairs(t)) for t, _ in texts]), np.array([k for _, k in texts])

        shuffled = [" ".join(draw.permutation(t.split())) for ts in TEMPLATES.values() for t in ts]
        strange = [frame.format(name) for frame in FRAMES for name in OTHERS]
        x, y = rows(TEMPLATES, [*unknown[::2], *shuffled, *(t for t in strange for _ in range(8))], 8)
        held, truly = rows(_notices(HELD_OUT_FRAMES, NAMES), [*unknown[1::2], *(f.format(n) for f in HELD_OUT_FRAMES for n in OTHERS)], 8)
        self.weights, self.bias, self.heat = np.zeros((len(self.index), len(FAMILIES))), np.zeros(len(FAMILIES)), 1.0
        self.bias[0] = 1.0
        truth = np.eye(len(FAMILIES))[y]
        # Families have equal weight, however many examples they have.
        share = (1 / np.bincount(y, minlength=len(FAMILIES)))[y][:, None] / len(FAMILIES)
        for _ in range(400):
            error = (self._chances(x) - truth) * share
            self.weights -= 8.0 * (x.T @ error + 1e-5 * self.weights)
            self.bias -= 2.0 * error.sum(axis=0)

        def loss(heat: float) -> float:
            self.heat = heat
            return -np.log(self._chances(held)[np.arange(len(truly)), truly] + 1e-12).mean()

        self.heat = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)

    def _row(self, pairs: list[str]) -> np.ndarray:
        row = np.zeros(len(self.index))
        row[[self.index[p] for p in pairs if p in self.index]] = 1
        return row / max(1.0, np.sqrt(row.sum()))

    def _chances(self, x: np.ndarray) -> np.ndarray:
        z = (x @ self.weights + self.bias) / self.heat
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def _confirmed(self, have: set[str], whole: bool) -> Iterator[tuple[str, float, float]]:
        """Families that a template and the classifier confirm; beside others, a family is judged by its own word pairs."""
        overlaps = {family: max(len(have & t) / len(t) for t in ts) for family, ts in self.templates.items()}
        overlaps = {family: x for family, x in overlaps.items() if x >= MIN_OVERLAP}
        if not overlaps:
            return
        chances = self._chances(self._row(list(have))[None, :])[0]
        best = FAMILIES[int(chances.argmax())]
        for family, overlap in overlaps.items():
            k = FAMILIES.index(family)
            if not any(map(TELLING[family].fullmatch, have)):
                continue
            if whole and family == best and chances[k] >= MIN_PROBABILITY:
                yield family, float(chances[k]), overlap
            else:
                own = have.intersection(set().union(*self.templates[family]))
                chance = float(self._chances(self._row(list(own))[None, :])[0][k])
                if chance >= MIN_PROBABILITY:
                    yield family, chance, overlap

    def classify(self, paragraph: str) -> list[tuple[str, float, float]]:
        """Every family with a notice in the paragraph, its probability and the best overlap with its templates."""
        pairs = _pairs(paragraph)
        if self.index.keys().isdisjoint(pairs):
            return []
        pairs.append(pairs[-1].split(" ")[1] + " .")
        whole, half = len(pairs) <= WINDOW, WINDOW // 2
        starts = [0] if whole else range(0, len(pairs) - half, half)
        found: dict[str, tuple[str, float, float]] = {}
        for at in starts:
            for notice in self._confirmed(set(pairs[at : at + WINDOW]), whole):
                found[notice[0]] = max(notice, found.get(notice[0], notice))
        return list(found.values())


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each family that a paragraph (line) has a notice of: id, ``line_no``, ``family``, ``probability``, ``overlap``.

    Texts without a notice have no row, nor have empty and null texts. Repeated rows repeat their notices.
    """
    rows = docs.select(F.col(id_col), text_of(text_col).alias("text"))
    lines = rows.select(F.explode(F.split("text", "\n")).alias("line")).where(~F.lower("line").rlike("licen|gnu|rights"))
    model = LicenseModel([r["line"][:2000] for r in lines.limit(UNKNOWN_SAMPLE).collect()])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in batch.itertuples(index=False):
                for n, line in enumerate(text.split("\n")):
                    found.extend((key, n, *notice) for notice in model.classify(line))
            yield pd.DataFrame(found, columns=[id_col, "line_no", "family", "probability", "overlap"])

    kind = dict(rows.dtypes)[id_col]
    return rows.mapInPandas(scan, f"`{id_col}` {kind}, line_no int, family string, probability double, overlap double")


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(documents(spark, base_dir))
