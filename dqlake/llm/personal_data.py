"""Find personal data: fixed patterns, and a trained character tagger that adds what they miss."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, text_of
from dqlake.llm.sequence_tagger import PADDING, SequenceTagger, inputs_of

KINDS = ("email", "ip", "card", "phone")
#: The tagger learns from this many labelled windows at most.
TRAINING_WINDOWS = 4000
TRAINING_CHARS = 88
TRAINING_STEPS = 300
#: Windows overlap by more than any span that the tagger is trained for.
WINDOW, OVERLAP = 512, 80
WINDOWS_AT_ONCE = 2048

Span = tuple[int, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the fixed patterns, by kind and start, in code points.

    Matches are leftmost and don't overlap within a kind. A match that fails its check (parts of an address up
    to 255, 16 to 19 digits with a Luhn sum, 8 to 15 digits of a phone number) is dropped.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def rewritten(kind: int, value: str, way: int) -> str:
    """The value as people write it to avoid the patterns."""
    if kind == 0:
        return re.sub(r"\.", (".", " dot ", "[dot]")[way], value.replace("@", (" at ", " at ", "[at]")[way]))
    if kind == 1:
        return value.replace(".", (" . ", "[.]", ",")[way])
    if kind == 2:
        digits = re.sub(r"\D", "", value)
        return (".", "/", "_")[way].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value.lstrip("+") if way else value.replace("+", "00 ")


def labelled_windows(docs: DataFrame, text_col: str = "text", limit: int = TRAINING_WINDOWS) -> pd.DataFrame:
    """``text`` and ``tags`` of windows around spans of the patterns, and around other figures and plain text of some texts.

    Half of the spans are rewritten as people obscure them, so that the tagger learns more than the patterns.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                draw = np.random.default_rng(len(text))
                spans = pattern_spans(text)
                for kind, start, end in spans:
                    if end - start > 60:
                        continue
                    left = int(draw.integers(2, TRAINING_CHARS - 60))
                    way, value = int(draw.integers(0, 6)), text[start:end]
                    value = rewritten(kind, value, way) if way < 3 else value
                    begin = max(0, start - left)
                    head, tail = text[begin:start], text[end : end + TRAINING_CHARS]
                    if not any(k != (kind, start, end) and k[1] < end + TRAINING_CHARS and k[2] > begin for k in spans):
                        tags = "0" * len(head) + str(kind + 1) * len(value) + "0" * len(tail)
                        rows.append(((head + value + tail)[:TRAINING_CHARS], tags[:TRAINING_CHARS]))
                figures = [m.start() for m in re.finditer(r"[0-9@]+", text)][:20]
                for at in [*figures, int(draw.integers(0, len(text) + 1))] if len(text) % 4 == 0 else ():
                    begin = max(0, at - int(draw.integers(0, TRAINING_CHARS)))
                    if not any(s < begin + TRAINING_CHARS and e > begin for _, s, e in spans):
                        plain = text[begin : begin + TRAINING_CHARS]
                        rows.append((plain, "0" * len(plain)))
            yield pd.DataFrame(rows, columns=["text", "tags"])

    return docs.select(text_of(text_col).alias("text")).mapInPandas(cut, "text string, tags string").limit(limit).toPandas()


def train_tagger(windows: pd.DataFrame, steps: int = TRAINING_STEPS) -> SequenceTagger | None:
    """A tagger fitted to labelled windows; none where they hold no span."""
    if not len(windows) or not windows["tags"].str.contains("[1-4]").any():
        return None
    x = np.full((TRAINING_CHARS, len(windows)), PADDING, dtype=np.uint8)
    y = np.zeros(x.shape, dtype=np.int64)
    for i, (text, tags) in enumerate(windows[["text", "tags"]].itertuples(index=False)):
        x[: len(text), i], y[: len(tags), i] = inputs_of(text), np.frombuffer(tags.encode(), dtype=np.uint8) - 48
    tagger = SequenceTagger(len(KINDS) + 1)
    tagger.fit(x, y, steps)
    return tagger


def reconciled(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of spans ``(kind, start, end, score)`` from overlapping windows, the set without overlaps of the highest total score."""
    spans = sorted(set(spans), key=lambda s: (s[2], s[1], s[0]))
    ends, best = [s[2] for s in spans], [(0.0, None)]
    for i, (_, start, _, score) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        best.append(max(best[i], (best[before][0] + score, (i, before)), key=lambda b: b[0]))
    out, at = [], len(spans)
    while at:
        if best[at][1] and best[at] is not best[at - 1]:
            i, before = best[at][1]
            out.append(spans[i][:3])
            at = before if i == at - 1 else i + 1
        else:
            at -= 1
    return sorted(out)


def _plausible(kind: int, value: str) -> bool:
    digits = len(re.findall("[0-9]", value))
    if kind == 0:
        return bool(re.search(r"[A-Za-z0-9](@|\W?\bat\b\W?).*[A-Za-z0-9](\.|\W?\bdot\b\W?)[A-Za-z]", value))
    if kind == 2:
        return 16 <= digits <= 19 and _luhn(re.sub(r"[^0-9]", "", value))
    return digits >= (4 if kind == 1 else 8) and not re.search("[A-Za-z]", value)


def tagged_spans(tagger: SequenceTagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans in each whole text: overlapping windows are decoded, then reconciled over the text."""
    starts = [(i, at) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - OVERLAP), WINDOW - OVERLAP)]
    found: list[list] = [[] for _ in texts]
    codes: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint8))
    for first in range(0, len(starts), WINDOWS_AT_ONCE):
        part = starts[first : first + WINDOWS_AT_ONCE]
        rows = np.full((len(part), WINDOW), PADDING, dtype=np.uint8)
        for k, (i, at) in enumerate(part):
            if codes[0] != i:
                codes = (i, inputs_of(texts[i]))
            piece = codes[1][at : at + WINDOW]
            rows[k, : len(piece)] = piece
        given = tagger.emissions(np.ascontiguousarray(rows.T))
        some, tags = tagger.decode(given)
        edges = np.diff(tags, axis=0, prepend=np.int8(0), append=np.int8(0)) != 0
        for k in np.flatnonzero(tags.any(axis=0)).tolist():
            i, at = part[some[k]]
            cuts = np.flatnonzero(edges[:, k]).tolist()
            for a, b in zip(cuts, [*cuts[1:], WINDOW], strict=True):
                kind = int(tags[min(a, WINDOW - 1), k])
                if kind and a < b:
                    score = given[kind, a:b, some[k]] - given[0, a:b, some[k]]
                    found[i].append((kind - 1, at + a, at + b, round(float(score.sum()), 3)))
    out = []
    for text, spans in zip(texts, found, strict=True):
        kept = []
        for kind, start, end in reconciled([s for s in spans if s[3] > 0]):
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip(" .,;:\n")), start + len(value.rstrip(" .,;:\n"))
            if start < end and _plausible(kind, text[start:end]):
                kept.append((kind, start, end))
        out.append(kept)
    return out


def find_personal_data(texts: list[str], tagger: SequenceTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans with those that the tagger adds beside them."""
    fixed = [pattern_spans(t) for t in texts]
    more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    return [(a, sorted([*a, *(s for s in b if all(s[1] >= e or s[2] <= f for _, f, e in a))])) for a, b in zip(fixed, more, strict=True)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the fixed patterns in each document, a digest of their spans, and all spans found."""
    docs = documents(spark, base_dir)
    tagger = train_tagger(labelled_windows(docs))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                part = batch.iloc[at : at + 512]
                for key, (fixed, spans) in zip(part["doc_id"], find_personal_data(part["text"].tolist(), tagger), strict=True):
                    n = [sum(k == kind for k, _, _ in fixed) for kind in range(len(KINDS))]
                    rows.append((key, *n, hashlib.sha256(_written(fixed).encode()).hexdigest(), _written(spans)))
                yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", text_of().alias("text")).mapInPandas(search, schema)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``. A null text stays null."""
    tagger = train_tagger(labelled_windows(docs, text_col))

    def clean(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if end > at:
                parts += [text[at : max(at, start)], f"[{KINDS[kind]}]" if start >= at else ""]
                at = end
        return "".join([*parts, text[at:]])

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 512):
                texts = batch.iloc[at : at + 512].tolist()
                found = find_personal_data([t or "" for t in texts], tagger)
                out += [t if t is None else clean(t, s) for t, (_, s) in zip(texts, found, strict=True)]
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(search, "string")(F.col(text_col)))
