"""Quality filtering by weak supervision: rules vote or abstain, and expectation-maximisation weighs them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, stored, text_of, words_of

#: Words in a window that counts as repeated.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
EM_ROUNDS = 100
#: A bad text does more harm in training than a good one that is missing.
MIN_QUALITY = 0.8
#: Long texts repeat their common words, so few distinct words say nothing above this length.
DISTINCT_UP_TO = 2000

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks",
    "n_letters", "n_capitals", "n_distinct", "n_stutters",
)


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that the rules read; a column of ``docs`` with the same name is replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words inside windows of
    five that occur twice or more), ``n_lines`` (lines with a word), ``n_marks`` (exclamation marks), ``n_letters`` (and digits),
    ``n_capitals``, ``n_distinct`` (different words) and ``n_stutters`` (words equal to the next one). All are 0 for
    an empty text. Arrays stay inside their row: nothing is shuffled.
    """
    text = text_of(text_col)
    df = docs.drop(*MEASURES).withColumn("_words", words_of(text))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumns({
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_line_hashes": F.transform("_lines", lambda x: F.xxhash64(x)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_marks": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }).drop("_words", "_lines")
    window = F.transform("_hashes", lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW))))
    window = F.slice(window, F.lit(1), F.size("_hashes") - (WINDOW - 1))
    df = df.withColumns({
        "n_lines": F.size("_line_hashes").cast("long"),
        "n_dup_lines": (F.size("_line_hashes") - F.size(F.array_distinct("_line_hashes"))).cast("long"),
        "n_distinct": F.size(F.array_distinct("_hashes")).cast("long"),
        "n_stutters": F.size(F.filter("_hashes", lambda h, i: h == F.get("_hashes", i + 1))).cast("long"),
        "_windows": F.when(F.size("_hashes") >= WINDOW, window),
    }).drop("_hashes", "_line_hashes")
    # Texts without a repeated window, nearly all, skip the sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(repeats, placed)).drop("_windows")

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1)["h"], F.get("_sorted", i + 1)["h"]
        return F.when(x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after), x["i"])

    df = df.withColumn("_at", F.sort_array(F.array_compact(F.transform("_sorted", twice)))).drop("_sorted")
    gaps = F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_at")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, dict[str, Column]]:
    """Rules by the kind of fault they look for, each with its vote on a row of measures: 1 good, -1 bad, 0 when it can't tell.

    The rules of one kind overlap, so that each can be measured by the others.
    """
    n, letters = F.greatest("n_words", F.lit(1)), F.greatest("n_letters", F.lit(1))
    others = F.col("word_chars") - F.col("n_letters")
    few_distinct = (F.col("n_distinct") < 0.3 * n) & F.col("n_words").between(3 * MIN_WORDS, DISTINCT_UP_TO)
    return {
        "symbols": {
            "symbols": _vote(F.col("n_symbols") > 0.1 * n, F.col("n_symbols") <= 0.02 * n),
            "other_characters": _vote(others > 0.1 * letters, others <= 0.06 * letters),
            "word_length": _vote(~F.col("word_chars").between(2.5 * n, 15 * n), F.col("word_chars").between(3 * n, 10 * n)),
        },
        "repetition": {
            "repeats": _vote(F.col("n_repeat_words") > 0.2 * n, F.col("n_repeat_words") <= 0.05 * n),
            "stutters": _vote(F.col("n_stutters") > 0.1 * n, F.col("n_stutters") <= 0.02 * n),
            "distinct_words": _vote(few_distinct, F.col("n_distinct") > 0.5 * n),
            "lines": _vote((F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines")), (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 2)),
        },
        "shouting": {
            "marks": _vote(F.col("n_marks") > 0.1 * n, F.col("n_marks") <= 0.02 * n),
            "capitals": _vote(F.col("n_capitals") > 0.3 * letters, F.col("n_capitals") <= 0.1 * letters),
        },
    }


def _shares(logs: list[float]) -> list[float]:
    top = max(logs)
    parts = [math.exp(x - top) for x in logs]
    return [p / sum(parts) for p in parts]


def fit_votes(patterns: dict[tuple[int, ...], int], kinds: list[list[int]]) -> dict[tuple[int, ...], float]:
    """Posterior probability that a row is good, for each pattern of votes and its number of rows.

    ``kinds`` lists the places of the rules that look for one kind of fault. A row is good or has one of these
    faults. Expectation-maximisation estimates how common each is and how every rule votes on it, smoothed by
    one row for each vote; nothing else is fixed. It starts from the majority within each kind. Abstaining tells
    nothing. A pattern without rows is judged, but teaches nothing.
    """
    total = sum(patterns.values())
    belief = {p: _shares([0.0, *(-1.0 - 4.0 * sum(p[j] for j in kind) for kind in kinds)]) for p in patterns}
    states = range(len(kinds) + 1)
    rules = sorted(j for kind in kinds for j in kind)
    for _ in range(EM_ROUNDS):
        logs = [math.log((sum(belief[p][y] * n for p, n in patterns.items()) + 1) / (total + len(states))) for y in states]
        seen = {(j, v, y): 1.0 for j in rules for v in (-1, 0, 1) for y in states}
        for p, n in patterns.items():
            for y in states if n else ():
                for j in rules:
                    seen[j, p[j], y] += n * belief[p][y]
        sums = {(j, y): sum(seen[j, v, y] for v in (-1, 0, 1)) for j in rules for y in states}
        seen = {(j, v, y): math.log(n / sums[j, y]) for (j, v, y), n in seen.items()}
        before = belief
        belief = {p: _shares([logs[y] + sum(seen[j, p[j], y] for j in rules if p[j]) for y in states]) for p in patterns}
        if all(abs(belief[p][0] - before[p][0]) < 1e-9 for p in patterns):
            break
    return {p: b[0] for p, b in belief.items()}


def judge(measured: DataFrame, learn_from: DataFrame | None = None, threshold: float = MIN_QUALITY) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to rows with measures.

    Accuracies are learnt from the vote patterns of all rows of ``learn_from`` (default: the same rows). There
    are at most ``3 ** rules`` patterns, so the pattern table that comes to the driver and goes back has a fixed bound.
    """
    kinds = votes()
    cast = {name: vote for rules in kinds.values() for name, vote in rules.items()}
    places = {name: j for j, name in enumerate(cast)}

    def counted(rows: DataFrame) -> dict[tuple[int, ...], int]:
        found = rows.select(*(v.alias(k) for k, v in cast.items())).groupBy(*cast).count().collect()
        return {tuple(r[k] for k in cast): r["count"] for r in sorted(found)}

    patterns = counted(measured)
    if learn_from is not None:
        patterns = dict.fromkeys(patterns, 0) | counted(learn_from)
    good = fit_votes(patterns, [[places[name] for name in rules] for rules in kinds.values()])
    names = [f"_vote_{k}" for k in cast]
    schema = ", ".join(f"{n} int" for n in names) + ", _quality double"
    table = measured.sparkSession.createDataFrame([(*p, q) for p, q in good.items()], schema)
    same = [v == F.col(n) for v, n in zip(cast.values(), names, strict=True)]
    joined = measured.join(F.broadcast(table), same, "left").drop(*names)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return joined.withColumns({
        "base_failed": failed,
        "quality": F.col("_quality"),
        "kept": ~failed & (F.col("_quality") >= threshold),
    }).drop("_quality")


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    The measures are written with the rows, so that learning and judging read them instead of the texts.
    """
    packed = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("text"))
    measured = with_measures(packed).drop("text")
    return judge(stored(measured, "measured")).where("kept").select("_row.*")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    measured = with_measures(documents(spark, base_dir).select("doc_id", "text")).drop("text")
    out = judge(stored(measured, "quality"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "quality")
