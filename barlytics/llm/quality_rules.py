"""Document quality rules as one short-circuit cascade of SQL expressions.

Every document gets its word and repetition counts and a hard floor.  The other
rules only decide keep or drop, so their order is free: each rule's cost and
rejection rate are measured on a small sample of documents that pass the floor, and
the cascade tries the rule with the most rejections per second first.  ``CASE`` stops at the first rule that
rejects.  The order changes the speed, never the result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 8
FLOOR = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
SAMPLE_ROWS = 250
# How often a rule is run over the sample while it is timed, so that its own work outweighs the job's.
TIMED_RUNS = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``reject``, SQL over ``text``, ``words`` and the counts, is true."""

    name: str
    reject: str


DEFAULT_RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("capitals", f"5 * (length(text) - length(translate(text, '{UPPER}', ''))) > 2 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("stutter", "10 * size(filter(words, (w, i) -> w = get(words, i - 1))) > 3 * n_words"),
    Rule("duplicate_lines", "2 * n_dup_lines > n_lines"),
)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, words`` with the counts that the rules use.

    Words are runs of non-space characters.  ``n_repeat_words`` counts the words
    that lie in an 8-word window found twice or more in the text: windows are
    compared by 64-bit hashes, and only texts with a repeated hash are sorted.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).select(
        "doc_id",
        "text",
        F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')").alias("words"),
        F.expr(rf"filter(split(text, '\n'), l -> translate(l, '{SPACES}', '') != '')").alias("lines"),
    )
    parts = ", ".join(f"get(hashes, i + {k})" for k in range(WINDOW_WORDS))
    hashed = words.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.expr(f"length(translate(text, '{SPACES}', ''))").cast("long").alias("word_chars"),
        F.expr(f"length(text) - length(translate(text, '{SYMBOLS}', ''))").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
    )
    windows = hashed.withColumn(
        "windows",
        F.expr(f"transform(slice(hashes, 1, greatest(size(hashes) - {WINDOW_WORDS - 1}, 0)), (h, i) -> xxhash64({parts}))"),
    ).drop("hashes")
    ordered = windows.withColumn(
        "ordered",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows) "
            "THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"
        ),
    ).drop("windows")
    starts = ordered.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(ordered, (x, k) -> x.h = get(ordered, k - 1).h OR x.h = get(ordered, k + 1).h), x -> x.i))"
        ),
    ).drop("ordered")
    covered = (
        f"aggregate(transform(starts, (s, k) -> least({WINDOW_WORDS}, coalesce(get(starts, k + 1) - s, {WINDOW_WORDS}))), "
        "0L, (a, x) -> a + x)"
    )
    return starts.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0))).drop("starts")


def measure_rules(counted: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[tuple[Rule, float, float]]:
    """Each rule with its rejection rate and its seconds for one run over the sample.

    The sample holds those of ``sample_rows`` documents that pass the floor.  A rule's time is what its job
    takes longer than that of a rule which never rejects, each after a first run that compiles it.
    """
    # The floor is applied to finished counts; pushed below them, a filter would compute them many times.
    rows = [r for r in counted.withColumn("failed", F.expr(FLOOR)).take(sample_rows) if not r.failed]
    if not rows:
        return [(rule, 0.0, 0.0) for rule in rules]
    sample = counted.sparkSession.createDataFrame([r[:-1] for r in rows], counted.schema).coalesce(1)
    repeated = sample.withColumn("_run", F.explode(F.sequence(F.lit(1), F.lit(TIMED_RUNS))))

    def run(reject: str) -> tuple[float, float]:
        job = repeated.agg(F.avg(F.coalesce(F.expr(reject), F.lit(False)).cast("int")))
        job.first()
        start = time.perf_counter()
        rate = job.first()[0]
        return rate, time.perf_counter() - start

    _, idle = run("n_words < 0")
    measured = [(rule, *run(rule.reject)) for rule in rules]
    return [(rule, rate, max(seconds - idle, 0.0) / TIMED_RUNS) for rule, rate, seconds in measured]


def order_rules(measured: list[tuple[Rule, float, float]]) -> list[Rule]:
    """Rules by falling rejections per second; one that never rejects comes last.

    Times below a tenth of a millisecond are noise and count as that.
    """
    return [rule for rule, _, _ in sorted(measured, key=lambda m: -m[1] / max(m[2], 1e-4))]


def quality_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: the counts, ``base_failed`` and ``kept``.

    The floor rejects texts under 20 words and texts with over 30 % of their words
    in repeated windows.  A NULL text has no words and fails it.  Ids may be NULL or
    repeat; each row is judged alone.  Other columns are ignored.
    """
    counted = text_counts(docs, id_col, text_col)
    ordered = order_rules(measure_rules(counted, rules)) if rules else []
    steps = " ".join(f"WHEN {r.reject} THEN false" for r in ordered)
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.expr(FLOOR).alias("base_failed"),
        F.expr(f"CASE WHEN {FLOOR} THEN false {steps} ELSE true END").alias("kept"),
    )
