"""Text statistics, and quality rules learned from them.

The statistics are plain counts over the whole text.  Sequential covering
learns an ordered list of rules from labelled statistics: each rule is a
conjunction of thresholds, grown until it meets hardly any good text and then
pruned on rows that it has not seen; the rows it covers are set aside and the
next rule is learned from the rest.  The list becomes a Spark conditional
expression that people can read and change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks",
)
#: What rules may test: a name, and the counts it divides.
RATIOS = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _covered_words(runs: Column) -> Column:
    """Words inside runs of three that occur again; ``runs`` is sorted by run."""
    last = F.size(runs) - 1
    places = F.transform(
        runs,
        lambda run, at: F.when(
            ((at > 0) & (runs[F.greatest(at - 1, F.lit(0))]["run"] == run["run"]))
            | ((at < last) & (runs[F.least(at + 1, last)]["run"] == run["run"])),
            run["at"],
        ),
    )
    # Runs overlap, so each adds the words since the last one began, three at most.
    return F.aggregate(
        F.sort_array(F.filter(places, lambda at: at.isNotNull())),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda done, at: F.struct(
            (done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"), at.alias("last")
        ),
        lambda done: done["words"],
    )


def _word_counts(words: Column) -> Column:
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda at: F.struct(
            F.xxhash64(words[at], words[at + 1], words[at + 2]).alias("run"), at.alias("at")
        ),
    )
    repeated = F.when(F.size(words) >= 3, _let(F.sort_array(runs), _covered_words)).otherwise(0)
    return F.struct(F.size(words).alias("n_words"), repeated.alias("n_repeat_words"))


def with_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns of ``COUNTS``, which replace any of these names.

    ``n_words`` counts runs of anything but white space, ``word_chars`` the
    characters in them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines``
    lines with a word and ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` words in runs of three that occur again in the text,
    ``n_capitals`` upper-case letters and ``n_marks`` exclamation and question
    marks.  A null text counts as empty, and every count is then 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def matched(pattern: str) -> Column:
        return F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))

    words = F.filter(F.split(whole, SPACE), lambda word: word != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_lines = _let(
        lines,
        lambda found: F.struct(
            F.size(found).alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
        ),
    )
    counts = {
        "n_words": F.col("__words.n_words"),
        "word_chars": F.length(whole) - matched(SPACE),
        "n_symbols": matched(r"[#*$%&|<>]"),
        "n_lines": F.col("__lines.n_lines"),
        "n_dup_lines": F.col("__lines.n_dup_lines"),
        "n_repeat_words": F.col("__words.n_repeat_words"),
        "n_capitals": matched(r"\p{Lu}"),
        "n_marks": matched(r"[!?]"),
    }
    return (
        documents.withColumns({"__words": _let(words, _word_counts), "__lines": by_lines})
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("__words", "__lines")
    )


@dataclass(frozen=True)
class Condition:
    """``ratio`` at least (or, if not ``above``, at most) ``bound``."""

    ratio: str
    above: bool
    bound: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.ratio]
        return values >= self.bound if self.above else values <= self.bound

    def column(self) -> Column:
        value = ratio(self.ratio)
        return value >= self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.ratio} {'>=' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def ratio(name: str) -> Column:
    """A ratio of ``RATIOS`` from the count columns; 0 where it would divide by 0."""
    over, under = RATIOS[name]
    value = F.col(over).cast("double")
    return value if under is None else F.when(F.col(under) > 0, value / F.col(under)).otherwise(0.0)


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, steps: int) -> Rule:
    """Add the condition that gains most information until no good row is covered."""
    rule: Rule = ()
    while (rows & ~bad).any() and len(rule) < len(RATIOS):
        hits, misses = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            bounds = np.unique(np.quantile(values[rows], np.linspace(0, 1, steps)))
            for condition in (Condition(name, above, float(b)) for b in bounds for above in (True, False)):
                kept = rows & condition.holds(table)
                p, n = (kept & bad).sum(), (kept & ~bad).sum()
                found = p * (np.log2(p / (p + n)) - np.log2(hits / (hits + misses))) if p else 0.0
                if found > gain:
                    best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        rows = rows & best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, certainty: float = 0.8, steps: int = 33) -> list[Rule]:
    """Rules for bad rows in order; each is right for ``certainty`` of the unseen rows it covers."""
    left = np.ones(len(bad), bool)
    unseen = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    while (left & bad & ~unseen).any() and (left & bad & unseen).any():
        rule = _grow(table, bad, left & ~unseen, steps)

        def worth(part: Rule) -> tuple[float, int]:
            rows = _covered(part, table, left & unseen)
            hits = (rows & bad).sum()
            return (hits + 1) / (rows.sum() + 2), -len(part)

        if not rule:
            break
        rule = max((rule[:size] for size in range(1, len(rule) + 1)), key=worth)
        rows = _covered(rule, table, left)
        if worth(rule)[0] < certainty or not rows.any():
            break
        rules.append(rule)
        left = left & ~rows
    return rules


def fit_quality_rules(labelled: DataFrame, certainty: float = 0.8) -> list[Rule]:
    """Learn rules from labelled texts (columns text and label, 1 for good).

    Only the ratios come to the driver, one short row for each labelled text,
    so pass a sample of bounded size.  Without bad examples there is no rule.
    """
    names = list(RATIOS)
    rows = (
        with_text_statistics(labelled.select("text", "label"))
        .select("label", *(ratio(name).alias(name) for name in names), F.xxhash64("text").alias("order"))
        .collect()
    )
    rows.sort(key=lambda row: row.order)
    table = {name: np.array([row[name] for row in rows], float) for name in names}
    return learn_rules(table, np.array([row.label == 0 for row in rows], bool), certainty)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that fits a row of counts, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        fits = F.lit(True)
        for condition in rules[number - 1]:
            fits = fits & condition.column()
        out = F.when(fits, number).otherwise(out)
    return out


def apply_quality_rules(
    documents: DataFrame, rules: list[Rule], text: str = "text", least_words: int = 50, most_repeated: int = 50
) -> DataFrame:
    """``documents`` with their counts, base_failed, rule and kept; every row stays.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with
    more than ``most_repeated`` percent of them in repeated runs of three.
    ``rule`` is the number of the learned rule that rejects the text, or null,
    and ``kept`` is true if neither objects.
    """
    words = F.col("n_words")
    return (
        with_text_statistics(documents, text)
        .withColumn("base_failed", (words < least_words) | (100 * F.col("n_repeat_words") > most_repeated * words))
        .withColumn("rule", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
