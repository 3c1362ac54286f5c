"""Quality rules over texts, evaluated as a short-circuit cascade of SQL expressions."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A reason to reject a row: ``rejects`` is true for bad rows; NULL counts as false."""

    name: str
    rejects: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row however often ``body`` names it inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """The words of ``text``: its longest stretches without ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _longer(step: int, hashes: Column) -> Column:
    """Hashes of the stretches made of one that ``hashes`` has and the one ``step`` words on."""
    return F.transform(
        F.slice(hashes, F.lit(1), F.size(hashes) - step), lambda h, i: F.xxhash64(h, F.get(hashes, i + step))
    )


def stuttered_words(words: Column) -> Column:
    """How many words equal the word before them."""
    return let(words, lambda found: F.size(F.filter(found, lambda word, i: word == F.get(found, i - 1))))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a stretch of ``window`` words that the text holds twice or more.

    Stretches are compared by 64-bit hash. Only texts whose hashes repeat sort
    them; the words covered are then counted from one repeated start to the next.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))),
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated_starts(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda order: F.filter(
                order,
                lambda x, i: (x["h"] == F.get(order, i + 1)["h"]) | (x["h"] == F.get(order, i - 1)["h"]),
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(repeated_starts(hashes), covered)
        )

    stretches, length = F.transform(words, lambda word: F.xxhash64(word)), 1
    while length < window:
        step = min(length, window - length)
        stretches, length = let(stretches, partial(_longer, step)), length + step
    return F.when(F.size(words) <= window, 0).otherwise(let(stretches, count))


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its words and n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    A NULL text has no words. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn("words", words_of(text))
    return counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_dup_lines": repeated_lines(text).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        }
    )


def text_rules(text_col: str = "text") -> list[Rule]:
    """Rules for prose in any language, over a text and the counts of ``with_text_statistics``.

    Each threshold lies far outside what ordinary prose shows, so that a rule
    alone may reject.
    """
    text, n = F.coalesce(F.col(text_col), F.lit("")), F.col("n_words")
    others = F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]"))
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    return [
        Rule("few words", n < 20),
        Rule("repeated passages", 100 * F.col("n_repeat_words") > 30 * n),
        Rule("symbols instead of words", 10 * F.col("n_symbols") > n),
        Rule("repeated lines", 3 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("odd word length", (F.col("word_chars") > 15 * n) | (F.col("word_chars") < 2 * n)),
        Rule("mostly capitals", 2 * capitals > F.col("word_chars")),
        Rule("few letters", 10 * others > 4 * F.col("word_chars")),
        Rule("stuttered words", 10 * stuttered_words(F.col("words")) > 3 * n),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by the share of ``sample`` each rejects per second it takes, best first.

    Both are measured: every rule runs alone over the sample, with whatever
    columns it needs computed then, and the time of a rule that rejects nothing
    is taken off. The order changes the time a cascade takes, never its verdict.
    """

    def measured(rejects: Column) -> tuple[float, int]:
        rejected = sample.agg(F.count_if(rejects))
        rejected.first()  # compiles
        times = []
        for _ in range(3):
            began = time.perf_counter()
            n = rejected.first()[0]
            times.append(time.perf_counter() - began)
        return min(times), n

    empty, _ = measured(F.lit(False))
    worth = []
    for rule in rules:
        seconds, n = measured(rule.rejects)
        worth.append((n / max(seconds - empty, 1e-4), rule))
    return [rule for _, rule in sorted(worth, key=lambda x: -x[0])]


def cascade(rules: list[Rule]) -> Column:
    """True where no rule rejects the row. The rules after the first that rejects aren't evaluated."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """``docs`` with the text statistics and ``kept``: whether the row passes every one of ``text_rules``.

    The texts of ``sample_rows`` rows at most, the first that Spark finds, serve
    to order the rules and nothing else. Defined results for odd input: a NULL
    text counts as empty and is not kept; repeated rows each get a row; columns
    named like the statistics or kept are replaced and others passed on; an
    empty table gives an empty result.
    """
    texts = docs.select(text_col)
    sample = docs.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)
    rules = order_rules(with_text_statistics(sample, text_col), text_rules(text_col))
    return with_text_statistics(docs, text_col).withColumn("kept", cascade(rules)).drop("words")
