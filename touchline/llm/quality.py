"""Quality filtering by weak supervision.

No single rule decides. Each rule looks at one signal of a text and votes that
it is good, votes that it is bad, or abstains. How far a rule can be trusted is
not set by hand but estimated from how the rules agree over the whole corpus:
expectation-maximisation finds, for each rule, how often it votes "good" on good
and on bad texts. A text's verdict is its posterior probability of being good.

Votes are three-valued, so a corpus of any size reduces to at most
3 ** len(RULES) counted vote patterns, and only those are fitted.

A null or empty text has no words; all its signals are 0 and most rules abstain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import SPACES, packed, unpacked, words

#: What is believed of a rule before it has been seen, as votes: good and bad ones on good texts,
#: then on bad texts. Ten votes of each weigh nothing in a corpus but keep odds finite in a small table.
PRIOR = (9.8, 0.2, 6.0, 4.0)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("_lines", "_letters", "_capitals", "_distinct", "_plain", "_marks", "_closed")


def with_signals(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``SIGNALS`` of each text, and helper columns that the rules read.

    ``n_repeat_words`` counts the words inside windows of three words that occur
    more than once in the text; ``n_dup_lines`` the lines equal to an earlier one.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    out = packed(df, F.col(text_col).alias("text")).withColumn("_words", words(text)).withColumn("_text_lines", F.filter(F.split(text, "\n", -1), lambda x: x.rlike(has_word)))
    n = F.size("_words")
    triples = F.arrays_zip("_words", F.slice("_words", 2, n), F.slice("_words", 3, n))
    out = out.withColumn("_triples", F.transform(F.slice(triples, 1, F.greatest(n - 2, F.lit(0))), lambda t: F.xxhash64(t)))
    # Only texts with a repeated window go on to the sort.
    repeats = F.size(F.array_distinct("_triples")) < F.size("_triples")
    placed = F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    twins = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    out = out.withColumn("_starts", F.sort_array(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    plain = F.translate(text, SPACES, "")
    out = out.withColumn("_letter_text", F.regexp_replace(plain, r"\P{L}+", ""))
    return unpacked(
        out,
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(plain).cast("long"),
        n_symbols=(F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        n_dup_lines=(F.size("_text_lines") - F.size(F.array_distinct("_text_lines"))).cast("long"),
        n_repeat_words=F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"),
        _lines=F.size("_text_lines"),
        _letters=F.length("_letter_text"),
        _capitals=F.length(F.regexp_replace("_letter_text", r"\P{Lu}+", "")),
        _distinct=F.size(F.array_distinct("_words")),
        _plain=F.size(F.filter("_words", lambda x: x.rlike(r"^[\p{L}\p{M}]+[.,;:!?]?$"))),
        _marks=(F.length(text) - F.length(F.translate(text, "!?", ""))),
        _closed=F.size(F.filter("_text_lines", lambda x: x.rlike(r"[.!?:;\"'»”)\]…。]\s*$"))),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def _share(a: str, b: str) -> Column:
    return F.col(a) / F.greatest(F.col(b), F.lit(1))


# Each rule votes only where its signal speaks clearly. The limits follow what
# running prose in European languages looks like.
RULES: Mapping[str, Callable[[], Column]] = {
    "length": lambda: _vote(F.col("n_words") >= 50, F.col("n_words") < 3),
    "word_length": lambda: _vote(_share("word_chars", "n_words").between(3.5, 7), (_share("word_chars", "n_words") > 12) & (F.col("n_words") >= 20)),
    "symbols": lambda: _vote(_share("n_symbols", "n_words") < 0.02, (_share("n_symbols", "n_words") > 0.2) & (F.col("n_words") >= 5)),
    "letters": lambda: _vote(_share("_letters", "word_chars") > 0.9, (_share("_letters", "word_chars") < 0.85) & (F.col("n_words") >= 20)),
    "plain_words": lambda: _vote(_share("_plain", "n_words") > 0.85, (_share("_plain", "n_words") < 0.7) & (F.col("n_words") >= 20)),
    "repeated_lines": lambda: _vote(_share("n_dup_lines", "_lines") < 0.1, (_share("n_dup_lines", "_lines") > 0.5) & (F.col("_lines") >= 4)),
    "repeated_words": lambda: _vote(_share("n_repeat_words", "n_words") < 0.1, _share("n_repeat_words", "n_words") > 0.5),
    "vocabulary": lambda: _vote(_share("_distinct", "n_words") > 0.4, (_share("_distinct", "n_words") < 0.1) & F.col("n_words").between(50, 5000)),
    "capitals": lambda: _vote(_share("_capitals", "word_chars") < 0.1, (_share("_capitals", "word_chars") > 0.4) & (F.col("n_words") >= 20)),
    "exclamations": lambda: _vote(_share("_marks", "n_words") < 0.1, (_share("_marks", "n_words") > 0.5) & (F.col("n_words") >= 20)),
    "sentences": lambda: _vote(_share("_closed", "_lines") > 0.7, (_share("_closed", "_lines") < 0.1) & (F.col("n_words") >= 50)),
}


@dataclass(frozen=True)
class Reliability:
    """Share of good texts, and per rule its chance to vote "good" on good and on bad texts."""

    good: float
    rules: Mapping[str, tuple[float, float]]


def _posterior(votes: tuple[int, ...], model: Reliability) -> float:
    odds = math.log(model.good / (1 - model.good))
    for vote, (on_good, on_bad) in zip(votes, model.rules.values()):
        if vote:
            odds += math.log(on_good / on_bad if vote > 0 else (1 - on_good) / (1 - on_bad))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def fit_votes(patterns: Mapping[tuple[int, ...], int], rules: Sequence[str], rounds: int = 500) -> Reliability:
    """Expectation-maximisation over counted vote patterns (1 good, -1 bad, 0 abstains; one vote per rule).

    Iteration ends when no parameter moves by more than 1e-6, or after ``rounds`` rounds.
    Without votes the starting values come back.
    """
    start = PRIOR[0] / (PRIOR[0] + PRIOR[1]), PRIOR[2] / (PRIOR[2] + PRIOR[3])
    model = Reliability(0.9, dict.fromkeys(rules, start))
    for _ in range(rounds if patterns else 0):
        total = good_total = 0.0
        tallies = [list(PRIOR) for _ in rules]
        for votes, n in patterns.items():
            p = _posterior(votes, model)
            total, good_total = total + n, good_total + n * p
            for tally, vote in zip(tallies, votes):
                if vote:
                    tally[0 if vote > 0 else 1] += n * p
                    tally[2 if vote > 0 else 3] += n * (1 - p)
        shares = {name: (g / (g + gb), b / (b + bb)) for name, (g, gb, b, bb) in zip(rules, tallies)}
        fitted = Reliability(min(max(good_total / total, 0.01), 0.99), shares)
        moved = max(abs(fitted.good - model.good), *(abs(x - y) for r in rules for x, y in zip(fitted.rules[r], model.rules[r])))
        model = fitted
        if moved < 1e-6:
            break
    return model


def fit(signals: DataFrame) -> Reliability:
    """Estimate the rules' reliability from the votes on all rows of ``with_signals``."""
    counted = signals.groupBy(*[rule().alias(name) for name, rule in RULES.items()]).count().collect()
    return fit_votes({tuple(row)[:-1]: row["count"] for row in counted}, list(RULES))


def with_verdict(signals: DataFrame, model: Reliability, least: float = 0.5) -> DataFrame:
    """Add ``p_good``, the posterior probability that a text is good, and ``good`` (at least ``least``)."""
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for name, (on_good, on_bad) in model.rules.items():
        vote = RULES[name]()
        odds = odds + F.when(vote == 1, math.log(on_good / on_bad)).when(vote == -1, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
    return signals.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("good", F.col("p_good") >= least).drop(*_MORE)
