"""Rule-based document quality, evaluated as a short-circuit cascade.

A document is kept if no rule rejects it.  Since the verdict does not depend
on the order of the rules, each task is free to choose the cheapest order: on
its first documents it runs every rule, measuring cost and rejections, and
then orders the rules by rejections per second, so that most bad documents
are rejected by the first cheap rule and the rest of the rules never run.
Every task measures its own sample, so no extra pass over the corpus is
needed and a part of the corpus with other faults gets another order.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.llm.text_stats import TextStats
from touchline.llm.texts import Compute, map_texts

Rule = Callable[[TextStats], bool]

# Limits of the base check: fewest words, and the greatest percentage of words in repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each rule says whether it rejects a document.
RULES: dict[str, Rule] = {
    "symbols": lambda t: t.n_symbols > 0.1 * t.n_words,
    "exclamations": lambda t: t.n_exclamations > 0.3 * t.n_words,
    "capitals": lambda t: t.n_upper > 0.5 * t.n_letters,
    "digits": lambda t: t.n_digits > 0.6 * t.word_chars,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "stutter": lambda t: t.n_stutters > 0.2 * t.n_words,
    "repeated_lines": lambda t: t.n_dup_lines > 0.5 * len(t.lines),
}

STATS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
         "n_repeat_words bigint")


def base_failed(t: TextStats) -> bool:
    """Too few words, or too many of them in repeated five-word windows."""
    return t.n_words < MIN_WORDS or 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words


class Cascade:
    """Rules run in order of rejections per second, as measured on the first ``sample`` texts."""

    def __init__(self, rules: dict[str, Rule], sample: int, clock: Callable[[], float]):
        self.rules, self.left, self.clock = rules, sample, clock
        self.order = list(rules)
        self.seconds = dict.fromkeys(rules, 0.0)
        self.rejections = dict.fromkeys(rules, 0)

    def rejects(self, t: TextStats) -> bool:
        if self.left <= 0:
            return any(self.rules[name](t) for name in self.order)
        found = False
        for name, rule in self.rules.items():
            began = self.clock()
            rejected = rule(t)
            self.seconds[name] += self.clock() - began
            self.rejections[name] += rejected
            found |= rejected
        self.left -= 1
        if self.left == 0:
            self.order.sort(key=lambda name: -self.rejections[name] / max(self.seconds[name], 1e-9))
        return found


def judge(docs: DataFrame, keep: list[str], text: str = "text", rules: dict[str, Rule] | None = None,
          sample: int = 200, with_stats: bool = True) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``base_failed`` and ``kept`` for every row.

    ``with_stats`` adds the counts of the base check: words, code points in
    words, symbol characters, lines equal to an earlier line, and words in
    repeated five-word windows.  ``sample`` is how many texts each task
    measures before it fixes its order.  NULL and empty texts have no words
    and fail the base check; repeated rows are judged one by one; an empty
    table gives an empty result; kept columns with the name of an added one
    are replaced.
    """
    chosen = RULES if rules is None else rules

    def start() -> Compute:
        cascade = Cascade(chosen, sample, time.perf_counter)

        def compute(texts: list[bytes | None]) -> list:
            rows = []
            for text in texts:
                t = TextStats(text)
                counts = (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines,
                          t.n_repeat_words) if with_stats else ()
                failed = base_failed(t)
                rows.append((*counts, failed, not failed and not cascade.rejects(t)))
            return list(zip(*rows, strict=True)) or [[]] * (7 if with_stats else 2)
        return compute

    fields = "base_failed boolean, kept boolean"
    return map_texts(docs, keep, f"{STATS}, {fields}" if with_stats else fields, start, text)
