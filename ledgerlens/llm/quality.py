"""Rule-based quality filter: a table of thresholds compiled into one projection.

``verdict`` measures a text and names the rules it fails; ``keep_good`` filters by it. Both are
built-in expressions of the row alone, so the filter runs inside the scan, without a shuffle.
NULL and empty texts measure 0 everywhere and fail the minimum length; very long texts are measured
whole; repeated rows are judged one by one; other columns pass through, whatever their names. Rules
on function words judge only texts in a language whose words are listed, so texts in another or an
unknown language are never dropped for lack of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import bind, full_text, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# The most frequent function words of these languages: English, German, French and Spanish.
LISTED_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that it for was on with be as this by at are from or "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine sie "
    "le la les et de en un une du que est pour qui dans par pas au "
    "el y los se las por con no su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= (numerator + offset) / denominator <= high``.

    An offset keeps a lower bound from judging short texts on a handful of words. With ``languages``
    only documents in one of them are judged.
    """

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None
    offset: int = 0
    languages: tuple[str, ...] = ()

    def fails(self, measures: Column, lang: Column) -> Column:
        value = (measures[self.numerator] + self.offset).cast("double")
        if self.denominator:
            value = value / F.greatest(measures[self.denominator], F.lit(1))
        below = F.lit(False) if self.low is None else value < self.low
        above = F.lit(False) if self.high is None else value > self.high
        judged = lang.isin(*self.languages) if self.languages else F.lit(True)
        return judged & (below | above)


RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("shouting", "n_exclamations", "n_words", high=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02, offset=2, languages=LISTED_LANGUAGES),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=0.2),
)


def _count(text: Column, pattern: str) -> Column:
    """How many single characters of the text match."""
    return F.size(F.split(text, pattern, -1)) - 1


def _repeated_words(ws: Column) -> Column:
    """Number of words inside windows of five words that occur at least twice in the text."""
    starts = F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.array_join(F.slice(ws, i, WINDOW), " "))

    def covered(keys: Column) -> Column:
        # Sorted by window, equal windows are neighbours.
        ranked = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        repeats = bind(ranked, lambda s: F.filter(s, lambda x, j: F.coalesce(
            (x.k == F.get(s, j - 1).k) | (x.k == F.get(s, j + 1).k), F.lit(False))))
        at = F.sort_array(F.transform(repeats, lambda x: x.i))
        # Each window adds the words up to the next repeated window, five at most.
        steps = bind(at, lambda p: F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                     lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(ws) < WINDOW + 1, 0).otherwise(bind(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))))


def measures(text: Column) -> Column:
    """A struct of the text's measures, all long."""
    text = full_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def fields(ws: Column, ls: Column) -> Column:
        found = {
            "n_words": F.size(ws),
            "word_chars": F.char_length(F.array_join(ws, "")),
            "n_symbols": _count(text, SYMBOLS),
            "n_exclamations": _count(text, "!"),
            "n_stop_words": F.size(F.filter(ws, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_lines": F.size(ls),
            "n_dup_lines": F.size(ls) - F.size(F.array_distinct(ls)),
            "n_repeat_words": _repeated_words(ws),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    return bind(words(text), lambda ws: bind(lines, lambda ls: fields(ws, ls)))


def verdict(text: Column, lang: Column | None = None, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of the measures, ``failed`` (names of the rules the text fails) and ``kept``.

    ``lang`` is a language tag such as ``en`` or ``en-GB``; without it the language is unknown.
    """
    tag = F.lit(None).cast("string") if lang is None else F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0))

    def judged(m: Column) -> Column:
        failed = F.array_compact(F.array(*[F.when(r.fails(m, tag), F.lit(r.name)) for r in rules]))
        return F.struct(m.alias("measures"), failed.alias("failed"))

    return bind(bind(measures(text), judged), lambda v: F.struct(
        v.measures.alias("measures"), v.failed.alias("failed"), (F.size(v.failed) == 0).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str | None = None,
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    return docs.where(verdict(docs[text_col], docs[lang_col] if lang_col else None, rules).kept)
