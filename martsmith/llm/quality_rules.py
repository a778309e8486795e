"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Requires no shuffle and runs no Python on the executors. The metrics follow those published for web corpora
(Rae et al., "Scaling Language Models", 2021, appendix A).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.corpus import sanitize_text, with_struct_fields
from martsmith.llm.spans import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The most frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au avec dans du est et le les ne par pas pour qui sur une
    """.split())

# Maps each ratio to its (numerator, denominator) fields in `text_counts`. A zero denominator gives a ratio of 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or ratio, applied to texts with at least ``from_words`` words."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        value = measure(counts, self.measure)
        too_low = F.lit(False) if self.at_least is None else value < self.at_least
        too_high = F.lit(False) if self.at_most is None else value > self.at_most
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


RULES = (
    Rule("length", "n_words", at_least=10, at_most=100_000),
    Rule("word_length", "mean_word_length", at_least=2, at_most=12),
    Rule("symbols", "symbol_ratio", at_most=0.1),
    Rule("capitals", "capital_ratio", at_most=0.5),
    Rule("non_letters", "non_letter_ratio", at_most=0.5),
    Rule("stop_words", "stop_word_ratio", at_least=0.03, from_words=50),
    Rule("repeated_words", "repeat_word_ratio", at_most=0.2),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.4),
    Rule("bullet_lines", "bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` and `RATIOS` metrics, ``failed_rules`` (rule names) and ``passed`` (no rule failed).

    Each row is evaluated only on its own text, so duplicate rows get the same result. All metrics are zero for
    null or empty text. Bounds are inclusive.
    """
    counts_struct = text_counts(sanitize_text(), stop_words)
    count_names = docs.select(counts_struct).schema[0].dataType.names

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        metrics = (
            measure(counts, name).alias(name) for name in (*count_names, *RATIOS)
        )
        return F.struct(
            *metrics,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("passed"),
        )

    return with_struct_fields(docs, let(counts_struct, evaluate_rules))


def measure(counts: Column, name: str) -> Column:
    """Return the named metric: either a `text_counts` field or one of the `RATIOS`."""
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of bigint counts. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    repeated 5-gram, including its first occurrence.
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(full_text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(full_text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_ngram_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    def tokenize_and_count(full_text: Column) -> Column:
        words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            words,
            lambda all_words: let(
                lines, lambda all_lines: build_counts(full_text, all_words, all_lines)
            ),
        )

    return let(text, tokenize_and_count)


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams. Skips string comparison if all hashes are distinct, as in most prose."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1)["text"] == ngram["text"]) | (
                F.get(sorted_ngrams, i + 1)["text"] == ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        widths = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
