"""Document quality filters built only on DataFrame functions: heuristic counts and distance from a language reference.

Prose in a given language has a stable distribution of character classes and of common words. All-caps text, symbol
noise, menus and keyword lists don't. Both histograms are compared with the reference by Jensen-Shannon distance.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pricetrail.functions.binding import let
from pricetrail.llm.frames import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    lookup_join,
    once,
    pack_rows,
    text_or_empty,
    unpack_rows,
    split_words,
)
from pricetrail.operators.picking import top_per_key
from pricetrail.workspace import stage

# Character classes other than whitespace and lowercase or caseless letters: uppercase letters, digits, sentence
# punctuation, and exclamation and question marks. All remaining characters count as symbols.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MARKED_CLASSES = [
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    "!?¡¿",
]
_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The class and word distances apply only from ``min_chars`` and ``min_words`` respectively."""

    min_words: int = 50
    min_chars: int = 100
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.30


def build_language_references(
    docs: DataFrame, common_words: int = 16, min_documents: int = 20
) -> DataFrame:
    """Compute the reference distributions for each ``lang`` from all of ``docs``.

    ``class_shares`` are medians across documents, which makes them robust to junk in the corpus. ``word_shares``
    are the relative frequencies of the top ``common_words`` words. Languages with fewer than ``min_documents``
    non-blank texts are omitted. A null ``lang`` may cover several languages, so it gets no common words.
    """
    texts = docs.select("lang", text_or_empty().alias("text")).filter(
        col("text").rlike(WORD_PATTERN)
    )
    class_counts = let(
        _strip_common_chars(col("text")),
        lambda stripped: _count_char_classes(col("text"), stripped),
    )
    shares = texts.select("lang", once(_normalize_counts(class_counts)).alias("shares"))
    # Rounding limits the number of distinct values, which bounds the aggregation state of an exact median.
    medians = [
        median(F.round(col("shares")[index], 3))
        for index in range(len(_MARKED_CLASSES) + 3)
    ]
    language_stats = shares.groupBy("lang").agg(
        F.count("*").alias("documents"), array(*medians).alias("class_shares")
    )

    words = texts.filter("lang is not null").select(
        "lang", explode(split_words(col("text"))).alias("word")
    )
    word_counts = stage(words.groupBy("lang", "word").count())
    top_words = top_per_key(
        word_counts, ["lang"], [desc("count"), "word"], common_words
    )
    top_words_by_lang = top_words.groupBy("lang").agg(
        expr("sort_array(collect_list(struct(place, word, count))) as top")
    )
    return (
        language_stats.filter(col("documents") >= min_documents)
        .join(top_words_by_lang, "lang", "left")
        .join(
            word_counts.groupBy("lang").agg(F.sum("count").alias("n_words")),
            "lang",
            "left",
        )
        .select(
            "lang",
            "class_shares",
            col("top.word").alias("common_words"),
            transform("top.count", lambda count: count / col("n_words")).alias(
                "word_shares"
            ),
        )
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to every row. By default, ``references`` are built from ``docs``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` flags too few words
    or too many repeated words. ``class_distance`` and ``word_distance`` range from 0 to 1; they are null, and
    never reject a row, if the text is too short or its language lacks the corresponding reference.

    Null text is treated as empty and fails. Long texts are not truncated. Each row is assessed independently, even
    if its id is null or duplicated. Other columns are preserved unless an output column has the same name.
    """
    assessed = _with_quality_metrics(docs, references, rules)
    return unpack_rows(
        assessed, **{name: col(name) for name in assessed.columns if name != "row"}
    )


def filter_quality_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns unchanged."""
    return unpack_rows(_with_quality_metrics(docs, references, rules).filter("kept"))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a reference, corrected for sampling bias.

    A sample of size n from the reference has an expected divergence of about (bins - 1) / (8 n ln 2). Subtracting
    it lets one threshold work for both short and long texts. The distance is null if either input is empty.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    divergence = _array_sum(
        zip_with(
            _normalize_counts(counts),
            _normalize_counts(reference),
            lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
        )
    )
    sampling_bias = try_divide(size(counts) - 1, 8 * math.log(2) * _array_sum(counts))
    return let(
        divergence - sampling_bias,
        lambda corrected: when(corrected < 0, 0.0).otherwise(sqrt(corrected)),
    )


def _with_quality_metrics(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    references = build_language_references(docs) if references is None else references
    joined = lookup_join(pack_rows(docs, "lang"), references, ["lang"], "left")
    text = text_or_empty("row.text")

    def build_metrics_struct(
        words: Column, stripped: Column, class_counts: Column
    ) -> Column:
        n_words = size(words)
        n_chars = _array_sum(class_counts)
        reference_word_shares = _append_remainder(col("word_shares"), lit(1.0))
        word_counts = let(
            _count_common_words(col("common_words"), words),
            lambda counts: _append_remainder(counts, n_words),
        )
        word_distance = let(
            word_counts,
            lambda counts: jensen_shannon_distance(counts, reference_word_shares),
        )
        class_distance = jensen_shannon_distance(class_counts, col("class_shares"))
        return struct(
            n_words.cast("long").alias("n_words"),
            (n_chars - class_counts[0]).cast("long").alias("word_chars"),
            regexp_count(stripped, lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            when(n_chars >= rules.min_chars, class_distance).alias("class_distance"),
            when(n_words >= rules.min_words, word_distance).alias("word_distance"),
        )

    def compute_metrics(words: Column, stripped: Column) -> Column:
        return let(
            _count_char_classes(text, stripped),
            lambda class_counts: build_metrics_struct(words, stripped, class_counts),
        )

    metrics = let(
        split_words(text),
        lambda words: let(
            _strip_common_chars(text), lambda stripped: compute_metrics(words, stripped)
        ),
    )
    with_metrics = joined.select("row", inline(array(metrics)))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    exceeds_max_distance = (col("class_distance") > rules.max_class_distance) | (
        col("word_distance") > rules.max_word_distance
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_max_distance.eqNullSafe(True)),
        }
    )


def _strip_common_chars(text: Column) -> Column:
    """Remove spaces and a-z. These make up most of prose, so later regexes have much less to scan."""
    return regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")


def _count_char_classes(text: Column, stripped: Column) -> Column:
    """Count whitespace, plain letters, each of ``_MARKED_CLASSES`` and symbols.

    The regexes scan only ``stripped``, the output of :func:`_strip_common_chars`.
    """

    def build_histogram(non_whitespace: Column, marked_chars: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        n_whitespace = n_spaces + length(stripped) - length(non_whitespace)
        plain_counts = let(
            n_whitespace,
            lambda count: array(count, length(text) - count - length(marked_chars)),
        )
        marked_counts = array(
            *(
                length(regexp_replace(marked_chars, f"[^{char_class}]+", ""))
                for char_class in _MARKED_CLASSES
            )
        )
        return concat(
            plain_counts,
            let(
                marked_counts,
                lambda counts: _append_remainder(counts, length(marked_chars)),
            ),
        )

    def strip_letters_and_count(non_whitespace: Column) -> Column:
        return let(
            regexp_replace(non_whitespace, f"[{_PLAIN_LETTERS}]+", ""),
            lambda marked_chars: build_histogram(non_whitespace, marked_chars),
        )

    return let(
        regexp_replace(stripped, f"[{WHITESPACE_CHARS}]+", ""), strip_letters_and_count
    )


def _count_common_words(common_words: Column, words: Column) -> Column:
    """Count each common word. They are short, so a length check skips the list lookup for most other words."""

    def count_occurrences(matches: Column) -> Column:
        return transform(
            common_words, lambda word: size(matches) - size(array_remove(matches, word))
        )

    def filter_common_words(max_bytes: Column) -> Column:
        return F.filter(
            words,
            lambda word: (octet_length(word) <= max_bytes)
            & array_contains(common_words, word),
        )

    return let(
        let(
            array_max(transform(common_words, lambda word: octet_length(word))),
            filter_common_words,
        ),
        count_occurrences,
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes duplicates adjacent: a cheap sort by short hash finds a few candidates, which are then verified by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _NGRAM_SIZE)),
        ]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, index: Column) -> Column:
                return (key(item) == key(get(sorted_items, index - 1))) | (
                    key(item) == key(get(sorted_items, index + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(sort_array(items), keep_adjacent_duplicates)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), pack_hash_and_start)
    candidates = transform(
        find_duplicates(hashed, lambda packed: shiftright(packed, 32)), unpack_ngram
    )
    starts = find_duplicates(candidates, lambda candidate: candidate["text"])["start"]
    covered_positions = transform(
        starts, lambda start: array(*(start + offset for offset in range(_NGRAM_SIZE)))
    )
    return when(
        size(words) > _NGRAM_SIZE, size(array_distinct(flatten(covered_positions)))
    ).otherwise(0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _append_remainder(values: Column, total: Column) -> Column:
    return concat(values, array(greatest(total - _array_sum(values), lit(0.0))))


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(bins: Column) -> Column:
        return let(
            _array_sum(bins),
            lambda total: transform(bins, lambda count: try_divide(count, total)),
        )

    return let(counts, divide_by_total)
