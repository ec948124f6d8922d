"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

Each text is treated as a bag of lowercase words weighted by term frequency. For each signature slot, every word's
hash seeds two gamma variables and one uniform variable, and the word with the minimum resulting key is selected.
Two texts match in a slot with probability sum(min weight) / sum(max weight), which is their generalised Jaccard
similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pricetrail.functions.binding import let
from pricetrail.llm.frames import text_or_empty, split_words

_SLOT_DIGITS = 4
_UNIFORM_BITS = 16
# A text's minimum key times its total weight is exponentially distributed, so it exceeds this bound once in
# 500 million slots. Logarithms are skipped for words whose key is guaranteed to exceed it.
_KEY_REACH = 20


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), slots: int = 64
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each ``text``, with four hex digits for each of the ``slots``.

    Texts are never truncated. Null, empty and blank texts get an all-zero fingerprint. Rows with the same keys
    (including null keys) and text are deduplicated. Other columns are ignored. Only signatures are shuffled.
    """
    hashed_docs = docs.select(
        *(col(key).alias(f"key_{index}") for index, key in enumerate(keys)),
        xxhash64(text_or_empty()).alias("variant"),
        sort_array(
            transform(split_words(lower(text_or_empty())), lambda word: xxhash64(word))
        ).alias("hashes"),
    )
    group_keys = hashed_docs.columns[:-1]
    terms = (
        hashed_docs.select(
            *group_keys,
            size("hashes").alias("total"),
            _count_term_frequencies(col("hashes")).alias("terms"),
        )
        .select(*group_keys, "total", inline_outer("terms"))
        .selectExpr(
            *group_keys,
            "term",
            "ln(weight) as log_weight",
            f"{_KEY_REACH}d * weight / total as reach",
        )
    )
    signatures = terms.groupBy(*group_keys).agg(
        expr(f"array({', '.join(map(_min_log_key_sql, range(slots)))}) as lowest")
    )

    # The key depends only on the word and its quantised weight, so it can be used to identify the sample.
    def hash_to_hex(key: Column) -> Column:
        code = when(
            key.isNotNull(), pmod(xxhash64(key), lit(16**_SLOT_DIGITS - 1)) + 1
        ).otherwise(0)
        return lpad(F.hex(code), _SLOT_DIGITS, "0")

    return signatures.select(
        *(col(f"key_{index}").alias(key) for index, key in enumerate(keys)),
        lower(array_join(transform("lowest", hash_to_hex), "")).alias("fingerprint"),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate similarity as the fraction of matching slots. Return null if either fingerprint is null."""
    starts = sequence(lit(1), length(first), lit(_SLOT_DIGITS))

    def count_matches(acc: Column, start: Column) -> Column:
        return acc + (
            substring(first, start, _SLOT_DIGITS)
            == substring(second, start, _SLOT_DIGITS)
        ).cast("int")

    return aggregate(starts, lit(0), count_matches) / array_size(starts)


def _count_term_frequencies(hashes: Column) -> Column:
    """Return each distinct ``term`` in a sorted array, with its frequency as ``weight``."""
    run_ends = transform(
        hashes,
        lambda term, index: when(term == get(hashes, index + 1), -1).otherwise(index),
    )

    def run_length_encode(ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            weight = end - coalesce(get(ends, index - 1), lit(-1))
            return struct(hashes[end].alias("term"), weight.alias("weight"))

        return transform(ends, encode_run)

    return let(array_remove(run_ends, -1), run_length_encode)


def _min_log_key_sql(slot: int) -> str:
    """Build SQL for the log of a text's minimum key in one slot. In the paper, key = c / exp(r * (t - beta + 1))."""

    def uniform_sql(draw_index: int) -> str:
        stream, part = divmod(draw_index, 64 // _UNIFORM_BITS)
        bits = f"shiftright(xxhash64({2 * slot + stream}, term), {part * _UNIFORM_BITS}) & {2**_UNIFORM_BITS - 1}"
        return f"((double({bits}) + 0.5d) * {2.0**-_UNIFORM_BITS}d)"

    # The negative log of the product of two uniform variables follows Gamma(2, 1).
    r_product = f"({uniform_sql(0)} * {uniform_sql(1)})"
    c_product = f"({uniform_sql(2)} * {uniform_sql(3)})"
    beta = uniform_sql(4)
    r = f"(-ln({r_product}))"
    c = f"(-ln({c_product}))"
    t = f"if(log_weight = 0d, 0L, floor(log_weight / {r} + {beta}))"
    return f"min(if((1d - {c_product}) * {r_product} < reach, ln({c}) - {r} * ({t} - {beta} + 1d), null))"
