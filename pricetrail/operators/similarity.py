"""An exact self-join on the Jaccard similarity of word sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    xxhash64,
)

from pricetrail.operators.skew import expanding_join, skew_join, tiled_join
from pricetrail.workspace import materialize

# Approximate number of shared words per hash class. Hashing words into classes limits the triples of a large set.
_SHARED_PER_CLASS = 16
# Target tile size for splitting rows with the same set, and sets with the same signature, across tasks.
_TILE_ROWS = 100


def find_similar_pairs(
    df: DataFrame, key: str, words: str, threshold: float
) -> DataFrame:
    """Return all pairs ``key_a < key_b`` whose arrays of distinct ``words`` have ``similarity >= threshold``.

    Identical sets are deduplicated before comparison. Matching sets are then expanded to the resulting row pairs,
    a step that stays distributed even if one set accounts for a large share of the rows.
    """
    rows = materialize(
        df.select(col(key).alias("key"), sort_array(words).alias("words"))
    )
    sets = materialize(
        rows.filter("size(words) > 0")
        .groupBy("words")
        .agg(F.min("key").alias("set_id"), ceil(count("*") / _TILE_ROWS).alias("tiles"))
    )
    limit = Fraction(str(threshold))
    overlap = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size(array_union("words_a", "words_b"))
    similar_sets = (
        _generate_candidate_pairs(sets, limit)
        .union(sets.select("set_id", "set_id"))
        .join(sets.toDF("words_a", "set_a", "tiles_a"), "set_a")
        .join(sets.toDF("words_b", "set_b", "tiles_b"), "set_b")
        .filter(overlap * limit.denominator >= union_size * limit.numerator)
        .select(
            "set_a",
            "set_b",
            "tiles_a",
            "tiles_b",
            (overlap / union_size).alias("similarity"),
        )
    )
    members = rows.join(sets, "words").select(
        "set_id", pmod(xxhash64("key"), "tiles"), "key"
    )
    return _expand_to_member_pairs(similar_sets, members)


def _expand_to_member_pairs(similar_sets: DataFrame, members: DataFrame) -> DataFrame:
    pairs = similar_sets
    for side in "ab":
        join_keys = [f"set_{side}", f"tile_{side}"]
        per_tile = pairs.withColumn(
            f"tile_{side}", expr(f"explode(sequence(0L, tiles_{side} - 1))")
        )
        pairs = expanding_join(
            per_tile, members.toDF(*join_keys, f"key_{side}"), join_keys
        )
    return pairs.filter("set_a != set_b or key_a < key_b").selectExpr(
        "least(key_a, key_b) as key_a", "greatest(key_a, key_b) as key_b", "similarity"
    )


def _generate_candidate_pairs(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Generate candidate pairs of distinct sets, including every pair with a similarity of at least ``limit``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu; Wang, Li and Feng). In a similar pair, only a small fraction of
    either set can be missing from the other: ``1 - limit`` of the larger, and even less of the smaller. With words
    sorted by ascending frequency, the first shared words therefore fall within a short prefix of both sets.
    """
    occurrences = sets.select("set_id", explode("words").alias("word"))
    frequencies = occurrences.groupBy("word").agg(count("*").alias("frequency"))
    sorted_sets = materialize(
        skew_join(occurrences, frequencies, ["word"], "left")
        .groupBy("set_id")
        .agg(
            count("*").alias("n"),
            expr("sort_array(collect_list(struct(frequency, word))).word as rarest"),
        )
    )
    smaller = _generate_prefix_signatures(sorted_sets, (1 - limit) / (1 + limit)).toDF(
        "signature", "n_a", "set_a"
    )
    larger = _generate_prefix_signatures(sorted_sets, 1 - limit).toDF(
        "signature", "n_b", "set_b"
    )
    candidates = tiled_join(smaller, larger, "signature", _TILE_ROWS).filter(
        "n_a < n_b or n_a = n_b and set_a < set_b"
    )
    return candidates.select("set_a", "set_b").distinct()


def _generate_prefix_signatures(
    sorted_sets: DataFrame, max_unshared: Fraction
) -> DataFrame:
    """Generate one signature for every triple of words from the same hash class in each set's prefix.

    ``max_unshared`` is the fraction of a set that may be missing from its match. By the pigeonhole principle, with
    c classes, three of the first 2c + 1 shared words fall in the same class. Every set is padded with two empty
    strings, so even the smallest can share a triple. The class count depends on the overlap, which lies between
    ``n - slack`` and ``n`` for both sets of a pair, so both emit signatures for the count their overlap implies.
    """
    min_exp, max_exp = (
        f"int(log2(greatest(({size}) div {_SHARED_PER_CLASS}, 1)))"
        for size in ("n - slack", "n")
    )
    prefix = "slice(concat(rarest, array('', '')), 1, slack + 2 * classes + 1)"
    triples = """flatten(transform(sequence(2, size(words) - 1), k ->
        flatten(transform(sequence(1, k - 1), j ->
            transform(sequence(0, j - 1), i -> xxhash64(classes, words[i], words[j], words[k]))))))"""
    by_class = "transform(sequence(0, classes - 1), class -> filter(front, word -> pmod(hash(word), classes) = class))"
    return (
        sorted_sets.withColumn(
            "slack",
            expr(f"n * {max_unshared.numerator} div {max_unshared.denominator}"),
        )
        .withColumn(
            "classes",
            expr(
                f"explode(transform(sequence({min_exp}, {max_exp}), power -> shiftleft(1, power)))"
            ),
        )
        .withColumn("front", expr(prefix))
        .withColumn("words", expr(f"explode({by_class})"))
        .filter("size(words) >= 3")
        .selectExpr(f"explode({triples})", "n", "set_id")
    )
