"""Test the suffix array and line deduplication against brute-force implementations."""

import random
from os.path import commonprefix

import pytest

from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.suffix_array import (
    build_lcp_array,
    find_longest_previous_matches,
    build_suffix_array,
)
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import (
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[str]:
    seen_suffixes, deduped_texts = [], []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        nonblank_lines, removed_indices = [
            lines[index] for index in nonblank_indices
        ], set()
        for start in range(len(nonblank_lines)):
            run = max(
                (
                    commonprefix([nonblank_lines[start:], suffix])
                    for suffix in seen_suffixes
                ),
                key=len,
                default=[],
            )
            if run and (len(run) >= min_lines or len("".join(run)) >= min_chars):
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + len(run) - 1] + 1,
                    )
                )
            seen_suffixes.append(nonblank_lines[start:])
        deduped_texts.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return deduped_texts


def test_suffix_array_lcp_and_longest_previous_matches(spark, many_slices):
    rng = random.Random(2)
    texts = [
        rng.choices([1, 1, 1, 2, 3, None], k=rng.randint(1, 14)) for _ in range(40)
    ] + [[1] * 15, [1, 2] * 7]
    texts += [text[2:] for text in texts[-12:]]
    suffixes = {
        (doc_id, offset): text[offset : [*text, None].index(None, offset)]
        for doc_id, text in enumerate(texts)
        for offset, symbol in enumerate(text)
        if symbol
    }
    symbols = [
        (doc_id, 0, offset, suffix[0]) for (doc_id, offset), suffix in suffixes.items()
    ]
    ship_library(spark)
    symbols = make_df(spark, "doc long, variant long, place int, symbol long", symbols)
    lcp_df = stage(build_lcp_array(build_suffix_array(symbols)))

    lcp_rows = rows(lcp_df, "row_no", "doc", "place", "common")
    actual = [
        (suffixes[doc_id, offset], lcp_length)
        for _, doc_id, offset, lcp_length in lcp_rows
    ]
    expected = sorted(suffixes.values())
    assert actual == [
        (suffix, len(commonprefix([suffix, previous])))
        for previous, suffix in zip([[], *expected], expected)
    ]

    def get_longest_match_length(
        position: tuple[int, int], source: int | None = None
    ) -> int:
        candidates = (
            other
            for other in suffixes
            if other < position and source in (None, other[0])
        )
        return max(
            (
                len(commonprefix([suffixes[position], suffixes[other]]))
                for other in candidates
            ),
            default=0,
        )

    matches = rows(
        find_longest_previous_matches(lcp_df, fan_in=5),
        "doc",
        "place",
        "length",
        "source",
    )
    assert [match[:3] for match in matches] == [
        (*pos, get_longest_match_length(pos))
        for pos in suffixes
        if get_longest_match_length(pos)
    ]
    assert all(
        get_longest_match_length((doc_id, offset), source) == length
        for doc_id, offset, length, source in matches
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (3, 12)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "a", "b", "a ", "", " \t", "seven é", "a much longer line"]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 8)))
        for n in range(60)
    ]
    deduped_df = remove_repeated_lines(documents(spark, texts), min_lines, min_chars)
    expected = brute_force_line_dedup(texts, min_lines, min_chars)
    assert rows(deduped_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    notice = "All rights are reserved."
    long_text = "\n".join(f"{n} {generate_prose(n, 3)}" for n in range(20_000))
    pairs = [
        (None, f"{notice}\nlast"),
        (5, f"}}\n{notice}"),
        (5, f"}}\n{notice}"),
        (6, None),
        (7, ""),
        (8, "x\n}"),
    ]
    docs_df = with_clashing_columns(
        make_documents_with_ids(
            spark, [*pairs, (9, f"{long_text}\n}}\n\n{notice}"), (10, notice)]
        )
    )
    deduped_df = stage(
        remove_repeated_lines(docs_df.withColumnRenamed("lang", "removed_runs"))
    )

    assert rows(deduped_df, "doc_id", "text", "n_removed_lines") == [
        (None, "last", 1),
        (5, f"}}\n{notice}", 0),
        (5, f"}}\n{notice}", 0),
        (6, None, 0),
        (7, "", 0),
        (8, "x\n}", 0),
        (9, long_text, 3),
        (10, "", 1),
    ]
    assert rows(deduped_df.filter("doc_id = 9").selectExpr("inline(removed_runs)")) == [
        (20_000, 20_003, 5)
    ]
    assert set(rows(deduped_df, "row", "doc", "runs", "`a.b`")) == {("extra",) * 4}


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(documents(spark, []))) == []
