"""Builders for small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \t\r\n\x0b\x0c and more   ",
    "It's <s> they'll </s> <|endoftext|> 1234567 ▁mark",
    "ÀÉÎ naïve ß İ 東京都 😀👍🏽 \x00\x1c\x85\xa0   　x \U0010fffd",
    "one",
    "One two",
]

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = """row doc variant place rank symbol runs spans lines line start end size count digest words docs term weight
    fingerprint component budget draw wanted range payload check original blocks shares key_0 _key `a.b`""".split()

_SYLLABLES = "ka ro mi ten sul ba ing the or dre vo ne tion pa lu es".split()
_COMMON = "the of and to a in is that it for was on with as be by".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a single line of sentences mixing synthetic words with English stop words."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(_COMMON) + 1)]

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choices(_COMMON, weights)[0] if rng.random() < 0.3 else synthetic_word
        )
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(num_words)))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(
    spark: SparkSession, pairs: list[tuple[int | None, str | None]]
) -> DataFrame:
    records = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(expr(f"'extra' as {name}") for name in CLASHING_COLUMNS))
