"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by this be are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist dem nicht im eine ein als".split(),
}
_SYLLABLES = (
    "ba che di fo gu han jel kir lom mun nä pé qui ros sta tul ver wo zi".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no\u00a0gap\u3000here\x1c\x85",
    "😀 e\u0301 İ ẞ \x00\u2028",
    "x" * 70_000,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "row size count shard key target weight copies verdict root digest kept host ids score lot".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of pseudo-words, with about a third drawn from the language's common words by Zipf's law."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    words = [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_df(spark, rows, schema)
        .withColumns(dict.fromkeys(_INTERNAL_COLUMN_NAMES, F.lit("extra")))
        .repartition(3)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
