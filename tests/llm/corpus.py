"""Helpers for building small test corpora. All words and languages are synthetic."""

from functools import cache
from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni mo mu ra ri".split(),
    "bb": "sch ber gen ung ver lich keit zu pf ä ü ei".split(),
    "cc": "ция про ст ов ен ни ко да же мы вы ли".split(),
}

# Edge cases for identifying words, lines, letters and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One TWO",
    "  leading and trailing  ",
    "ÉCOLE école İstanbul ǅ K",
    "no break space\x1cfile\x85next",
    "😀 emoji 𝒳 outside the basic plane 😀",
    "nul\x00inside",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "123 456 !!! ###",
]


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    syllables = SYLLABLES[language]
    words = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables, repeat=size)
    ]
    return words, list(accumulate(1 / (rank + 20) for rank in range(len(words))))


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate text from words of one to three syllables, weighting shorter words higher."""
    words, cum_weights = _build_vocabulary(language)
    return " ".join(rng.choices(words, cum_weights=cum_weights, k=n_words))


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to at most three partitions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows in ascending order of `key`, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
