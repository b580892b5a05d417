import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row count key kept score size group doc fingerprint measures pieces unwanted_id shard place learn kind toxic
    digest capture payload block index n.dotted
""".split()

_random = random.Random(0)
# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n leading and trailing \n",
    "İstanbul ΟΔΟΣ Straße é 😀 漢字 a b c d e\x1ff g\x85h nul\x00byte",
    "same line\nsame line\n\n\nsame line \nsame line\r\n  \n  ",
    "a b c d e f g h x a b c d e f g h i",
    "<|endoftext|>It's <|STARTOFTEXT|> they'll pay $12.50!!! #*%&|<>",
    "x" * 30_000,
    "la " * 5_000,
    " ".join(f"w{_random.randrange(3000)}" for _ in range(60_000)),
    "the last of the odd texts",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    docs = spark.createDataFrame(
        list(rows), "doc_id bigint, text string, lang string, source string"
    )
    return with_clashing_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, ((i, text, "en", "a") for i, text in enumerate(texts)))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def fraction_true(flags: Iterable[bool]) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )
