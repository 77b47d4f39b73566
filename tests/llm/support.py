"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

type Document = tuple[int | None, str | None, str | None]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "és",
    "ü",
    "ba",
    "sor",
    "vin",
    "the",
    "ing",
]
# Names of the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = [
    *"row hashed digest size score draw low rest words target repetitions source_key fingerprint keeper".split(),
    *"id_key text_key start length origin copies term salt labels quality _place _salt _block _bitmap".split(),
    *"ties split position group_size".split(),
    "a.b",
    "two words",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 15))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join([tokens[0]] * words),
    ][seed % 3]


LONG_TEXT = prose(99, 40_000)
EDGE_CASE_DOCUMENTS: list[Document] = [
    *(
        (doc_id, prose(doc_id, 20 + 30 * doc_id), f"src{doc_id % 3}")
        for doc_id in range(10)
    ),
    (10, None, "src0"),
    (11, "", None),
    (12, " \t\n ", "src1"),
    (13, "one", "src2"),
    (14, "Ünïcödé 日本語のテキスト 🙂  it's <|endoftext|> 12,5%\r\n\r\n  end", None),
    (15, LONG_TEXT, "src0"),
    (16, prose(4, 140), "src2"),
    (5, prose(5, 170), "src2"),
    (6, prose(60, 90), "src0"),
    (None, prose(61, 120), "src1"),
    (None, prose(7, 230), "src1"),
    (None, None, None),
    (-3, prose(9, 290) + " One more word.", ""),
]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` tuples."""
    ids, texts, sources = zip(*rows, strict=True) if rows else ([], [], [])
    schema = pa.schema({"doc_id": "int64", "text": "string", "source": "string"})
    return spark.createDataFrame(
        pa.table([list(ids), list(texts), list(sources)], schema)
    ).repartition(partitions)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential ids starting at 0."""
    return documents(
        spark, [(doc_id, text, "src") for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CLASHING_NAMES`` columns, plus a map column, which cannot be compared or hashed."""
    extra_columns = [lit(name).alias(name) for name in CLASHING_NAMES]
    return docs.select(
        "*", *extra_columns, create_map(lit("key"), lit(1)).alias("tags")
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    """Assert that the result keeps the input's column names and types, and the values of the clashing columns."""
    assert result.dtypes == docs.dtypes
    assert set(to_multiset(result, *(f"`{name}`" for name in CLASHING_NAMES))) == {
        tuple(CLASHING_NAMES)
    }
