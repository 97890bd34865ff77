"""Synthetic documents for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Stop words and syllables for two synthetic languages.
_LANGUAGES = {
    "en": (
        "the of and to in is".split(),
        "th er on an re he in ed nd ha at en".split(),
    ),
    "fi": ("ja on ei se hän".split(), "kä lu mö ssa yy vi pu ko tä ii".split()),
}


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a small DataFrame from the given rows, coalesced to two partitions."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(
        pa.Table.from_arrays(struct_array.flatten(), spark_schema.names), spark_schema
    ).coalesce(2)


def make_numbered_text(start: int, end: int) -> str:
    """Return a text of distinct, sequentially numbered words."""
    return " ".join(f"w{number}" for number in range(start, end))


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences in a synthetic language, with about one third stop words."""
    rng, (stop_words, syllables) = random.Random(seed), _LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def generate_near_duplicates(
    seed: int, n_docs: int, n_originals: int, n_words: int
) -> dict[int, str]:
    """Generate exact, lightly edited and heavily edited copies of a few texts, keyed by random ids."""
    rng = random.Random(seed)
    originals = [
        generate_prose(seed + i, rng.randint(n_words // 2, n_words))
        for i in range(n_originals)
    ]
    doc_ids = rng.sample(range(-n_docs, 10 * n_docs), n_docs)
    return {
        doc_id: mutate_text(rng.choice(originals), rng.choice([0, 1, 1, 2, 3, 9]), rng)
        for doc_id in doc_ids
    }
