"""Small test corpora and helpers. All text in this directory's tests is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import dataset_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "key",
    "value",
    "kept",
    "label",
    "features",
    "count",
    "a.b",
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate a single line of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text, **defaults, **overrides}


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\n\x0b\x0c\r"),
    make_document(4, "one"),
    make_document(5, "Two WORDS", lang=None, source=None),
    make_document(6, "two words"),
    make_document(
        7,
        "ÉCOLE İstanbul ΣΟΦΟΣ\u00a0x\u2028y\x85z \U0001f600 \x00 \x01 J\u030c e\u0301",
    ),
    make_document(
        8,
        "école İSTANBUL ΣΟΦΟΣ\u00a0x\u2028y\x85z \U0001f600 \x00 \x01 J\u030c e\u0301",
    ),
    make_document(
        9, "<s> </s> <unk> <|endoftext|> ▁ ▁▁a   # * $\n\n<s> </s>\r\n<s> </s>\r\n"
    ),
    make_document(10, random_text(10, 30_000)),
    make_document(11, "a" * 20_000 + " " * 5000 + "b"),
    make_document(12, "again and again " * 200),
    *[make_document(13, random_text(13, 80))] * 3,
    make_document(14, random_text(14, 80)),
    make_document(14, random_text(15, 80)),
    make_document(None, random_text(16, 80)),
    make_document(None, random_text(14, 80)),
    make_document(-(2**63), random_text(17, 80), source=None),
    make_document(2**63 - 1, random_text(17, 80)),
    dict.fromkeys(DOCUMENTS_SCHEMA.names),
]


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame from ``rows`` with all ``CLASHING_COLUMNS`` appended."""
    table = pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def load_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a table from the sample dataset as a list of dicts."""
    return pq.read_table(f"{dataset_path(scale)}/{table_name}.parquet").to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of :func:`tests.support.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
