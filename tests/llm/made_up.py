"""Test corpora. All texts, pages and URLs are synthetic, and many are deliberate edge cases."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
}
# Column names the operators use internally. Added to every test table to expose name collisions.
CONFLICTING_COLUMN_NAMES = "row _salt _right_doc_id variant kept size name value host payload words score n".split()
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or".split(),
    "de": "sch ein ung keit ach ver ü ö ß zu ge tz pf ie".split(),
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    schema = pa.schema(SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMN_NAMES, _TEXT))
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) | extra_columns for row in rows], schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def random_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "en") -> str:
    return " ".join(random_words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "o n\te",
    "one ",
    "É é İ ß",
    "é é İ ß",
    "\x00\x01",
    "1 2 3",
    "\U0001f6b2 霧輪",
    "a b c d e",
    "A  B c d\ne",
    "a,b.c-d_e",
    "la " * 300,
    "la " * 301,
    "x" * 70_000,
    "MIT License, mit license; the GNU General\nPublic LICENSE",
    "submit license, Apache licensed, apache—license",
    "Apache_License",
]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus to ``folder`` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=20)
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    """Write a corpus with edge cases in every table and skew on source, host and duplicate group."""
    rng = random.Random(3)
    items = [
        random_text(rng, 25),
        random_text(rng, 10),
        "La, la!",
        "B c",
        "",
        None,
        "...",
    ]
    duplicate_text = random_text(rng, 300)
    long_text = random_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text + " ",
        *[duplicate_text] * 40,
    ]
    texts += [
        replace_random_words(rng, duplicate_text, num_edits)
        for num_edits in range(1, 20)
    ]
    texts += [
        f"{random_text(rng, 30)} {item.upper()}. {random_text(rng, 9)}"
        for item in items[:2] * 2
    ]
    texts += [random_text(rng, rng.randint(1, 200)) for _ in range(30)]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 1_000), len(texts) - 2)]
    sources = ["hot", "hot", "hot", "Zed", "éa", "\U0001f6b2", "￮", "", None]
    page = f"<nav>Home</nav><article><p>{duplicate_text}</article>"
    html_samples = [None, "", "<", "<p" * 500, "é" * 499 + "x", "é" * 500] * 2 + [
        page
    ] * 30
    urls = [
        None,
        "",
        "no address",
        "http://a.example/x y\r\n",
        *["https://hot.example/1"] * 3,
    ]
    return write_corpus(
        folder,
        documents=[
            (*row, rng.choice(["en", "en", None]), rng.choice(sources))
            for row in zip(ids, texts)
        ],
        pages=[
            (page_id, rng.choice(urls), html)
            for page_id, html in zip(ids, html_samples)
        ],
        benchmark=[*enumerate(items, 8), (9, items[1]), (100, items[1])],
        labels=[(doc_id, rng.choice([0, 0, 1, None])) for doc_id in ids[::2]],
    )
