"""Tests that the README example runs and produces the expected output."""

import re
from pathlib import Path

from spokeflow import llm
from tests.comparison import assert_rows_equal
from tests.llm.made_up import random_text, write_corpus


def test_readme_example_runs(spark, rng, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    text = random_text(rng, 60)
    docs = [(1, text, "en", "books"), (2, f"{text} to be or not", "en", "web")]
    write_corpus(tmp_path, documents=docs, benchmark=[(1, "to be not")])
    namespace = {"spark": spark}
    exec(example.replace('"/data/', f'"{tmp_path}/'), namespace)
    assert_rows_equal(namespace["quoting"].select("doc_id"), [(2,)])
    assert_rows_equal(namespace["trimmed"], [(1, text, 0), (2, "to be or not", 60)])
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows_equal(
        shards_df.groupBy("source").sum("n_words"), [("books", 93), ("web", 31)]
    )
