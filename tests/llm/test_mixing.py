"""Tests for source token targets, the splitting tree's distribution, and mixed text output."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import mixing, queries
from tests.comparison import assert_rows_equal, fetch_rows
from tests.llm.made_up import make_df, random_text, tokens


def reference_allocation(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        rate = (budget_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if rate * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_sampled_word_counts_match_source_targets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes = Counter()
    sampled_words = Counter()
    for source, text in fetch_rows("SELECT source, text FROM documents", data_dir):
        sizes[source] += len(tokens(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_allocation(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    for row in queries.source_mix(spark, data_dir).collect():
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=1)


def test_samples_follow_hypergeometric_distribution(spark):
    def quantiles(population: int, successes: int, draws: int, count: int) -> list[int]:
        params = (F.lit(value).cast("long") for value in (population, successes, draws))
        samples_df = spark.range(count).select(
            mixing.hypergeometric(*params, (F.col("id") + 0.5) / count)
        )
        return [sample for (sample,) in samples_df.collect()]

    expected = {
        k: 1000 * math.comb(12, k) * math.comb(8, 10 - k) / math.comb(20, 10)
        for k in range(11)
    }
    observed = Counter(quantiles(20, 12, 10, 1000))
    assert {k: observed[k] for k in expected} == pytest.approx(expected, abs=1)
    large_samples = quantiles(10**7, 4 * 10**6, 5 * 10**6, 50)
    assert statistics.mean(large_samples) == pytest.approx(2 * 10**6, abs=2)
    assert statistics.pvariance(large_samples) == pytest.approx(600_000, rel=0.05)
    assert quantiles(0, 0, 0, 2) + quantiles(5, 5, 3, 2) == [0, 0, 3, 3]


def test_split_quotas_fills_shards_and_allocates_all_blocks(spark):
    quotas = [4_000, 0, 3, 4_002]
    quotas_df = spark.createDataFrame(list(enumerate(quotas)), "tape int, blocks long")
    rows = sorted(mixing.split_quotas(quotas_df, shard_blocks=40, seed=0).collect())
    blocks_by_shard = Counter()
    blocks_by_source = Counter()
    for shard, source_id, first_block, quota in rows:
        assert first_block == blocks_by_source[source_id]
        blocks_by_shard[shard] += quota
        blocks_by_source[source_id] += quota
    assert list(blocks_by_shard.values()) == [40] * 200 + [5]
    assert [blocks_by_source[source_id] for source_id in range(4)] == quotas
    first_source_quotas = [
        row.quota for row in rows if row.tape == 0 and row.shard < 200
    ]
    assert statistics.variance(first_source_quotas) == pytest.approx(
        40 * 0.5 * 0.5, rel=0.3
    )


def test_many_small_sources_are_distributed_evenly_across_shards(spark):
    quotas_df = spark.range(3_000).selectExpr("int(id) AS tape", "1L AS blocks")
    allocations_df = mixing.split_quotas(quotas_df, shard_blocks=1_000, seed=0)
    shard_stats = (
        allocations_df.groupBy("shard").agg(F.sum("quota"), F.avg("tape")).collect()
    )
    assert [row[1:] for row in shard_stats] == [
        (1_000, pytest.approx(1_500, abs=90))
    ] * 3


def test_chunks_reconstruct_texts_regardless_of_partitioning(spark, configure, rng):
    rows = [
        (n, f"\n {random_text(rng, rng.randint(1, 60))}\tend ", None, "abc"[n % 3])
        for n in range(30)
    ]
    docs = make_df(
        spark, [*rows, rows[0], (None, "no id", None, "a"), (99, None, None, "a")]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0), ("c", None)], ["source", "weight"]
    )

    def collect_mixed_chunks(docs, seed=0):
        mix_df = mixing.mix_sources(
            mixing.document_sizes(docs), weights_df, 9, 2, 16, 20, seed
        )
        return mixing.build_mixed_texts(docs, mix_df).collect()

    chunks = collect_mixed_chunks(docs)
    reconstructed = defaultdict(str)
    words_by_block = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.first_word):
        assert len(tokens(chunk.text)) == chunk.n_words
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
        words_by_block[chunk.shard, chunk.position] += chunk.n_words
    for epoch in (0, 1):
        assert sorted(tokens(reconstructed.pop((0, epoch)))) == sorted(
            2 * tokens(rows[0][1])
        )
        assert reconstructed.pop((None, epoch)) == "no id"
    assert reconstructed == {
        (n, e): text for n, text, _, s in rows[1:] for e in (0, 1) if s != "c"
    }
    assert sum(word_count != 16 for word_count in words_by_block.values()) <= 2

    configure({"spark.sql.shuffle.partitions": 3})
    assert_rows_equal(collect_mixed_chunks(docs.repartition(5)), chunks)
    assert set(collect_mixed_chunks(docs, seed=1)) != set(chunks)
