"""Test source mixing against iterative redistribution and sequential block allocation."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.mixing import apply_mix, plan_mix, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    prose,
    add_conflicting_columns,
    words,
)

WEIGHTS = {"hot": 1, "mid": 2, "small": 3, "tiny": 5, "empty": 2, None: 2, "twin": 2}
ROWS = [
    *((n, text, None, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + n, prose(n, random.Random(n).randint(1, 200)), None, source)
        for n, source in enumerate(
            ["mid", "twin", None] * 70 + ["small"] * 12 + ["unlisted"]
        )
    ),
    *[(None, "three short words", None, "tiny")] * 2,
    (900, None, None, "empty"),
]
SIZES = Counter()
for _, text, _, source in ROWS:
    SIZES[source] += len(words(text))


def build_mix_plan(spark, docs, **options):
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight int"
    )
    return plan_mix(docs, weights_df, block_words=50, shard_blocks=40, **options)


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        create_df(spark, "documents", ROWS), "size", "key", "row", "taken", "count"
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return build_mix_plan(spark, docs)


def compute_redistributed_targets():
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (SIZES.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * SIZES[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * SIZES[s]
        }
        if not newly_capped:
            return {
                "unlisted": 0,
                **capped,
                **{s: weight * scale for s, weight in uncapped.items()},
            }
        capped |= newly_capped


def test_sampled_word_counts_are_within_one_block_of_targets(mix):
    rows = mix.documents.collect()
    targets = compute_redistributed_targets()
    sampled_words = Counter()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.source_size == SIZES[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) < 50 for source, target in targets.items()
    )
    assert sampled_words["tiny"] == 18 and sampled_words["unlisted"] == 0


def test_quotas_match_sainte_lague_allocation(mix):
    targets = compute_redistributed_targets()
    max_blocks = {source: math.ceil(3 * SIZES[source] / 50) for source in targets}
    target_blocks = {
        s: max_blocks[s] if t == 3 * SIZES[s] else t / 50 for s, t in targets.items()
    }
    sources = sorted(target_blocks, key=lambda source: (source is None, source))
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(target_blocks.values()))):
        eligible = (
            source for source in sources if allocated[source] < max_blocks[source]
        )
        selected = max(
            eligible,
            key=lambda source: target_blocks[source] / (2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        quotas[block_index // 40, selected] += 1
    assert {row[:2]: row.blocks for row in mix.quotas.collect()} == quotas

    word_counts = Counter()
    for row in mix.documents.collect():
        for span in row.pieces:
            word_counts[span.shard, row.source] += span.end - span.start
    assert {key: math.ceil(count / 50) for key, count in word_counts.items()} == quotas


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, mix):
    def collect_sample(plan):
        return Counter((row.doc_id, row.taken) for row in plan.documents.collect())

    assert collect_sample(build_mix_plan(spark, docs.repartition(5))) == collect_sample(
        mix
    )
    assert collect_sample(build_mix_plan(spark, docs, seed=1)) != collect_sample(mix)


def test_mixed_corpus_contains_exactly_the_sampled_words(docs, mix):
    result_df = apply_mix(docs, mix)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    originals = {row[0]: row[1] for row in ROWS}
    word_counts = defaultdict(int)
    for row in result_df.collect():
        assert (
            originals[row.doc_id].startswith(row.text)
            and len(words(row.text)) == row.taken > 0
        )
        word_counts[row.doc_id] += row.taken
    assert word_counts == dict(
        mix.documents.filter("taken > 0").groupBy("doc_id").sum("taken").collect()
    )


def test_writes_one_file_per_shard_with_interleaved_sources(spark, tmp_path):
    docs = create_df(
        spark, "documents", [(n, f"text {n}", None, "ab"[n // 60]) for n in range(120)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1)], "source string, weight int"
    )
    mixed_df = apply_mix(
        docs, plan_mix(docs, weights_df, block_words=4, shard_blocks=20)
    )

    def write_and_read_ids(name, df):
        write_shards(df, str(tmp_path / name))
        files = sorted((tmp_path / name).glob("shard=*/*.parquet"))
        return [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files]

    shards = write_and_read_ids("first", mixed_df)
    assert len(shards) == 3 and sorted(sum(shards, [])) == list(range(120))
    for sources in ([doc_id // 60 for doc_id in shard] for shard in shards):
        assert (
            sum(sources) == 20
            and sum(a != b for a, b in zip(sources, sources[1:])) > 10
        )
    assert write_and_read_ids("second", mixed_df.repartition(5)) == shards
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_read_ids("first", mixed_df)
