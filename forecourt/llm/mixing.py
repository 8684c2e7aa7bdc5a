"""Mixes sources to target weights by Sainte-Laguë apportionment, using only Spark SQL functions.

Each source's documents are shuffled with a seed, concatenated, repeated up to a limit and split
into blocks with a fixed word count. Blocks are then allocated in order: the next goes to the source
with the highest quotient of its target divided by 1, 3, 5 and so on. Consecutive allocations form a
shard, so each shard has an integer quota per source and approximates the target weights.

Documents and blocks are ranked in two stages, so no task holds an entire source. Only the table
with one row per source is sorted in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.words import NON_SPACE
from forecourt.operators.ordering import with_cumulative_counts
from forecourt.operators.partitioning import repartition_by_keys
from forecourt.sources.scratch import materialize

# The default block size is the largest, up to MAX_BLOCK_WORDS, that gives the average source
# MIN_BLOCKS_PER_SOURCE blocks. This keeps the rounding error in the targets small.
MAX_BLOCK_WORDS = 2048
MIN_BLOCKS_PER_SOURCE = 200
# Maximum number of blocks exploded from a single row.
BLOCKS_PER_ROW = 64


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    ``documents`` has one row per input row: the id, ``size``, ``source_size``, the source's
    ``target``, the words ``taken`` including repeats, ``source``, a ``digest`` of source and text,
    and ``pieces``. Each piece assigns the word range [``start``, ``end``) of one ``repeat`` to a
    ``shard``. ``quotas`` has the number of ``blocks`` per ``shard`` and ``source``.
    """

    documents: DataFrame
    quotas: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Allocate ``budget_share`` of all words to sources by ``weights`` (``source``, ``weight``).

    Targets are capped at ``max_repeats`` times the source size; the excess is redistributed by
    weight. Null is treated as a regular source. Sources without a positive weight get nothing, and
    multiple weights for a source are summed. Null and empty texts have size 0 and no pieces.
    Duplicate rows count as separate documents. Quotient ties are broken by source, nulls last. At
    most one repeat of one document per source is truncated. The result is deterministic for the
    same rows and seed.
    """
    if min(max_repeats, shard_blocks, 1 if block_words is None else block_words) < 1:
        raise ValueError("max_repeats, block_words and shard_blocks must be positive")
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.xxhash64(source_column, text_column).alias("digest"),
            _word_count(text_column).alias("size"),
        )
    )
    sources = _targets(doc_sizes, weights, budget_share, max_repeats)
    sources = materialize(_to_block_units(sources, max_repeats, block_words))
    quotas = materialize(_apportion_blocks(sources, shard_blocks))

    # Both sides are materialized, so Spark can broadcast a small source table or split skewed keys.
    enriched = doc_sizes.withColumn("key", F.struct("source")).join(sources, "key")
    pieces = _fill_quotas(_assign_word_offsets(enriched, seed), quotas, max_repeats)
    pieces_by_doc = pieces.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("taken"),
        F.array_sort(F.collect_list(F.struct("repeat", "start", "end", "shard"))).alias(
            "pieces"
        ),
    )
    documents = enriched.join(pieces_by_doc, "row", "left").select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        "digest",
        F.coalesce("pieces", F.array()).alias("pieces"),
    )
    return MixPlan(
        documents, quotas.join(sources, "party").select("shard", "key.source", "blocks")
    )


def apply_mix(
    docs: DataFrame,
    mix: MixPlan,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with one row per document and ``repeat`` selected by ``mix``.

    Adds the number of words ``taken`` in that repeat and the ``shard`` in which it starts. The text
    of a partial repeat is truncated after its last selected word. Text data is shuffled only once.
    """

    def build_join_key(digest: Column) -> Column:
        # A string key has the same type on both sides, so the join can reuse the dedup shuffle.
        return F.struct(id_column, digest).cast("string").alias("key")

    repeats = (
        mix.documents.select(
            build_join_key(F.col("digest")),
            F.explode(F.array_distinct("pieces.repeat")).alias("repeat"),
            "pieces",
            "size",
        )
        .withColumn(
            "own", F.filter("pieces", lambda piece: piece["repeat"] == F.col("repeat"))
        )
        .select(
            "key", "size", "repeat", F.array_max("own.end"), F.array_min("own.shard")
        )
        .toDF("key", "size", "repeat", "taken", "shard")
    )
    keyed = docs.select(
        build_join_key(F.xxhash64(source_column, text_column)),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_column]
    prefix_pattern = F.format_string(r"^(?:\s*+\S++){%d}+", "taken")
    truncated = F.when(
        F.col("taken") < F.col("size"), F.regexp_substr(text, prefix_pattern)
    )
    row = F.col("row").withField(text_column, truncated.otherwise(text))
    for name in ("repeat", "taken", "shard"):
        row = row.withField(name, F.col(name))
    joined = keyed.dropDuplicates(["key"]).join(materialize(repeats), "key")
    return joined.select(row.alias("row")).select("row.*")


def write_shards(
    mixed: DataFrame, path: str, *, seed: int = 0, id_column: str = "doc_id"
) -> None:
    """Write the output of :func:`apply_mix` as one Parquet file per ``shard``.

    Sources are interleaved within each file in a seeded order; rows with the same id and repeat are
    adjacent. ``path`` must not already exist. Empty input produces a directory with no shards.
    """
    sort_key = F.xxhash64(F.lit(seed), id_column, "repeat")
    sorted_docs = repartition_by_keys(mixed, "shard").sortWithinPartitions(
        "shard", sort_key
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _word_count(text_column: str) -> Column:
    return F.zeroifnull(F.regexp_count(text_column, F.lit(f"{NON_SPACE}+"))).cast(
        "bigint"
    )


def _over_all_sources(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, subject to its cap.

    Sources saturate in order of cap / weight. Each source's candidate level (words per unit weight)
    assumes all earlier sources are saturated. It never overestimates the true level, and is exact
    for the first unsaturated source.
    """
    key = F.struct("source").alias("key")
    totals = doc_sizes.groupBy(key).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weight_sums = (
        weights.filter(F.col("weight") > 0)
        .groupBy(key)
        .agg(F.sum("weight").alias("weight"))
    )
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight").cast("double")
    window = Window.orderBy(cap / weight, "key")
    prior_caps = F.sum(F.when(weight > 0, cap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(F.desc(cap / weight), F.desc("key"))
    )
    budget = _over_all_sources(F.sum("source_size")) * float(budget_share)
    target = F.least(cap, F.zeroifnull(_over_all_sources(F.max("level")) * weight))
    return (
        totals.join(weight_sums, "key", "left")
        .withColumn("level", (budget - F.zeroifnull(prior_caps)) / remaining_weight)
        .select("key", "source_size", "rows", target.alias("target"))
    )


def _to_block_units(
    sources: DataFrame, max_repeats: int, block_words: int | None
) -> DataFrame:
    """Assign each source an index (``party``) and convert its target from words to blocks.

    ``votes`` is the target in blocks, ``bids`` the number of candidate blocks, and ``seats`` the
    total to allocate across all sources. A capped source's target is rounded up to include its final
    partial block, so all of its words are used. A source can exceed its target by at most one block
    per other source, which bounds its number of candidates.
    """
    default_size = F.floor(_over_all_sources(F.avg("target")) / MIN_BLOCKS_PER_SOURCE)
    default_size = F.least(F.greatest(default_size, F.lit(1)), F.lit(MAX_BLOCK_WORDS))
    cap = F.col("source_size") * max_repeats
    size = F.col("block_words")
    target_blocks = F.when(F.col("target") >= cap, F.ceil(cap / size)).otherwise(
        F.col("target") / size
    )
    return (
        sources.withColumn(
            "block_words", F.lit(block_words) if block_words else default_size
        )
        .withColumn("votes", target_blocks)
        .withColumns(
            {
                "party": F.row_number().over(
                    Window.orderBy(F.asc_nulls_last("key.source"))
                ),
                "bids": F.least(
                    F.ceil(cap / size),
                    F.ceil("votes") + _over_all_sources(F.count("*")),
                ),
                "seats": F.round(_over_all_sources(F.sum("votes"))).cast("bigint"),
            }
        )
    )


def _apportion_blocks(sources: DataFrame, shard_blocks: int) -> DataFrame:
    """Return the quota of ``blocks`` and the ``first`` block index per ``shard`` and ``party``."""
    last_block = F.col("bids") - 1
    chunk_start = F.col("chunk")
    chunks = sources.filter(F.col("votes") > 0).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_block, F.lit(BLOCKS_PER_ROW)))
    )
    block = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + BLOCKS_PER_ROW - 1, last_block))
    )
    quotient = F.col("votes") / (2 * F.col("block") + 1)
    candidates = (
        repartition_by_keys(chunks, "party", "chunk")
        .select("party", "votes", "seats", block.alias("block"))
        .withColumns({"turn": F.struct(-quotient, "party"), "count": F.lit(1)})
    )
    # Selected blocks have quotients above roughly 0.5, whose inverses are evenly distributed.
    bucket = F.floor(F.sqrt("seats") / (quotient + 0.5))
    selected = with_cumulative_counts(candidates, [], "turn", bucket).filter(
        F.col("below") < F.col("seats")
    )
    return selected.groupBy(
        F.floor(F.col("below") / shard_blocks).alias("shard"), "party"
    ).agg(F.count("*").alias("blocks"), F.min("block").alias("first"))


def _assign_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents by a seeded hash and add their word offsets as ``below``."""
    sort_key = F.xxhash64(F.lit(seed), "id", "digest").alias("draw")
    eligible_docs = docs.filter((F.col("size") > 0) & (F.col("votes") > 0)).select(
        *("row", "party", "rows", "source_size", "block_words", "bids"),
        F.struct(sort_key, "id", "row").alias("turn"),
        F.col("size").alias("count"),
    )
    bucket = F.floor(F.col("turn.draw") / 2.0**64 * F.sqrt("rows"))
    return with_cumulative_counts(eligible_docs, ["party"], "turn", bucket)


def _fill_quotas(
    doc_offsets: DataFrame, quotas: DataFrame, max_repeats: int
) -> DataFrame:
    """Fill each quota with the source's next blocks, splitting documents at block boundaries."""
    size = F.col("count")
    block_words = F.col("block_words")
    offset = F.col("repeat") * F.col("source_size") + F.col("below")
    doc_blocks = F.sequence(
        F.floor(offset / block_words), F.floor((offset + size - 1) / block_words)
    )
    quota_blocks = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    # Force a sort-merge join: the planner estimates size from the small pre-explode quota table
    # and would otherwise broadcast far too many rows.
    selected = quotas.select(
        "party", "shard", F.explode(quota_blocks).alias("block")
    ).hint("merge")
    block_start = F.col("block") * block_words - offset
    return (
        doc_offsets.withColumn(
            "repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        .filter(offset < F.col("bids") * block_words)
        .withColumn("block", F.explode(doc_blocks))
        .join(selected, ["party", "block"])
        .select(
            *("row", "repeat", "shard"),
            F.greatest(block_start, F.lit(0)).alias("start"),
            F.least(block_start + block_words, size).alias("end"),
        )
    )
