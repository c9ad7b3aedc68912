"""Mix data sources to target weights using only Spark SQL expressions.

Each source's words are concatenated and packed into fixed-length blocks. Every slot of an output
shard samples a source, and the n-th slot to sample a source receives the block at position n of
that source's pseudorandom permutation. Blocks are joined to slots on that index.

Sources are sampled without replacement from a pool with one entry (a ticket) per block of each
source's quota. Per-shard source counts are therefore multinomial, conditioned on the totals: shards
vary as under independent sampling, but every source meets its target and no block is used more
often than allowed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallywatch.functions.arithmetic import let, floor_divide
from tallywatch.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN
from tallywatch.llm.runtime import choose_partition_count, stage, with_offsets
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.ordered import running_totals
from tallywatch.operators.staging import get_rows_per_task

_SHUFFLE_PASSES = 24
_TICKETS_PER_PAGE = 4096


class DataMixture(NamedTuple):
    """A data mixture represented as three DataFrames.

    ``documents`` has ``doc_id``, ``digest`` (distinguishes texts that share an id), ``size``,
    ``copies`` (the number of identical input rows) and ``source_key``. ``sources`` has
    ``source_key``, ``source_size`` and ``target``. Each row of ``excerpts`` maps ``length`` words
    of a document, beginning at word ``start``, to ``offset`` in the block at ``slot`` of ``shard``.
    ``copy`` identifies the duplicate of the document and ``epoch`` the pass over its source.
    """

    documents: DataFrame
    sources: DataFrame
    excerpts: DataFrame


def measure_documents(docs: DataFrame) -> DataFrame:
    """Build and stage the ``documents`` table of a :class:`DataMixture`. Null text has size 0."""
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    doc_sizes = docs.select(
        col("doc_id").cast("bigint"),
        _row_digest().alias("digest"),
        source_key(col("source")).alias("source_key"),
        word_count.alias("size"),
    )
    return stage(doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies")))


def source_key(source: Column) -> Column:
    """Convert a source name to a non-null key that sorts by code point, with nulls last."""
    return coalesce(concat(lit("="), source.cast("string")), lit("null"))


def cyclic_weights(documents: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sorted sources of measured documents."""
    sources = stage(documents.select("source_key", lit(1).alias("one")).distinct())
    cycle_index = (col("one_upto") - 1) % len(cycle)
    weight = get(lit([float(value) for value in cycle]), cycle_index.cast("int"))
    ranked = running_totals(sources, [], ["source_key"], ["one"])
    return stage(ranked.select("source_key", weight.alias("weight")))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    block_length: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> DataMixture:
    """Sample ``volume`` times the corpus word count, split across sources by ``weights``.

    ``documents`` is the output of :func:`measure_documents`. ``weights`` has ``source_key`` and
    ``weight``; sources without a positive weight are not sampled. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the others. Targets are met
    to the nearest word, so the last block of an epoch and a source's final block may be partial.

    A null source is treated as a regular source. Duplicate rows count once per occurrence, and null
    ids are preserved. Texts with no words are never sampled, and long texts span multiple blocks.
    The result depends only on the rows and the seed. Empty input produces an empty mixture.
    """
    sources = stage(_allocate_word_budgets(documents, weights, volume, max_epochs))
    n_words = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "bigint"
    )
    plans = (
        sources.withColumn("words", n_words)
        .filter("words > 0")
        .select(
            "source_key",
            ceil(col("source_size") / block_length).alias("n_blocks"),
            _floor_div(col("source_size"), block_length).alias("n_full"),
            _floor_div(col("words"), col("source_size")).alias("n_epochs"),
            (col("words") % col("source_size")).alias("rest"),
        )
    )
    slots = _sample_slots(plans, block_length, blocks_per_shard, seed)
    slots = LookupTable(plans, ["source_key"]).join(slots, "inner")

    epoch = _floor_div(col("draw"), col("n_blocks"))
    position = col("draw") % col("n_blocks")
    shuffled = permute_index(
        position, col("n_full"), xxhash64(lit(seed), "source_key", epoch)
    )
    remaining_words = when(
        epoch == col("n_epochs"), col("rest") - position * block_length
    )
    slots = slots.select(
        "shard",
        "slot",
        "source_key",
        epoch.alias("epoch"),
        when(position < col("n_full"), shuffled).otherwise(position).alias("block"),
        least(remaining_words, lit(block_length)).alias("room"),
    )
    excerpts = (
        _assign_blocks(documents, block_length, seed)
        .join(slots.hint("merge"), ["source_key", "block"])
        .withColumn("length", least("length", col("room") - col("offset")))
        .filter("length > 0")
    )
    columns = (
        "shard",
        "slot",
        "offset",
        "doc_id",
        "digest",
        "copy",
        "epoch",
        "start",
        "length",
    )
    return DataMixture(documents, sources, excerpts.select(*columns))


def count_sampled_words(mixture: DataMixture) -> DataFrame:
    """Count the words sampled from each distinct row, summed over its duplicates.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the count) and ``copies``.
    """
    sampled_counts = mixture.excerpts.groupBy("digest").agg(
        F.sum("length").alias("taken")
    )
    documents = mixture.documents.join(sampled_counts.hint("merge"), "digest", "left")
    return (
        LookupTable(mixture.sources, ["source_key"])
        .join(documents, "inner")
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
        .fillna(0, ["taken"])
    )


def materialise_documents(docs: DataFrame, mixture: DataMixture) -> DataFrame:
    """Return each row of ``docs`` once per epoch that samples it, with only the sampled words.

    Fully sampled texts and all other columns are unchanged, so repeats keep their id. Rows with the
    same id, source and text are treated as duplicates, and one of them represents the group.
    """
    epoch_spans = _spans_by_epoch(mixture).join(
        mixture.documents.select("digest", "size").hint("merge"), "digest"
    )
    n_sampled = aggregate(
        "spans.length", lit(0).cast("bigint"), lambda total, n: total + n
    )
    partial_spans = when(n_sampled < col("size"), col("spans"))
    joined = _deduplicate_rows(docs).join(
        epoch_spans.select("digest", partial_spans.alias("cuts")), "digest"
    )
    text = when(col("cuts").isNull(), col("row.text"))
    text = text.otherwise(
        array_join(_with_span_text(col("cuts"), col("row.text"))["text"], "")
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def materialise_blocks(docs: DataFrame, mixture: DataMixture) -> DataFrame:
    """Return one row per block: ``shard``, ``slot`` and ``parts`` (with ``doc_id`` and ``text``).

    Each text is split into words once per epoch that samples it, however many blocks it spans.
    """
    epoch_spans = _spans_by_epoch(mixture, "shard", "slot", "offset", "doc_id")
    joined = _deduplicate_rows(docs).join(epoch_spans.hint("merge"), "digest")
    excerpts = joined.select(inline(_with_span_text(col("spans"), col("row.text"))))
    parts = array_sort(collect_list(struct("offset", "doc_id", "text")))
    return excerpts.groupBy("shard", "slot").agg(parts.alias("parts"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), a bijection for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_PASSES))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _allocate_word_budgets(
    documents: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap, without iterating.

    Sources reach their caps in order of cap-to-weight ratio. Assuming all earlier sources are
    capped gives each source a candidate rate in words per unit weight. The true rate is the maximum.
    """
    source_size = F.sum(col("size") * col("copies")).alias("source_size")
    sources = LookupTable(weights.select("source_key", "weight"), ["source_key"]).join(
        documents.groupBy("source_key").agg(source_size)
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    sources = sources.withColumn("weight", when(weight > 0, weight.cast("double")))
    sources = stage(sources.withColumns({"cap": cap, "fills_at": cap / weight}))
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    totals = running_totals(
        sources.filter(weight.isNotNull()),
        [],
        ["fills_at", "source_key"],
        ["cap", "weight"],
    )
    remaining_words = budget - (col("cap_upto") - col("cap"))
    remaining_weight = col("weight_total") - col("weight_upto") + weight
    rate = totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = least("cap", zeroifnull(weight) * rate)
    return sources.select("source_key", "source_size", target.alias("target"))


def _sample_slots(
    plans: DataFrame, block_length: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample a ``source_key`` per ``shard`` and ``slot``, numbered within its source by ``draw``."""
    spark = plans.sparkSession
    quota = col("n_epochs") * col("n_blocks") + ceil(col("rest") / block_length)
    quotas = plans.select("source_key", quota.alias("quota"))
    n_sources, n_slots = quotas.agg(count("*"), zeroifnull(F.sum("quota"))).first()
    page_size = max(min(_TICKETS_PER_PAGE, math.ceil(n_slots / max(n_sources, 1))), 1)
    start = col("quota_upto") - col("quota")
    end = col("quota_upto")
    pages = explode(
        sequence(_floor_div(start, page_size), _floor_div(end - 1, page_size))
    )
    source_ranges = running_totals(quotas, [], ["source_key"], ["quota"]).withColumn(
        "page", pages
    )

    ticket = permute_index(col("id"), lit(max(n_slots, 1)), lit(seed))
    samples = spark.range(n_slots).select(
        _floor_div(col("id"), blocks_per_shard).alias("shard"),
        (col("id") % blocks_per_shard).alias("slot"),
        ticket.alias("ticket"),
    )
    counts = stage(
        LookupTable(stage(source_ranges), ["page"])
        .join(samples.withColumn("page", _floor_div(col("ticket"), page_size)), "inner")
        .filter((start <= col("ticket")) & (col("ticket") < end))
        .groupBy("shard", "source_key")
        .agg(count("*").alias("count"), array_sort(collect_list("slot")).alias("slots"))
    )
    counts = with_offsets(counts, "earlier", col("count"), ["shard"], ["source_key"])
    # Each row of counts is small but explodes into many slots, so size partitions by slot count.
    counts = counts.repartition(
        choose_partition_count(spark, n_slots, get_rows_per_task(spark)), "shard"
    )
    slots = counts.select("*", posexplode("slots").alias("nth", "slot"))
    return slots.select(
        "shard", "slot", "source_key", expr("earlier + nth").alias("draw")
    )


def _assign_blocks(documents: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Split documents into word spans, each with its source's ``block`` and an ``offset`` in it."""
    documents = documents.filter("size > 0").withColumn(
        "turn", xxhash64(lit(seed), "digest")
    )
    size = col("size")
    block = col("block")
    doc_offset = col("first")
    total_size = size * col("copies")
    positioned = with_offsets(
        documents, "first", total_size, ["turn", "digest"], ["source_key"]
    )
    blocks = sequence(
        _floor_div(doc_offset, block_length),
        _floor_div(doc_offset + total_size - 1, block_length),
    )
    overlap_start = greatest(block * block_length - doc_offset, lit(0))
    overlap_end = least((block + 1) * block_length - doc_offset, total_size)
    copies = sequence(
        _floor_div(overlap_start, size), _floor_div(overlap_end - 1, size)
    )
    copy_offset = col("copy") * size
    start = greatest(overlap_start - copy_offset, lit(0))
    return (
        positioned.withColumn("block", explode(blocks))
        .withColumn("copy", explode(copies))
        .withColumn("start", start)
        .withColumn("length", least(overlap_end - copy_offset, size) - start)
        .withColumn("offset", doc_offset + copy_offset + start - block * block_length)
    )


def _row_digest() -> Column:
    """Hash a row's id, source and text into a row key, so that ids need not be unique."""
    key_columns = (
        col("doc_id").cast("bigint"),
        xxhash64("text"),
        source_key(col("source")),
    )
    return unhex(md5(struct(*key_columns).cast("string")))


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    keyed = docs.select(_row_digest().alias("digest"), struct("*").alias("row"))
    return keyed.dropDuplicates(["digest"])


def _spans_by_epoch(mixture: DataMixture, *extra_columns: str) -> DataFrame:
    """Collect the sorted ``spans`` sampled from each row in each epoch, at most one per block."""
    spans = array_sort(collect_list(struct("start", "length", *extra_columns)))
    return mixture.excerpts.groupBy("digest", "copy", "epoch").agg(spans.alias("spans"))


def _with_span_text(spans: Column, text: Column) -> Column:
    """Add a ``text`` field to each span, preserving the whitespace after each word."""

    def add_text(span: Column, words: Column) -> Column:
        return span.withField(
            "text", array_join(F.slice(words, span.start + 1, span.length), "")
        )

    word_array = regexp_extract_all(
        text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return let(
        word_array, lambda words: transform(spans, lambda span: add_text(span, words))
    )


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_divide(dividend, lit(divisor))
