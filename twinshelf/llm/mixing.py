"""Interleave sources in target proportions using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

For a source of weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and must be scheduled
before slot ``ceil((j + 1) / w)``. Earliest deadline first (EDF) scheduling satisfies all of these windows, so after
``t`` slots each source's block count differs from ``w * t`` by less than one.

Weights are integer shares of a period, so the schedule repeats. One period is computed, in parallel if it is long,
and documents are assigned to slots with arithmetic and an equi-join. Only DataFrame and SQL expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from twinshelf.llm.rows import (
    deduplicate_by_key,
    get_shuffle_partitions,
    with_shuffled_offsets,
)
from twinshelf.operators.ordering import add_running_totals
from twinshelf.operators.sampling import SEED
from twinshelf.sources.workspace import materialize, scratch_scope

BLOCK_DOCS = 8

# Groups of up to 2 ** _LOCAL_BITS turns (blocks within one period) are assigned to slots without further shuffles.
_LOCAL_BITS = 12
_EVENT_ORDER = ("time", "is_slot", "rank")


def tempered_shares(
    docs: DataFrame, exponent: float = 0.5, *, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return each ``source`` with its temperature-scaled ``share``, counted in blocks of ``block_docs`` documents.

    A source's document quota is proportional to its size raised to ``exponent``, clamped between one and its size.
    This downsamples large sources without oversampling small ones. Null is treated as a regular source.
    Mixing with the same ``block_docs`` selects all allocated blocks.
    """
    sizes = materialize(
        _select_doc_sources(docs).groupBy("source").agg(count("*").alias("size"))
    )
    tempered_size = F.pow("size", exponent)
    scale = sizes.agg(F.sum("size") / F.sum(tempered_size)).scalar()
    doc_quota = least("size", greatest(F.round(tempered_size * scale), lit(1)))
    return sizes.select("source", ceil(doc_quota / block_docs).alias("share"))


def mix_sources(
    docs: DataFrame, shares: DataFrame, block_docs: int = BLOCK_DOCS, seed: int = SEED
) -> DataFrame:
    """Assign each document a position in a mixture weighted by the integer ``share`` of each ``source``.

    Each source is shuffled using ``seed`` and split into blocks of ``block_docs`` documents; the last may be shorter.
    Returns one row per document: ``doc_id``, ``source``, the source's ``weight``, the ``block`` with its ``release``,
    ``deadline`` and ``slot``, the position in the block (``place``), and ``selected``. The mixture is the selected
    documents ordered by ``slot`` and ``place``. To preserve the weights, it ends at the first slot whose source is
    exhausted.

    Sources that are null or missing from ``shares`` are pooled under the null source's share. Documents whose share
    is missing, null or not positive get no slot and are not selected. Duplicate entries in ``shares`` are summed.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the smallest source.
    Text and other columns are not read, and deadline ties are broken by source name.
    The schedule table's row count equals the sum of the shares.
    """
    share = greatest(F.sum(col("share").cast("bigint")), lit(0)).alias("share")
    streams = materialize(
        _with_row_index(shares.groupBy("source").agg(share), ["source"], "stream")
    )
    period, null_stream, null_share = streams.selectExpr(
        "greatest(sum(share), 1)",
        "max(if(source IS NULL, stream, NULL))",
        "max(if(source IS NULL, share, NULL))",
    ).first()
    active_streams = streams.filter("share > 0").select("stream", "share")
    schedule = _build_edf_schedule(active_streams, period)

    def assign_slots(blocks: DataFrame) -> DataFrame:
        scheduled = blocks.withColumn("turn", expr("block % share")).join(
            schedule, ["stream", "turn"], "left"
        )
        return scheduled.withColumn("slot", expr(f"block DIV share * {period} + phase"))

    doc_streams = (
        _select_doc_sources(docs)
        .join(streams, "source", "left")
        .select(
            "doc_id",
            "source",
            coalesce("stream", lit(null_stream), lit(-1)).alias("stream"),
            nullif(coalesce("share", lit(null_share)), lit(0)).alias("share"),
        )
    )
    doc_streams = materialize(doc_streams)
    stream_counts = active_streams.join(
        doc_streams.groupBy("stream").count(), "stream", "left"
    )
    first_missing_blocks = stream_counts.withColumn(
        "block", ceil(coalesce("count", lit(0)) / block_docs)
    )
    end_slot = assign_slots(first_missing_blocks).agg(F.min("slot")).first()[0] or 0

    ranked = with_shuffled_offsets(doc_streams, "stream", "doc_id", lit(1), seed)
    blocks = ranked.withColumn(
        "block", expr(f"if(share > 0, offset DIV {block_docs}, NULL)")
    )
    return (
        assign_slots(blocks)
        .withColumns(_scheduling_window("block", period))
        .selectExpr(
            "doc_id",
            "source",
            f"coalesce(share / {period}, 0) AS weight",
            "block",
            "release",
            "deadline",
            "slot",
            f"int(offset - block * {block_docs}) AS place",
            f"coalesce(slot < {end_slot}, false) AS selected",
        )
    )


def _build_edf_schedule(streams: DataFrame, period: int) -> DataFrame:
    """Return the ``phase`` (slot within the period) that EDF assigns to each ``turn`` of each ``stream``.

    Turns are ranked by deadline and stream, and each slot's rank is resolved bit by bit, most significant first.
    This matches a sequential scan of the slots but takes a logarithmic number of steps.
    """
    spark = streams.sparkSession
    chunk_size = 1 << _LOCAL_BITS
    n_partitions = min(period // chunk_size + 1, get_shuffle_partitions(streams))
    bits = (period - 1).bit_length()
    with scratch_scope(spark) as keep:
        chunks = streams.withColumn(
            "start", explode(expr(f"sequence(0, share - 1, {chunk_size})"))
        ).repartition(n_partitions)
        turns = chunks.withColumn(
            "turn",
            explode(expr(f"sequence(start, least(start + {chunk_size}, share) - 1)")),
        )
        turns = turns.withColumns(_scheduling_window("turn", period)).drop(
            "start", "share"
        )
        turns = materialize(_with_row_index(turns, ["deadline", "stream"], "rank"))
        slots = spark.range(period, numPartitions=n_partitions).selectExpr(
            "id AS time", "true AS is_slot", "0L AS rank"
        )
        events = slots.union(turns.selectExpr("release", "false", "rank"))
        if bits > _LOCAL_BITS:
            events = events.repartitionByRange(n_partitions, *_EVENT_ORDER).withColumn(
                "part", spark_partition_id()
            )
        for bit in reversed(range(_LOCAL_BITS, bits)):
            events = _assign_rank_bit(materialize(events), bit)
        events = events.withColumn("part", shiftright("rank", _LOCAL_BITS)).repartition(
            n_partitions, "part"
        )
        for bit in reversed(range(min(bits, _LOCAL_BITS))):
            events = _assign_rank_bit(events, bit)
        return keep(
            events.filter("is_slot")
            .join(turns, "rank")
            .selectExpr("stream", "turn", "time AS phase")
        )


def _assign_rank_bit(events: DataFrame, bit: int) -> DataFrame:
    """Resolve the next bit of each slot's ``rank`` from the slot and turn release events.

    Turns and slots are grouped by their higher rank bits. A slot goes to the group's higher-priority half whenever any
    of those turns is pending, and to the lower-priority half otherwise. The latter happens exactly when the running
    balance (high-priority releases minus slots) reaches a new minimum. Large groups span several time-ordered
    partitions (``part``).
    """
    time_window = Window.partitionBy("part", "group").orderBy(*_EVENT_ORDER)
    step = expr(f"if(is_slot, -1, 1 - getbit(rank, {bit}))")
    balances = events.withColumns({"group": shiftright("rank", bit + 1), "step": step})
    balances = balances.withColumn(
        "balance",
        F.sum("step").over(time_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    backlog = lit(0)
    if bit >= _LOCAL_BITS:
        prior_parts = (
            Window.partitionBy("group")
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        part_stats = balances.groupBy("part", "group").agg(
            F.sum("step").alias("change"), F.min("balance").alias("low")
        )
        part_stats = part_stats.withColumn(
            "opening", coalesce(F.sum("change").over(prior_parts), lit(0))
        )
        carryover = col("opening") - least(
            F.min(expr("opening + low")).over(prior_parts), lit(0)
        )
        balances = balances.join(
            part_stats.select("part", "group", carryover.alias("waiting")),
            ["part", "group"],
        )
        backlog = col("waiting")
    prior_min = least(
        F.min("balance").over(time_window.rowsBetween(Window.unboundedPreceding, -1)),
        -backlog,
    )
    bit_value = (col("balance") < prior_min).cast("bigint")
    return balances.select(
        "part",
        "time",
        "is_slot",
        (col("rank") + shiftleft(bit_value, bit)).alias("rank"),
    )


def _scheduling_window(block_col: str, period: int) -> dict[str, Column]:
    """Return a block's ``release`` and ``deadline`` columns. Products use decimals to avoid 64-bit overflow."""
    start = f"CAST({block_col} AS DECIMAL(19)) * {period}"
    return {
        "release": expr(f"{start} DIV share"),
        "deadline": expr(f"({start} + {period - 1}) DIV share + 1"),
    }


def _with_row_index(df: DataFrame, order_by: list[str], index_col: str) -> DataFrame:
    numbered = add_running_totals(
        df.withColumns({"table": lit(0), "rows": lit(1)}), ["table"], order_by, ["rows"]
    )
    return numbered.select(*df.columns, (col("running_rows") - 1).alias(index_col))


def _select_doc_sources(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select("doc_id", "source"), "doc_id", "source")
