"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled into one line of words and cut into blocks of equal size. The
mix is a schedule of slots: the golden-ratio points 0.618, 0.236, 0.854, ... fall into intervals as
wide as the sources' shares, so every stretch of the mix holds each source close to its share. The
n-th slot of a source takes its n-th block, starting over when the line ends. All steps are
DataFrame operations; positions and ranks are summed by chunks, so a large source is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.runtime import table_path, written

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# Any interval as wide as 1/n is hit within 2 n golden-ratio points, up to a constant.
POINTS_PER_SLOT, MORE_POINTS = 2, 8
DOCUMENTS_PER_CHUNK = 4096
SLOTS_PER_CHUNK = 65536
SHARE_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text: runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source, one row per source.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share ``share`` times all
    words by weight. No target exceeds ``most`` times its source; the excess goes to the others by
    weight. That is the level at which ``min(most * size, level * weight)`` adds up to the total: in
    ascending order of size per weight, sources are full until the level is below their own.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sources.withColumn("source_no", F.row_number().over(listed))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    weighed = numbered.withColumn("weight", weight.cast("double")).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    left = share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("own_level", left / weight_left)
    level = F.first(F.when(F.col("full_at") > F.col("own_level"), F.col("own_level")), ignorenulls=True).over(everything)
    target = F.least(most * F.col("source_size"), F.coalesce(level * F.col("weight"), most * F.col("source_size")))
    return levels.withColumn("target", target).drop("weight", "full_at", "own_level")


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over earlier rows of the group; ``chunk`` must rise with ``order``.

    Chunks are summed first, so no task orders a whole group.
    """
    before_chunk = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, chunk).agg(F.sum(value).alias("_sum")).select(
        group, chunk, F.coalesce(F.sum("_sum").over(before_chunk), F.lit(0)).alias("_earlier"))
    return rows.join(chunks, [group, chunk]).withColumn(
        name, F.col("_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_earlier")


def block_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``block`` and ``upto``, the words taken of the block.

    ``sources`` needs ``source_no``, ``source_size`` and whole ``words`` to take. A source gets as many
    slots as its words fill; its last one may take only part of a block.
    """
    size, words = F.greatest(F.col("source_size"), F.lit(1)), F.col("words")
    per_round = F.ceil(size / block_words).cast("long")
    rest = words % size
    counted = sources.filter(words > 0).select(
        "source_no", per_round.alias("per_round"), (words - rest).alias("full_rounds_words"), rest.alias("rest"),
        (F.floor(words / size) * per_round + F.ceil(rest / block_words)).cast("long").alias("slots"))
    total = counted.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    upper = F.sum("slots").over(Window.orderBy("source_no"))
    shares = counted.withColumns({"upper": upper / F.lit(float(max(total, 1))),
                                  "lower": (upper - F.col("slots")) / F.lit(float(max(total, 1)))})
    # A grid over [0, 1) turns finding the interval of a point into an equality join.
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") * SHARE_CELLS),
                                                           F.floor(F.col("upper") * SHARE_CELLS))))
    spark = sources.sparkSession
    turn = (F.col("slot") + 1) * F.lit(GOLDEN)
    points = spark.range(POINTS_PER_SLOT * total + MORE_POINTS if total else 0).withColumnRenamed("id", "slot")
    points = points.withColumn("point", turn - F.floor(turn)).withColumn("cell", F.floor(F.col("point") * SHARE_CELLS))
    drawn = points.join(cells, "cell").filter((F.col("point") >= F.col("lower")) & (F.col("point") < F.col("upper")))
    drawn = drawn.withColumns({"chunk": F.floor(F.col("slot") / SLOTS_PER_CHUNK), "one": F.lit(1)})
    ranked = running_total(drawn, "source_no", "chunk", ["slot"], "one", "rank").filter(F.col("rank") < F.col("slots"))
    block = F.col("rank") % F.col("per_round")
    last_round = F.floor(F.col("rank") / F.col("per_round")) * F.col("per_round") + F.ceil(F.col("rest") / block_words) == F.col("slots")
    upto = F.when(last_round & (F.col("rest") > 0), F.least(F.lit(block_words), F.col("rest") - block * block_words))
    return ranked.select("slot", "source_no", block.alias("block"), F.coalesce(upto, F.lit(block_words)).alias("upto"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 8192, seed: int = 7) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``taken``,
    ``source``, ``text_key`` (hash of the text) and ``first_slot`` of the schedule that takes it. Only
    ``doc_id``, ``text`` and ``source`` are read. A null source is a source of its own, texts without
    words take no part and have ``taken`` 0, repeated rows are separate documents, and an empty table
    gives an empty result. A document at the end of a source's last, partial slot may be taken in part.
    The same input gives the same mix.
    """
    sizes = written(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_key")), "document-sizes")
    sources = written(source_targets(sizes, weights, share, most).withColumn("words", F.round("target").cast("long")),
                      "source-targets")
    schedule = block_schedule(sources, block_words)

    # Documents without an id are spread by their text.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_key")), 11) / F.lit(float(1 << 53))
    chunk = F.floor(F.col("place") * F.ceil(F.col("n_documents") / DOCUMENTS_PER_CHUNK))
    known = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sized = known.filter("size > 0").withColumn("place", place).withColumn("chunk", chunk)
    line = running_total(sized, "source_no", "chunk", ["place", "doc_id", "text_key", "row"], "size", "start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    parts = line.withColumn("end", end).withColumn("block", F.explode(blocks))
    part_from = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    part_to = F.least(F.col("end") - F.col("block") * block_words, F.lit(block_words))
    taken = F.greatest(F.least(part_to, F.coalesce("upto", F.lit(0))) - part_from, F.lit(0))
    kept = ["row", "doc_id", "size", "source_size", "target", "source", "text_key"]
    mixed = parts.join(schedule, ["source_no", "block"], "left").groupBy(*kept).agg(
        F.coalesce(F.sum(taken), F.lit(0)).alias("taken"), F.min(F.when(taken > 0, F.col("slot"))).alias("first_slot"))
    unsized = known.filter("size = 0").select(*kept, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("first_slot"))
    return mixed.unionByName(unsized).select("doc_id", "size", "source_size", "target", "taken", "source", "text_key", "first_slot")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole and with all their columns, each row as often as the mix takes it.

    A document taken in part is rounded to whole copies, at most one per source. Rows equal in
    ``doc_id``, ``source`` and text share their copies evenly. Texts without words are left out.
    """
    copies = mix_sources(documents, **options).filter("taken > 0").groupBy("doc_id", "source", "text_key").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).filter("copies > 0")
    # Written, so that its size is known: a small table goes to the texts, and not the texts to it.
    taken = written(copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                                  F.col("text_key").alias("_key"), "copies"), "document-copies")
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
            & F.col("source").cast("string").eqNullSafe(F.col("_source")))
    return documents.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), taken["copies"]))).select(
        *[documents[c] for c in documents.columns])


def corpus_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the whole ``documents`` table with the standard weights."""
    return mix_sources(spark.read.parquet(table_path(tables, "documents")))
