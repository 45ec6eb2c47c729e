"""Mixing sources to target weights along a curriculum.

Every source gets a budget of words and a weight schedule over the course of
training. The integral of its schedule is its cumulative demand: how many of
its words training has used by any moment. A document whose place in its
source's shuffled stream is x words is needed when the demand reaches x, so
inverting the demand gives its training position, and sorting all documents
by position gives the mixed corpus. A source with a budget above its size
is read again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"

# Documents of one source are placed in hash order within buckets of about
# this many rows, so that no source is ordered in a single task.
BUCKET_ROWS = 20_000

# The mix by default: weights by the sources' order, repeating, and how fast
# each weight changes: 0.5 runs from 1.5 times the weight down to half of it.
WEIGHTS = (3.0, 1.0, 2.0)
SLOPES = (0.5, 0.0, -0.5)


def word_count(text: Column) -> Column:
    """Words (runs of other than ASCII white space) in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _cycled(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values)).cast("int") + 1)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """The word budget of each source.

    ``sizes`` has source and source_size. All budgets together are ``share``
    times all sizes, split by weight. No budget exceeds ``most`` times its
    source's size; what it would have had more is shared out again by weight
    among the rest, until none exceeds it. Sources are ordered by code point,
    null last, and take the weights in turn.
    """
    spark, path = sizes.sparkSession, scratch_path(sizes.sparkSession, "sources")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    (sizes.withColumn("rank", rank).withColumn("weight", _cycled(weights, F.col("rank")))
          .withColumn("slope", _cycled(slopes, F.col("rank"))).drop("rank").write.parquet(path))
    sources = spark.read.parquet(path)
    limit, level = F.col("source_size") * most, 0.0
    while True:
        capped = limit <= F.col("weight") * level
        row = sources.agg(
            (F.sum("source_size") * share - F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0))).alias("words"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weights")).first()
        higher = row["words"] / row["weights"] if row["weights"] else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def training_position(filled: Column, slope: Column) -> Column:
    """When, from 0 to 1, a source has met the part ``filled`` of its demand.

    Its weight runs linearly from 1 + slope to 1 - slope times its mean, so
    the demand by t is (1 + slope) * t - slope * t ** 2; this inverts it.
    """
    root = F.sqrt(F.greatest(F.pow(1 + slope, 2) - 4 * slope * filled, F.lit(0.0)))
    return 2 * filled / (1 + slope + root)


def place(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
          slopes: tuple[float, ...] = SLOPES, seed: int = 7, keep: str = "*") -> DataFrame:
    """For each row of ``docs`` (with doc_id, source, text): itself as a struct
    ``row`` (or only its column ``keep``), and a struct ``mix``: size,
    source_size, target, and positions, one for each time it is taken.

    The order within a source is a hash of id and text, so reruns agree and
    rows that tie are alike. A null text has no words. Documents are taken
    whole: each source's words come within half a document of its target.
    """
    sized = docs.select(F.struct(keep).alias("row"), "doc_id", "source", F.struct(
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("place")).alias("mix"))
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "sizes")
    sized.select("source", "mix.*").write.parquet(path)
    sizes = spark.read.parquet(path)
    buckets = max(64, -(-sizes.count() // BUCKET_ROWS))
    bucket = F.pmod(F.shiftright(F.col("place"), 20), F.lit(buckets)).alias("bucket")
    parts = sizes.groupBy("source", bucket).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights, slopes)
    parts = parts.withColumn("before", before).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("of"), "bucket", F.struct("before", "source_size", "target", "slope").alias("part"))

    rows = sized.withColumn("mix", F.struct("mix.*", F.pmod(F.shiftright(F.col("mix.place"), 20), F.lit(buckets)).alias("bucket")))
    upto = F.sum("mix.size").over(Window.partitionBy("source", "mix.bucket").orderBy("mix.place", "doc_id", "mix.size")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("mix", F.struct("mix.*", upto.alias("upto")))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("mix.bucket") == F.col("bucket")))
    middle = F.col("part.before") + F.col("mix.upto") - F.col("mix.size") / 2
    rounds = F.sequence(F.lit(0), F.lit(int(most)))
    filled = F.transform(rounds, lambda k: (k * F.col("part.source_size") + middle) / F.col("part.target"))
    taken = F.when((F.col("mix.size") > 0) & (F.col("part.target") > 0), F.filter(filled, lambda x: x < 1))
    positions = F.coalesce(F.transform(taken, lambda x: training_position(x, F.col("part.slope"))), F.array().cast("array<double>"))
    return rows.withColumn("mix", F.struct(
        "mix.size", "part.source_size", "part.target", positions.alias("positions"))).select("row", "mix")


def _in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` sorted by ``order`` across partitions."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (both of its
    source), taken, the words that the mix takes of it, repeats counted, and
    positions, when (from 0 to 1) training reads it. Documents are sorted by
    their first position across partitions; those never read come last."""
    placed = place(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text"),
                   keep="doc_id", **options)
    report = placed.select("row.doc_id", "mix.size", "mix.source_size", "mix.target",
                           (F.col("mix.size") * F.size("mix.positions")).alias("taken"), "mix.positions")
    return _in_order(report, F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each time that a
    document is taken, sorted by training position across partitions."""
    placed = place(docs, **options)
    return _in_order(placed.select("row", F.explode("mix.positions").alias("position")), "position", "row.doc_id").select("row.*")
