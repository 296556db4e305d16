"""Mixing sources to target weights by Pareto order sampling.

A document that should appear e times on average gets its whole copies for
certain.  For the fraction left, documents are ranked by random odds divided by
inclusion odds, and the first ones are taken until the group's words are used.  Short documents have better odds
than long ones, so that a source shows more of its variety within the same words.
The ranking is a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import keep, lookup

SLICES = 4096
PASSES = 3
TOP_UPS = 2
SHORT_WORDS = 100


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shortness(size: Column) -> Column:
    """From 1000 for an empty text down to 0; 500 at ``SHORT_WORDS`` words."""
    return F.floor(1000 * SHORT_WORDS / (SHORT_WORDS + size))


def expected_copies(size: Column, mean: Column, mean_shortness: Column) -> Column:
    """Copies a document should have on average, if its source's words should have ``mean``.

    Short documents have more and long ones fewer, all between the whole numbers
    around ``mean``.  With the shortness of the source's average word in
    ``mean_shortness``, the source as a whole keeps its ``mean``.
    """
    spread = F.least(mean - F.floor(mean), F.floor(mean) + 1 - mean)
    return mean + spread * (shortness(size) - mean_shortness) / 1000


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float
) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``, and the
    ``mean_shortness`` of its words.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn and divide ``share`` times all words by
    them.  No target exceeds ``most_copies`` times the source's own words; what
    is above is divided among the other sources in the same way.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.coalesce(F.try_divide(F.sum(F.col("size") * shortness(F.col("size"))), F.sum("size")), F.lit(0.0)).alias("mean_shortness"),
        )
        .withColumn("weight", F.get(turns, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", most_copies * F.col("source_size"))
    )
    # Sources fill up in the order of their limit per weight; ``level`` is the
    # target per weight if all sources before are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("open"), F.col("final.level") * F.col("weight")).otherwise(F.col("most")).alias("target"),
            "mean_shortness",
        )
    )


def _rank(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``whole`` copies and the Pareto rank ``odds`` scaled to 0..1."""
    u = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    part = F.col("expected") - F.floor("expected")
    quotient = (u / (1 - u)) / (part / (1 - part))
    return rows.withColumn("whole", F.floor("expected")).withColumn(
        "odds", F.when((part > 0) & (F.col("size") > 0), quotient / (1 + quotient))
    )


def pareto_copies(rows: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``copies`` to ``rows`` (``id``, ``group``, ``size``, ``expected``; others stay).

    In each group the copies hold close to the sum of ``expected`` times
    ``size`` words.  A row gets its expected number rounded down
    or up.  Empty rows and null expectations get no partial copy; rows that
    repeat an id are taken together.

    Several passes fill each group: a pass takes documents in rank order up to
    the room left, the next one tries the documents that still fit.  Last, a few
    documents, each the nearest in size to the room left, top the group up.  All this is kept
    as limits per group, so the rows themselves are never shuffled.
    """
    ranked = keep(_rank(rows.select("id", "group", "size", "expected"), seed), "ranked")
    room = F.sum(F.col("size") * (F.col("expected") - F.col("whole")))
    groups = ranked.groupBy("group").agg(F.coalesce(room, F.lit(0.0)).alias("room"))
    nothing = F.expr("slice(array(struct(room, 0.0D AS odds, 0L AS id)), 1, 0)")
    picked = F.expr("slice(array(0L), 1, 0)")
    limits = keep(groups.withColumn("passes", nothing).withColumn("picked", picked), "limits")
    slice_of = F.floor(F.col("odds") * SLICES)
    for _ in range(PASSES):
        left = (
            _taken(ranked.where("odds IS NOT NULL"), limits)
            .where("NOT extra AND size <= room")
            .select("id", "group", "size", "odds", "room", slice_of.alias("slice"))
        )
        running = Window.partitionBy("group").orderBy("slice")
        slices = (
            left.groupBy("group", "slice")
            .agg(F.sum("size").alias("words"), F.first("room").alias("room"))
            .withColumn("upto", F.sum("words").over(running))
            .where("upto - words <= room")
            .withColumn("last", F.max("slice").over(Window.partitionBy("group")))
            .where("slice = last")
            .select("group", "slice", (F.col("upto") - F.col("words")).alias("used"))
        )
        inside = Window.partitionBy("group", "slice").orderBy("odds", "id")
        fitting = (
            left.alias("l")
            .join(slices.alias("s"), F.expr("l.group <=> s.group AND l.slice = s.slice"))
            .select("l.group", "l.slice", "l.odds", "l.id", "l.size", "l.room", "s.used")
            .withColumn("upto", F.col("used") + F.sum("size").over(inside))
            .groupBy("group")
            .agg(
                F.max(F.when(F.col("upto") <= F.col("room"), F.struct("odds", "id", "upto"))).alias("end"),
                F.first("slice").alias("slice"),
                F.first("used").alias("used"),
            )
        )
        end = F.coalesce(
            F.when(F.col("end").isNotNull(), F.struct(F.col("end.odds").alias("odds"), F.col("end.id").alias("id"))),
            F.struct((F.col("slice") / SLICES).alias("odds"), F.lit(-(1 << 63)).alias("id")),
        )
        limits = keep(
            limits.alias("g")
            .join(fitting.alias("f"), F.expr("g.group <=> f.group"), "left")
            .select(
                "g.group",
                (F.col("g.room") - F.coalesce("f.end.upto", "f.used", F.lit(0))).alias("room"),
                F.when(
                    F.col("f.slice").isNotNull(),
                    F.concat(
                        "g.passes",
                        F.array(F.struct(F.col("g.room").alias("room"), end["odds"].alias("odds"), end["id"].alias("id"))),
                    ),
                )
                .otherwise(F.col("g.passes"))
                .alias("passes"),
                "g.picked",
            ),
            "limits",
        )
    for _ in range(TOP_UPS):
        fitting = (
            _taken(ranked.where("odds IS NOT NULL"), limits)
            .where("NOT extra AND size < 2 * room")
            .groupBy("group")
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("room")).alias("gap"), "odds", "id", "size")).alias("best"))
        )
        limits = keep(
            limits.alias("g")
            .join(fitting.alias("f"), F.expr("g.group <=> f.group"), "left")
            .select(
                "g.group",
                (F.col("g.room") - F.coalesce("f.best.size", F.lit(0))).alias("room"),
                "g.passes",
                F.array_compact(F.array_append("g.picked", F.col("f.best.id"))).alias("picked"),
            ),
            "limits",
        )
    decided = _taken(_rank(rows, seed), limits)
    copies = F.coalesce(F.col("whole"), F.lit(0)) + F.col("extra").cast("long")
    return decided.withColumn("copies", copies).select(*rows.columns, "copies")


def _taken(ranked: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``room`` and ``extra``: whether a pass or top-up so far has taken the row."""
    found = F.exists(
        "passes",
        lambda p: (F.col("size") <= p["room"])
        & ((F.col("odds") < p["odds"]) | ((F.col("odds") == p["odds"]) & (F.col("id") <= p["id"]))),
    )
    renamed = lookup(limits.withColumnRenamed("group", "limit_group"), 256)
    return ranked.join(renamed, F.col("group").eqNullSafe(F.col("limit_group")), "left").withColumn(
        "extra", F.coalesce(found | F.coalesce(F.array_contains("picked", F.col("id")), F.lit(False)), F.lit(False))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Every document's part in the mix.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words times copies).  Documents
    without words take no part.  Null sources are one source.  Rows with a null
    id are ranked alike.
    """
    sizes = keep(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "document-sizes",
    )
    targets = keep(source_targets(sizes, weights, share, most_copies), "source-targets")
    mean = F.col("target") / F.col("source_size")
    named = lookup(targets.withColumnRenamed("source", "target_source"), 128)
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("target_source")), "left").select(
        "id",
        F.col("source").alias("group"),
        "size",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, expected_copies(F.col("size"), mean, F.col("mean_shortness"))).otherwise(0.0).alias("expected"),
    )
    return pareto_copies(rows).select(
        F.col("id").alias("doc_id"),
        F.col("group").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
