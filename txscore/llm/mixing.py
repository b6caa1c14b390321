"""Mixing sources to target weights.

Each source gets a share of the tokens to train on. Among all document rates
that meet these totals, the ones nearest to the documents' base rates (in
relative entropy of tokens) are base rates tilted by one exponential factor per
source. The factors solve a convex problem, by Newton's method; the rates then
become whole copies of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_RATE = 2.0
SHARDS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_rate: float = MAX_RATE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the sum of ``size`` per ``source``.

    Sources by code point, NULL last, take the weights in turn and divide
    ``share`` of all sizes by them. A target stops at ``max_rate`` times its
    source's size; what is over goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = totals.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))
    # By the fill per weight at which they are full, sources fill up one after the other.
    full = max_rate * F.col("source_size")
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    state = weighted.select(
        "*",
        (F.sum("source_size").over(everything) * share).alias("wanted"),
        (F.sum(full).over(filling) - full).alias("full_before"),
        (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")).alias("weight_left"),
    )
    level = (F.col("wanted") - F.col("full_before")) / F.col("weight_left")
    levels = state.select("*", F.max(F.when(level * F.col("weight") <= full, level)).over(everything).alias("level"))
    target = F.least(full, F.coalesce(F.col("level") * F.col("weight"), full))
    return levels.select("source", "source_size", target.alias("target"))


def tilted_rates(mass: DataFrame, targets: DataFrame, max_rate: float = MAX_RATE, tolerance: float = 1e-9) -> DataFrame:
    """``source`` and ``tilt``: rates ``least(max_rate, rate * exp(tilt))`` that meet each source's ``target``.

    ``mass`` has the sum of ``size`` per ``source`` and base ``rate``. Each
    Newton step is one aggregation over it, for all sources at once.
    """
    same_source = F.expr("s.source <=> m.source")
    tilts = targets.where("target > 0").select("source", "target", F.lit(0.0).alias("tilt"), F.lit(False).alias("done"))
    for _ in range(50):
        rate = F.col("rate") * F.exp("tilt")
        free = F.when(rate < max_rate, rate * F.col("size")).otherwise(0.0)
        sums = (
            tilts.alias("s").join(mass.alias("m"), same_source)
            .groupBy("s.source", "target", "tilt")
            .agg(F.sum(F.least(rate, F.lit(max_rate)) * F.col("size")).alias("got"), F.sum(free).alias("slope"))
        )
        off = F.log(F.col("target") / F.col("got"))
        done = (F.abs(off) <= tolerance) | ((F.col("slope") <= 0) & (off > 0))
        # In logarithms the sum is concave in the tilt, so that no step overshoots the largest rate from below.
        step = F.when(done, 0.0).when(F.col("slope") <= 0, -1.0).otherwise(off * F.col("got") / F.col("slope"))
        tilts = sums.select("source", "target", (F.col("tilt") + step).alias("tilt"), done.alias("done")).checkpoint()
        if tilts.where("not done").isEmpty():
            break
    return tilts.select("source", "tilt")


def mix(sizes: DataFrame, targets: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``copies``, the number of times that each document is taken.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and, if wanted, a positive
    base ``rate`` (1 without it). Its other columns stay, but for those with the
    name of a new one. Rates are rounded down, and the rest of each source's
    target is made up by one more copy of documents: first in a fixed random
    order that favours larger remainders, then whatever still fits, the largest
    first. So a source lacks less than any document that could have had one more
    copy. Equal rows may be taken differently; runs agree. Documents of size 0
    are taken as often as their rate says, rounded down.
    """
    base = F.col("rate") if "rate" in sizes.columns else F.lit(1.0)
    rated = sizes.select(F.struct("*").alias("row"), "source", "size", base.alias("rate"))
    tilts = tilted_rates(rated.groupBy("source", "rate").agg(F.sum("size").alias("size")), targets, max_rate)
    plan = targets.alias("t").join(tilts.alias("x"), F.expr("t.source <=> x.source"), "left").select("t.*", "tilt")
    rate = F.coalesce(F.least(F.lit(max_rate), F.col("rate") * F.exp("tilt")), F.lit(0.0))
    whole = F.floor(F.col("tilted") + 1e-6)  # a rate that misses a whole number by a rounding error is that number
    docs = (
        rated.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("row", "d.source", "size", "source_size", "target", rate.alias("tilted"))
        .select("row", "source", "size", "source_size", "target", whole.alias("copies"), (F.col("tilted") - whole).alias("rest"))
        .withColumn("priority", F.when(F.col("rest") > 1e-6, _uniform("row.doc_id", "size") / F.col("rest")))
        .checkpoint()
    )
    docs = _one_more(docs, _lacking(docs), ["source"]).checkpoint()
    docs = _one_more(docs, _largest_fitting(docs), ["source", "size"])
    new = ("source_size", "target", "copies")
    return docs.select(*[F.col("row")[c].alias(c) for c in sizes.columns if c.lower() not in new], *new)


def _open() -> Column:
    """True for documents that may have one more copy; those that had it have no priority any more."""
    return F.col("priority").isNotNull() & (F.col("size") > 0) & F.coalesce(F.col("size") <= F.col("room"), F.lit(False))


def _lacking(docs: DataFrame) -> DataFrame:
    """``room``, the size that each source still lacks, and the mean remainder (``rest``) of its documents' rates."""
    taken = F.sum(F.col("size") * F.col("copies"))
    mean = F.coalesce(F.avg(F.when(F.col("priority").isNotNull(), F.col("rest"))), F.lit(1.0))
    return docs.groupBy("source").agg((F.max("target") - taken).alias("room"), mean.alias("mean_rest"))


def _largest_fitting(docs: DataFrame) -> DataFrame:
    """How much ``room`` each ``size`` of document gets of what its source lacks, the largest size first.

    One task sees a source's different sizes with their counts, not its documents.
    """
    lacking = _lacking(docs)
    fitting = docs.alias("d").join(lacking.alias("r"), F.expr("d.source <=> r.source")).where(_open())
    counts = fitting.groupBy("d.source", "size", "room", "mean_rest").agg(F.count("*").alias("n"))
    by_size = counts.groupBy("source", "room", "mean_rest").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))

    def fill(state: Column, group: Column) -> Column:
        size = group["size"]
        room = F.least(group["n"], F.floor(state["left"] / size)) * size
        more = F.array_append(state["rooms"], F.struct(size.alias("size"), room.alias("room")))
        return F.struct((state["left"] - room).alias("left"), F.when(room > 0, more).otherwise(state["rooms"]).alias("rooms"))

    start = F.struct(F.col("room").alias("left"), F.array().cast("array<struct<size: bigint, room: bigint>>").alias("rooms"))
    return by_size.select("source", "mean_rest", F.inline(F.aggregate("sizes", start, fill)["rooms"]))


def _one_more(docs: DataFrame, rooms: DataFrame, keys: list[str]) -> DataFrame:
    """One more copy of the first documents in order whose sizes add up to no more than the ``room`` of their ``keys``."""
    same = " and ".join(f"d.{k} <=> r.{k}" for k in keys)
    marked = docs.alias("d").join(rooms.alias("r"), F.expr(same), "left").select("d.*", "room", "mean_rest")
    # Sums in two steps, as one source may hold much of the corpus: within shards of the order, then over the shards' sums.
    # Multiplied by the mean remainder, priorities are spread much alike in every source, mostly between 0 and 1.
    place = F.col("priority") * F.col("mean_rest")
    # Dealt by shard too, as the join before may have dealt them by their keys alone.
    ordered = marked.where(_open()).withColumn("shard", F.floor(place / (place + 1) * SHARDS)).repartition(*keys, "shard")
    sums = ordered.groupBy(*keys, "shard").agg(F.sum("size").alias("sum"))
    before = sums.select(*keys, "shard", (F.sum("sum").over(Window.partitionBy(*keys).orderBy("shard")) - F.col("sum")).alias("before"))
    within = F.sum("size").over(Window.partitionBy(*keys, "shard").orderBy("priority", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = ordered.select("*", within.alias("within")).alias("d").join(before.alias("r"), F.expr(f"{same} and d.shard = r.shard"))
    more = F.col("before") + F.col("within") <= F.col("room")
    changed = {"copies": F.col("copies") + more.cast("long"), "priority": F.when(~more, F.col("priority"))}
    others = marked.where(~_open()).select(*docs.columns)
    return placed.select(*[changed.get(c, F.col(f"d.{c}")).alias(c) for c in docs.columns]).union(others)


def _uniform(*columns: str) -> Column:
    """A number between 0 and 1 that depends on the columns only."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))


def word_count(text: str = "text") -> Column:
    """The number of words, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")), F.lit(0)).cast("long")
