"""Mix overlapping sources to target weights, repeating documents where a source is short.

Documents are summed up by the set of sources that they belong to.  A min-cost flow then
routes the words of these sets to the sources' targets.  Taking a document once is free,
and each further repetition costs more, so nothing is repeated while fresh words are left.
At last a seeded order decides which documents of a set fill the remainder.  Where the next
document would overshoot, later and smaller ones make up the difference.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage, free_name, read_table

WEIGHTS = (5, 2, 1)
SHARE_OF_WORDS = 1.5
MOST_REPEATS = 2
SEED = 20240611
BUCKET_BITS = 12
FILLERS_OF_A_SIZE = 4  # from each power of two
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: dict, weights: dict, total: float, most: float = MOST_REPEATS) -> dict:
    """Targets in proportion to the weights, none above ``most`` times its source's size.

    What a source can't take is shared out again among the others.
    """
    targets, left, rest = {}, dict(weights), total
    while left:
        unit = rest / sum(left.values())
        full = [s for s, w in left.items() if unit * w > most * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in left.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
            del left[s]
    return targets


def route(sets: dict[tuple, int], targets: dict, most_repeats: int = MOST_REPEATS) -> dict[tuple, float]:
    """Words to take from each set of sources: a min-cost flow by cheapest augmenting paths.

    ``sets`` gives the words that belong to exactly these sources.  The graph has one node
    for each set and source, however many documents there are.
    """
    # Arcs: from, to, room, cost; each is followed by its reverse.
    arcs: list[list] = []
    out: dict[object, list[int]] = {}

    def add(a, b, room: float, cost: int) -> None:
        for x in ([a, b, room, cost], [b, a, 0.0, -cost]):
            out.setdefault(x[0], []).append(len(arcs))
            arcs.append(x)

    for members, size in sets.items():
        for repeat in range(most_repeats):
            add("start", ("set", members), float(size), repeat * repeat)
        for source in members:
            add(("set", members), ("source", source), float("inf"), 0)
    for source, target in targets.items():
        add(("source", source), "end", float(target), 0)
    least = 1e-9 * max([1.0, *targets.values()])
    while True:
        cost, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for k in out.get(a, ()):
                _, b, room, price = arcs[k]
                if room > least and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], came[b] = cost[a] + price, k
                    queue.append(b)
        if "end" not in cost:
            break
        path, b = [], "end"
        while b != "start":
            path.append(came[b])
            b = arcs[came[b]][0]
        flow = min(arcs[k][2] for k in path)
        for k in path:
            arcs[k][2] -= flow
            arcs[k ^ 1][2] += flow
    taken = dict.fromkeys(sets, 0.0)
    for a, b, room, _ in arcs[1::2]:  # the room of a reverse arc is the flow
        if b == "start":
            taken[a[1]] += room
    return taken


def _cut(rows: DataFrame, level: int) -> DataFrame:
    """For each set the hash bucket in which its ``need`` is met, and what is needed of that bucket."""
    sums = rows.groupBy("members", "need", _bucket(level).alias("at")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("members").orderBy("at")) - F.col("words")
    reached = sums.withColumn("rest", F.col("need") - before).where("rest > 0")
    return reached.groupBy("members").agg(F.max_by(F.struct("at", "rest", "words"), "at").alias(f"cut{level}"))


def _bucket(level: int, place: str = "place") -> Column:
    return F.shiftrightunsigned(place, 64 - BUCKET_BITS * level).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _last_places(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """Where in the seeded order each set's need is met: a bucket, and a finer one within it.

    Sums over buckets find the place, so no task sorts or adds up a whole set.
    """
    first = _cut(rows.join(F.broadcast(needs), "members"), 1)
    within = rows.join(F.broadcast(first), "members").where(_bucket(1) == F.col("cut1.at"))
    return first.join(_cut(within.withColumn("need", F.col("cut1.rest")), 2), "members")


def _fillers(rows: DataFrame, cuts: DataFrame) -> dict[str, list[int]]:
    """Places of the documents that close each set's gap between the last whole bucket and its need.

    What is missing is less than one bucket.  A few documents of each power of two in size, the
    first in the seeded order, are enough to halve the gap again and again.
    """
    later = (_bucket(1) > F.col("cut1.at")) | (_bucket(1) == F.col("cut1.at")) & (_bucket(2) >= F.col("cut2.at"))
    magnitude = F.length(F.bin("size"))
    first = Window.partitionBy("members", "gap", magnitude).orderBy("place")
    found = (rows.where("size > 0").join(F.broadcast(cuts), "members").where(later)
             .groupBy("members", "place", F.col("cut2.rest").alias("gap")).agg(F.sum("size").alias("size"))
             .withColumn("n", F.row_number().over(first)).where(F.col("n") <= FILLERS_OF_A_SIZE).collect())
    gaps, chosen = {row.members: row.gap for row in found}, {}
    for row in sorted(found, key=lambda row: (-row.size.bit_length(), row.place)):
        if row.size <= gaps[row.members]:
            gaps[row.members] -= row.size
            chosen.setdefault(row.members, []).append(row.place)
    for row in sorted(found, key=lambda row: (row.size, row.place)):  # one too many may come closer than none
        if row.size < 2 * gaps[row.members] and row.place not in chosen.get(row.members, ()):
            gaps[row.members] = 0
            chosen.setdefault(row.members, []).append(row.place)
    return chosen


def mix(docs: DataFrame, sources: Column, weights: Callable[[list], dict], share: float = SHARE_OF_WORDS,
        most_repeats: int = MOST_REPEATS, text: str = "text", id_column: str = "doc_id",
        seed: int = SEED, name: str = "mix") -> DataFrame:
    """All rows and columns of ``docs``, and in the struct ``name`` how often the mix takes each.

    ``sources`` is an array of the sources that a document belongs to; null is a source of
    its own, and a document without any source is not taken.  ``weights`` gives each source's
    weight from the list of all, and the mix holds ``share`` times all words.  The struct has
    ``size`` (words), ``source_sizes`` and ``targets`` (of the document's sources in code-point
    order, null last) and ``copies``.  Documents without words, null texts included, are
    treated like the others of their sources.  Rows with one id and text share one decision.

    A few rows for each distinct set of sources reach Spark's driver; sources are the few
    names that a mixture is configured with.
    """
    docs = docs.withColumn(name, F.struct(
        F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources))), F.lit("[]")).alias("members"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text)).alias("place")))
    rows = cut_lineage(docs.select(f"{name}.*"))
    found = {row.members: (tuple(json.loads(row.members)), row.words)
             for row in rows.groupBy("members").agg(F.sum("size").alias("words")).collect()}
    sizes: dict = {}
    for members, words in found.values():
        for source in members:
            sizes[source] = sizes.get(source, 0) + words
    targets = share_out(sizes, weights(sorted(sizes, key=lambda s: (s is None, s or ""))),
                        share * sum(words for _, words in found.values()), most_repeats)
    taken = route(dict(found.values()), targets, most_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(key, [sizes[s] for s in members], [targets[s] for s in members],
          *(divmod(taken[members], words) if words else (0.0, 0.0))) for key, (members, words) in found.items()],
        "members string, source_sizes array<long>, targets array<double>, whole double, need double")
    cuts = _last_places(rows, plan.select("members", "need"))
    cuts = docs.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    fillers = docs.sparkSession.createDataFrame(list(_fillers(rows, cuts).items()), "members string, fillers array<long>")
    plan = plan.join(cuts, "members", "left").join(fillers, "members", "left")
    plan = plan.select(F.col("members").alias(free_name(docs, "_members")), F.struct("*").alias(free_name(docs, "_plan")))
    key, of = (F.col(column) for column in plan.columns)
    first, second = _bucket(1, f"{name}.place"), _bucket(2, f"{name}.place")
    cut1, cut2 = of["cut1"], of["cut2"]
    taken_again = (first < cut1["at"]) | (first == cut1["at"]) & (
        second < cut2["at"]) | F.array_contains(of["fillers"], F.col(f"{name}.place"))
    copies = of["whole"].cast("int") + F.coalesce(taken_again, F.lit(False)).cast("int")
    return docs.join(F.broadcast(plan), F.col(f"{name}.members") == key, "left").withColumn(name, F.struct(
        F.col(f"{name}.size"), of["source_sizes"].alias("source_sizes"), of["targets"].alias("targets"),
        copies.alias("copies"))).drop(*plan.columns)


def weigh_in_turn(sources: list) -> dict:
    """Weights 5, 2 and 1 in turn."""
    return dict(zip(sources, cycle(WEIGHTS)))


def mix_by_source(docs: DataFrame, name: str = "mix") -> DataFrame:
    """``mix`` with the one source that the column ``source`` names."""
    return mix(docs, F.array("source"), weigh_in_turn, name=name)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as many times as it takes them."""
    name = free_name(docs, "mix")
    mixed = mix_by_source(docs, name)
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(True), F.col(f"{name}.copies")))).drop(name)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150 % of all words takes from each document."""
    mixed = mix_by_source(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", F.col("mix.source_sizes")[0].alias("source_size"),
                        F.col("mix.targets")[0].alias("target"), (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
