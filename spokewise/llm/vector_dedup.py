"""Near-duplicate vectors of the same label, found through flat proximity graphs.

The vectors of a label are dealt to overlapping shards, each to the shards of
its few nearest centres. A shard links its vectors in a flat graph whose
neighbour lists are pruned so that every direction keeps one near neighbour.
The lists of a vector from all its shards are united, so a search in one shard
also follows what the others found. A greedy search from the medoid then leads
to every vector's surroundings and links it with what is in range there. Where
all that a search holds is in range, more may be: such searches go on together
through the neighbours of all vectors they are linked with, however many there
are, there are, until nothing new is in range. They also go through some random
neighbours, as the lists of a dense clump may name only its own members.

What the shards find only has to connect near-duplicates. Each connected set
is then compared exactly, in blocks, which counts every link and yields no
pairs.

Only vectors that share no shard can be missed. Every large label therefore gets
as much overlap as made-up partners at the threshold need to meet the vectors
they were made from. Then its recall is audited on a sample of its vectors
against all others; where it is too low, all vectors of the label are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.components import connected_components
from spokewise.llm.vectors import matrix, usable_vectors, vector_lengths
from spokewise.llm.words import mixed
from spokewise.workspace import checkpoint_root

SHARD_ROWS = 500
SAMPLE = 20_000  # vectors from which centres are taken
DEGREE = 16  # neighbours that a pruned list keeps
FAR = 8  # random neighbours that a full search also goes through
BEAM = 48  # candidates that a search holds
SPREAD = 1.2  # how much nearer to a kept neighbour a candidate must be to be pruned
OVERLAPS = (2, 3, 4, 6, 8, 12, 16)  # shards for each vector; beyond these all vectors of a label are compared
MEETING = 0.995  # of the partners at the threshold that must share a shard with their vector
AUDITED = 1_000  # vectors of each large label whose links are checked against all others; fewer if there are many such labels
RECALL = 0.98  # mean share of its links that an audited vector must have
BLOCK_ROWS = 2_000


def united(*rows: np.ndarray) -> np.ndarray:
    """Neighbour lists side by side, each number once; -1 fills the rest."""
    both = np.sort(np.concatenate(rows, axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    return both


class Graph:
    """A flat graph over unit vectors; all searches advance together, one step of each at a time."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors  # searches run in single precision, links are judged in double
        self.vectors = vectors.astype(np.float32)
        self.medoid = int((self.vectors @ self.vectors.mean(0)).argmax())
        rng = np.random.default_rng(len(vectors))
        self.lists = rng.integers(0, len(vectors), (len(vectors), min(DEGREE, len(vectors))))

    def nearness(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Cosine of each row with its others; -2 for places without one."""
        scores = np.einsum("qd,qkd->qk", self.vectors[rows], self.vectors[others])
        return np.where((others < 0) | (others == rows[:, None]), -2, scores)

    def search(self, rows: np.ndarray) -> np.ndarray:
        """The nearest candidates of each row, by greedy steps from the medoid and the row's own list.

        The nearest candidates are expanded first, so a search that has come
        into range goes on from all it finds there, until its beam is expanded.
        """
        beam = united(np.full((len(rows), 1), self.medoid), self.lists[rows])
        scores, done = self.nearness(rows, beam), np.zeros(beam.shape, bool)
        live = np.arange(len(rows))
        out = np.full((len(rows), BEAM), -1)
        while len(live):
            order = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
            beam, scores, done = (np.take_along_axis(x, order, 1) for x in (beam, scores, done))
            open_ = ~done & (scores > -2)
            going = open_.any(1)
            ended = ~going
            out[live[ended], : beam.shape[1]] = np.where(scores[ended] > -2, beam[ended], -1)
            live, beam, scores, done, open_ = live[going], beam[going], scores[going], done[going], open_[going]
            if not len(live):
                break
            # Expand the four best open candidates.
            step = np.argsort(~open_, axis=1, kind="stable")[:, :4]
            chosen = np.where(np.take_along_axis(open_, step, 1), np.take_along_axis(beam, step, 1), -1)
            np.put_along_axis(done, step, True, 1)
            new = self.lists[chosen].reshape(len(live), -1)
            new[np.repeat(chosen < 0, self.lists.shape[1], axis=1)] = -1
            new = united(new)
            known = (new[:, :, None] == beam[:, None, :]).any(2)
            new[known] = -1
            beam = np.concatenate([beam, new], axis=1)
            scores = np.concatenate([scores, self.nearness(rows[live], new)], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
        return out

    def pruned(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each row the nearest candidate, then the nearest that is not much nearer to one already kept, and so on."""
        scores = self.nearness(rows, candidates)
        order = np.argsort(-scores, axis=1, kind="stable")[:, : 2 * BEAM]
        candidates, scores = np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)
        alive, every = scores > -2, np.arange(len(rows))
        kept = np.full((len(rows), DEGREE), -1)
        for k in range(DEGREE):
            first = alive.argmax(1)
            some = alive[every, first]
            kept[some, k] = candidates[every, first][some]
            between = np.einsum("qd,qkd->qk", self.vectors[candidates[every, first]], self.vectors[candidates])
            # Distances of unit vectors fall as cosines grow: d^2 = 2 - 2 cos.
            alive &= ~(SPREAD**2 * (1 - between) <= (1 - scores)) | ~some[:, None]
            alive[every, first] = False
        return kept

    def build(self) -> Graph:
        every = np.arange(len(self.vectors))
        for _ in range(2):
            lists = np.full((len(every), DEGREE), -1)
            for k in range(0, len(every), 500):
                rows = every[k : k + 500]
                lists[rows] = self.pruned(rows, united(self.search(rows), self.lists[rows]))
            self.lists = self.both_ways(lists)
        return self

    def linked(self, threshold: float) -> np.ndarray:
        """For each vector the first of those that links within the threshold lead to."""
        first, full = np.arange(len(self.vectors)), np.zeros(len(self.vectors), bool)
        for k in range(0, len(first), 500):
            found = self.search(np.arange(k, min(k + 500, len(first))))
            row, place = np.nonzero(found >= 0)
            row, other = k + row, found[row, place]
            close = np.einsum("ed,ed->e", self.exact[row], self.exact[other]) >= threshold
            full[k : k + 500] = np.bincount(row[close] - k, minlength=len(found)) == BEAM
            first = joined(first, row[close], other[close])
        while len(more := self.beyond(first, full, threshold)):
            first = joined(first, *more.T)
        return first

    def beyond(self, first: np.ndarray, full: np.ndarray, threshold: float) -> np.ndarray:
        """Links from vectors whose search was full to what lies next to their groups: one for each vector met in range."""
        links = [np.zeros((0, 2), np.int64)]
        far = np.random.default_rng(len(first)).integers(0, len(first), (len(first), FAR))
        for group in np.unique(first[full]):
            members = np.flatnonzero(first == group)
            own, met = members[full[members]], np.union1d(self.lists[members], far[members])
            met = met[met >= 0]
            met = met[first[met] != group]
            for k in range(0, len(own) if len(met) else 0, 500):
                scores = self.exact[own[k : k + 500]] @ self.exact[met].T
                best = scores.argmax(0)
                near = scores[best, np.arange(len(met))] >= threshold
                links.append(np.stack([own[k + best[near]], met[near]], axis=1))
        return np.concatenate(links)

    def both_ways(self, lists: np.ndarray) -> np.ndarray:
        """Lists with the nodes that name each node added, up to as many again."""
        source, target = np.repeat(np.arange(len(lists)), lists.shape[1]), lists.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ed,ed->e", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full(lists.shape, -1)
        fits = place < lists.shape[1]
        back[target[fits], place[fits]] = source[fits]
        return united(lists, back)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision and safe from overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True) if len(vectors) else vectors
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True)) if len(vectors) else vectors


def neighbour_lists(shard: pa.Table) -> pa.Table:
    """The shard's graph: each vector with the ids of its neighbours."""
    ids = shard["vec_id"].to_numpy()
    graph = Graph(unit(matrix(shard["vector"]))).build()
    row, place = np.nonzero(graph.lists >= 0)
    return pa.table({"vec_id": ids[row], "neighbour": ids[graph.lists[row, place]]})


def joined(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place of each place's group, after links between ``a`` and ``b`` have joined groups."""
    least = least.copy()
    while (apart := least[a] != least[b]).any():
        a, b = a[apart], b[apart]
        one, other = least[a], least[b]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while (least != least[least]).any():
            least = least[least]
    return least


def in_range(threshold: float):
    """Connect all vectors of a shard that are within the threshold: each with the first of its group.

    The search follows the united lists of all shards.
    """

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, vectors, lists = shard["vec_id"].to_numpy(), unit(matrix(shard["vector"])), shard["neighbours"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        named = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, named), len(ids) - 1)
        here = ids[at] == named  # neighbours that only other shards hold are left out
        owner, at = owner[here], at[here]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        graph = Graph(vectors)
        graph.lists = np.full((len(ids), place.max(initial=0) + 1), -1)
        graph.lists[owner, place] = at
        first = graph.linked(threshold)
        linked = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return run


def count_links(threshold: float):
    """Links between the two parts of a connected set that meet here, or within one part, for each vector."""

    def run(cell: pa.Table) -> pa.Table:
        ids, vectors = cell["vec_id"].to_numpy(), unit(matrix(cell["vector"]))
        copies, part = cell["copies"].to_numpy(), cell["part"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        first = part == part.min()
        sides = [(np.flatnonzero(first), np.flatnonzero(~first))] if not first.all() else []
        if cell["alone"][0].as_py():
            sides = [(np.arange(len(ids)),) * 2]
        for a, b in sides:
            for k in range(0, len(a), 500):
                close = vectors[a[k : k + 500]] @ vectors[b].T >= threshold
                links[a[k : k + 500]] += close @ copies[b]
                if a is not b:
                    links[b] += copies[a[k : k + 500]] @ close
                else:
                    links[a[k : k + 500]] -= close[np.arange(close.shape[0]), k + np.arange(close.shape[0])] * copies[a[k : k + 500]]
        return pa.table({"vec_id": ids, "links": links})

    return run


def meeting(vectors: np.ndarray, centres: int, threshold: float) -> int | None:
    """The least overlap at which vectors share a shard with nearly all partners at the threshold; None if none does.

    The centres are the first of the vectors. Each partner lies in the direction
    of another vector, as real ones do; a vector's own centre doesn't count.
    """
    own, centres = vectors[:AUDITED], vectors[:centres]
    across = np.roll(vectors, 1, axis=0)[: len(own)]
    across = across - (across * own).sum(1, keepdims=True) * own
    length = np.sqrt((across**2).sum(1, keepdims=True))
    partners = threshold * own + max(0, 1 - threshold**2) ** 0.5 * across / np.maximum(length, 1e-12)
    near = []
    for side in (own, partners):
        scores = side @ centres.T
        np.fill_diagonal(scores, -np.inf)
        near.append(np.argsort(-scores, axis=1)[:, : OVERLAPS[-1]])
    for overlap in OVERLAPS:
        if (near[0][:, :overlap, None] == near[1][:, None, :overlap]).any((1, 2)).mean() >= MEETING:
            return overlap
    return None


def by_centres(centres: np.ndarray, overlap: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Deals vectors to the shards of their nearest centres."""
    return lambda ids, vectors: np.argsort(-(vectors @ centres.T), axis=1)[:, :overlap]


def by_pairs(parts: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Deals vectors so that any two share a shard: one for every two parts."""

    def shards(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        own, other = (mixed(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)[:, None], np.arange(parts)
        return np.minimum(own, other) * parts + np.maximum(own, other)

    return shards


def shares(wanted: np.ndarray) -> np.ndarray:
    """How many vectors of each label to sample: what it wants, or as many as any other if that is more than the whole sample."""
    level = float(SAMPLE)
    while np.minimum(wanted, level).sum() > SAMPLE:
        level *= 0.9
    return np.minimum(wanted, level).astype(np.int64)


def dealers_of(classes: DataFrame, threshold: float, exact: bool) -> dict[int, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """How to deal the vectors of each label that one shard can't hold.

    Centres come from a sample of bounded size, in which every such label has its
    own part. Labels too many to have one each are compared as a whole.
    """
    sizes = dict(classes.groupBy("label").count().where(F.col("count") > SHARD_ROWS).collect())
    dealers = {label: by_pairs(1 + count // BLOCK_ROWS) for label, count in sizes.items()}
    if exact or not sizes:
        return dealers
    counts = np.array(list(sizes.values()))
    drawn = [(label, count, int(share)) for (label, count), share in zip(sizes.items(), shares(AUDITED + counts // (SHARD_ROWS // 2)), strict=True)]
    parts = classes.sparkSession.createDataFrame(drawn, "label long, count long, share long")
    rows = classes.join(parts, "label").where(F.pmod(F.xxhash64("vec_id"), F.col("count")) < F.col("share"))
    rows = rows.orderBy(F.xxhash64("vec_id")).limit(2 * SAMPLE).select("label", "vector").toArrow()
    vectors, labels = unit(matrix(rows["vector"])), rows["label"].to_numpy()
    for label in np.unique(labels):
        own, centres = vectors[labels == label], 1 + sizes[int(label)] // (SHARD_ROWS // 2)
        if len(own) > OVERLAPS[-1] and (overlap := meeting(own, centres, threshold)):
            dealers[int(label)] = by_centres(own[:centres], overlap)
    return dealers


def connecting_links(classes: DataFrame, threshold: float, exact: bool) -> DataFrame:
    """Links that connect what is within the threshold in any shard."""
    dealers = dealers_of(classes, threshold, exact)

    def deal(batches):
        for batch in batches:
            ids, vectors, labels = batch["vec_id"].to_numpy(), unit(matrix(batch["vector"])), batch["label"].to_numpy()
            rows = [np.flatnonzero(~np.isin(labels, list(dealers)))]
            shards = [np.zeros(len(rows[0]), np.int64)]
            for label in np.intersect1d(labels, list(dealers)):
                at = np.flatnonzero(labels == label)
                own = dealers[int(label)](ids[at], vectors[at])
                rows.append(np.repeat(at, own.shape[1]))
                shards.append(own.reshape(-1))
            dealt = batch.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*dealt.columns, pa.array(np.concatenate(shards))], [*dealt.schema.names, "shard"])

    plain = classes.select("label", "vec_id", "vector")
    dealt = plain.mapInArrow(deal, T.StructType([*plain.schema, T.StructField("shard", T.LongType())])).checkpoint()
    lists = dealt.groupBy("label", "shard").applyInArrow(neighbour_lists, "vec_id long, neighbour long")
    together = lists.groupBy("vec_id").agg(F.collect_set("neighbour").alias("neighbours"))
    return dealt.join(together, "vec_id", "left").groupBy("label", "shard").applyInArrow(in_range(threshold), "a long, b long")


def linked_classes(classes: DataFrame, threshold: float, exact: bool = False) -> DataFrame:
    """``vec_id``, ``component`` and exact ``links`` of every class that the searches link to another."""
    members = connected_components(connecting_links(classes, threshold, exact)).withColumnRenamed("node", "vec_id").checkpoint()
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    placed = members.join(sizes, "component").join(classes, "vec_id").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    meeting = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")),
    )
    cells = placed.withColumn("cell", F.explode(meeting)).withColumn("alone", F.col("cell.low") == F.col("cell.high"))
    counted = cells.select("component", "cell", "alone", "part", "vec_id", "vector", "copies").groupBy("component", "cell")
    links = counted.applyInArrow(count_links(threshold), "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    return members.join(links, "vec_id").checkpoint()


def missed_labels(classes: DataFrame, linked: DataFrame, threshold: float) -> list[int]:
    """Labels beyond one shard where sampled vectors have, on average, too small a share of their links."""
    sizes = classes.groupBy("label").count().where(F.col("count") > SHARD_ROWS)
    audited = min(AUDITED, 1 + SAMPLE // max(1, sizes.count()))
    drawn = classes.join(sizes, "label").where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("count")) < audited).limit(2 * SAMPLE)
    sample = drawn.join(linked, "vec_id", "left").select("label", "vector", "copies", "links").toArrow()
    own, labels = unit(matrix(sample["vector"])), sample["label"].to_numpy()
    places = {int(x): np.flatnonzero(labels == x) for x in np.unique(labels)}

    def run(batches):
        links = np.zeros(len(own), np.int64)
        for batch in batches:
            vectors, copies, here = unit(matrix(batch["vector"])), batch["copies"].to_numpy(), batch["label"].to_numpy()
            for label in np.intersect1d(here, list(places)):
                at, asked = np.flatnonzero(here == label), places[int(label)]
                links[asked] += copies[at] @ (vectors[at] @ own[asked].T >= threshold)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(links[some])], ["place", "links"])

    counted = classes.mapInArrow(run, "place long, links long").groupBy("place").agg(F.sum("links").alias("links")).toArrow()
    every = np.zeros(len(own), np.int64)
    every[counted["place"].to_numpy()] = counted["links"].to_numpy()
    every -= sample["copies"].to_numpy()
    share = pc.fill_null(sample["links"], 0).to_numpy() / np.maximum(every, 1)
    return [x for x, at in places.items() if (own_links := every[at] > 0).any() and share[at][own_links].mean() < RECALL]


def _audited_links(classes: DataFrame, threshold: float) -> DataFrame:
    """The links of classes of one length, found anew the exact way for labels where too many were missed."""
    linked = linked_classes(classes, threshold)
    if missed := missed_labels(classes, linked, threshold):
        again = classes.where(F.col("label").isin(missed))
        linked = linked.join(again, "vec_id", "left_anti").union(linked_classes(again, threshold, exact=True))
    return linked


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors link when their labels are equal and not null and their cosine
    is at least ``threshold``. ``component_id`` is the smallest id that links
    reach, and the row with that id is ``kept``. Vectors that are null, zero or
    not finite, and rows without label or id, link with nothing; others only
    with vectors of their own length. Rows with the same id count as different vectors.
    """
    checkpoint_root(vectors.sparkSession)
    own_id = F.col(f"`{vec_id}`").cast("long")
    rows = vectors.select(
        own_id.alias("vec_id"),
        F.when(own_id.isNotNull(), F.col(f"`{label}`").cast("long")).alias("label"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"),
    )
    sound = usable_vectors(rows.where("label IS NOT NULL"), "vector")
    copies = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    classes = copies.select("label", F.col("first_id").alias("vec_id"), "vector", "copies")
    sizes = vector_lengths(classes, "vector")
    linked = reduce(DataFrame.union, [_audited_links(classes.where(F.size("vector") == size), threshold) for size in sizes])
    known = copies.join(linked.withColumnRenamed("vec_id", "first_id"), "first_id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
