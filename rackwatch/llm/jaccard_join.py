"""Similarity join of texts by the Jaccard index of their word shingles.

Two sets that overlap enough share a token among their first few in any common
order.  The order here is by how many texts hold a token, rare first, so a
text's first tokens are mostly its own and need no index entry.  Rare shared
tokens are indexed alone.  Frequent ones would bring too many texts together,
so their prefixes are longer and pairs of them are indexed: enough tokens are
shared there that two fall into one group.

Texts that share an index entry form clusters, and exact comparison inside the
clusters decides.  Equal sets are one node from the start.  No pair of texts
is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.components import components
from rackwatch.llm.hashing import BASE, batches, mix, shingle_hashes, word_hashes
from rackwatch.session import written

BLOCK_BYTES = 16 << 20  # text whose tokens are counted together
FREQUENT = 1000  # texts that hold a frequent token, at least
BLOCK = 2000  # texts of a cluster that one task compares; larger clusters are split


def _sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and its distinct shingles, sorted."""
    for first, last in batches([len(text or "") for text in texts]):
        hashes, owner = shingle_hashes(*word_hashes(texts[first:last]), size)
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for i in range(last - first):
            yield first + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def _node(tokens: np.ndarray) -> np.int64:
    """A number that stands for the set."""
    total, odd = tokens.sum(keepdims=True), np.bitwise_xor.reduce(tokens, keepdims=True)
    return mix(mix(total * BASE + odd) + np.uint64(len(tokens))).view(np.int64)[0]


def _dealt(tokens: np.ndarray, tasks: int) -> np.ndarray:
    """The task that counts a token, and the 32 bits by which it knows it."""
    return (tokens % np.uint64(tasks) << np.uint64(32)) | (tokens >> np.uint64(32))


def _held(sets: Iterable[tuple[int, np.ndarray]], tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all sets, as dealt and sorted, and how many sets hold each."""
    own = [_dealt(tokens, tasks) for _, tokens in sets]
    keys, count = np.unique(np.concatenate(own), return_counts=True)
    return keys, np.minimum(count, 65535).astype(np.uint16)


def _needed(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` shares with any set it links to."""
    return -(-percent * n // 100)


def _pairs(tokens: np.ndarray, groups: int) -> np.ndarray:
    """Keys of all pairs of tokens in the same of ``groups`` groups."""
    group = tokens % np.uint64(groups)
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order], group[order]
    found = []
    for apart in range(1, len(tokens)):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        found.append(mix(tokens[:-apart][same] * BASE + tokens[apart:][same]) + np.uint64(groups))
    return np.concatenate(found) if found else tokens[:0]


def index_keys(tokens: np.ndarray, count: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of one set: any two linked, unequal sets share one.

    ``count`` says how many sets hold each token; it must be the same number
    for a token wherever it occurs.
    """
    n = len(tokens)
    if 100 * n < percent * (n + 1):
        return tokens[:0]  # so small that only equal sets link
    order = np.lexsort((tokens, count))
    tokens, count = tokens[order], count[order]
    common = count >= FREQUENT
    prefix = n - _needed(n, percent) + 1
    keys = [tokens[:prefix][(count[:prefix] > 1) & ~common[:prefix]]]
    if _needed(n, percent) == 1:
        keys.append(tokens[:prefix])  # a linked set may share no second token
    if common[prefix - 1]:
        # the number of groups depends on the size band; a linked set is in one of these
        bands = range(_needed(n, percent).bit_length(), (100 * n // percent).bit_length() + 1)
        for groups in {max(1, (1 << band) // 16) for band in bands}:
            longer = tokens[: prefix + groups]
            keys.append(_pairs(longer[common[: prefix + groups]], groups))
    return np.unique(np.concatenate(keys))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component among ``sets``.

    Goes outwards from a set to the unreached sets it links to.  Sets that have
    been reached are never compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(values), np.int32)
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))  # sets in the arrays below; those reached are dropped now and then
    tokens, offsets = ids, starts[:-1]
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        queue = [first]
        while queue:
            i = queue.pop()
            open_ = root[left] < 0
            if not open_.any():
                break
            if 2 * open_.sum() < len(left):
                left = left[open_]
                tokens = np.concatenate([ids[starts[k] : starts[k + 1]] for k in left])
                offsets = np.concatenate(([0], np.cumsum(sizes[left])[:-1]))
                open_ = np.ones(len(left), bool)
            own = ids[starts[i] : starts[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[tokens], offsets)
            marked[own] = 0
            near = left[open_ & (100 * shared >= percent * (sizes[i] + sizes[left] - shared))]
            root[near] = first
            queue.extend(near.tolist())
    return root


def similar_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of texts connected by links of at least ``percent`` % similarity.

    Words are runs without ASCII white space, A-Z in lower case.  A text's set
    is its distinct runs of ``shingle`` words, or its whole word sequence if
    that is shorter.  Returns the id, ``n_shingles`` and ``component_id``, the
    smallest id of the group.  NULL, empty and blank texts have no shingles
    and stay alone.  Repeated rows are kept, each with its group; ids are
    numbers and NULL ids count as larger than any.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text") + 1).alias("bytes")).first()["bytes"] or 0
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 + size // BLOCK_BYTES)).cast("int"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask(table: pa.Table) -> pa.Table:
        """The block's distinct tokens, dealt to the tasks that count them."""
        keys, count = _held(_sets(table["text"].to_pylist(), shingle), tasks)
        cuts = np.searchsorted(keys >> np.uint64(32), np.arange(1, tasks))
        return pa.table({
            "part": np.arange(tasks, dtype=np.int32),
            "block": np.full(tasks, table["block"][0].as_py(), np.int32),
            "tokens": pa.array([k.astype(np.uint32).tobytes() for k in np.split(keys, cuts)], pa.binary()),
            "count": pa.array([c.tobytes() for c in np.split(count, cuts)], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        """How many texts of all blocks hold each token asked for."""
        tokens = [np.frombuffer(x.as_py(), np.uint32) for x in table["tokens"]]
        held = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["count"]])
        found, place = np.unique(np.concatenate(tokens), return_inverse=True)
        total = np.minimum(np.bincount(place, held, len(found)), 65535).astype(np.uint16)[place]
        answers = np.split(total, np.cumsum([len(t) for t in tokens])[:-1])
        return pa.table({
            "block": table["block"], "part": table["part"], "count": pa.array([a.tobytes() for a in answers], pa.binary())
        })

    questions = docs.select("block", "text").groupBy("block").applyInArrow(ask, "part int, block int, tokens binary, count binary")
    answers = questions.groupBy("part").applyInArrow(count, "block int, part int, count binary")

    def index(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Size and node of every set; entries and tokens of those that may link."""
        sets = [tokens for _, tokens in _sets(texts["text"].to_pylist(), shingle)]
        keys, _ = _held(enumerate(sets), tasks)
        parts = zip(answers["part"].to_pylist(), answers["count"].to_pylist(), strict=True)
        total = np.frombuffer(b"".join([c for _, c in sorted(parts)]), np.uint16)
        nodes, entries, kept, done = [_node(tokens) for tokens in sets], [], [], set()
        for node, tokens in zip(nodes, sets, strict=True):
            own = tokens[:0]
            if node not in done:  # copies in one block are indexed once
                done.add(node)
                own = index_keys(tokens, total[np.searchsorted(keys, _dealt(tokens, tasks))], percent)
            entries.append(own.view(np.int64))
            kept.append(tokens.view(np.int64) if len(own) else None)
        longs = pa.list_(pa.int64())
        return pa.table({
            "id": texts["id"], "n": pa.array([len(t) for t in sets], pa.int64()), "node": pa.array(nodes, pa.int64()),
            "entries": pa.array(entries, longs), "tokens": pa.array(kept, longs),
        })

    sets = written(
        docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            index, "id long, n long, node long, entries array<long>, tokens array<long>"
        ),
        "shingle-sets",
    )
    entries = sets.select("node", F.explode("entries").alias("key"))
    first = entries.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    clusters = written(components(entries.join(first, "key").select("node", "first")), "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # each two blocks of a large cluster meet once
    meetings = F.transform(every, lambda i: F.least(i, own) * F.col("blocks") + F.greatest(i, own))
    candidates = (
        sets.where("tokens IS NOT NULL")
        .join(clusters.join(blocks, "component").select("node", "component", meetings.alias("meetings")), "node")
        .select("node", "component", "tokens", F.explode("meetings").alias("meeting"))
    )

    def compare(table: pa.Table) -> pa.Table:
        """Links that span the components of every cluster in the table."""
        cluster, nodes = table["component"].to_numpy(), table["node"].to_numpy()
        meeting = table["meeting"].to_numpy()
        order = np.lexsort((nodes, meeting, cluster))
        change = (np.diff(cluster[order]) != 0) | (np.diff(meeting[order]) != 0)
        found = []
        tokens = table["tokens"].combine_chunks()
        values, ends = tokens.values.to_numpy().view(np.uint64), tokens.offsets.to_numpy()
        for members in np.split(order, np.flatnonzero(change) + 1):
            root = linked([values[ends[i] : ends[i + 1]] for i in members], percent) if len(members) else members
            found.append((nodes[members], nodes[members[root]] if len(members) else nodes[members]))
        return pa.table({"node": np.concatenate([a for a, _ in found]), "root": np.concatenate([b for _, b in found])})

    task = F.pmod(F.xxhash64("component", "meeting"), F.lit(8 * tasks))
    links = candidates.groupBy(task.alias("task")).applyInArrow(compare, "node long, root long")
    groups = components(links)

    grouped = sets.join(groups, "node", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("group")
    )
    smallest = grouped.where("`group` IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )
