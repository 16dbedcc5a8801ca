"""A tamper-evident manifest of a corpus: a hash tree over all documents, with a proof for each.

A document's digest covers its columns. Per source, digests in the order of the document ids are hashed
together in runs of sixteen, then those digests again, up to one digest per source; the sources' digests
form a tree of the same kind, whose top is the digest of the whole corpus. Whoever holds that one digest
can check any document by its siblings on the way up.

Proofs of neighbours share most of their nodes. So documents are proved in blocks: a block works out which
nodes of the trees it can't derive from its own documents, fetches each of them once, derives all others,
and then writes out the proof of every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import in_order, stored

BITS = 4  # a run has 2 ** BITS nodes
RUN = 1 << BITS
BLOCK = 256  # documents proved together, give or take a run
TOP = ""  # names the tree over the sources; keys of sources are never empty
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOFS = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"


SCHEMA = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
                    ("proof", pa.list_(pa.string())), ("folded_root", pa.string()), ("verified", pa.bool_())])


@dataclass
class Manifest:
    """The stored trees: documents with their places, inner nodes, and the number of sources."""

    leaves: DataFrame
    nodes: DataFrame
    sources: int


def digest(*columns: Column) -> Column:
    """SHA-256 of all values, each preceded by its length in bytes; a missing value differs from an empty one."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def verify_copies(docs: DataFrame) -> DataFrame:
    """Prove each document, and check the copy of its text in ``received_text`` against the manifest.

    Returns one row per document: ``doc_id``, its digest ``leaf``, ``subroot`` of its source and ``root`` of the
    corpus, the ``proof`` (per level the digests of the siblings, joined from left to right), ``folded_root`` as
    recomputed from the copy with that proof, and whether it is ``verified``, that is, equals the root.

    A missing source is a source of its own. Documents that share an id are ordered by their digests, those
    without an id come first. An empty table gives an empty one. Other columns are ignored.
    """
    return prove(build_manifest(docs))


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash all documents and build the trees over them. See ``verify_copies`` for odd rows."""
    whole, copy = (digest(*(F.col(c) for c in (*COLUMNS[:-1], text))) for text in ("text", "received_text"))
    hashed = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"), F.col("doc_id").cast("long"), whole.alias("leaf"),
        F.when(~F.col("text").eqNullSafe(F.col("received_text")), copy).alias("received")), "digests")
    placed = in_order(hashed, "tree", "doc_id", "leaf").withColumn("block", F.expr(f"position div {BLOCK}"))
    trees = in_order(placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")), "tree")
    trees = trees.withColumnRenamed("position", "place")
    sources, largest = trees.agg(F.count("*"), F.max("size")).first()

    # By block and tree, so that a large source meets its one row in many tasks.
    spans = placed.select("block", "tree").distinct().join(trees, "tree")
    index = F.col("position") - F.col("first")
    leaves = stored(placed.join(spans, ["block", "tree"]).select(
        "tree", "place", "size", index.alias("index"), "doc_id", "leaf", "received",
        # Runs stay whole: every document goes to the block of the first one in its run.
        F.expr(f"(position - (position - first) % {RUN}) div {BLOCK}").alias("block")), "leaves")

    levels = _grown(leaves.select("tree", "place", "size", F.lit(0).alias("level"), "index", F.col("leaf").alias("hash")), largest or 0)
    roots = reduce(DataFrame.unionByName, levels).where("size = 1")
    top = roots.select(F.lit(TOP).alias("tree"), F.lit(0).cast("long").alias("place"), F.lit(sources).cast("long").alias("size"),
                       F.lit(0).alias("level"), F.col("place").alias("index"), "hash")
    inner = reduce(DataFrame.unionByName, levels[1:] + _grown(stored(top, "subroots"), sources))
    return Manifest(leaves, inner.select("tree", "level", "index", "hash"), sources)


def prove(manifest: Manifest) -> DataFrame:
    """The proofs of all documents, and what their copies fold to; see ``verify_copies``."""
    spans = manifest.leaves.groupBy("block", "tree", "place", "size").agg(F.min("index").alias("low"), F.max("index").alias("high"))
    across = spans.groupBy("block").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    spans = spans.drop("place").unionByName(across.select(
        "block", F.lit(TOP).alias("tree"), F.lit(manifest.sources).cast("long").alias("size"), "low", "high"))
    fetched = _missing(spans).join(manifest.nodes, ["tree", "level", "index"]).selectExpr(
        "block as needed_by", "tree as of_tree", "level", "index", "hash")
    sources = manifest.sources

    def expand(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        return _proofs(leaves.to_pylist(), nodes.to_pylist(), sources)

    return manifest.leaves.groupBy("block").cogroup(fetched.groupBy("needed_by")).applyInArrow(expand, PROOFS)


def _grown(level: DataFrame, largest: int) -> list[DataFrame]:
    """All levels of the trees from ``level`` up; the largest tree has ``largest`` nodes there."""
    levels = [level]
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "hash")))
        above = levels[-1].where("size > 1").groupBy(
            "tree", "place", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), (F.col("level") + 1).alias("level"),
            F.expr(f"index div {RUN}").alias("parent")).agg(run.alias("run"))
        levels.append(stored(above.select("tree", "place", "size", "level", F.col("parent").alias("index"),
                                          F.sha2(F.array_join("run.hash", ""), 256).alias("hash")), "level"))
        largest = -(-largest // RUN)
    return levels


def _missing(spans: DataFrame) -> DataFrame:
    """The nodes that each block needs from outside: siblings of what it can derive from ``low`` to ``high``."""
    shift = f"{BITS} * level"
    at_level = (spans.select("*", F.explode(F.expr(f"sequence(0, int(ceil(log2(size) / {BITS})))")).alias("level"))
                .selectExpr("block", "tree", "level", f"shiftright(low, {shift}) as low", f"shiftright(high, {shift}) as high",
                            f"shiftright(size - 1, {shift}) as last")
                .where("last > 0"))
    first, last = f"low - low % {RUN}", f"least(high - high % {RUN} + {RUN - 1}, last)"
    before, after = f"slice(sequence({first}, low), 1, int(low % {RUN}))", f"slice(sequence(high, {last}), 2, {RUN})"
    return at_level.select("block", "tree", "level", F.explode(F.expr(f"concat({before}, {after})")).alias("index"))


def _proofs(leaves: list[dict], fetched: list[dict], sources: int) -> pa.Table:
    """The rows of one block: derive what its documents and the fetched nodes give, then prove each document."""
    nodes = {(n["of_tree"], n["level"], n["index"]): n["hash"] for n in fetched}
    nodes |= {(d["tree"], 0, d["index"]): d["leaf"] for d in leaves}
    spans: dict[str, list[int]] = {}
    for d in leaves:
        low, high, *_ = spans.get(d["tree"], (d["index"], d["index"]))
        spans[d["tree"]] = [min(low, d["index"]), max(high, d["index"]), d["size"], d["place"]]
    runs: dict[tuple[str, int, int], str] = {}
    for tree, (low, high, size, place) in spans.items():
        nodes[TOP, 0, place] = _derive(nodes, runs, tree, low, high, size)
    places = [s[3] for s in spans.values()]
    root = _derive(nodes, runs, TOP, min(places), max(places), sources)

    ways: dict[tuple[str, int], list[tuple[str, int]]] = {}  # above the lowest run, shared by all its documents
    found = []
    for d in leaves:
        tree, index = d["tree"], d["index"]
        if (tree, index // RUN) not in ways:
            ways[tree, index // RUN] = _way(runs, tree, 1, index // RUN) + _way(runs, TOP, 0, d["place"])
        way = _way(runs, tree, 0, index)[:1] + ways[tree, index // RUN]
        found.append({
            "doc_id": d["doc_id"], "leaf": d["leaf"], "subroot": nodes[TOP, 0, d["place"]], "root": root,
            "proof": [run[:at] + run[at + 64:] for run, at in way],
            "folded_root": root if d["received"] is None else _fold(d["received"], way)})
        found[-1]["verified"] = found[-1]["folded_root"] == root
    return pa.Table.from_pylist(found, SCHEMA)


def _derive(nodes: dict, runs: dict, tree: str, low: int, high: int, size: int) -> str:
    """Hash the nodes from ``low`` to ``high`` and their siblings up to the top of ``tree``, which is returned."""
    level = 0
    while size > 1:
        low, high = low // RUN, high // RUN
        for parent in range(low, high + 1):
            run = "".join(nodes[tree, level, k] for k in range(parent * RUN, min(parent * RUN + RUN, size)))
            runs[tree, level, parent] = run
            nodes[tree, level + 1, parent] = sha256(run.encode()).hexdigest()
        level, size = level + 1, -(-size // RUN)
    return nodes[tree, level, 0]


def _way(runs: dict, tree: str, level: int, index: int) -> list[tuple[str, int]]:
    """From a node to the top of its tree: the run it lies in, and where in that run's text."""
    way = []
    while (tree, level, index // RUN) in runs:
        way.append((runs[tree, level, index // RUN], index % RUN * 64))
        level, index = level + 1, index // RUN
    return way


def _fold(leaf: str, way: list[tuple[str, int]]) -> str:
    for run, at in way:
        leaf = sha256((run[:at] + leaf + run[at + 64:]).encode()).hexdigest()
    return leaf
