"""Near-duplicate documents: HyperMinHash sketches, banding, and checks on full shingle sets.

1. Every text becomes a set of word shingles and a sketch of 16-bit registers.  Texts with the
   same set are one *class*, so exact copies cost nothing further.
2. Four registers form a band.  Classes that agree in a band are candidates; chains of
   candidates form *clusters*, found from one link per class and band.
3. Clusters are cut into blocks of bounded size.  A task compares the classes of its block, and
   a few pivots of the cluster, by estimated similarity and then on the full sets.  It returns
   one link per class that it joined to others, never all pairs.
4. Where a cluster has several blocks, the classes that are still outside its largest component
   meet all other blocks in the same way, so no candidate pair is left untested.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.lookup import split_by_list
from vitrine.llm.sketches import jaccard_estimate, sketch
from vitrine.llm.storage import stored
from vitrine.llm.words import shingle_sets

BAND_REGISTERS = 4
#: Texts at the threshold of 0.8 share one of 24 bands but for 3 cases in a million.
BANDS = 24
#: Candidates whose estimate is further below the threshold are not compared in full (5 deviations).
ESTIMATE_MARGIN = 0.2
#: Bounds of a block: classes, and shingles of all of them (8 bytes each).
BLOCK_CLASSES = 256
BLOCK_SHINGLES = 1_000_000
PIVOTS = 4

_SIGNED = "row_id string, n_shingles long, class_id string, registers binary"


def _class_id(shingles: bytes) -> str | None:
    return hashlib.blake2b(shingles, digest_size=16).hexdigest() if shingles else None


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, classes, registers = [], [], []
        for shingles in shingle_sets(batch.column(1), size):
            counts.append(len(shingles))
            classes.append(_class_id(shingles.tobytes()))
            registers.append(sketch(shingles, BANDS * BAND_REGISTERS).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(classes, pa.string()), pa.array(registers, pa.binary())],
            ["row_id", "n_shingles", "class_id", "registers"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its shingle set; drop texts that are not of the row's class."""
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column(batch.num_columns - 1), size)]
        same = [_class_id(s) == c for s, c in zip(sets, batch.column(0).to_pylist(), strict=True)]
        out = pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])
        yield out.filter(pa.array(same, pa.bool_()))


def _links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between classes of different components, left side to all: each joined component to the smallest class it is linked with."""
    block = block.sort_values(["class_id", "is_left"], ascending=[True, False]).drop_duplicates("class_id")
    ids = block["class_id"].to_numpy()
    sets = [np.frombuffer(b, np.uint64) for b in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    registers = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(len(ids), -1)
    bands = np.ascontiguousarray(registers).view(np.uint64)
    _, component = np.unique(block["component"].to_numpy(), return_inverse=True)
    component = component.copy()
    left = block["is_left"].to_numpy()
    share = round(threshold * 100)
    start = component.copy()
    for i in np.flatnonzero(left):
        near = (component != component[i]) & (~left | (np.arange(len(ids)) > i))
        near &= (np.minimum(sizes, sizes[i]) * 100 >= share * np.maximum(sizes, sizes[i])) & (bands == bands[i]).any(axis=1)
        others = np.flatnonzero(near)
        if not len(others):
            continue
        guess = jaccard_estimate(registers[others], registers[i], sizes[others], sizes[i])
        order = np.argsort(-guess, kind="stable")
        for j in others[order][guess[order] >= threshold - ESTIMATE_MARGIN]:
            if component[i] == component[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= share * (sizes[i] + sizes[j] - both):
                component[component == component[j]] = component[i]
    # ids are sorted, so the first class of a component is its smallest
    _, own = np.unique(start, return_index=True)
    _, smallest, joined = np.unique(component, return_index=True, return_inverse=True)
    roots = smallest[joined[own]]
    moved = own != roots
    return pd.DataFrame({"a": ids[own[moved]], "b": ids[roots[moved]]})


def _compare(blocks: DataFrame, threshold: float) -> DataFrame:
    def task(block: pd.DataFrame) -> pd.DataFrame:
        return _links(block, threshold)

    return blocks.groupBy("cluster", "left_block", "right_block").applyInPandas(task, "a string, b string")


def _clusters(classes: DataFrame) -> DataFrame:
    """Chains of classes that agree in a band: class_id (as node) and cluster (as component)."""
    keys = classes.select(
        "class_id",
        F.explode(
            F.array(*[
                F.concat(F.lit(bytes([b])), F.substring("registers", 1 + 8 * b, 2 * BAND_REGISTERS)) for b in range(BANDS)
            ])
        ).alias("band"),
    )
    first = stored(
        keys.groupBy("band").agg(F.min("class_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "near-bands",
    )
    return connected_components(keys.join(first, "band").select("class_id", "first"))


def _pending(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members with the component that the links found so far give them."""
    return members.join(
        found.select(F.col("node").alias("class_id"), F.col("component").alias("c")), "class_id", "left"
    ).select(*members.columns, F.coalesce("c", "class_id").alias("component"))


def near_duplicate_classes(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group texts whose sets of word shingles are linked by chains of similar pairs.

    Two texts are linked when the Jaccard similarity of their sets is at least ``threshold`` (in
    whole hundredths).  Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (it is that id).  Null, empty
    and blank texts have no shingles and stay alone.  Rows that repeat
    an id count as separate documents.  A row without an id never stands for a group that has
    one; texts that occur only without an id are grouped with equal texts alone.  Other columns
    are ignored.
    """
    id_type = docs.schema[id_column].dataType
    texts = docs.select(F.col(id_column).cast("string").alias("row_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(lambda b: _signatures(b, shingle_words), _SIGNED), "near-signatures")
    signed = signed.withColumn("row_id", F.col("row_id").cast(id_type))
    classes = stored(
        signed.filter("class_id is not null")
        .groupBy("class_id")
        .agg(
            F.min("row_id").alias("first_id"),
            F.first("registers").alias("registers"),
            F.first("n_shingles").alias("n_shingles"),
        ),
        "near-classes",
    )
    clusters = _clusters(classes)
    sizes = clusters.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    wanted = (
        clusters.join(sizes, "component")
        .join(classes.withColumnRenamed("class_id", "node"), "node")
        .select(F.col("node").alias("class_id"), F.col("component").alias("cluster"), "blocks", "registers", F.col("first_id").cast("string").alias("row_id"))
    )
    wanted = stored(wanted, "near-wanted")
    wanted_texts, _ = split_by_list(texts, F.xxhash64("row_id"), wanted, F.xxhash64("row_id"))
    members = wanted.join(wanted_texts, "row_id").select("class_id", "cluster", "blocks", "registers", "text")
    schema = "class_id string, cluster string, blocks long, registers binary, shingles binary"
    members = stored(members.mapInArrow(lambda b: _with_sets(b, shingle_words), schema), "near-members")

    block = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    nowhere = F.lit(-1).cast("long")
    alone = members.select("*", F.col("class_id").alias("component"), F.lit(True).alias("is_left"), block.alias("left_block"), nowhere.alias("right_block"))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy("class_id"))
    pivots = (
        members.filter("blocks > 1").select("cluster", "class_id").withColumn("rank", rank).filter(F.col("rank") <= PIVOTS).drop("rank")
    )
    pivots = members.join(pivots, ["cluster", "class_id"]).select(
        "*", F.col("class_id").alias("component"), F.lit(True).alias("is_left"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("left_block"), nowhere.alias("right_block"),
    )
    links = stored(_compare(alone.unionByName(pivots), threshold), "near-links")
    found = connected_components(links)

    # What is left of clusters with several blocks: classes outside the largest component, against all.
    split = stored(_pending(members.filter("blocks > 1"), found), "near-split")
    largest = (
        split.groupBy("cluster", "component").agg(F.count("*").alias("n"))
        .groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("total"), F.max("n").alias("most"))
        .select("cluster", "largest", (1 - F.col("most") / F.col("total")).alias("left_share"))
        .filter("left_share > 0")
    )
    rest = split.join(largest, "cluster").withColumn("left_blocks", F.ceil(F.col("blocks") * F.col("left_share")))
    lefts = rest.filter("component <> largest").select(
        *split.columns, F.lit(True).alias("is_left"), F.pmod(F.xxhash64("class_id"), F.col("left_blocks")).alias("left_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("right_block"),
    )
    rights = rest.select(
        *split.columns, F.lit(False).alias("is_left"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("left_blocks") - 1)).alias("left_block"), block.alias("right_block"),
    )
    more = stored(_compare(lefts.unionByName(rights), threshold), "near-links")
    # the components found so far are stars already, and stay as they are without further links
    groups = found if more.isEmpty() else connected_components(found.union(more))

    named = (
        classes.select("class_id", "first_id")
        .join(groups.select(F.col("node").alias("class_id"), "component"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "component").select("class_id", "component_id"), "near-groups")
    component_id = F.coalesce("component_id", "row_id")
    return signed.join(named, "class_id", "left").select(
        F.col("row_id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("row_id").eqNullSafe(component_id).alias("kept"),
    )
