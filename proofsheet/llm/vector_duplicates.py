"""Groups of vectors that point in nearly the same direction.

Vectors with equal labels are compared all with all, in tiles of bounded size.
A tile multiplies 8-bit codes of the vectors. How far each vector lies from its
code bounds the error of such a product, so only pairs that may reach the least
cosine are computed again in full precision, and no link is lost.

Plan: copies of a vector are combined first. Labels are dealt into blocks, and
every pair of blocks is one tile, so a label with a third of all vectors is
spread over many tasks. A tile returns one row per linked vector, with its
number of links and one vector of its group, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.llm.near_duplicates import connected
from proofsheet.session import ensure_checkpoint_dir

SIMILAR = 0.98
# Components in a block, all its vectors together.
BLOCK_VALUES = 1 << 20
# Vectors on each side of a product.
STRIP = 1024
# Covers the rounding of double precision sums.
ROUNDING = 1e-9


def _codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and each vector's distance from its scaled code."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def _unite(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge the groups of linked places; ``group`` names each by its first place."""
    while True:
        a, b = group[one], group[other]
        apart = a != b
        if not apart.any():
            return
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def link_tile(vectors: np.ndarray, copies: np.ndarray, split: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, group) of each vector, links counting every copy of the other.

    The first ``split`` vectors are compared with the rest, or all with each
    other if there is no rest.
    """
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, scale, error = _codes(units)
    # Sums of so many products of codes are exact in single precision.
    exact = np.float32 if units.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    links, group = np.zeros(len(units), np.int64), np.arange(len(units))
    alone = split == len(units)
    for low in range(0, split, STRIP):
        a = slice(low, min(low + STRIP, split))
        left = codes[a].astype(exact)
        for start in range(low if alone else split, len(units), STRIP):
            b = slice(start, start + STRIP)
            product = left @ codes[b].astype(exact).T
            # The product of codes from which on a pair with any vector of this strip may be similar.
            needed = least - ROUNDING - error[a] - (1 + error[a]) * error[b].max()
            needed /= scale[a] * np.where(needed > 0, scale[b].max(), scale[b].min())
            maybe = product >= needed[:, None]
            if low == start:
                maybe = np.triu(maybe, 1)
            rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
            if not len(rows):
                continue
            linked = (units[a][rows] @ units[b][columns].T >= least) & maybe[np.ix_(rows, columns)]
            links[low + rows] += linked @ copies[b][columns]
            links[start + columns] += copies[a][rows] @ linked
            one, other = np.nonzero(linked)
            _unite(group, low + rows[one], start + columns[other])
    return links, group


def _link_blocks(tile: pa.Table, least: float) -> pa.Table:
    """Links between the two blocks of a tile, or within its only one."""
    second = np.asarray(tile["own"]) != np.asarray(tile["low"])
    tile = tile.take(pa.array(np.argsort(second, kind="stable")))
    nodes, links, group = tile["node"].combine_chunks(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    split = len(tile) - int(second.sum())
    if 0 < split and (split < len(tile) or tile["low"][0] == tile["high"][0]):
        vectors = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(tile), -1)
        links, group = link_tile(vectors, np.asarray(tile["copies"]), split, least)
    some = np.flatnonzero(links)
    return pa.table({"node": nodes.take(pa.array(some)), "links": links[some], "root": nodes.take(pa.array(group[some]))})


def link_vectors(vectors: DataFrame, least: float = SIMILAR, block_values: int = BLOCK_VALUES, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Add n_links, the number of other vectors with a cosine of ``least`` or
    more, and component_id, the smallest id that links lead to.

    Only vectors of equal label and length are compared. A vector has no links,
    and its own id as component_id, if its label is null or if it is null,
    empty, zero, or holds a null or non-finite component. Rows are separate
    vectors even where they repeat or share an id; a null id names a group only
    if all its ids are null. Input columns with the new names give way.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.drop(*[c for c in ("n_links", "component_id") if c not in (id_col, vector_col, label_col)])
    vector, label = F.col(vector_col), F.col(label_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = label.isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    key = F.struct(F.xxhash64(label, vector).alias("x"), F.xxhash64(F.lit(1), vector, label).alias("y"))
    rows = vectors.withColumn("__key", F.when(usable, key))

    distinct = (rows.where("__key IS NOT NULL").groupBy(label.alias("label"), vector.alias("vector"), "__key")
                .agg(F.min(id_col).alias("id"), F.count("*").alias("copies")))
    kind = f"struct<unnamed: boolean, id: {vectors.schema[id_col].dataType.simpleString()}, __key: struct<x: long, y: long>>"
    node = F.struct(F.col("id").isNull(), "id", "__key").cast(kind)
    distinct = distinct.select(node.alias("node"), "label", F.size("vector").alias("size"), "vector", "copies").checkpoint()

    # Labels that fill more than one block: at most one for every block of vectors.
    fits = F.greatest(F.lit(block_values) / F.col("size"), F.lit(1))
    wide = distinct.groupBy("label", "size").agg(F.count("*").alias("n")).select("label", "size", F.ceil(F.col("n") / fits).alias("blocks"))
    dealt = distinct.join(F.broadcast(wide.where("blocks > 1")), ["label", "size"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.col("node.__key.y"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    tiles = dealt.select("label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "node", "vector", "copies")
    found = tiles.groupBy("label", "size", "low", "high").applyInArrow(
        lambda tile: _link_blocks(tile, least), f"node {kind}, links long, root {kind}").checkpoint()

    roots = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    classes = classes.where("copies > 1 OR links > 0").select(
        F.col("node.__key").alias("__key"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node")["id"].alias("component_id"))
    joined = rows.join(classes, "__key", "left")
    return joined.select(*[F.col(f"`{c}`") for c in vectors.columns], F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.when(F.col("n_links").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"))
