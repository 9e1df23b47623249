"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: a count-min sketch orders shingles from rare to common. Two similar sets must share a prefix
   shingle, so documents whose prefix shingles are all unique are pruned. This eliminates most documents.
2. Documents with identical sets form an equivalence class, represented by its smallest id.
3. For each prefix shingle, one of the classes containing it is chosen as leader, and all of them join that leader's
   group. Every similar pair therefore shares a group, while each class belongs to only a few.
4. Each group is partitioned into cells of bounded size, whose inverted lists are searched with DivideSkip.

Connected components need no comparisons between classes already connected to their leader, so a large group of
near-duplicates takes linear time. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from tidewatch.llm.arrays import (
    bounds_from_lengths,
    concat_ranges,
    row_sums,
    rolling_hashes,
    unpack_binary,
)
from tidewatch.llm.bloom import bloom_anti_join
from tidewatch.llm.countmin import DocumentBlocks, Sharding
from tidewatch.llm.divideskip import InvertedLists
from tidewatch.llm.tables import stage
from tidewatch.llm.words import TokenizedTexts
from tidewatch.operators.components import find_connected_components
from tidewatch.operators.skew import salted_join

_CELL_SHINGLES = 1 << 20
_UNREACHABLE = np.iinfo(np.int64).max
# ``shared`` holds the shingles that may also occur in other documents. ``prefix`` is the subset that any similar
# set must intersect. A similar set of equal or greater size must intersect its first ``n_leading`` entries.
_PROFILE_SCHEMA = "signature binary, shared binary, prefix array<long>, n_leading long, typicality double"
_PROFILE_TYPE = pa.struct(
    [
        ("signature", pa.binary()),
        ("shared", pa.binary()),
        ("prefix", pa.list_(pa.int64())),
        ("n_leading", pa.int64()),
        ("typicality", pa.float64()),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be from 1 to 100"
            )

    def overlap(self, size: np.ndarray | int, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size required for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size required for a set of this size to match any other set."""
        return -(-self.percent * size // 100)


class JaccardJoin:
    """Similarity self-join over ``doc_id, text``. Words are split on ASCII whitespace, and A to Z are lowercased.

    A text shorter than a shingle is treated as a single shingle. Null texts, empty texts and rows with a null id
    never match. Texts are never truncated, and the similarity threshold is inclusive. Rows that share an id form
    one node with the edges of all their texts. Other columns are ignored, and empty input gives empty output.
    ``cell_size`` sets how many classes are searched at once and does not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        cell_size: int = 256,
    ) -> None:
        blocks = DocumentBlocks.of(documents)
        sharding = blocks.sharding
        profiles = blocks.describe(
            blocks.count(
                lambda block: _shingle_sets(block["text"], similarity.shingle_words)[0]
            ),
            lambda block, sketch_counts: _build_profiles(
                block, sketch_counts, similarity, sharding
            ),
            f"doc_id long, n_shingles long, profile struct<{_PROFILE_SCHEMA}>",
        )
        self._similarity = similarity
        self._documents = stage(
            profiles.select("doc_id", "n_shingles", "profile.*"), "shingles"
        )
        self._linkable = self._documents.dropna(subset=["doc_id", "signature"])
        profile_aggs = [
            first(name).alias(name)
            for name in ("n_shingles", "shared", "prefix", "n_leading", "typicality")
        ]
        classes = self._linkable.groupBy("signature").agg(
            F.min("doc_id").alias("class_id"), *profile_aggs
        )
        self._classes = stage(classes, "shingle-classes")
        self._seats = _seats(self._classes, cell_size)

    def members(self) -> DataFrame:
        """Return ``doc_id, class_id`` for each duplicate, where ``class_id`` is the smallest id with the same set."""
        joined = salted_join(
            self._linkable,
            self._classes.select("signature", "class_id"),
            "signature",
            by="doc_id",
        )
        return joined.select("doc_id", "class_id").where(
            col("doc_id") != col("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return ``low_id, high_id, similarity`` for all similar pairs of distinct sets, using each set's smallest id.

        The output is quadratic in the number of near-duplicates; :meth:`components` avoids enumerating the pairs.
        """
        similarity = self._similarity
        cell_rows = _explode_cells(
            self._with_sets(self._seats), sequence("home", col("cells") - 1)
        )
        schema = "low_id long, high_id long, similarity double"
        return (
            cell_rows.groupBy("leader", "cell")
            .applyInArrow(lambda rows: _find_similar_pairs(rows, similarity), schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labeling each row with the smallest id in its component."""
        edges = self._ties().union(self.members())
        endpoints = edges.select(
            col("other").alias("tie"),
            explode(array("class_id", "other")).alias("doc_id"),
        )
        roots = find_connected_components(
            stage(endpoints.distinct(), "shingle-ties"), "tie", "doc_id"
        )
        joined = self._documents.join(roots, "doc_id", "left")
        return joined.select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )

    def _ties(self) -> DataFrame:
        """Return a reduced edge list (``class_id, other``) with the same connected components as the full graph.

        The leader is replicated to every cell of its group. Only classes that are not connected to it within their
        home cell probe the other cells.
        """
        similarity = self._similarity
        all_cells = sequence(lit(0), col("cells") - 1)
        home_cell = array("home")
        is_leader = col("class_id") == col("leader")
        cell_rows = _explode_cells(
            self._with_sets(self._seats),
            when(is_leader, all_cells).otherwise(home_cell),
        )
        labeled = cell_rows.groupBy("leader", "cell").applyInArrow(
            lambda rows: _label_local_components(rows, similarity),
            "leader long, cells int, home int, class_id long, other long, is_stray boolean",
        )
        labeled = stage(labeled, "shingle-cells")

        pending_leaders = (
            labeled.where(col("is_stray") & (col("cells") > 1))
            .select("leader")
            .distinct()
        )
        pending = self._with_sets(
            salted_join(
                labeled.where(col("cells") > 1),
                pending_leaders,
                "leader",
                by="class_id",
            )
        )
        by_cell = _explode_cells(
            pending, when(col("is_stray"), all_cells).otherwise(home_cell)
        ).groupBy("leader", "cell")
        cross_cell_edges = by_cell.applyInArrow(
            lambda rows: _link_probes(rows, similarity), "class_id long, other long"
        )
        return cross_cell_edges.union(labeled.select("class_id", "other")).where(
            col("class_id") != col("other")
        )

    def _with_sets(self, assignments: DataFrame) -> DataFrame:
        return assignments.join(
            self._classes.select("class_id", "n_shingles", "shared"), "class_id"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are always kept.
    """
    components = JaccardJoin(documents, similarity).components().dropna()
    id_stats = components.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), count("*").alias("rows")
    )
    duplicates = stage(
        id_stats.where((col("doc_id") != col("component_id")) | (col("rows") > 1)),
        "duplicates",
    )
    unique_rows = bloom_anti_join(
        documents, col("doc_id").cast("long"), duplicates.select("doc_id")
    )
    repeated_ids = duplicates.where(col("doc_id") == col("component_id"))
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(repeated_ids, "doc_id", "left_semi").select(
        documents["*"]
    )
    first_rows = repeated_rows.groupBy("doc_id").agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return unique_rows.union(first_rows.select("row.*"))


def _shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = words.counts()
    padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
    hashes = rolling_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0),
        shingle_words,
    )
    sizes = np.maximum(counts + padding - shingle_words + 1, 0)
    shingles = hashes[concat_ranges(bounds_from_lengths(counts + padding)[:-1], sizes)]
    bounds = bounds_from_lengths(sizes)
    for row in np.split(shingles, bounds[1:-1]):
        row.sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[bounds[:-1][sizes > 0]] = True
    return shingles[is_first], bounds_from_lengths(row_sums(is_first, bounds))


def _build_profiles(
    block: pa.Table,
    sketch_counts: pa.Table,
    similarity: SimilarityConfig,
    sharding: Sharding,
) -> pa.Table:
    """Return each document's shingle count and profile, which is null if too many shingles are unique to match."""
    shingles, bounds = _shingle_sets(block["text"], similarity.shingle_words)
    estimates = sharding.estimates(shingles, sketch_counts)
    sizes = np.diff(bounds)
    shared_sizes = row_sums(estimates > 1, bounds)
    prefix_sizes = np.minimum(shared_sizes - similarity.least_overlap(sizes) + 1, sizes)
    leading_sizes = shared_sizes - similarity.overlap(sizes, sizes) + 1
    profiles = [None] * len(block)
    for row in np.flatnonzero(prefix_sizes > 0):
        doc_shingles = shingles[bounds[row] : bounds[row + 1]]
        counts = estimates[bounds[row] : bounds[row + 1]]
        shared = doc_shingles[counts > 1]
        prefix = shared[
            np.argsort(counts[counts > 1], kind="stable")[: prefix_sizes[row]]
        ].view(np.int64)
        mean_log_count = float(np.log(counts).mean())
        profiles[row] = (
            xxhash.xxh3_128_digest(doc_shingles),
            shared.tobytes(),
            prefix,
            leading_sizes[row],
            mean_log_count,
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "profile": pa.array(profiles, _PROFILE_TYPE),
        }
    )


def _seats(classes: DataFrame, cell_size: int) -> DataFrame:
    """Assign each class to its groups and to a home cell in each, returning ``leader, cells, home, class_id``.

    The leader is the class with the most frequent shingles, since it is likely to match the most other classes.
    """
    postings = classes.select("*", posexplode("prefix").alias("place", "shingle"))
    priority = when(col("place") < col("n_leading"), struct("typicality", "class_id"))
    leaders = postings.groupBy("shingle").agg(
        F.max(priority)["class_id"].alias("leader"), count("*").alias("holders")
    )
    leaders = leaders.where(col("holders") > 1).dropna()
    members = salted_join(postings, leaders, "shingle", by="class_id").select(
        "leader", "class_id", "n_shingles"
    )
    members = stage(members.distinct(), "shingle-groups")

    n_cells = ceil(
        greatest(count("*") / cell_size, F.sum("n_shingles") / _CELL_SHINGLES)
    ).cast("int")
    assignments = salted_join(
        members,
        members.groupBy("leader").agg(n_cells.alias("cells")),
        "leader",
        by="class_id",
    )
    return assignments.select(
        "leader", "cells", pmod(F.hash("class_id"), "cells").alias("home"), "class_id"
    )


def _explode_cells(assignments: DataFrame, cells: Column) -> DataFrame:
    return assignments.withColumn("cell", explode(cells))


class _CellIndex:
    """Inverted index over the first ``n_indexed`` classes in a cell. Any class in the cell can probe it."""

    def __init__(
        self, rows: pa.Table, n_indexed: int, similarity: SimilarityConfig
    ) -> None:
        self.rows = rows
        self.residents = n_indexed
        self._similarity = similarity
        self.ids = rows["class_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self._shingles, self._bounds = unpack_binary(rows["shared"], np.uint64)
        self._lists = InvertedLists(
            self._shingles[: self._bounds[n_indexed]], self._bounds[: n_indexed + 1]
        )

    @classmethod
    def with_visitors(cls, rows: pa.Table, similarity: SimilarityConfig) -> _CellIndex:
        is_probe = rows["cell"].to_numpy() != rows["home"].to_numpy()
        return cls(
            rows.take(np.argsort(is_probe)), np.count_nonzero(~is_probe), similarity
        )

    def links(
        self, row: int, mask: np.ndarray | bool = True
    ) -> Iterator[tuple[int, int]]:
        """Yield the position and intersection size of each indexed row selected by ``mask`` that matches ``row``."""
        size = self.sizes[row]
        indexed_sizes = self.sizes[: self.residents]
        min_overlaps = self._similarity.overlap(size, indexed_sizes)
        is_candidate = mask & (min_overlaps <= np.minimum(size, indexed_sizes))
        if is_candidate.any():
            shingles = self._shingles[self._bounds[row] : self._bounds[row + 1]]
            yield from self._lists.search(
                shingles, np.where(is_candidate, min_overlaps, _UNREACHABLE)
            )


def _label_local_components(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Label each class with the smallest class id in its connected component within this cell.

    A class stops probing once it is connected to the leader, since any class still disconnected will find the edge
    from its own side.
    """
    cell = _CellIndex(rows, len(rows), similarity)
    labels = cell.ids.copy()
    leader = int(np.argmax(cell.ids == rows["leader"][0].as_py()))
    for row in [leader, *range(leader), *range(leader + 1, len(rows))]:
        if row != leader and labels[row] == labels[leader]:
            continue
        for neighbor, _ in cell.links(row, labels != labels[row]):
            low, high = sorted((labels[row], labels[neighbor]))
            labels[labels == high] = low
            if row != leader and low == labels[leader]:
                break
    assignments = {name: rows[name] for name in ("leader", "cells", "home", "class_id")}
    return pa.table(
        {**assignments, "other": labels, "is_stray": labels != labels[leader]}
    )


def _link_probes(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges from each probe row to the indexed rows, stopping at the first that connects it to the leader."""
    cell = _CellIndex.with_visitors(rows, similarity)
    is_disconnected = cell.rows["is_stray"].to_pylist()
    edges = []
    for row in range(cell.residents, len(rows)):
        for neighbor, _ in cell.links(row):
            edges.append((row, neighbor))
            if not is_disconnected[neighbor]:
                break
    probe_rows, indexed_rows = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"class_id": cell.ids[probe_rows], "other": cell.ids[indexed_rows]})


def _find_similar_pairs(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    cell = _CellIndex.with_visitors(rows, similarity)
    indexed_rows = np.arange(cell.residents)
    matches = [
        (row, *match)
        for row in range(len(rows))
        for match in cell.links(row, indexed_rows < row)
    ]
    left, right, overlap = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "low_id": np.minimum(cell.ids[left], cell.ids[right]),
            "high_id": np.maximum(cell.ids[left], cell.ids[right]),
            "similarity": overlap / (cell.sizes[left] + cell.sizes[right] - overlap),
        }
    )
