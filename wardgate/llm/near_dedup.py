"""Near-duplicate detection using bottom-k sketches, verified against the full shingle sets.

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index on the sketch values. Similar documents share many values, including at least one
   of their rarest few. Searching only those posting lists (prefix filtering) skips common boilerplate.
3. Merge posting lists that start with the same document into a candidate group (the ``circle`` column), so a
   text is shuffled once per group instead of once per pair. Each task filters pairs by their union sketch
   estimate, verifies them by exact Jaccard similarity, and emits only edges that merge two components.
4. Split large candidate groups into blocks, each searched together with the group's first document. Then
   compare only the members outside the group's largest component against all blocks. This keeps the cost
   linear in the size of a near-duplicate cluster without missing any connection.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
)

from wardgate.llm.batches import to_list_array, map_texts, to_utf8_bytes
from wardgate.llm.corpus import (
    KEY_TYPE,
    indices,
    keyed_rows,
    keyed_texts,
    materialise_and_cleanup,
)
from wardgate.llm.hashing import (
    parent_indices,
    concat_ranges,
    shingle_sets,
    list_offsets,
    word_hashes,
)
from wardgate.operators.frames import repartition_by_hash
from wardgate.operators.graph import find_component_roots
from wardgate.operators.lookup import lookup, lookup_skewed, lookup_sparse
from wardgate.operators.screen import BloomFilter
from wardgate.sources.scratch import release

_TILE_COLUMNS = ("circle", "block", "strip")


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and partitioning settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. ``miss_probability`` bounds the chance that the sketches miss such a pair. A block holds
    about ``block_documents`` documents or ``block_shingles`` shingles, whichever limit is reached first. Block
    size does not affect the results.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 128
    miss_probability: float = 1e-9
    block_documents: int = 256
    block_shingles: int = 500_000

    def least_agreement(self) -> int:
        """Return the minimum overlap required in a full union sketch, based on the binomial lower tail."""
        k = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(k, count) * threshold**count * (1 - threshold) ** (k - count)
            for count in range(k)
        )
        return max(sum(probability <= self.miss_probability for probability in cdf), 1)

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return the size, 128-bit digest and bottom-k sketch of each text's shingle set."""
        sets = shingle_sets(*word_hashes(to_utf8_bytes(texts)), self.shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        bottom_k = np.concatenate([hashes[: self.sketch_size] for hashes in sets]).view(
            np.int64
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets]
        )
        return [
            pa.array(sizes),
            digests,
            to_list_array(bottom_k, np.minimum(sizes, self.sketch_size)),
        ]

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare ``probe`` rows against ``target`` rows and return the edges that merge their components.

        Probes in the ``anchor`` row's component are skipped, since their edges are found from the other endpoint.
        """
        sets = _ShingleSets(
            shingle_sets(*word_hashes(to_utf8_bytes(tile["text"])), self.shingle_words),
            self,
        )
        labels = tile["label"].combine_chunks()
        first_row_by_key: dict[tuple[int, int], int] = {}
        keys = zip(*(field.to_pylist() for field in labels.flatten()), strict=True)
        components = np.array(
            [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)]
        )
        anchor = np.flatnonzero(tile["anchor"].to_numpy())[:1]
        is_target = tile["target"].to_numpy()
        edges = []
        for row in np.flatnonzero(tile["probe"].to_numpy()):
            if components[row] not in components[anchor]:
                matched = set(
                    components[
                        sets.similar(
                            row,
                            np.flatnonzero(is_target & (components != components[row])),
                        )
                    ].tolist()
                )
                edges += [(components[row], other) for other in matched]
                components[np.isin(components, list(matched))] = components[row]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table(
            {"one": labels.take(endpoints[:, 0]), "other": labels.take(endpoints[:, 1])}
        )


class _ShingleSets:
    """The shingle sets of one tile, with every hash replaced by its dense rank."""

    def __init__(self, sets: list[np.ndarray], similarity: DocumentSimilarity) -> None:
        self._percent = similarity.percent
        self._k = similarity.sketch_size
        self._least_agreement = similarity.least_agreement()
        _, self._values, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._sizes = np.array([len(hashes) for hashes in sets])
        self._starts = list_offsets(self._sizes)
        self._shareable = np.add.reduceat(
            doc_freqs[self._values] > 1, self._starts, dtype=np.int64
        )
        self._retained = np.minimum(self._sizes, self._k)
        self._padding = len(doc_freqs)
        self._sketches = np.full((len(sets), self._k), self._padding)
        bottom_k = self._values[concat_ranges(self._starts, self._retained)]
        self._sketches[
            parent_indices(self._retained), concat_ranges(0, self._retained)
        ] = bottom_k

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that are near duplicates of ``row``."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._shareable[row], self._shareable[candidates]),
                row,
                candidates,
            )
        ]
        if candidates.size:
            candidates = candidates[self._estimate_passes(row, candidates)]
        if candidates.size:
            candidates = candidates[
                self._suffices(self._intersections(row, candidates), row, candidates)
            ]
        return candidates

    def _suffices(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[row] + self._sizes[candidates] - overlap
        )

    def _marked(self, values: np.ndarray) -> np.ndarray:
        mask = np.zeros(self._padding + 1, bool)
        mask[values] = True
        return mask

    def _estimate_passes(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether each candidate shares enough values with ``row`` in their bottom-k union sketch."""
        sketch = self._sketches[row, : self._retained[row]]
        candidate_sketches = self._sketches[candidates]
        is_shared = self._marked(sketch)[candidate_sketches]
        union_ranks = (
            np.arange(self._k)
            + np.searchsorted(sketch, candidate_sketches, "right")
            - is_shared.cumsum(axis=1)
        )
        union_sizes = np.minimum(
            len(sketch) + self._retained[candidates] - is_shared.sum(axis=1), self._k
        )
        return (is_shared & (union_ranks < self._k)).sum(
            axis=1
        ) * self._k >= self._least_agreement * union_sizes

    def _intersections(self, row: int, candidates: np.ndarray) -> np.ndarray:
        mask = self._marked(
            self._values[self._starts[row] : self._starts[row] + self._sizes[row]]
        )
        sizes = self._sizes[candidates]
        return np.add.reduceat(
            mask[self._values[concat_ranges(self._starts[candidates], sizes)]],
            list_offsets(sizes),
            dtype=np.int64,
        )


def _assign_candidate_groups(
    sets: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return a (``key``, ``n_shingles``, ``circle``) row for each candidate group where a document may have a match."""
    postings = sets.select("key", "n_shingles", explode("sketch").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("key.doc").alias("circle")
    )
    posting_stats = materialise_and_cleanup(posting_stats.filter("length > 1"))
    candidate_postings = BloomFilter(posting_stats.select("value")).suspects(
        postings, "value"
    )
    shared_postings = lookup_skewed(
        candidate_postings, posting_stats, "value", "length", "inner"
    )

    # The union of a small set and any match fits in one sketch, so the estimate is exact.
    size = col("n_shingles")
    percent = similarity.percent
    exact_bound = ceil(size * percent / 100)
    estimated_bound = least(exact_bound, lit(similarity.least_agreement()))
    min_overlap = when(
        100 * size <= percent * similarity.sketch_size, exact_bound
    ).otherwise(estimated_bound)
    prefix_length = greatest(F.size("rarest_first") - min_overlap + 1, lit(0)).cast(
        "int"
    )
    members = materialise_and_cleanup(
        shared_postings.groupBy("key", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "value", "circle")))[
                "circle"
            ].alias("rarest_first")
        )
        .select(
            "key",
            "n_shingles",
            explode(array_distinct(F.slice("rarest_first", 1, prefix_length))).alias(
                "circle"
            ),
        )
    )
    release(posting_stats)
    return members


def _parts(similarity: DocumentSimilarity) -> Column:
    """Return an aggregate expression for the number of buckets a group needs, given the block size limits."""
    by_shingles = least(F.sum("n_shingles") / similarity.block_shingles, F.count("*"))
    return ceil(greatest(F.count("*") / similarity.block_documents, by_shingles)).cast(
        "int"
    )


def _hash_bucket(bucket_count_column: str) -> Column:
    return pmod(F.hash("key", "circle"), col(bucket_count_column))


def _find_edges(
    assignments: DataFrame, texts: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    assignments = assignments.select(
        *_TILE_COLUMNS, "key", "label", "probe", "target", "anchor"
    )
    tiles = repartition_by_hash(
        lookup(assignments, texts, "key", "inner").drop("key"), *_TILE_COLUMNS
    ).groupBy(*_TILE_COLUMNS)
    return tiles.applyInArrow(
        lambda tile: similarity.link(tile), f"one {KEY_TYPE}, other {KEY_TYPE}"
    )


def _assign_tiles_within_blocks(members: DataFrame) -> DataFrame:
    is_first = col("key") == col("first")
    block_ids = when(is_first, indices(col("blocks"))).otherwise(
        array(_hash_bucket("blocks"))
    )
    columns = {
        "strip": lit(0),
        "label": col("key"),
        "probe": lit(True),
        "target": lit(True),
        "anchor": is_first,
    }
    return members.withColumn("block", explode(block_ids)).withColumns(columns)


def _assign_tiles_across_blocks(
    members: DataFrame, components: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Bucket members outside a candidate group's largest component into strips, and pair each strip with every block."""
    labelled = materialise_and_cleanup(
        lookup(members, components, "key").withColumn("label", coalesce("label", "key"))
    )
    largest_components = materialise_and_cleanup(
        labelled.groupBy("circle", "label")
        .count()
        .groupBy("circle")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            F.sum("count").alias("count"),
        )
    )
    flagged = lookup_skewed(labelled, largest_components, "circle", "count").withColumn(
        "anchor", expr("label = largest")
    )
    strip_counts = materialise_and_cleanup(
        flagged.filter("NOT anchor")
        .groupBy("circle", "count")
        .agg(_parts(similarity).alias("strips"))
    )
    flagged = materialise_and_cleanup(
        lookup_skewed(flagged.drop("count"), strip_counts, "circle", "count", "inner")
    )
    release(labelled, largest_components, strip_counts)
    probes = flagged.filter("NOT anchor").withColumn(
        "block", explode(indices(col("blocks")))
    )
    targets = flagged.withColumn("strip", explode(indices(col("strips"))))
    return probes.withColumns(
        {"strip": _hash_bucket("strips"), "probe": lit(True), "target": lit(False)}
    ).unionByName(
        targets.withColumns(
            {"block": _hash_bucket("blocks"), "probe": lit(False), "target": lit(True)}
        )
    )


def _cluster_sets(
    sets: DataFrame, texts: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return ``key`` and ``label`` (the smallest key in its connected component) for each non-root shingle set."""
    candidates = _assign_candidate_groups(sets, similarity)
    group_stats = materialise_and_cleanup(
        candidates.groupBy("circle")
        .agg(
            F.count("*").alias("size"),
            F.min("key").alias("first"),
            _parts(similarity).alias("blocks"),
        )
        .filter("size > 1")
    )
    members = materialise_and_cleanup(
        lookup_skewed(candidates, group_stats, "circle", "size", "inner")
    )
    member_texts = lookup_sparse(
        texts.select("key", "text"), members.select("key"), "key", "semi"
    )
    texts = materialise_and_cleanup(member_texts.dropDuplicates(["key"]))
    components = find_component_roots(
        _find_edges(_assign_tiles_within_blocks(members), texts, similarity),
        "key",
        "label",
    )
    if not (multi_block := members.filter("blocks > 1")).isEmpty():
        cross_edges = materialise_and_cleanup(
            _find_edges(
                _assign_tiles_across_blocks(multi_block, components, similarity),
                texts,
                similarity,
            )
        )
        if not cross_edges.isEmpty():
            components = find_component_roots(
                components.union(cross_edges), "key", "label"
            )
    release(candidates, group_stats, members, texts)
    return components


def _assign_components(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and ``component`` (the smallest key connected to it)."""
    texts = keyed_texts(docs)
    sketches = materialise_and_cleanup(
        map_texts(
            texts,
            similarity.sketch,
            "n_shingles bigint, digest binary, sketch array<bigint>",
        )
    )
    distinct_sets = materialise_and_cleanup(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            any_value("sketch").alias("sketch"),
        )
    )
    components = materialise_and_cleanup(
        lookup(distinct_sets, _cluster_sets(distinct_sets, texts, similarity), "key")
        .filter("copies > 1 OR label IS NOT NULL")
        .select("digest", "copies", coalesce("label", "key").alias("component"))
    )
    release(distinct_sets)
    return lookup_skewed(sketches, components, "digest", "copies").select(
        "doc_id", "key", "n_shingles", coalesce("component", "key").alias("component")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest id, and that document is kept. Texts are
    ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms one shingle;
    a null or blank text has no shingles and matches nothing. Rows that share an id are each compared by their
    own text, and duplicate rows get the same result. Null ids sort last, so ``component_id`` is null only
    if the component has no other id.
    """
    is_representative = col("component.doc") == col("key.doc")
    component_id = when(is_representative, col("doc_id")).otherwise(
        col("component.doc")
    )
    return _assign_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return exactly one unmodified row per :func:`find_near_duplicates` component, even if that row is duplicated.

    Among rows with the same id and text but different other columns, the one whose JSON sorts first is kept.
    """
    duplicate_keys = materialise_and_cleanup(
        _assign_components(docs, similarity)
        .groupBy("key", expr("key = component").alias("kept"))
        .count()
        .filter("NOT kept OR count > 1")
    )
    rows = keyed_rows(docs)
    unique_rows = lookup_sparse(rows, duplicate_keys.select("key"), "key", "anti")
    tied_rows = lookup_sparse(
        rows, duplicate_keys.filter("kept").select("key"), "key", "semi"
    )
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")
