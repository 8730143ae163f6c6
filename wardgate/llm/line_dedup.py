"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join.

Each line's tokens are sorted by ascending frequency. Similar lines must then share a token in their
prefixes, so only prefix tokens are added to the inverted index. Within a posting list, pairs are pruned by
length and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) and by 128-bit signatures (Sandes et al., "Bitmap Filter", 2017). The remaining candidates are
verified against the full token sets.

One earlier match is enough to remove a line. The first pass therefore verifies a single candidate per
line, which resolves even very large near-duplicate groups in linear time. Only unresolved lines are checked
against all their candidates in a second pass. Long posting lists are split into blocks of targets and
strips of probes (the unresolved lines), so a task only holds one block and one strip at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    when,
)

from wardgate.llm.batches import (
    iter_chunks,
    to_list_array,
    split_by_weight,
    aggregate_vector,
    to_utf8_bytes,
)
from wardgate.llm.corpus import (
    KEY_TYPE,
    WORD_PATTERN,
    document_key,
    indices,
    keyed_rows,
    let,
    lower_ascii,
    extract_matches,
    materialise_and_cleanup,
)
from wardgate.llm.hashing import (
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    sorted_unique,
    word_hashes,
)
from wardgate.operators.frames import repartition_by_hash
from wardgate.operators.lookup import lookup, lookup_sparse
from wardgate.session import shuffle_partitions
from wardgate.sources.scratch import release

# Lines are identified and ordered by document key and line number.
_LINE_KEY_COLUMNS = ("doc", "variant", "number")
_EARLIER_KEY_COLUMNS = tuple(f"earlier_{name}" for name in _LINE_KEY_COLUMNS)
_FIELDS = {
    "doc": "i8",
    "variant": "i8",
    "number": "i4",
    "size": "i4",
    "low_bits": "i8",
    "high_bits": "i8",
}
_ROLE_FIELDS = {"probe": "?", "target": "?", "cut": "?"}
_POSTING_DTYPE = np.dtype(
    list((_FIELDS | {"list": "i4", "position": "i4"} | _ROLE_FIELDS).items()),
    align=True,
)

# A packed key sorts all tokens in a batch at once: 16 bits for the line index, 8 for token frequency, 40 for the hash.
_LINE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**19
_POSTINGS_PER_BUCKET = 400_000


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity settings: lines match if the Jaccard similarity of their token sets is at least ``percent``.

    The other settings only affect performance. Tokens are hashed into ``slots`` counters (a power of two). A
    posting list is split into blocks if it exceeds ``block_postings`` and is much longer than average.
    """

    percent: int = 80
    slots: int = 2**21
    block_postings: int = 2048

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Return the number of extra prefix tokens to index and match, since long lines saturate their signatures."""
        return size * self.percent // 5000

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of ``size`` tokens."""
        return -(-size * self.percent // 100)

    def greatest_size(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given that the token at ``position`` is among the first shared."""
        max_overlap = np.minimum(size - position + self.spare(size), size)
        return max_overlap * (100 + self.percent) // self.percent - size


def _hash_to_slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _compute_line_features(
    lines: list[bytes], frequency: np.ndarray, similarity: LineSimilarity
) -> tuple[np.ndarray, dict]:
    """Return the indices of non-blank lines and their features: digest, token set size, signature and prefix."""
    hashes, counts = word_hashes(lines)
    sort_keys = (
        frequency[_hash_to_slot(hashes, similarity.slots)].astype(np.uint64) << 40
        | hashes >> 24
    )
    tokens = sorted_unique(parent_indices(counts).astype(np.uint64) << 48 | sort_keys)
    starts = np.flatnonzero(run_starts(tokens >> 48))
    sizes = np.diff(starts, append=len(tokens))
    bit_mask = np.uint64(1) << (tokens & 63)
    is_high_half = (tokens & 64) > 0
    prefix_lengths = np.minimum(
        sizes - similarity.least_size(sizes) + 1 + similarity.spare(sizes), sizes
    )
    non_blank_idx = np.flatnonzero(counts)
    return non_blank_idx, {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(lines[i]) for i in non_blank_idx.tolist()],
            pa.binary(),
        ),
        "size": sizes.astype(np.int32),
        "low_bits": np.bitwise_xor.reduceat(bit_mask * ~is_high_half, starts).view(
            np.int64
        ),
        "high_bits": np.bitwise_xor.reduceat(bit_mask * is_high_half, starts).view(
            np.int64
        ),
        "prefix": to_list_array(
            (tokens[concat_ranges(starts, prefix_lengths)] & (2**40 - 1)).view(
                np.int64
            ),
            prefix_lengths,
        ),
    }


def _first_occurrences(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the first occurrence of each distinct non-blank line, with its features for the similarity join."""

    def count_tokens(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            np.add.at(
                counts,
                _hash_to_slot(
                    word_hashes(to_utf8_bytes(chunk["text"]))[0], similarity.slots
                ),
                1.0,
            )

    counts = aggregate_vector(texts.select("text"), similarity.slots, count_tokens)
    frequency = texts.sparkSession.sparkContext.broadcast(
        (5 * np.log2(counts + 1)).astype(np.uint8)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            contents = to_utf8_bytes(chunk["text"])
            lines = b"\n".join(contents).split(b"\n")
            line_counts = np.array([content.count(b"\n") + 1 for content in contents])
            line_keys = chunk.select(["doc", "variant"]).take(
                parent_indices(line_counts)
            )
            line_keys = line_keys.append_column(
                "number", pa.array(concat_ranges(0, line_counts), pa.int32())
            )
            for start in range(0, len(lines), _LINE_BATCH_SIZE):
                non_blank_idx, features = _compute_line_features(
                    lines[start : start + _LINE_BATCH_SIZE], frequency.value, similarity
                )
                yield pa.record_batch(
                    {
                        name: line_keys[name].take(start + non_blank_idx)
                        for name in _LINE_KEY_COLUMNS
                    }
                    | features
                )

    line_features = texts.select("key.*", "text").mapInArrow(
        extract_features,
        "doc bigint, variant bigint, number int, digest binary, size int, low_bits bigint, high_bits bigint,"
        " prefix array<bigint>",
    )
    return materialise_and_cleanup(
        line_features.groupBy("digest")
        .agg(F.min(struct(*_FIELDS, "prefix")).alias("first"))
        .select("first.*")
    )


def _unpack_prefixes(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        lines["prefix"].flatten().to_numpy(),
        lines["prefix"].value_lengths().to_numpy(),
    )


def _count_postings(lines: DataFrame, n_slots: int) -> np.ndarray:
    """Count the lines' prefix token postings per hash slot."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(counts, _hash_to_slot(_unpack_prefixes(batch)[0], n_slots), 1.0)

    return aggregate_vector(lines.select("prefix"), n_slots, update_counts)


def _build_postings(
    lines: pa.RecordBatch, tiling: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' postings and their bucket ids, both sorted by bucket.

    ``tiling`` holds the block and strip counts for each slot's posting lists. A target is assigned to one
    block and replicated across strips; any other line is assigned to one strip and replicated across blocks.
    """
    tokens, prefix_lengths = _unpack_prefixes(lines)
    columns = {
        name: lines[name].to_numpy(zero_copy_only=False)
        for name in (*_FIELDS, "probe", "target")
    }
    line_idx = parent_indices(prefix_lengths)
    n_blocks, n_strips = tiling[_hash_to_slot(tokens, len(tiling))].astype(np.int64).T
    n_replicas = np.where(
        columns["target"][line_idx], n_strips, n_blocks * (n_strips > 0)
    )
    token_idx = parent_indices(n_replicas)
    replica_idx = concat_ranges(0, n_replicas)
    line_idx = line_idx[token_idx]
    n_blocks = n_blocks[token_idx]
    n_strips = n_strips[token_idx]
    salt = ((columns["variant"] >> 1) + columns["number"])[line_idx]
    tile_ids = np.where(
        columns["target"][line_idx],
        salt % n_blocks + n_blocks * replica_idx,
        replica_idx + n_blocks * (salt % n_strips),
    )
    list_hashes = mix64(
        mix64(tokens[token_idx].view(np.uint64)) + tile_ids.view(np.uint64)
    )
    bucket_ids = ((list_hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)

    order = np.argsort(bucket_ids)
    line_records = np.zeros(len(lines), _POSTING_DTYPE)
    for name, values in columns.items():
        line_records[name] = values
    postings = line_records.take(line_idx[order])
    postings["list"] = list_hashes[order] & (2**31 - 1)
    postings["position"] = concat_ranges(0, prefix_lengths)[token_idx[order]]
    postings["cut"] = n_blocks[order] > 1
    return postings, bucket_ids[order]


def _generate_candidates(
    postings: np.ndarray, similarity: LineSimilarity, exhaustive: bool
) -> Iterator[pa.RecordBatch]:
    """Pair each probe with earlier targets in its posting list that pass all filters (at most one unless ``exhaustive``)."""
    size = postings["size"].astype(np.int64)
    list_base = postings["list"].astype(np.int64) << 32
    order = np.argsort(list_base + size)
    size, list_base = size[order], list_base[order]
    doc, variant, line_number, low_bits, high_bits, position, is_probe, is_target = (
        postings[name][order]
        for name in (
            *_LINE_KEY_COLUMNS,
            "low_bits",
            "high_bits",
            "position",
            "probe",
            "target",
        )
    )
    max_size = similarity.greatest_size(size, position)
    cursor = np.searchsorted(list_base + size, list_base + similarity.least_size(size))
    end = np.searchsorted(list_base + size, list_base + max_size, "right")

    active = np.flatnonzero(is_probe & (cursor < end))
    while active.size:
        n_pairs = np.minimum(
            end[active] - cursor[active], max(_PAIR_BATCH_SIZE // active.size, 1)
        )
        probe_idx, target_idx = np.repeat(active, n_pairs), concat_ranges(
            cursor[active], n_pairs
        )
        cursor[active] += n_pairs
        # The Hamming distance between signatures is a lower bound on the size of the sets' symmetric difference.
        distance = sum(
            np.bitwise_count((bits[probe_idx] ^ bits[target_idx]).view(np.uint64))
            for bits in (low_bits, high_bits)
        )
        within_bound = distance <= (size[probe_idx] + size[target_idx]) * (
            100 - similarity.percent
        ) // (100 + similarity.percent)
        probe_idx, target_idx, distance = (
            probe_idx[within_bound],
            target_idx[within_bound],
            distance[within_bound],
        )
        is_earlier = line_number[target_idx] < line_number[probe_idx]
        for column in (variant, doc):
            is_earlier = np.where(
                column[target_idx] == column[probe_idx],
                is_earlier,
                column[target_idx] < column[probe_idx],
            )
        selected = np.flatnonzero(
            is_earlier
            & is_target[target_idx]
            & (size[probe_idx] <= max_size[target_idx])
        )
        if not exhaustive:
            selected = selected[np.lexsort((distance[selected], probe_idx[selected]))]
            selected = selected[run_starts(probe_idx[selected])]
            end[probe_idx[selected]] = 0
        probe_idx, target_idx = probe_idx[selected], target_idx[selected]
        yield pa.record_batch(
            [
                *(
                    column[rows]
                    for rows in (probe_idx, target_idx)
                    for column in (doc, variant, line_number)
                ),
                distance[selected].astype(np.int64),
                similarity.spare(np.minimum(size[probe_idx], size[target_idx])) + 1,
            ],
            [*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS, "differing", "needed"],
        )
        active = active[cursor[active] < end[active]]


def _find_candidate_pairs(
    lines: DataFrame,
    similarity: LineSimilarity,
    target_counts: np.ndarray,
    probe_counts: np.ndarray | None,
) -> DataFrame:
    """Partition posting lists into buckets using per-slot posting counts, and find candidate pairs in each bucket.

    If ``probe_counts`` is given, return all candidates for each probe. Otherwise every line is both probe and
    target, and gets only the first candidate from each posting list. In that mode, lines in a split list also
    get a row with a null candidate, because they have not been compared against the other blocks.
    """
    spark = lines.sparkSession
    exhaustive = probe_counts is not None
    block_size = max(similarity.block_postings, 8 * target_counts.mean())
    n_blocks = np.ceil(target_counts / block_size)
    n_strips = (
        np.ceil(probe_counts / block_size)
        if exhaustive
        else np.ones(len(target_counts))
    )
    tiling = spark.sparkContext.broadcast(
        np.column_stack([n_blocks, n_strips]).astype(np.int32)
    )
    n_postings = target_counts @ n_strips + (
        probe_counts @ n_blocks if exhaustive else 0
    )
    n_buckets = max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET), 4 * shuffle_partitions(spark)
    )

    def serialise_postings(line_batch: pa.RecordBatch) -> pa.RecordBatch:
        postings, bucket_ids = _build_postings(line_batch, tiling.value, n_buckets)
        starts = np.flatnonzero(run_starts(bucket_ids))
        serialised = [part.tobytes() for part in np.split(postings, starts)[1:]]
        return pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "postings": pa.array(serialised, pa.binary()),
            }
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                serialise_postings,
                split_by_weight(
                    batch, batch["prefix"].value_lengths(), _POSTINGS_PER_BUCKET
                ),
            )

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.frombuffer(
            b"".join(
                part for batch in batches for part in batch["postings"].to_pylist()
            ),
            _POSTING_DTYPE,
        )
        yield from _generate_candidates(postings, similarity, exhaustive)
        if not exhaustive:
            split_list_keys = [
                pa.array(postings[name][postings["cut"]]) for name in _LINE_KEY_COLUMNS
            ]
            null_columns = [
                pa.nulls(len(split_list_keys[0]), dtype)
                for dtype in (
                    *(column.type for column in split_list_keys),
                    pa.int64(),
                    pa.int64(),
                )
            ]
            yield pa.record_batch(
                split_list_keys + null_columns,
                [*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS, "differing", "needed"],
            )

    bucketed_postings = repartition_by_hash(
        lines.mapInArrow(assign_buckets, "bucket bigint, postings binary"), "bucket"
    )
    return bucketed_postings.groupBy("bucket").applyInArrow(
        search_bucket,
        "doc bigint, variant bigint, number int, earlier_doc bigint, earlier_variant bigint, earlier_number int,"
        " differing bigint, needed bigint",
    )


def _document_key_column() -> Column:
    return struct("doc", "variant").cast(KEY_TYPE).alias("key")


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity to an earlier candidate meets the threshold."""
    pairs = pairs.filter(isnotnull("earlier_doc"))
    required_lines = pairs.select(*_LINE_KEY_COLUMNS).union(
        pairs.select(*_EARLIER_KEY_COLUMNS)
    )
    required_lines = materialise_and_cleanup(
        required_lines.groupBy(_document_key_column()).agg(
            collect_set("number").alias("numbers")
        )
    )

    def build_token_sets(lines: Column) -> Column:
        def tokenise_line(line_number: Column) -> Column:
            return array_distinct(
                extract_matches(lower_ascii(lines[line_number]), WORD_PATTERN)
            ).alias("tokens")

        return transform(
            "numbers",
            lambda line_number: struct(
                line_number.alias("number"), tokenise_line(line_number)
            ),
        )

    token_sets = materialise_and_cleanup(
        lookup_sparse(texts, required_lines, "key", "inner")
        .select("key.*", inline(let(split("text", "\n"), build_token_sets)))
        .dropDuplicates(list(_LINE_KEY_COLUMNS))
    )
    pairs_with_tokens = lookup(
        lookup(
            pairs,
            token_sets.toDF(*_EARLIER_KEY_COLUMNS, "earlier_tokens"),
            _EARLIER_KEY_COLUMNS,
            "inner",
        ),
        token_sets,
        _LINE_KEY_COLUMNS,
        "inner",
    )
    overlap = F.size(array_intersect("tokens", "earlier_tokens")).cast("long")
    total_size = (F.size("tokens") + F.size("earlier_tokens")).cast("long")
    duplicates = materialise_and_cleanup(
        pairs_with_tokens.filter(
            overlap * (100 + similarity.percent) >= total_size * similarity.percent
        ).select(*_LINE_KEY_COLUMNS)
    )
    release(required_lines, token_sets)
    return duplicates


def _find_retained_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``numbers`` of non-blank lines with no earlier match, grouped by document ``key``."""
    lines = _first_occurrences(texts, similarity)
    posting_counts = _count_postings(lines, similarity.slots)

    def with_roles(df: DataFrame, probe: bool, target: bool) -> DataFrame:
        return df.withColumns({"probe": lit(probe), "target": lit(target)})

    closest = F.min(
        when(isnotnull("differing"), struct("differing", *_EARLIER_KEY_COLUMNS))
    )
    candidates = _find_candidate_pairs(
        with_roles(lines, probe=True, target=True), similarity, posting_counts, None
    )
    best_candidates = materialise_and_cleanup(
        candidates.groupBy(*_LINE_KEY_COLUMNS)
        .agg(closest.alias("closest"))
        .select(*_LINE_KEY_COLUMNS, "closest.*")
    )
    duplicates = _verify_candidates(best_candidates, texts, similarity)

    unresolved = materialise_and_cleanup(
        lookup(
            best_candidates.select(*_LINE_KEY_COLUMNS),
            duplicates,
            _LINE_KEY_COLUMNS,
            "anti",
        )
    )
    if not unresolved.isEmpty():
        probes = materialise_and_cleanup(
            lookup_sparse(lines, unresolved, _LINE_KEY_COLUMNS, "semi")
        )
        probes_and_targets = with_roles(probes, probe=True, target=False).unionByName(
            with_roles(lines, probe=False, target=True)
        )
        candidates = _find_candidate_pairs(
            probes_and_targets,
            similarity,
            posting_counts,
            _count_postings(probes, similarity.slots),
        )
        pairs = materialise_and_cleanup(
            candidates.groupBy(*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS, "needed")
            .count()
            .filter("count >= needed")
        )
        duplicates = duplicates.union(_verify_candidates(pairs, texts, similarity))
        release(probes, pairs)

    retained_lines = lookup_sparse(
        lines.select(*_LINE_KEY_COLUMNS), duplicates, _LINE_KEY_COLUMNS, "anti"
    )
    retained_lines = materialise_and_cleanup(
        retained_lines.groupBy(_document_key_column()).agg(
            collect_list("number").alias("numbers")
        )
    )
    release(lines, best_candidates, unresolved)
    return retained_lines


def _rewrite_documents(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_lines`` (non-blank input lines) and ``removed_lines``."""
    texts = docs.select(document_key(), coalesce("text", lit("")).alias("text"))
    retained_idx = coalesce("numbers", array())

    def rewrite_text(lines: Column) -> Column:
        all_idx = indices(F.size(lines))

        def remove_lines(removed_idx: Column) -> Column:
            remaining_lines = transform(
                array_except(all_idx, removed_idx), lambda i: lines[i]
            )
            return struct(
                when(F.size(removed_idx) > 0, concat_ws("\n", remaining_lines))
                .otherwise(col("row.text"))
                .alias("text"),
                (F.size(retained_idx) + F.size(removed_idx))
                .cast("long")
                .alias("n_lines"),
                removed_idx.alias("removed_lines"),
            )

        return let(
            F.filter(
                array_except(all_idx, retained_idx),
                lambda i: lines[i].rlike(WORD_PATTERN),
            ),
            remove_lines,
        )

    result = let(split(coalesce("row.text", lit("")), "\n"), rewrite_text)
    return lookup(
        keyed_rows(docs), _find_retained_lines(texts, similarity), "key"
    ).select("row", inline(array(result)))


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines, returning ``doc_id``, ``text``, ``n_lines`` and ``removed_lines`` per input row.

    Lines are split on line feeds and numbered from 0. Tokens are split on ASCII whitespace, with ASCII
    letters lowercased. A line is removed if it matches any preceding line in the same or an earlier document,
    even if that line was itself removed. Blank lines are preserved and not counted, so null and blank texts
    are returned unchanged. Null ids sort last, and rows with the same id are ordered by text hash. Duplicate
    rows are treated as one document: they get identical results and are not deduplicated against each other.
    """
    deduplicated = _rewrite_documents(docs.select("doc_id", "text"), similarity)
    return deduplicated.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Replace ``text`` with the result of :func:`deduplicate_lines`, dropping rows whose lines were all removed."""
    n_removed = F.size("removed_lines")
    retained_docs = _rewrite_documents(docs, similarity).filter(
        (n_removed == 0) | (n_removed < col("n_lines"))
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
