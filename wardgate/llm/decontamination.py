"""Benchmark contamination detection in training documents using winnowing.

The minimum of every ``width`` consecutive k-gram hashes is selected as a fingerprint (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Two texts that share ``width + k - 1`` consecutive words therefore share a
fingerprint within them. Documents and benchmark items are joined on fingerprint, and each match is extended
word by word in both directions, so hash collisions cannot affect the result. No Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardgate.llm.corpus import (
    indices,
    keyed_rows,
    keyed_texts,
    let,
    lower_ascii,
    extract_matches,
    materialise_and_cleanup,
    valid_utf8_text,
)
from wardgate.operators.lookup import lookup, lookup_sparse
from wardgate.operators.screen import BloomFilter
from wardgate.sources.scratch import release

# Words are delimited by non-alphanumeric ASCII. Java matches an explicit character list faster than ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Salt the fingerprint join key to avoid skew when many documents quote the same benchmark item.
_NUM_SALTS = 32


def _words(text: Column) -> Column:
    return extract_matches(lower_ascii(text), WORD_PATTERN).alias("words")


def _window_minima(texts: DataFrame, guarantee_thresholds: Sequence[int]) -> DataFrame:
    """Compute a ``fingerprint`` per guarantee threshold (match length always detected) and ``start`` in ``words``."""

    def hash_kgrams(hashes: Column, threshold: int) -> Column:
        k = threshold // 2 + 1
        starts = indices(size(hashes) - k + 1)
        return struct(
            lit(threshold).alias("guarantee"),
            lit(threshold - k + 1).alias("width"),
            transform(
                starts,
                lambda start: xxhash64(
                    *(hashes[start + offset] for offset in range(k))
                ),
            ).alias("grams"),
        )

    word_hashes = transform("words", lambda word: xxhash64(word))
    return (
        texts.select(
            "*",
            inline(
                let(
                    word_hashes,
                    lambda hashes: array(
                        [hash_kgrams(hashes, t) for t in guarantee_thresholds]
                    ),
                )
            ),
        )
        .withColumn("start", explode(indices(size("grams") - col("width") + 1)))
        .withColumn(
            "fingerprint", array_min(F.slice("grams", col("start") + 1, "width"))
        )
    )


def _select_fingerprints(minima: DataFrame, window: int) -> DataFrame:
    """Select each leftmost minimum once, with its ``position`` and context words (``before`` and ``onward``)."""

    def leftmost_min_position(start: Column) -> Column:
        window_hashes = F.slice("grams", start + 1, "width")
        return (
            start
            + array_position(window_hashes, array_min(window_hashes)).cast("int")
            - 1
        )

    start = col("start")
    position = col("position")
    is_new = when(
        start > 0, leftmost_min_position(start) != leftmost_min_position(start - 1)
    ).otherwise(True)
    lookback = least(position, lit(window))
    return (
        minima.withColumn(
            "position", explode(when(is_new, array(leftmost_min_position(start))))
        )
        .withColumn("before", F.slice("words", position - lookback + 1, lookback))
        .withColumn("onward", F.slice("words", position + 1, window))
        .drop("words", "grams", "width", "start")
    )


def _common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _item_fingerprints(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return item fingerprints and the guarantee thresholds used: ``window``, or powers of two for shorter items."""
    min_match_length = col("needed")
    item_threshold = when(min_match_length == window, window).otherwise(
        F.pow(2, length(F.bin(min_match_length)) - 1).cast("int")
    )
    items = (
        benchmark.select(col("item_id").cast("string"), _words(valid_utf8_text()))
        .withColumn("needed", least(size("words"), lit(window)))
        .filter(min_match_length > 0)
        .withColumn("suited", item_threshold)
    )
    guarantee_thresholds = items.agg(collect_set("suited")).first()[0] or [window]
    fingerprints = (
        _select_fingerprints(_window_minima(items, guarantee_thresholds), window)
        .filter(col("guarantee") == col("suited"))
        .selectExpr(
            "item_id",
            "needed",
            "fingerprint",
            "before AS item_before",
            "onward AS item_onward",
        )
    )
    return materialise_and_cleanup(fingerprints.distinct()), guarantee_thresholds


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``key``, ``n_words``, ``hit_words`` and ``item_ids`` for each document containing a benchmark window."""
    item_fingerprints, guarantee_thresholds = _item_fingerprints(benchmark, window)
    tokenised = (
        keyed_texts(docs)
        .select("key", _words(col("text")))
        .withColumn("n_words", size("words").cast("long"))
    )
    candidates = BloomFilter(item_fingerprints.select("fingerprint")).suspects(
        _window_minima(tokenised, guarantee_thresholds), "fingerprint"
    )
    matches = lookup(
        _select_fingerprints(candidates, window).withColumn(
            "salt", pmod(F.hash("key", "position"), lit(_NUM_SALTS))
        ),
        item_fingerprints.withColumn("salt", explode(indices(lit(_NUM_SALTS)))),
        ["fingerprint", "salt"],
        "inner",
    )
    match_start = col("position") - _common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    match_end = col("position") + _common_prefix_length("onward", "item_onward") - 1
    overlaps = materialise_and_cleanup(
        matches.withColumns({"first": match_start, "last": match_end})
        .filter(col("last") - col("first") + 1 >= col("needed"))
        .groupBy("key", "n_words")
        .agg(
            sort_array(
                array_distinct(flatten(collect_set(sequence("first", "last"))))
            ).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    release(item_fingerprints)
    return overlaps


def _is_contaminated(threshold_percent: float) -> Column:
    n_hit = size("hit_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. Returns one row per input row: ``doc_id``, ``n_words``, ``hit_words``
    (positions of all words in a matched window), ``item_ids`` (matched items, sorted as strings) and
    ``contaminated`` (whether at least ``threshold_percent`` of the words matched).

    Null and empty texts on either side have no words and never match; an empty benchmark flags nothing.
    Duplicate item ids are listed once. Items with a null id contribute to ``hit_words`` but are not listed.
    Duplicate rows get identical results; different texts with null or shared ids are evaluated independently.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, window).drop("n_words")
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    word_counts = keyed_texts(docs).select("doc_id", "key", n_words)
    return (
        lookup(word_counts, overlaps, "key")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        .select(
            "doc_id",
            "n_words",
            "hit_words",
            "item_ids",
            _is_contaminated(threshold_percent).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated and return the rest unchanged."""
    contaminated_keys = (
        find_benchmark_overlaps(docs, benchmark, window)
        .filter(_is_contaminated(threshold_percent))
        .select("key")
    )
    return lookup_sparse(keyed_rows(docs), contaminated_keys, "key", "anti").select(
        "row.*"
    )
