"""Score texts with a hidden Markov language model trained on the corpus itself.

A hidden state emits a word class (a hash of the word's suffix), and the class emits the word in proportion
to its smoothed count. The model therefore covers the full vocabulary, which stays in a DataFrame, while the
parameters trained by Baum-Welch and sent to every task have a fixed size.

The corpus is tokenised once into blocks of documents, each dictionary-encoded separately. Every iteration
scans the blocks once. A block looks up each distinct word only once, so frequent words do not skew the join.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    posexplode,
)

from wardgate.llm.batches import (
    iter_chunks,
    to_list_array,
    aggregate_vector,
    to_utf8_bytes,
)
from wardgate.llm.corpus import materialise_and_cleanup, valid_utf8_text
from wardgate.llm.hashing import parent_indices, word_hashes
from wardgate.llm.markov import HiddenMarkovModel
from wardgate.sources.scratch import release

SMOOTHING = 0.5

_BLOCK_BYTES = 2**23
_SUFFIX_LENGTH = 3
# End-of-text token. It cannot collide with a real word because words are lowercased.
_END_TOKEN = "E"
_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, tokens binary,"
    " classes array<int>, words array<string>, counts array<bigint>"
)


def _encode_block(
    block_id: int, batch: pa.RecordBatch, n_classes: int
) -> pa.RecordBatch:
    """Encode a batch of documents as one row of token ids, plus each id's word, class and training count."""
    texts = pc.binary_join_element_wise(
        pc.ascii_lower(batch["text"]).cast(pa.string()), _END_TOKEN, " "
    )
    tokenised = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(texts))
    lengths = tokenised.value_lengths().to_numpy().astype(np.int64)
    encoded = tokenised.flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    words = encoded.dictionary
    train_mask = np.repeat(batch["trains"].to_numpy(zero_copy_only=False), lengths)
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    suffix_hashes = word_hashes(to_utf8_bytes(suffixes.dictionary))[0][
        suffixes.indices.to_numpy()
    ]
    is_end = pc.equal(words, _END_TOKEN).to_numpy(zero_copy_only=False)

    def to_single_row(values: np.ndarray | pa.Array) -> pa.Array:
        return to_list_array(values, [len(values)])

    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_single_row(batch["doc_id"]),
            "trains": to_single_row(batch["trains"]),
            "lengths": to_single_row(lengths),
            "tokens": [tokens.astype("<i4").tobytes()],
            "classes": to_single_row(
                np.where(is_end, 0, 1 + suffix_hashes % (n_classes - 1)).astype(
                    np.int32
                )
            ),
            "words": to_single_row(words),
            "counts": to_single_row(
                np.bincount(tokens[train_mask], minlength=len(words))
            ),
        }
    )


def _encode_documents(docs: DataFrame, trains: Column, n_classes: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            iter_chunks(batches, _BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            yield _encode_block(block_id, batch, n_classes)

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(trains, lit(False)).alias("trains"),
        valid_utf8_text(),
    )
    # The HMM is vectorised across a block's texts, which is most efficient when their lengths are similar.
    return materialise_and_cleanup(
        texts.sortWithinPartitions(octet_length("text")).mapInArrow(
            encode_partition, _BLOCK_SCHEMA
        )
    )


def _unpack_blocks(
    blocks: pa.RecordBatch, *list_columns: str
) -> Iterator[list[np.ndarray]]:
    """Yield each block's token ids and the requested list columns as NumPy arrays."""
    for row in range(len(blocks)):
        tokens = np.frombuffer(blocks["tokens"][row].as_py(), "<i4")
        yield [
            tokens,
            *(
                blocks[name][row].values.to_numpy(zero_copy_only=False)
                for name in list_columns
            ),
        ]


def _baum_welch_step(
    model: HiddenMarkovModel, blocks: DataFrame, smoothing: np.ndarray
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration over all training documents."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for tokens, word_classes, trains, lengths in _unpack_blocks(
            batch, "classes", "trains", "lengths"
        ):
            if trains.any():
                model.add_expected_counts(
                    counts,
                    word_classes[tokens[np.repeat(trains, lengths)]],
                    lengths[trains],
                )

    counts = aggregate_vector(
        blocks.select("tokens", "classes", "trains", "lengths"),
        model.size,
        accumulate_counts,
    )
    return model.reestimated(counts, smoothing)


def _corpus_counts(
    blocks: DataFrame, n_classes: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return training counts for each block's in-vocabulary words, plus token and distinct word counts per class."""
    block_words = blocks.select(
        "block", posexplode(arrays_zip("words", "classes", "counts"))
    ).selectExpr(
        "block",
        "pos",
        "col.words AS word",
        "col.classes AS class",
        "col.counts AS count",
    )
    vocabulary = materialise_and_cleanup(
        block_words.filter("count > 0")
        .groupBy("word", "class")
        .agg(F.sum("count").alias("total"))
    )
    class_tokens = np.zeros(n_classes)
    class_words = np.zeros(n_classes)
    for class_id, n_tokens, n_words in (
        vocabulary.groupBy("class").agg(F.sum("total"), count("*")).collect()
    ):
        class_tokens[class_id], class_words[class_id] = n_tokens, n_words
    word_counts = materialise_and_cleanup(
        block_words.join(vocabulary.drop("class"), "word")
        .groupBy("block")
        .agg(collect_list("pos").alias("known"), collect_list("total").alias("totals"))
    )
    release(vocabulary)
    return word_counts, class_tokens, class_words


def score_texts(
    docs: DataFrame,
    trains: Column,
    states: int = 8,
    iterations: int = 5,
    n_classes: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. All
    out-of-vocabulary (OOV) words share one extra vocabulary entry. Returns one row per input row: ``doc_id``,
    ``trained_on``, ``n_tokens``, ``n_known``, ``train_tokens``, and the text's log10 probability under a
    smoothed unigram model (``base_score``) and the HMM (``score``). With one state the scores are equal.

    A null or empty text has only the end-of-text token, and long texts are not split. Duplicate rows each
    count towards training; ids and other columns do not affect the scores. With no training rows, every
    token is OOV with probability 1, so both scores are 0.
    """
    blocks = _encode_documents(docs, trains, n_classes)
    word_counts, class_tokens, class_words = _corpus_counts(blocks, n_classes)
    class_weights = class_tokens + SMOOTHING * class_words
    train_tokens = int(class_tokens.sum())
    total_weight = class_weights.sum() + SMOOTHING

    model = HiddenMarkovModel.initial(
        class_weights if train_tokens else np.ones(n_classes), states, seed
    )
    for _ in range(iterations if train_tokens else 0):
        model = _baum_welch_step(model, blocks, SMOOTHING * class_words)
    # Add an OOV symbol that every state emits with the same probability as the unigram model.
    oov_prob = SMOOTHING / total_weight
    model = replace(
        model,
        emissions=np.vstack(
            [model.emissions * (1 - oov_prob), np.full(states, oov_prob)]
        ),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(
                _unpack_blocks(batch, "classes", "lengths", "known", "totals")
            ):
                tokens, word_classes, lengths, known_ids, totals = block
                weights = np.full(len(word_classes), SMOOTHING)
                symbols = np.full(len(word_classes), n_classes, np.int32)
                weights[known_ids], symbols[known_ids] = (
                    totals + SMOOTHING,
                    word_classes[known_ids],
                )
                within_class_scores = np.log10(
                    weights / np.append(class_weights, SMOOTHING)[symbols]
                )
                class_scores = model.log10_likelihoods(symbols[tokens], lengths)
                doc_indices = parent_indices(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_ids"][row].values,
                        "trained_on": batch["trains"][row].values,
                        "n_tokens": lengths,
                        "n_known": np.bincount(
                            doc_indices, (symbols < n_classes)[tokens]
                        ).astype(np.int64),
                        "train_tokens": np.full(len(lengths), train_tokens),
                        "base_score": np.bincount(
                            doc_indices,
                            (np.log10(weights) - math.log10(total_weight))[tokens],
                        ),
                        "score": class_scores
                        + np.bincount(doc_indices, within_class_scores[tokens]),
                    }
                )

    joined = blocks.drop("words", "counts").join(word_counts, "block", "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("known", "totals")}
    ).mapInArrow(
        score_partition,
        "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double",
    )
