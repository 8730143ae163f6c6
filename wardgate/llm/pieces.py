"""SentencePiece encoding and decoding with the unigram model (Kudo, "Subword Regularization", 2018).

Each text is segmented into the pieces with the highest total log score, using Viterbi search over all matches
in a double-array trie. Characters without a piece use byte fallback. Pieces represent a space as the marker
U+2581, and one marker is prepended to every text. No other normalisation is applied, so encoding is lossless
when byte fallback is available. Neither encoding nor decoding triggers a shuffle.
"""

import math
import os
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardgate.llm.batches import to_list_array, map_texts, to_utf8_bytes
from wardgate.llm.corpus import valid_utf8_text
from wardgate.llm.hashing import parent_indices, concat_ranges, run_starts
from wardgate.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Same as SentencePiece: an unknown character's penalty relative to the lowest piece score, and its decoded text.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN, _NOTHING = -1, -2
# Zipf-Mandelbrot rank offset: the first few hundred pieces have roughly equal frequency.
_ZIPF_SHIFT = 256


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets


class Vocabulary:
    """A SentencePiece vocabulary that encodes and decodes Arrow arrays.

    ``pieces`` maps piece ids to (text, log score) pairs, and ``byte_ids`` maps byte values to piece ids.
    Byte fallback requires all 256 byte pieces; otherwise a character that no piece covers becomes ``unknown_id``.
    The remaining ids below ``size`` are control symbols, which are never emitted and decode to an empty string.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Mapping[int, int],
        unknown_id: int,
        size: int,
    ) -> None:
        piece_bytes = {
            piece_id: text.replace(SPACE_MARKER, " ").encode()
            for piece_id, (text, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {text: piece_id for piece_id, text in piece_bytes.items()}
        )
        # The unknown character score is stored last so that _UNKNOWN (-1) indexes it.
        self._scores = np.full(
            size + 1,
            min((score for _, score in pieces.values()), default=0) - _UNKNOWN_PENALTY,
        )
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        self._adjacent = np.zeros(2**16, bool)
        self._adjacent[
            [
                left << 8 | right
                for text in piece_bytes.values()
                for left, right in pairwise(text)
            ]
        ] = True
        self._adjacent.reshape(256, 256)[:, 0x80:0xC0] = True
        if len(byte_ids) == 256:
            self._fallback = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        else:
            self._fallback = np.where(
                np.arange(256) >> 6 == 2, _NOTHING, unknown_id
            ).astype(np.int32)
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()
        } | {unknown_id: _UNKNOWN_TEXT.encode()}
        self._spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(size)],
            pa.large_binary(),
        )
        self._unknown_id = unknown_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        If the byte pair spanning two characters occurs in no piece, every segmentation has a boundary there.
        Texts are split at these boundaries, mostly into words, and each distinct segment is encoded once.
        """
        prefixed = [b" " + text if text else b"" for text in to_utf8_bytes(texts)]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _binary_array(data, boundaries).dictionary_encode()
        ids = self._best_paths(*_data_and_offsets(segments.dictionary)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run Viterbi search, vectorised across segments. Ties go to the path with the longer final piece."""
        segment_ids = parent_indices(np.diff(offsets))
        char_starts = np.flatnonzero(data >> 6 != 2)
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        start, end, piece_ids = self._trie.find_all(
            data, char_starts, offsets[segment_ids[char_starts] + 1]
        )
        is_known = np.zeros(len(data), bool)
        is_known[start[end == char_ends[start]]] = True
        unknown_starts = char_starts[~is_known[char_starts]]
        start = np.append(start, unknown_starts)
        end = np.append(end, char_ends[unknown_starts])
        piece_ids = np.append(
            piece_ids, np.full(len(unknown_starts), _UNKNOWN, np.int32)
        )

        # A segment of n bytes has n + 1 lattice nodes. Edges starting at the same depth never share a target node.
        depth = start - offsets[segment_ids[start]]
        order = np.argsort(depth, kind="stable")
        start = start[order]
        end = end[order]
        piece_ids = piece_ids[order]
        source = start + segment_ids[start]
        target = end + segment_ids[start]
        edge_scores = self._scores[piece_ids]
        node_offsets = offsets + np.arange(len(offsets))
        best_scores = np.full(node_offsets[-1], -np.inf)
        backpointers = np.full(node_offsets[-1], -1)
        best_scores[node_offsets[:-1]] = 0
        for low, high in pairwise(
            [*np.flatnonzero(run_starts(depth[order])).tolist(), len(order)]
        ):
            path_scores = best_scores[source[low:high]] + edge_scores[low:high]
            improved = np.flatnonzero(path_scores > best_scores[target[low:high]])
            (
                best_scores[target[low + improved]],
                backpointers[target[low + improved]],
            ) = (path_scores[improved], low + improved)

        on_path = np.zeros(len(piece_ids), bool)
        edges = backpointers[node_offsets[1:] - 1]
        while edges.size:
            on_path[edges] = True
            edges = backpointers[source[edges]]
            edges = edges[edges >= 0]
        output_ids = np.full(len(data), _NOTHING, np.int32)
        output_ids[start[on_path]] = piece_ids[on_path]
        unknown_starts = np.flatnonzero(output_ids == _UNKNOWN)
        fallback_positions = concat_ranges(
            unknown_starts, char_ends[unknown_starts] - unknown_starts
        )
        output_ids[fallback_positions] = self._fallback[data[fallback_positions]]
        return to_list_array(
            output_ids[output_ids >= 0],
            np.bincount(segment_ids[output_ids >= 0], minlength=len(offsets) - 1),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._unknown_id,
        )
        data, offsets = _data_and_offsets(self._spellings.take(flat_ids))
        row_offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        texts = _binary_array(data, offsets[row_offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )


def _zipf_scores(pieces: Mapping[int, str]) -> dict[int, float]:
    """Estimate Zipf log probabilities for a BPE model, whose merges and characters are each ordered by frequency."""
    char_ids = [piece_id for piece_id, text in pieces.items() if len(text) == 1]
    merge_ids = [piece_id for piece_id, text in pieces.items() if len(text) > 1]
    weights = {
        piece_id: 1 / rank
        for ids in (char_ids, merge_ids)
        for rank, piece_id in enumerate(ids, _ZIPF_SHIFT)
    }
    total = sum(weights.values())
    return {piece_id: math.log(weight / total) for piece_id, weight in weights.items()}


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a vocabulary from a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram models store log probabilities. BPE models store integer merge ranks instead, so their pieces are
    assigned Zipf log probabilities in id order. Texts are then segmented with the same unigram search, so the
    ids decode to the same text but may differ from those produced by BPE merges.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    piece_ids = range(model.get_piece_size())
    byte_ids = {
        int(model.id_to_piece(piece_id)[1:-1], 16): piece_id
        for piece_id in piece_ids
        if model.is_byte(piece_id)
    }
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        piece_id: model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        scores = _zipf_scores(
            {piece_id: model.id_to_piece(piece_id) for piece_id in scores}
        )
    pieces = {
        piece_id: (model.id_to_piece(piece_id), score)
        for piece_id, score in scores.items()
    }
    return Vocabulary(pieces, byte_ids, model.unk_id(), len(piece_ids))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    A null or empty text has no ids. Each row is encoded in full and independently, so null ids, duplicate rows
    and other columns do not affect the result. A literal space marker in the text is encoded with byte fallback.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(vocabulary.decode(ids), texts),
        ]

    texts = docs.select("doc_id", valid_utf8_text())
    return map_texts(
        texts, encode_batch, "ids array<int>, n_tokens bigint, round_trip boolean"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column, replacing any existing one.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as the
    unknown piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.withColumn("text", decode_ids("ids"))
