import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.llm import jobs
from wardgate.llm.pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    Vocabulary,
    decode,
    encode,
    read_vocabulary,
)
from wardgate.llm.trie import DoubleArrayTrie


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@settings(max_examples=100)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=200), st.binary(max_size=20))
def test_trie_matches_brute_force_search(keys, noise):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    data = noise + b"".join(keys)
    starts = np.arange(len(data))
    matches = DoubleArrayTrie(key_to_id).find_all(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    spans = [
        (start, end)
        for start in starts
        for end in range(start + 1, min(start + 4, len(data)) + 1)
    ]
    expected = {
        (start, end, key_to_id[data[start:end]])
        for start, end in spans
        if data[start:end] in key_to_id
    }
    assert set(zip(*matches, strict=True)) == expected


def test_encode_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    alphabet = f"abé{SPACE_MARKER}"
    texts = dict.fromkeys(
        [
            *alphabet,
            *("".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(12)),
        ]
    )
    scores = {text: -rng.uniform(1, 6) for text in texts}
    pieces = dict(enumerate(scores.items(), 1))

    @cache
    def best_score(text):
        return max(
            (
                score + best_score(text[len(piece) :])
                for piece, score in scores.items()
                if text.startswith(piece)
            ),
            default=0,
        )

    samples = ["".join(rng.choices("abé ", k=rng.randint(1, 40))) for _ in range(300)]
    for text, ids in zip(
        samples,
        Vocabulary(pieces, {}, 0, 20).encode(pa.array(samples)).to_pylist(),
        strict=True,
    ):
        normalized_text = SPACE_MARKER + text.replace(" ", SPACE_MARKER)
        assert "".join(pieces[piece_id][0] for piece_id in ids) == normalized_text
        assert sum(pieces[piece_id][1] for piece_id in ids) == pytest.approx(
            best_score(normalized_text)
        )


def test_ties_and_unknown_characters():
    tiny_vocab = Vocabulary(
        {1: (SPACE_MARKER, -1.0), 2: ("a", -1.0), 3: ("aa", -2.0)}, {}, 0, 5
    )
    assert tiny_vocab.encode(pa.array(["aaa", "a漢a"])).to_pylist() == [
        [1, 2, 3],
        [1, 2, 0, 2],
    ]
    assert tiny_vocab.decode(
        pa.array([[1, 2, 0, 4, 2]], pa.list_(pa.int32()))
    ).to_pylist() == ["a ⁇ a"]


def test_segmentations_score_at_least_as_high_as_sentencepiece_unigram(
    model_file, sample_clinic
):
    # Appending this field to the model's protocol buffer sets its type to unigram.
    model = sentencepiece.SentencePieceProcessor(
        model_proto=model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    pieces = {
        piece_id: (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(259, len(model))
    }
    words = sorted(
        {
            word
            for _, text in read_sample_rows(sample_clinic)[:100]
            for word in text.split()
        }
    )
    encoded = Vocabulary(
        pieces, {byte: byte + 3 for byte in range(256)}, 0, len(model)
    ).encode(pa.array(words))
    pairs = list(
        zip(encoded.to_pylist(), model.encode(words, num_threads=1), strict=True)
    )
    assert all(
        sum(model.get_score(actual_ids)) >= sum(model.get_score(reference_ids))
        for actual_ids, reference_ids in pairs
    )
    assert sum(
        actual_ids == reference_ids for actual_ids, reference_ids in pairs
    ) > 0.995 * len(pairs)


@settings(max_examples=200)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_round_trip_preserves_arbitrary_text(vocabulary, texts):
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))).to_pylist() == texts


def test_round_trip_preserves_edge_case_rows(spark, vocabulary):
    rows = [*edge_case_rows(), (1, "  two spaces  "), (2, "<s><unk><0x41>")]
    decoded_df = decode(
        encode(create_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "text", "round_trip"),
        [(doc_id, text or "", True) for doc_id, text in rows],
    )
    assert decode(
        encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    encoded_df = create_df(
        spark, "ids array<int>", [(None,), ([1, 2],), ([None, 99_999],), ([0xFF + 3],)]
    )
    assert_rows_equal(
        decode(encoded_df, vocabulary).select("text"),
        [("",), ("",), ("⁇  ⁇ ",), ("�",)],
    )


def test_sample_corpus_decodes_with_sentencepiece_and_has_comparable_token_count(
    spark, sample_clinic, model_file
):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = dict(read_sample_rows(sample_clinic))
    encoded_rows = collect_rows(jobs.piece_ids(spark, sample_clinic))
    assert {doc_id: model.decode(ids) for doc_id, ids, _, _ in encoded_rows} == texts
    assert sum(row[2] for row in encoded_rows) <= 1.01 * sum(
        map(len, model.encode(list(texts.values()), num_threads=1))
    )
