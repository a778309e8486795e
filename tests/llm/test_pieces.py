import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martsmith.llm import jobs, pieces
from martsmith.llm.lattice import Segmenter, Vocabulary, suffix_array
from tests.building import row_multiset, make_df


@pytest.fixture(scope="module")
def model(tokenizer_file) -> pieces.PieceModel:
    return pieces.PieceModel.load(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file)


def test_job_token_ids_match_sentencepiece(spark, data_dir, sample_documents, library):
    encoded = jobs.piece_encodings(spark, data_dir).toArrow().to_pylist()
    assert len(encoded) == len(sample_documents)
    for row in encoded:
        assert (
            row["token_ids"] == library.encode(sample_documents[row["doc_id"]]["text"])
            and row["round_trip"]
        )


TEXT_UNITS = st.sampled_from(
    [" ", "a", "-", "=", "\n", "\r", "\0", "▁", "ing", "é", "<s>"]
)
REPEATED_UNITS = st.builds(str.__mul__, TEXT_UNITS, st.integers(1, 40))


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(REPEATED_UNITS | st.text(), max_size=6).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(model, library, texts):
    encoded = model.encode(texts)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(encoded) == [text.replace("▁", " ") for text in texts]


def test_encode_matches_sentencepiece_on_long_word_built_from_vocabulary(
    model, library
):
    word = (
        "".join(random.Random(1).choices(model.vocabulary.pieces, k=40_000)).replace(
            " ", ""
        )
        + "a" * 50_000
    )
    assert model.encode([word]).to_pylist() == [library.encode(word)]


def test_suffix_array_sorts_to_requested_depth():
    text = "".join(random.Random(1).choices("ab", k=300))
    starts = suffix_array(np.array([ord(character) for character in text]), depth=7)
    assert [text[start : start + 7] for start in starts] == sorted(
        text[start : start + 7] for start in range(300)
    )


def test_unigram_segmentation_finds_highest_scoring_path():
    rng = random.Random(3)
    vocab = ["a", "b", "ab", "ba", "aab", "bab", "abab", "bb"]
    scores = {piece: -rng.uniform(1, 6) for piece in vocab}
    segmenter = Segmenter(
        Vocabulary(["", *vocab], [0, *scores.values()], is_bpe=False, unknown_id=0)
    )

    @cache
    def best_score(word: str) -> float:
        return max(
            (
                scores[piece] + best_score(word[len(piece) :])
                for piece in vocab
                if word.startswith(piece)
            ),
            default=0,
        )

    words = ["".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(200)]
    word_indices, ids = segmenter.encode(words)
    for i, word in enumerate(words):
        path = [vocab[piece_id - 1] for piece_id in ids[word_indices == i]]
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            best_score(word)
        )
    assert segmenter.encode(["a??b?", "?"])[1].tolist() == [1, 0, 2, 0, 0]


def test_edge_case_documents_round_trip(odd_documents, model):
    decoded_df = pieces.decode(pieces.encode(odd_documents, model).drop("text"), model)
    assert row_multiset(decoded_df, "doc_id", "key", "text") == row_multiset(
        odd_documents, "doc_id", "key", "coalesce(text, '')"
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    sequences = [
        None,
        [],
        [1, hello_id, hello_id, 2],
        [hello_id, None, 10**6, -4],
        [lead_byte_id],
    ]
    decoded_df = pieces.decode(
        make_df(spark, "token_ids array<int>", [(ids,) for ids in sequences]).coalesce(
            1
        ),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "Hello Hello",
        "Hello" + " ⁇ " * 3,
        "�",
    ]
