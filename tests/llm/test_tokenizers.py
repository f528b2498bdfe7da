"""Tests that compare token counts and SentencePiece IDs with the reference libraries."""

import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwright.llm import memo, queries
from barwright.llm.pieces import SentencePieceCodec, decode, encode
from barwright.llm.token_counts import count_tokens, merged_length
from barwright.llm.viterbi import Lattice
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import frame


@pytest.fixture(scope="module")
def byte_path():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def piece_path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(piece_path):
    return SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="module")
def codec(piece_path):
    return SentencePieceCodec(Path(piece_path).read_bytes())


def reference_token_counts(path, texts):
    inputs = [text or "" for text in texts.values()]
    encoded = Tokenizer.from_file(path).encode_batch(inputs, add_special_tokens=False)
    return {
        doc_id: (len(text.encode()), len(e.ids))
        for doc_id, text, e in zip(texts, inputs, encoded)
    }


def test_sample_token_counts_match_reference(
    spark, sample_dir, sample_texts, byte_path
):
    expected = reference_token_counts(byte_path, sample_texts)
    actual = collect_by_id(
        queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (*counts, counts[1] > 1024) for doc_id, counts in expected.items()
    }


def test_token_counts_match_reference_on_edge_case_long_and_random_texts(
    spark, byte_path
):
    rng = random.Random(1)
    fragments = [
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "th",
        "e",
        "1",
        "é",
        "語",
        "!",
        " ",
        "\x1f",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, prose(30_000, 1), "ab" * 50_000, *random_texts])
    )
    counts_df = count_tokens(documents(spark, texts), byte_path)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == reference_token_counts(
        byte_path, texts
    )


def test_pretokenization_matches_reference_across_code_points(spark, byte_path):
    """After a letter or digit "'s" is one token, and after anything else it is two."""
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = dict(
        enumerate("'s".join(batch) for batch in itertools.batched(characters, 512))
    )
    counts_df = count_tokens(documents(spark, texts), byte_path)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == reference_token_counts(
        byte_path, texts
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length({("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}, "abcd") == 3
    assert merged_length({("a", "b"): 0, ("b", "c"): 1, ("c", "d"): 2}, "abcd") == 2
    assert merged_length({("a", "a"): 0, ("aa", "a"): 1}, "aaa") == 1
    assert merged_length({("a", "a"): 0, ("a", "aa"): 1}, "aaa") == 2


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), queries.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_memo_cache_is_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 5)
    cache = memo.MemoCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 5


def test_sample_piece_ids_match_reference(spark, sample_dir, sample_texts, library):
    actual = collect_by_id(
        queries.sentence_pieces(spark, sample_dir), "ids", "n_tokens", "round_trip"
    )
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert actual == {doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()}


def test_encodes_and_decodes_edge_case_and_long_texts(spark, piece_path, library):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose(30_000, 1), "the" * 20_000, "a▁b"]))
    round_trip_df = decode(encode(documents(spark, texts), piece_path), piece_path)
    for doc_id, (ids, decoded, is_lossless) in collect_by_id(
        round_trip_df, "ids", "decoded", "round_trip"
    ).items():
        text = texts[doc_id] or ""
        assert ids == library.encode(text)
        assert (decoded, is_lossless) == (text.replace("▁", " "), "▁" not in text)


def test_decode_handles_null_special_and_invalid_ids(spark, piece_path, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    input_ids = [
        None,
        [],
        [1, *word_ids, 2],
        [None, *word_ids],
        [0],
        [-1],
        [10**6],
        [*word_ids, lead_byte_id],
    ]
    df = frame(spark, "doc_id long, ids array<int>", enumerate(input_ids))
    unknown = library.decode([0])
    expected = ["", "", "word", "word", unknown, unknown, unknown, "word�"]
    assert collect_by_id(decode(df, piece_path), "decoded") == dict(enumerate(expected))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.text("aeinrst \n=-", max_size=120), min_size=1, max_size=4)
)
def test_lattice_encoding_matches_reference_bpe(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(library.encode(t)) for t in texts
    ]


@given(st.text("abc", max_size=14))
def test_unigram_lattice_finds_most_likely_segmentation(text):
    scores = {
        "a": -2.1,
        "b": -2.3,
        "c": -2.9,
        "ab": -3.7,
        "bc": -3.1,
        "ca": -5.3,
        "abc": -6.1,
    }

    def best_score(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (scores[piece] + best_score(suffix[len(piece) :]) for piece in prefixes),
            default=0,
        )

    pieces = list(Lattice(scores, merging=False).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(best_score(text))


@pytest.mark.parametrize("merging", [True, False])
def test_lattice_emits_pieces_before_end_of_input(merging):
    lattice = Lattice(
        {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "bc": -2.0}, merging
    )
    chars_read = itertools.count()
    infinite_stream = (
        character for character, _ in zip(itertools.cycle("abc"), chars_read)
    )
    assert (
        list(itertools.islice(lattice.pieces(infinite_stream), 200))
        == ["ab", "c"] * 100
    )
    assert next(chars_read) < 300 + 12


def build_model_proto(model_type, scores, user_defined=()):
    """Serialize a SentencePiece model protobuf of type 1 (unigram) or 2 (BPE) without byte pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, 2), *((piece, 0, 4) for piece in user_defined)]
    entries += [(piece, score, 1) for piece, score in scores.items()]
    pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("kind", [1, 2])
def test_unigram_and_bpe_models_match_reference_including_unknown_characters(kind):
    rng = random.Random(kind)
    pieces = "ab ▁a ca bc ▁ab abc c▁ cab a b c ▁".split()
    scores = {
        p: -rank if kind == 2 else -rng.uniform(2, 6) for rank, p in enumerate(pieces)
    }
    model = build_model_proto(kind, scores)
    texts = ["".join(rng.choices("aabbcc  ?", k=size)) for size in range(80)] + [
        "??",
        "?",
    ]
    codec = SentencePieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    codec.require_supported()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


def test_rejects_model_with_user_defined_pieces():
    model = build_model_proto(
        2, {"▁": -1, "<": -2, "x": -3, ">": -4}, user_defined=["<x>"]
    )
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceCodec(model).require_supported()
