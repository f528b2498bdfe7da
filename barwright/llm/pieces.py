"""SentencePiece encoding and decoding of whole texts."""

from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barwright.llm.frames import with_arrow_columns, to_list_array, named, sanitize_text
from barwright.llm.memo import MemoCache
from barwright.llm.viterbi import Lattice
from barwright.llm.words import sizes_to_offsets, from_utf8_buffer, to_utf8_buffer

SPACE_MARK = "▁"
ID_BYTES = 4


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Tokenize a text column, adding ``ids``, ``n_tokens`` and ``round_trip``.

    No BOS or EOS token is added. Null and empty texts produce no ids, and long texts are not
    truncated. ``round_trip`` indicates whether the ids decode to the input. It is false if the
    model's normaliser changes the text or the text contains the whitespace marker U+2581.

    Rows are processed independently with no shuffle, so duplicate rows get identical ids and empty
    input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    model = Path(model_path).read_bytes()
    SentencePieceCodec(model).require_supported()
    codec = SentencePieceCodec(model)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return ids, pc.list_value_length(ids), pc.equal(codec.decode(ids), texts)

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(docs, sanitize_text(text_col), schema, encode_batch)


def decode(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode a column of token id arrays into a ``decoded`` text column.

    Null and empty arrays decode to an empty string. Null and control ids are skipped,
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = SentencePieceCodec(Path(model_path).read_bytes())
    token_ids = named(ids_col).cast("array<int>")
    return with_arrow_columns(
        df, token_ids, "decoded string", lambda id_lists: [codec.decode(id_lists)]
    )


class SentencePieceCodec:
    """A model without user-defined pieces. It travels as its file and is unpacked in each task.

    The ``sentencepiece`` package reads the vocabulary and normalises; the lattice segments.
    """

    def __init__(self, model: bytes):
        self.model = model

    def require_supported(self) -> None:
        """Refuse a model whose user-defined pieces, which all score 0, would be cut apart."""
        processor = self._processor
        zero_score_ids = (
            i for i in range(len(processor)) if not processor.get_score(i)
        )
        pieces = [
            processor.id_to_piece(i) for i in zero_score_ids if self._is_ordinary(i)
        ]
        if pieces and self.encode(pa.array(pieces)).to_pylist() != processor.encode(
            pieces
        ):
            raise ValueError("models with user-defined pieces are not supported")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Texts are split wherever no piece spans two adjacent characters, since every lattice path
        passes through those points regardless of context. The resulting chunks often repeat, so
        each distinct chunk is segmented once and cached.
        """
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = to_utf8_buffer(pa.array(normalised, pa.large_string()))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, np.bool_)
        is_boundary[1:-1] = self._never_spanned[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_utf8_buffer(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self._packed_ids.__getitem__, unique_chunks)), pa.large_binary()
        )
        id_data, id_offsets = to_utf8_buffer(packed.take(chunks.indices))
        ids = np.frombuffer(id_data, np.int32)
        offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES
        if self._byte_ids:
            return to_list_array(offsets, ids)
        # Without byte fallback, consecutive unknown characters collapse into one unknown id.
        is_unknown = ids == self._processor.unk_id()
        keep_mask = np.ones(len(ids) + 1, np.bool_)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return to_list_array(sizes_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        surfaces, has_space_prefix = self._surfaces
        null_id = len(surfaces) - 1
        flat_ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, null_id))
        ids = (
            pc.if_else(in_vocab, flat_ids, self._processor.unk_id())
            .fill_null(null_id)
            .to_numpy()
        )
        data, id_offsets = to_utf8_buffer(surfaces.take(ids))
        offsets = id_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = []
        for start, end in pairwise(offsets.tolist()):
            if (
                start < end
                and has_space_prefix[
                    ids[np.searchsorted(id_offsets, start, "right") - 1]
                ]
            ):
                start += 1
            texts.append(data[start:end].decode(errors="replace"))
        return pa.array(texts, pa.string())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        ordinary_ids = filter(self._is_ordinary, range(len(self._processor)))
        return {
            self._processor.id_to_piece(piece_id): piece_id for piece_id in ordinary_ids
        }

    def _is_ordinary(self, piece_id: int) -> bool:
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        return not any(check(piece_id) for check in special_checks)

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._processor.is_byte, ids)) else []

    @cached_property
    def _never_spanned(self) -> np.ndarray:
        """Lookup table of byte pairs that cross a character boundary and occur in no piece."""
        table = np.ones((256, 256), np.bool_)
        table[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._piece_ids for pair in pairwise(piece.encode())
        }:
            table[pair] = False
        return table.ravel()

    @cached_property
    def _packed_ids(self) -> MemoCache:
        """Cache mapping each chunk to its token ids, packed as 32-bit integers in a byte string."""
        scores = {
            piece: self._processor.get_score(i) for piece, i in self._piece_ids.items()
        }
        # BPE models score a piece by its negated rank; unigram models use a log probability.
        lattice = Lattice(
            scores, merging=all(score.is_integer() for score in scores.values())
        )
        piece_cache = MemoCache(lambda piece: array("i", self._ids_of(piece)).tobytes())
        return MemoCache(
            lambda chunk: b"".join(map(piece_cache.__getitem__, lattice.pieces(chunk)))
        )

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._piece_ids:
            return [self._piece_ids[piece]]
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in piece.encode()]
        return [self._processor.unk_id()]

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """Each id's decoded bytes, and whether they can start with the encoder's dummy prefix."""
        processor = self._processor
        surfaces = [b""] * (len(processor) + 1)
        has_space_prefix = np.zeros(len(surfaces), np.bool_)
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        for piece, piece_id in self._piece_ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
            has_space_prefix[piece_id] = adds_dummy_prefix and piece.startswith(
                SPACE_MARK
            )
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return pa.array(surfaces, pa.large_binary()), has_space_prefix
