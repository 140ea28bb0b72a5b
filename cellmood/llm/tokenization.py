"""Encode and decode documents with a SentencePiece model."""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cellmood.llm.batches import Columns, chunk_by_size, map_texts, distribute_package
from cellmood.llm.piece_lattice import Segmenter
from cellmood.llm.piece_model import BYTE, NORMAL, UNKNOWN_SURFACE, PieceModel
from cellmood.llm.words import utf8_bytes
from cellmood.sources.storage import join_path, read_file

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 1 << 21
_SLICE_IDS = 1 << 20
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_CHARS = 32


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
    if path is None:
        path = "file://" + join_path(
            os.path.abspath(os.environ["TOKENIZER_DIR"]), DEFAULT_MODEL
        )
    return PieceModel.parse(read_file(spark, path))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trips``.

    Token ids match SentencePiece's, without BOS or EOS tokens. The one exception is a literal
    U+2581, which SentencePiece converts to a space but is preserved here as byte tokens.

    Null or empty text yields no tokens, and long text is never truncated. Each input row produces
    one output row, including duplicates and rows with a null id.
    """
    distribute_package(docs.sparkSession)
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode(texts: pa.StringArray) -> Columns:
        ids = codec.value.encode(texts)
        round_trips = pc.equal(codec.value.decode(ids), texts)
        return {
            "n_tokens": ids.value_lengths(),
            "token_ids": ids,
            "round_trips": round_trips,
        }

    schema = "n_tokens long, token_ids array<int>, round_trips boolean"
    return map_texts(docs, encode, schema, slice_bytes=_SLICE_BYTES)


def decode_documents(tokens_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control tokens are skipped. Null and
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    distribute_package(tokens_df.sparkSession)
    codec = tokens_df.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for start, stop in chunk_by_size(sizes + 1, _SLICE_IDS):
                doc_ids, ids = batch.slice(start, stop - start).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": codec.value.decode(ids)}
                )

    schema = StructType([tokens_df.schema["doc_id"], StructField("text", StringType())])
    return tokens_df.select("doc_id", "token_ids").mapInArrow(decode, schema)


class PieceCodec:
    """Encodes and decodes arrays of texts.

    Texts are split between bytes that are never adjacent in a piece, since every lattice path has
    a boundary there. The resulting segments, mostly words, are tokenized once and cached.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        data, bounds = utf8_bytes(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._separable[_byte_pairs(data)]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        encoded = segments.dictionary_encode()
        cache_get = self._remembered.get
        packed = [
            cache_get(text) or self._segment(text)
            for text in encoded.dictionary.to_pylist()
        ]
        content, offsets = utf8_bytes(
            pa.array(packed, pa.binary()).take(encoded.indices)
        )
        token_offsets = (offsets[np.searchsorted(splits, bounds)] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, np.frombuffer(content, np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        n_pieces = len(self._model.pieces)
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, n_pieces)
        content, offsets = utf8_bytes(self._surfaces.take(ids))
        bounds = offsets[
            np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        ]
        leading_ids = np.append(ids, n_pieces)[
            np.searchsorted(offsets, bounds[:-1], "right") - 1
        ]
        starts = bounds[:-1] + self._has_dummy_prefix[leading_ids]
        spans = zip(starts.tolist(), bounds[1:].tolist())
        return pa.array(
            [content[a:b].decode(errors="replace") for a, b in spans], pa.string()
        )

    def _segment(self, text: str) -> bytes:
        packed = array("i", self._segmenter.segment(text)).tobytes()
        if len(text) <= _MAX_CACHED_CHARS:
            if len(self._remembered) >= _MAX_CACHED_SEGMENTS:
                self._remembered.clear()
            self._remembered[text] = packed
        return packed

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        return pa.array(
            [*self._model.surfaces(), UNKNOWN_SURFACE.encode()], pa.binary()
        )

    @cached_property
    def _has_dummy_prefix(self) -> np.ndarray:
        """Mask of token ids whose leading space is stripped at the start of a text."""
        model = self._model
        has_space = [
            text[:1] == " " and kind != BYTE
            for text, kind in zip(model.pieces, model.kinds)
        ]
        return np.array([*has_space, False]) & model.dummy_prefix

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and whose second byte starts a character."""
        separable = (np.arange(1 << 16) >> 14) != 0b10
        for text, kind in zip(self._model.pieces, self._model.kinds):
            if kind == NORMAL:
                separable[_byte_pairs(text.encode())] = False
        return separable


def _byte_pairs(data: bytes) -> np.ndarray:
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
