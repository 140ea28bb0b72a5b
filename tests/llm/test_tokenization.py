"""Test token IDs against the SentencePiece library and brute-force segmentation."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from cellmood.llm.piece_model import BYTE, NORMAL, UNIGRAM, PieceModel
from cellmood.llm.tokenization import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, small_dir, piece_model, model_file
):
    rng = random.Random(0)
    parts = [
        *rng.sample(piece_model.pieces, 3_000),
        *" \n\t=-a🧭" * 200,
        "<s>",
        "    " * 9,
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1_000)] + EDGE_CASE_TEXTS[
        1:
    ]
    texts += pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    tokens_df = encode_documents(create_documents_df(spark, texts), piece_model)
    rows = collect_sorted_by_id(tokens_df)
    reference_tokenizer = SentencePieceProcessor(model_proto=model_file)
    assert [row["token_ids"] for row in rows] == reference_tokenizer.encode(texts)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(decode_documents(tokens_df, piece_model))
    ] == texts


def test_literal_whitespace_marker_round_trips(piece_model):
    codec = PieceCodec(piece_model)
    texts = pa.array(["a▁b", "▁"])
    assert codec.decode(codec.encode(texts)) == texts


def test_decode_handles_edge_case_token_ids(piece_model):
    codec = PieceCodec(piece_model)
    word_ids = codec.encode(pa.array(["word"]))[0].as_py()
    token_id_lists = pa.array(
        [None, [], [1, *word_ids, 2], [1], [3 + 0xFF], [None, 10**6]]
    )
    assert codec.decode(token_id_lists).to_pylist() == [
        "",
        "",
        "word",
        "",
        "�",
        " ⁇ " * 2,
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = {
        *"ab ",
        *("".join(rng.choices("ab ", k=rng.randint(2, 5))) for _ in range(40)),
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    model = PieceModel(
        pieces=(*scores, *(f"<0x{byte:02X}>" for byte in range(256))),
        scores=(*scores.values(), *[0.0] * 256),
        kinds=(*[NORMAL] * len(scores), *[BYTE] * 256),
        model_type=UNIGRAM,
        dummy_prefix=False,
    )

    def find_best_score(text):
        if not text or text[0] == "é":
            return find_best_score(text[1:]) if text else 0.0
        return max(
            s + find_best_score(text[len(p) :])
            for p, s in scores.items()
            if text.startswith(p)
        )

    texts = ["".join(rng.choices("aaabbb  é", k=12)) for _ in range(300)]
    codec = PieceCodec(model)
    encoded = codec.encode(pa.array(texts))
    assert codec.decode(encoded).to_pylist() == texts
    total_scores = [
        sum(model.scores[token_id] for token_id in ids) for ids in encoded.to_pylist()
    ]
    assert total_scores == pytest.approx(list(map(find_best_score, texts)))


def test_rejects_lossy_model(model_file):
    remove_extra_whitespaces_spec = struct.pack("4B", 3 << 3 | 2, 2, 4 << 3, 1)
    with pytest.raises(ValueError, match="drops extra spaces"):
        PieceModel.parse(model_file + remove_extra_whitespaces_spec)
