"""Validate token counts and packing against full-text encoding by the tokenizer libraries."""

import numpy as np
import pytest

from tabpodium.llm.kernels.tokenization import Tokenizer
from tabpodium.llm.packing import assemble_sequences, pack_pieces, tokenise_into_pieces
from tabpodium.llm.token_counts import count_tokens
from tests.llm.samples import (
    assert_valid_packing,
    make_edge_case_texts,
    make_skewed_texts,
)
from tests.support import collect_sorted_rows

# The last two texts are pre-tokens that could be mistaken for document IDs.
TEXTS = make_skewed_texts(300) | make_edge_case_texts() | {20: "20", 21: "4"}

pytestmark = pytest.mark.usefixtures("as_if_large")


def encode_with_library(path):
    full_texts = [text or "" for text in TEXTS.values()]
    return dict(zip(TEXTS, Tokenizer.load(path).encode_texts(full_texts)))


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [("piece_bpe_32k.model", 2000), ("byte_bpe_50k.json", 0)],
)
def test_token_counts_match_tokenizer_library(
    documents, tokenizer_file, name, broadcast_bytes
):
    counts_df = count_tokens(documents(TEXTS), tokenizer_file(name), broadcast_bytes)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len((TEXTS[doc_id] or "").encode()), len(ids))
        for doc_id, ids in sorted(encode_with_library(tokenizer_file(name)).items())
    ]


def test_documents_round_trip_through_packed_sequences(documents, tokenizer_file):
    path = tokenizer_file("word_bpe_49k.json")
    packed_df = pack_pieces(
        tokenise_into_pieces(documents(TEXTS), path, 512, end_id=1), 512
    )
    pieces = sorted(packed_df.collect())
    recovered = {doc_id: [] for doc_id in TEXTS}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_valid_packing(pieces, 512) == len(sequences)
    for piece in pieces:
        assert piece.start == 512 * piece.piece == len(recovered[piece.doc_id])
        ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        recovered[piece.doc_id] += ids.tolist()
    assert recovered == {
        doc_id: [*ids, 1] for doc_id, ids in encode_with_library(path).items()
    }


def test_packing_preserves_extra_columns(table):
    rows = [(n, 0, length, -n, "old") for n, length in enumerate([10, 7, 7, 3, 3] * 40)]
    pieces_df = table(
        rows, "doc_id long, piece int, length long, salt long, offset string"
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert assert_valid_packing(packed_rows, 10) == 120
    assert sorted(row[:4] for row in packed_rows) == [row[:4] for row in rows]


def test_packing_rejects_oversized_piece(table):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(table([(1, 0, 11)], "doc_id long, piece int, length long"), 10)
