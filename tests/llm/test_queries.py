"""Validate every query on the stored tables against a brute-force reference or held-out labels."""

import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from tabpodium.llm import queries
from tabpodium.llm.kernels.ngram_trie import Quantiser
from tests.llm import brute_force
from tests.llm.samples import assert_valid_packing
from tests.support import collect_sorted_rows


def is_held_out(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets == 0


def hash_last_column(rows):
    return [(*row[:-1], brute_force.find_exact_duplicates(row[-1])) for row in rows]


def test_packed_pieces(spark, tables, stored_texts, tokenizer_file):
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_file(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, text in sorted(stored_texts.items()):
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    packed_rows = queries.packed_pieces(spark, tables).collect()
    assert sorted(row[:5] for row in packed_rows) == expected
    min_sequences = -(-sum(row.length for row in packed_rows) // 4096)
    assert assert_valid_packing(packed_rows, 4096) <= min_sequences + 1


def test_predicted_languages(spark, tables, stored_documents):
    rows = queries.predicted_languages(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, is_held_out(i, 5)) for i in stored_documents
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == stored_documents[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_quality_scores(spark, tables, stored_documents):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, tables).collect()
    }
    assert sorted(row[:2] for row in rows_by_id.values()) == [
        (doc_id, is_held_out(doc_id, 5)) for doc_id in stored_documents
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= min_recall
        )


def test_deduplicated_lines(spark, tables, stored_texts):
    expected = hash_last_column(brute_force.remove_duplicate_lines(stored_texts))
    assert collect_sorted_rows(queries.deduplicated_lines(spark, tables)) == expected


def test_language_model_scores(spark, tables, stored_texts):
    model = brute_force.NgramModel(
        t for i, t in stored_texts.items() if not is_held_out(i, 10)
    )
    quantiser = Quantiser.for_corpus(model.totals[()])
    model.rounded = cache(lambda prob: quantiser.decode(quantiser.encode(prob)))
    rows = sorted(queries.language_model_scores(spark, tables).collect())
    assert [row[:2] for row in rows] == [(i, is_held_out(i, 10)) for i in stored_texts]
    for row in rows:
        n_tokens, n_known, base_score, score = model.score(stored_texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            n_tokens,
            n_known,
            model.totals[()],
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, rel=1e-9)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_deduplicated_substrings(spark, tables, stored_texts):
    expected = hash_last_column(brute_force.remove_duplicate_windows(stored_texts))
    assert (
        collect_sorted_rows(queries.deduplicated_substrings(spark, tables)) == expected
    )


def test_exact_copies(spark, tables, stored_texts):
    expected = [
        (*row, stored_texts[row[0]]) for row in brute_force.equal_texts(stored_texts)
    ]
    assert collect_sorted_rows(queries.exact_copies(spark, tables)) == hash_last_column(
        expected
    )


def test_token_counts(spark, tables, stored_texts, tokenizer_file):
    tokenizer = sentencepiece.SentencePieceProcessor(
        tokenizer_file(queries.COUNTING_TOKENIZER)
    )
    counts = {
        doc_id: len(tokenizer.encode(text or ""))
        for doc_id, text in stored_texts.items()
    }
    assert collect_sorted_rows(queries.token_counts(spark, tables)) == [
        (doc_id, len((text or "").encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in stored_texts.items()
    ]


def test_benchmark_leaks(spark, tables, stored_texts):
    items = pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        i for i, text in stored_texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(stored_texts)
    assert (
        contaminated_ids
        and {row.doc_id for row in rows if row.contaminated} == contaminated_ids
    )


def test_near_copies(spark, tables, stored_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in stored_texts.items()
    }
    component_ids = brute_force.find_connected_components(fingerprints)
    assert collect_sorted_rows(queries.near_copies(spark, tables)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in stored_texts
    ]
