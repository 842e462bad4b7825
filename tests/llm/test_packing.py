import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.harmonic_packing import cut_lengths, pack_harmonic, per_sequence
from sensorlake.llm.queries import default_tokenizer
from sensorlake.llm.token_rows import best_fit_decreasing, pack_token_rows
from sensorlake.llm.tokens import TextEncoder
from tests.llm.samples import CLASHING, ODD, documents


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer_file(plain):
    encoder = TextEncoder(default_tokenizer())
    assert encoder.ranked
    long = [" " * 3_000_000 + "x", "a" * 300_000, "\n" * 1000 + "<|endoftext|> it's I'LL ½ \u3000 \u0085x", "\x00\x7f\xad é e\u0301"]
    for text in [*(t or "" for t in ODD), *long]:
        assert encoder.encode(text).tolist() == plain(text)


def test_vocabularies_with_other_rules_keep_the_tokenizer_files_ids():
    other = json.loads(default_tokenizer())
    other["pre_tokenizer"]["add_prefix_space"] = True
    encoder, expected = TextEncoder(json.dumps(other)), Tokenizer.from_str(json.dumps(other))
    assert encoder.ranked is None
    assert encoder.encode("two words").tolist() == expected.encode("two words", add_special_tokens=False).ids


def test_cuts_cover_and_fill_their_share():
    for length in [*range(1, 5000, 7), 2048, 4096]:
        pieces = cut_lengths(length, 2048, 24)
        assert sum(pieces) == length and min(pieces) > 0
        assert all(per_sequence(p, 2048) * p <= 2048 for p in pieces)


def test_harmonic_pieces_restore_every_document(spark, plain):
    rows = pack_harmonic(documents(spark, ODD, **CLASHING).repartition(3), default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    assert sorted(by_doc) == list(range(len(ODD)))
    for doc_id, pieces in by_doc.items():
        ids, at = np.array([*plain(ODD[doc_id]), 1], dtype="<u4"), 0
        for piece in sorted(pieces, key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048


def test_short_texts_fill_their_sequences(spark):
    texts = [None, "", "a few short words", "one"] * 1500
    rows = pack_harmonic(documents(spark, texts).coalesce(1), default_tokenizer()).collect()
    filled = defaultdict(int)
    for row in rows:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert len(rows) == len(texts) and max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / (2048 - 32) + 1


def test_best_fit_rows_hold_each_piece_once_and_waste_little():
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 2049, 3000)]
    rows = best_fit_decreasing(lengths, 2048)
    assert sorted(i for row in rows for i in row) == list(range(3000))
    assert all(sum(lengths[i] for i in row) <= 2048 for row in rows)
    assert len(rows) <= 1.05 * sum(lengths) / 2048 + 1


def test_token_rows_restore_every_document(spark, plain):
    rows = pack_token_rows(documents(spark, ODD, **CLASHING).repartition(2), default_tokenizer(), window_tokens=20_000).collect()
    parts = defaultdict(dict)
    for row in rows:
        ids = np.frombuffer(row.input_ids, "<u4")
        assert len(ids) == 2048 and row.cu_seqlens[-1] == row.n_tokens and (ids[row.n_tokens :] == 50256).all()
        assert row.position_resets == row.cu_seqlens[:-1]
        for doc_id, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:], strict=False):
            parts[doc_id][start] = ids[a:b]
    for doc_id, text in enumerate(ODD):
        assert [int(x) for _, p in sorted(parts[doc_id].items()) for x in p] == [*plain(text), 50256]


def test_no_documents_give_no_pieces(spark):
    empty = documents(spark, ["x"]).where("false")
    assert pack_harmonic(empty, default_tokenizer()).count() == pack_token_rows(empty, default_tokenizer()).count() == 0
