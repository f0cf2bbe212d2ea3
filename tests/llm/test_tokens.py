"""Token encoders against the tokenizers library, packing and stored ids by round trip."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm import packing, piece_bpe, token_planes, trie_bpe
from tillroll.llm.tokens import WordEncoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    rng = random.Random(0)
    odd = ["", " ", "a  b", " a", "a ", "\n\n x", "x \n y", "a <|endoftext|> b<|endoftext|>", "it's DON'T", "ΣΑΣ İ ǅ", "x\x1cy", "é É", "日本 12", "😀 !!!"]
    return odd + ["".join(rng.choice("abeinorst hE'é.,1\n\t") for _ in range(rng.randint(0, 60))) for _ in range(2000)]


def test_word_encoder_equals_the_library():
    texts = _texts()
    want = [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(BYTES).encode(texts)] == want


def test_trie_encoder_equals_the_library(documents):
    texts, library = _texts(), Tokenizer.from_file(WORDS)
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = sorted(trie_bpe.encoded(documents(texts), WORDS).collect())
    assert [r.ids for r in rows] == [" ".join(map(str, i)) for i in ids]
    assert [r.decoded for r in rows] == [library.decode(i, skip_special_tokens=False) for i in ids]


def test_piece_encoder_equals_the_library(documents, odd_documents):
    texts = [*_texts(), "\u2581a \u2581", " " * 300 + "x", "a" * 30_000, "<s> <0x41> <unk>", "\x00", "((){}};;==", "x².³", "ｆｕｌｌ 𓀀"]
    library = SentencePieceProcessor(model_file=PIECES)
    rows = sorted(piece_bpe.encoded(documents(texts), PIECES).collect())
    assert [r.ids for r in rows] == [",".join(map(str, library.encode(t))) for t in texts]
    assert [(r.n_tokens, r.decoded) for r in rows] == [(len(i), library.decode(i)) for i in map(library.encode, texts)]
    odd = piece_bpe.encoded(odd_documents, PIECES)
    want = Counter(len(library.encode(r.text or "")) for r in odd_documents.collect())
    assert Counter(r.n_tokens for r in odd.collect()) == want
    assert piece_bpe.encoded(odd_documents.limit(0), PIECES).count() == 0


def test_piece_encoder_steps_back_and_forgets(monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 50)
    encoder, library = piece_bpe.PieceEncoder(PIECES), SentencePieceProcessor(model_file=PIECES)
    for text in _texts():
        assert encoder.encode(text)[0] == ",".join(map(str, library.encode(text)))


def test_packing_equals_best_fit_decreasing():
    for seed in range(150):
        rng = random.Random(seed)
        capacity = rng.choice([5, 16, 37])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 60))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
        used: dict[int, list] = {}
        for length, first, last, sequence, each, offset in packing.place_lengths(Counter(lengths), capacity):
            for n in range(last - first):
                used.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
        assert len(used) == len(rooms) and sum(map(len, used.values())) == len(lengths)
        for pieces in used.values():
            ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_odd_documents(odd_documents, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_ROWS", 3)
    rows = packing.pack(packing.tokenized_pieces(odd_documents, BYTES, capacity=1024, keep_ids=True), 1024).collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 7)
    assert [n for _, _, n in long][1:] == [1024] * (len(long) - 1) and long[0][2] <= 1024
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == odd_documents.count() + len(long) - 1
    assert packing.pack(packing.tokenized_pieces(odd_documents.limit(0), BYTES), 1024).count() == 0


def test_stored_tokens_round_trip(spark, odd_documents, workdir, monkeypatch):
    token_planes.write_tokens(odd_documents, BYTES, f"{workdir}/ids")
    rows = token_planes.read_tokens(spark, f"{workdir}/ids").orderBy("start").collect()
    library, texts = Tokenizer.from_file(BYTES), dict(enumerate(ODD_TEXTS, 1)) | {None: "no id"}
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 7]
    start = 0
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    token_planes.write_tokens(odd_documents.limit(0), BYTES, f"{workdir}/none")
    assert token_planes.read_tokens(spark, f"{workdir}/none").count() == 0


@pytest.mark.parametrize("n", [0, 1, token_planes.BLOCK_IDS, token_planes.BLOCK_IDS + 5])
def test_planes_restore_ids(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (token_planes.restore_planes(token_planes.compress_planes(ids)) == ids).all()
