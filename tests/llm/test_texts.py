"""Token files, packing, token counts, line rules and mixing on small built tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from devpulse.llm import line_rules
from devpulse.llm.mixing import mixed
from devpulse.llm.packing import cut_documents, non_negative_least_squares, pack, place
from devpulse.llm.piece_counts import PieceCounter, counted, read_vocabulary
from devpulse.llm.token_files import read_token_files, write_token_files
from devpulse.llm.tokens import encode, vocabulary_path
from devpulse.llm.wavelet import WaveletMatrix

WORDS = vocabulary_path("word_bpe_49k.json")
PIECES = vocabulary_path("piece_bpe_32k.model")
TEXTS = [None, "", "A small text, it's 12 words.", "x" * 5000, "É ß\n\tİ, ½ <|endoftext|>.", "word " * 5000, "中文 🙂"]


def library_ids(text: str | None) -> np.ndarray:
    return np.array([*Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")


def test_ids_equal_the_librarys_on_random_texts():
    rng, tokenizer = random.Random(1), Tokenizer.from_file(WORDS)
    letters = "ab Z'sé É\n\t.,ÀΣσİıß1 2½́\u2003 中🙂|<>$ \x1c\x85ªŉǅ"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(encode(text, WORDS), "<u4").tolist() == ids, text


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_as_the_plain_sequence(length):
    ids = np.random.default_rng(length).choice([0, 3, 7, 49_000, 70_000], length).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for i in range(0, length, 97):
        assert matrix.access(i) == ids[i]
    for token in (0, 7, 8, 70_000, 1 << 20):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(places) and matrix.rank(token, length // 2) == (places < length // 2).sum()
        assert [matrix.select(token, n) for n in range(0, len(places), 50)] == places[::50].tolist()
        assert matrix.select(token, len(places)) == -1


def test_token_files_return_every_document(spark, tmp_path):
    folder = str(tmp_path / "files")
    write_token_files(docs_of(spark, TEXTS), folder, WORDS, shard_tokens=100)
    rows = sorted(read_token_files(spark, folder).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = library_ids(text)
        assert (row.start, row.ids) == (start, ids.tobytes())
        start += len(ids)


def test_packed_pieces_cover_every_token_once_without_gaps(spark):
    rng = random.Random(4)
    texts = TEXTS + ["many words " * rng.randint(1, 900) for _ in range(60)]
    pieces = pack(cut_documents(docs_of(spark, texts), WORDS, 256).cache(), 256, shard_pieces=100).collect()
    for doc_id, text in enumerate(texts):
        ids, own = library_ids(text), sorted((p.start, p) for p in pieces if p.doc_id == doc_id)
        assert [s for s, _ in own] == list(np.cumsum([0, *(p.length for _, p in own)])[:-1])
        assert sum(p.length for _, p in own) == len(ids) == own[0][1].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[s : s + p.length].tobytes()) for s, p in own)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256


def test_little_padding_and_ties_in_length():
    lengths = np.sort(np.random.default_rng(0).gamma(2, 500, 20_000).astype(np.int64) % 2048 + 1)[::-1]
    sequence, _ = place(lengths, 2048)
    assert lengths.sum() >= 0.98 * 2048 * (sequence.max() + 1)
    assert place(np.full(1000, 1024), 2048)[0].max() == 499


def test_least_squares_find_a_known_mix():
    a = np.random.default_rng(2).random((20, 12))
    x = np.array([0, 3, 0, 1, 0, 0, 2, 0, 5, 0, 0, 1.0])
    assert np.allclose(non_negative_least_squares(a, a @ x), x, atol=1e-6)
    assert (non_negative_least_squares(a, -a @ x) == 0).all()


def test_piece_counts_equal_the_librarys(spark):
    vocabulary = read_vocabulary(PIECES)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], 0, False))
    counter, rng = PieceCounter(vocabulary), random.Random(2)
    for _ in range(5000):
        word = "▁" + "".join(rng.choices("abcdefgthionré▁中𝄞🙂'.,x\x01ᚠᚡ", k=rng.randint(0, 14)))
        assert counter.split(word)[0] == len(tokenizer.encode(word).ids), word
    rows = counted(docs_of(spark, TEXTS), PIECES).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        words = (text or "").split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(len(tokenizer.encode("▁" + w).ids) for w in words))


SENTENCE = " ".join(["w{0}" + c for c in "abcdefghij"]) + "."


def test_figures_of_a_text():
    text = "a b c d\na b c d\n\n\n x|y* \na b c"
    (n_words, chars, symbols, dup_lines, repeats, _, failed, kept), _ = line_rules.judge(text)
    assert (n_words, chars, symbols, dup_lines, repeats, failed, kept) == (12, 15, 2, 1, 11, True, False)
    assert line_rules.repeated_words(b"a a a a".split()) == 4 and line_rules.repeated_words(b"a b c a b".split()) == 0


def test_lines_that_fail_go_and_documents_that_lose_most_go_too(spark):
    good = [SENTENCE.format(i) for i in range(8)]
    menu, notice, title = "Home | News | Sport | More", "All rights reserved.", "A title without an end"
    assert [line_rules.line_passes(x) for x in (good[0], menu, notice, title, "", " ")] == [True, False, False, False, True, True]
    texts = ["\n".join([menu, *good, notice]), "\n".join([good[0], *[f"{i} word" * 9 for i in range(40)]]), None, "", "short."]
    docs = spark.createDataFrame([(i, t, len(t or ""), "k") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, kept string")
    clean = line_rules.clean_documents(docs)
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [(0, "\n".join(good), len("\n".join(good)), "k")]
    assert [r.kept for r in line_rules.judged_documents(docs).orderBy("doc_id").collect()] == [True, False, False, False, False]


def test_prose_without_a_last_mark_or_with_words_of_notices_stays():
    prose = ["The disease spread more quickly.", "They log in to the bank every day.", "Der Datenschutz wurde gestern verbessert."]
    prose += ["word " * 60 + "end", "It rained all day. Then it", "The share on Monday fell."]
    notices = ["Read more.", "Share this article.", "Copyright 2020 by A. Writer. All rights reserved.", "We use cookies to improve this site."]
    notices += ["Privacy policy and terms of service.", "Log in to comment.", "Subscribe to our weekly newsletter."]
    assert [x for x in prose if not line_rules.line_passes(x)] == [x for x in notices if line_rules.line_passes(x)] == []


def test_mix_reaches_target_shares_and_repeats_itself(spark):
    rows = [(i, "x" * 10, None if i % 10 == 1 else "big" if i % 10 else "small", 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    out = mixed(docs, power=0.5)
    assert out.columns == docs.columns
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    weights = {"big": 16_000**0.5, "small": 2000**0.5, None: 2000**0.5}
    for source, weight in weights.items():
        assert counts[source] == pytest.approx(20_000 * weight / sum(weights.values()), rel=0.06)
    ids = [r.doc_id for r in out.collect()]
    assert ids == [r.doc_id for r in mixed(docs, power=0.5).collect()]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.05
    assert mixed(docs.limit(0)).collect() == []
