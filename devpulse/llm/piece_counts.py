"""Counting a text's tokens under a unigram vocabulary without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and
dynamic programming keeps, for each place in a word, only the best score of a
split up to there and that split's number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from devpulse.llm.tables import table
from devpulse.llm.tokens import vocabulary_path

WORD_START = "▁"
#: Unknown characters score this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
COUNTS = "doc_id long, n_words long, n_tokens long, score double"


def read_vocabulary(path: str) -> dict[str, float]:
    """Text pieces and scores of a sentencepiece file, without control and byte entries."""
    model = SentencePieceProcessor(model_file=path)
    ids = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


class PieceCounter(dict):
    """The number of pieces and the score of each word, which carries its start mark.

    Among splits with the highest score, the one whose last piece starts earliest is
    taken, then likewise for what precedes it, as unigram tokenizers do. A run of
    characters that no piece covers is one unknown token.
    """

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        result = self.split(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = result
        return result

    def split(self, word: str) -> tuple[int, float]:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        scores, counts, open_run = [0.0], [0], [False]
        for end, matches in enumerate(ends, 1):
            best, count, run, known = float("-inf"), 0, False, False
            for size, score in sorted(matches, reverse=True):  # the earliest start first: it wins ties
                known = known or size == 1
                if scores[end - size] + score > best:
                    best, count, run = scores[end - size] + score, counts[end - size] + 1, False
            if not known and scores[end - 1] + self.unknown > best:
                best, count, run = scores[end - 1] + self.unknown, counts[end - 1] + (not open_run[end - 1]), True
            scores.append(best)
            counts.append(count)
            open_run.append(run)
        return counts[-1], scores[-1]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def counted(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, words, tokens and the splits' total score for each row of ``docs``.

    Words are parted by the space and the characters from tab to carriage return. Null and
    empty texts have none.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            out = []
            for text in batch.column(1):
                words = [counter[WORD_START + w.decode()] for w in (text.as_py() or "").encode().split()]
                out.append((len(words), sum(n for n, _ in words), sum(s for _, s in words) + 0.0))
            if out:
                words, tokens, scores = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(words), pa.array(tokens), pa.array(scores, pa.float64())],
                    ["doc_id", "n_words", "n_tokens", "score"],
                )

    return docs.select(docs.doc_id.cast("long"), "text").mapInArrow(rows, COUNTS)


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of every document under the 32,000-piece vocabulary."""
    return counted(table(spark, tables_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))
