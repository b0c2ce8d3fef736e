"""Line-first cleaning: judge each line of a text, drop the failures, and reject
documents that lose too much of their text that way.

A word is a run of characters other than the space and the control characters from
tab to carriage return.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from devpulse.llm.tables import small_batches, table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when more than this share of its words stood on failed lines.
MAX_LOST_PERCENT = 50

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
#: Marks that end a sentence, and quotes and brackets that may follow them.
SENTENCE_END = re.compile(r"[.!?…:;。！？؟।][\"'”’»)\]]*$")
#: A sentence's end within a line: after a word of three letters, which leaves out most abbreviations.
SENTENCE_INSIDE = re.compile(r"[^\W\d_]{3}[.!?…][\"'”’»)\]]*\s|[。！？؟।]")
#: Only lines of up to so many words can be titles or buttons, which lack an end mark.
TITLE_WORDS = 30
#: Marks that part the entries of menus, breadcrumbs and tables.
SEPARATORS = re.compile(r"[|»›>•·→]")
#: Phrases of notices and buttons around a page's own text. In lines of up to 30 words, they
#: mark a notice if they make up more than half of the words.
BOILERPLATE = re.compile(
    r"\b(?:(?:copyright\b.{0,80})?all rights reserved|terms of (?:use|service)|privacy policy|cookie policy"
    r"|(?:we|(?:this|our) (?:web ?)?site) uses? cookies(?: to\b.*)?|uses? cookies|(?:please )?enable javascript"
    r"|(?:sign up for|subscribe to) (?:our|the)\b.{0,40}\bnewsletter|sign up for|subscribe to"
    r"|log ?in to (?:your account|continue|comment|reply)|log ?in to|click here"
    r"|share (?:this|on)(?: (?:article|page|post|story|facebook|twitter|linkedin|whatsapp))?|read more"
    r"|alle rechte vorbehalten|datenschutz(?:erklärung|hinweise?)?|tous droits réservés"
    r"|politique de confidentialité|todos los derechos reservados|política de privacidad)\b",
    re.IGNORECASE,
)
BOILERPLATE_WORDS = 30

JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean"
)


def line_passes(line: str) -> bool:
    """Whether a line reads as running text: it is long or has a sentence's end, isn't mostly
    separators as menus are, and isn't mostly a known notice. Lines without a word pass."""
    words = len(line.encode().split())
    if not words:
        return True
    if words <= TITLE_WORDS and not SENTENCE_END.search(line.rstrip(WHITE)) and not SENTENCE_INSIDE.search(line):
        return False
    if 5 * len(SEPARATORS.findall(line)) >= words:
        return False
    return words > BOILERPLATE_WORDS or 2 * sum(len(m[0].split()) for m in BOILERPLATE.finditer(line)) <= words


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str | None) -> tuple[tuple, str]:
    """The figures of ``JUDGED`` after ``doc_id``, and the text without its failed lines."""
    text = text or ""
    words = text.encode().split()  # of bytes, split() parts at exactly the white space above
    lines = text.split("\n")
    seen, repeats, lost, passed = set(), 0, 0, []
    for line in lines:
        count = len(line.encode().split())
        repeats += line in seen and count > 0
        seen.add(line)
        if line_passes(line):
            passed.append(line)
        else:
            lost += count
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    figures = (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated,
        lost,
        failed,
        not failed and 100 * lost <= MAX_LOST_PERCENT * len(words),
    )
    return figures, "\n".join(passed)


def judged_documents(docs: DataFrame) -> DataFrame:
    """One row of ``JUDGED`` for each row of ``docs``; a null text counts as empty and fails."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            figures = zip(*(judge(text)[0] for text in _texts(batch)), strict=True)
            names = [field.split()[0] for field in JUDGED.split(", ")]
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures)], names)

    return docs.select(docs.doc_id.cast("long"), "text").mapInArrow(rows, JUDGED)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, all columns, with failed lines cut from ``text``.

    Where there is an ``n_chars`` column, it then counts the new text's characters.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            results = [judge(text) for text in _texts(batch)]
            texts = {"text": [text for _, text in results]}
            if "n_chars" in batch.schema.names:
                texts["n_chars"] = [len(text) for _, text in results]
            for name, values in texts.items():
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.types[at]))
            yield batch.filter(pa.array([figures[-1] for figures, _ in results], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """One text at a time, so that a batch isn't held twice."""
    return (value.as_py() for value in batch.column(batch.schema.get_field_index("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures and the verdict for every document."""
    return judged_documents(table(spark, tables_dir, "documents"))
