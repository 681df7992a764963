"""Line-first cleaning: judge every line, drop the failures, then reject texts that lost too much.

A page that is mostly prose keeps its prose and loses its menus; a page that is
mostly menus, shouting or symbols loses most of its text and is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = {"|", ">", "<", "»", "«", "•", "·", "/", "-", "–", "::"}
ENDS = re.compile(r"[.!?…:;。！？।؟][\"'”’»)\]]*$")
BOILERPLATE = re.compile(
    r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)"
    r"|sign (?:in|up)|log ?in|subscribe to|share (?:this|on)|read more|back to top|skip to content|lorem ipsum)\b")

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_failure(line: str) -> str | None:
    """Why a line is not prose, or None: ``navigation``, ``symbols``, ``shouting``, ``boilerplate`` or ``punctuation``.

    * navigation: separators stand between the words of the line;
    * symbols: more than one symbol for every four words;
    * shouting: at least four words, nearly all letters upper case;
    * boilerplate: at most 15 words with a phrase of site furniture;
    * punctuation: at most three words without an end mark, or a longer line of ten words or more
      without any comma or end mark at all.
    """
    words = WORD.findall(line)
    if not words:
        return None
    if sum(w in SEPARATORS for w in words) * 5 > len(words):
        return "navigation"
    if sum(line.count(s) for s in SYMBOLS) * 4 > len(words) and len(words) >= 4:
        return "symbols"
    if len(words) >= 4:
        upper, lower = sum(map(str.isupper, line)), sum(map(str.islower, line))
        if upper > 4 * lower and upper >= 8:
            return "shouting"
    if len(words) <= 15 and BOILERPLATE.search(line):
        return "boilerplate"
    if not ENDS.search(line.rstrip(SPACES)) and (len(words) <= 3 or len(words) >= 10 and not re.search(r"[.,;:!?。，]", line)):
        return "punctuation"
    return None


def clean(text: str) -> tuple[str, float]:
    """The text without failed lines and the share of its word characters that went with them.

    A line equal to an earlier one goes too. Lines without words stay.
    """
    kept, seen, total, lost = [], set(), 0, 0
    for line in text.split("\n"):
        size = len(line) - sum(map(line.count, SPACES))
        total += size
        if size and (line in seen or line_failure(line)):
            lost += size
        else:
            kept.append(line)
        if size:
            seen.add(line)
    return "\n".join(kept), lost / total if total else 0.0


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated three-word windows."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    again = {w for w, n in Counter(windows).items() if n > 1}
    repeated, covered = 0, 0
    if again:
        for i, window in enumerate(windows):
            if window in again:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _judge(column: pa.Array) -> pa.Array:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    found = [(*measures(t), *clean(t)) for t in (x or "" for x in column.to_pylist())]
    values = list(zip(*found)) or [()] * (len(names) + 2)
    return pa.StructArray.from_arrays(
        [*(pa.array(v, pa.int64()) for v in values[:-2]), pa.array(values[-2], pa.string()), pa.array(values[-1], pa.float64())],
        names=[*names, "clean_text", "lost"])


def judge(documents: DataFrame, text: str = "text", max_lost: float = MAX_LOST, into: str = "quality") -> DataFrame:
    """The rows of ``documents`` with a struct column named by ``into``.

    It holds the measures, ``clean_text``, ``lost`` (share of word characters
    removed), ``base_failed`` (too few words, or over half of them repeated)
    and ``kept``. NULL and empty texts have no words, so they fail.
    """
    use_small_batches(documents.sparkSession)
    # Declared nondeterministic so that a filter on the verdict does not judge every text a second time.
    verdict = F.arrow_udf(_judge, f"{MEASURES}, clean_text string, lost double").asNondeterministic()
    judged = documents.withColumn(into, verdict(F.col(text)))
    q = F.col(into)
    failed = (q.n_words < MIN_WORDS) | (q.n_repeat_words > MAX_REPEATED * q.n_words)
    return judged.withColumn(into, q.withField("base_failed", failed)
                             .withField("kept", ~failed & (q.lost <= max_lost)))


def keep_clean(documents: DataFrame) -> DataFrame:
    """The documents that pass, in their own columns, with the failed lines removed from ``text``."""
    columns = [F.col("_verdict.clean_text").alias("text") if c == "text"
               else F.length("_verdict.clean_text").cast(documents.schema[c].dataType).alias(c) if c == "n_chars"
               else F.col(f"`{c}`") for c in documents.columns]
    return judge(documents, into="_verdict").where("_verdict.kept").select(columns)


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return judge(documents).select("doc_id", *(f"quality.{n}" for n in names), "quality.base_failed", "quality.kept")
