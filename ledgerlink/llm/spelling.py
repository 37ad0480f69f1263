"""Spelling variants: rare words grouped under a frequent word one letter away.

Words one inserted, deleted or replaced letter apart have letter multisets that differ
in at most two members.  Those members are dealt into ``PARTS`` parts, so at least
``PARTS - 2`` parts agree as a whole.  Each choice of that many parts gives a signature,
and words are compared only where a signature is equal.  The edit also leaves the first or
the last three letters as they are.  A signature holds one of the two, which keeps words
made of the same letters in another order apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.terms import rows_of
from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.session import stage

#: Shortest words looked at, in letters; the signatures need six.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is at least so many times as frequent as its variant.
TIMES = 5
#: One in so many words of a document loses a letter, chosen by a checksum.
SLIP = 199
PARTS = 4
#: Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Runs of at least LEAST_LETTERS letters a-z or U+00C0 to U+00FF, in UTF-8.
LONG_RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % LEAST_LETTERS)


def with_slip(run: bytes, checksum: int) -> bytes:
    """The run without one of its letters."""
    letters = run.decode()
    at = checksum % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def count_words(df: DataFrame, key: str = "doc_id", text: str = "text", slip: int = SLIP) -> DataFrame:
    """``word, n``: words of at least LEAST_LETTERS letters and their occurrences in all texts."""
    def counts(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()),
                                           pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for doc, data in rows_of(batches, "key", "text"):
            start = crc32(f"{'' if doc is None else doc}:".encode())
            for run, times in Counter(LONG_RUNS.findall((data or b"").lower())).items():
                checksum = crc32(run, start)
                if checksum % slip == 0:
                    run = with_slip(run, checksum)
                    if len(run.decode()) < LEAST_LETTERS:
                        continue
                found[run] += times
            if len(found) > HELD_WORDS:
                yield counts(found)
                found = Counter()
        yield counts(found)

    source = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1 << 16)
def member(letter: str, nth: int) -> tuple[int, int]:
    """Part and hash of the nth occurrence of a letter in a word."""
    low, high = (crc32(f"{letter}{nth}{salt}".encode()) for salt in "ab")
    return low % PARTS, high << 32 | low


def signatures(word: str) -> list[int]:
    """Hashes of which two words one letter apart share at least one."""
    parts, seen = [0] * PARTS, {}
    for letter in word:
        seen[letter] = nth = seen.get(letter, 0) + 1
        part, value = member(letter, nth)
        parts[part] += value
    out = []
    for end in ("<" + word[:3], word[-3:] + ">"):
        for chosen in combinations(range(PARTS), PARTS - 2):
            out.append(hash((crc32(end.encode()), chosen, *(parts[p] for p in chosen))))
    return out


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: each pair of words exactly one inserted, deleted or replaced letter apart, once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [signatures(w) for w in batch.column("word").to_pylist()]
            at = pa.array([i for i, s in enumerate(signs) for _ in s], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([x for s in signs for x in s], pa.int64()), batch.column("word").take(at),
                                              batch.column("n").take(at)], ["signature", "word", "n"])

    signed = words.mapInArrow(sign, "signature long, word string, n long")
    one, other = (signed.select("signature", F.col("word").alias(w), F.col("n").alias(f"n_{w}")) for w in "ab")
    close = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    # Each word has a dozen signatures, far more data than its file shows; a plan by file size would send them all to every task.
    return one.join(other.hint("merge"), (one["signature"] == other["signature"]) & close).select("a", "n_a", "b", "n_b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last form on each word's way.

    A form is more frequent than its word by a factor, so ways are short and have no circles.  Each
    round doubles the steps taken.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), name="roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(dealt_anew(ahead), "root", "left").select("word", F.coalesce("next", "root").alias("root")), name="roots")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct words with their counts ``word, n``.

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that is at least ``times`` as frequent; else null.  ``root`` ends the chain of forms.
    """
    pairs = stage(near_words(words), name="near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= times * F.col("n")
    known = stage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
                               F.when(has_form, F.col("form_n")).alias("form_n")), name="forms")
    roots = follow_forms(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of the frequent words of all texts.

    Null and empty texts have no words; a null key counts as an empty one.  Repeated rows count
    each time.  An empty table gives no rows; other columns are not read.
    """
    return group_variants(stage(count_words(df, key, text).where(F.col("n") >= LEAST_COUNT), name="words"))


def document_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
