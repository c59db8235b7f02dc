"""Groups words that differ by one letter under their most frequent spelling.

Two words one edit apart agree on two of the three thirds of their letters.  So
every word goes, once with each third moved to its end, to the words that share
its other letters, where they lie sorted.  Each word is compared with that list
by the banded edit matrix.  A neighbour in the list keeps the
matrix rows of the letters it shares with the word before it, and once a row
exceeds one edit, all following words with the same beginning are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What parts words: all but A-Z, a-z and U+00C0 to U+00FF.  Java matches these ranges
#: several times as fast as the letters negated.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BEST = "word string, n_near long, near_n long, near string"


def letter_words(docs: DataFrame, shortest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of at least ``shortest`` letters of every text as ``(doc_id, word)``, A-Z in lower case.

    A null text has none.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.split(F.col(text_col), BETWEEN)).alias("word"))
    return words.where(F.length("word") >= shortest).withColumn("word", F.translate("word", _CAPITALS, _SMALL))


def scan(asked: str, words: list[str], shared: list[int], start: int) -> list[int]:
    """Places in a sorted list of the words exactly one edit from ``asked``.

    ``shared`` holds how many first letters each word has in common with the one
    before it; all words have the first ``start`` letters of ``asked``.  Row k of
    the edit matrix compares a word's first k letters with k - 1, k and k + 1
    letters of ``asked``; other entries of the row are two or more.
    """
    size, found = len(asked), []
    rows = [(1, 0, 1)] * (start + 1)
    place, count = 0, len(words)
    while place < count:
        word = words[place]
        depth = min(len(rows) - 1, shared[place]) if place else start
        del rows[depth + 1:]
        less, even, more = rows[depth]
        while depth < len(word) and depth <= size:
            letter = word[depth]
            depth += 1
            # Letters of ``asked`` at the three columns of this row.
            a = less + (depth < 2 or asked[depth - 2] != letter) if depth > 1 else 2
            a = min(a, even + 1)
            b = min(even + (depth > size or asked[depth - 1] != letter), a + 1, more + 1)
            c = min(more + (depth >= size or asked[depth] != letter), b + 1)
            less, even, more = a, b, c
            rows.append((a, b, c))
            if a > 1 and b > 1 and c > 1:
                break
        else:
            gap = size - len(word)
            if -1 <= gap <= 1 and rows[len(word)][gap + 1] == 1:
                found.append(place)
            place += 1
            continue
        # No word with these first letters can be near.
        place += 1
        while place < count and shared[place] >= depth:
            place += 1
    return found


def thirds(longer: int, part: int) -> tuple[int, int]:
    """Where the given third (0 to 2) of a word of ``longer`` letters begins and ends."""
    return part * longer // 3, (part + 1) * longer // 3


def near_words(group: list[tuple[str, int]], longer: int, part: int) -> list[tuple[str, int, int, str]]:
    """Per word of a sorted group its number of near words there and the most frequent one.

    Words have ``longer`` letters or one less, with one third moved to the end,
    and agree on all other letters.  A pair is counted in one group only: that of
    its longer word's length and of the third in which the first difference lies.
    """
    first, last = thirds(longer, part)
    start = first + longer - last
    turned = [w for w, _ in group]
    words = [w[:first] + w[start:] + w[first:start] for w in turned]
    shared = [0] * len(words)
    for k in range(1, len(words)):
        a, b, n = turned[k - 1], turned[k], start
        while n < len(a) and n < len(b) and a[n] == b[n]:
            n += 1
        shared[k] = n
    best: dict[int, tuple[int, int, str]] = {}

    def count(word: int, near: int) -> None:
        seen, most, name = best.get(word, (0, -1, ""))
        times, spelling = group[near][1], words[near]
        if times > most or (times == most and spelling < name):
            most, name = times, spelling
        best[word] = (seen + 1, most, name)

    for k, word in enumerate(words):
        if len(word) < longer:
            continue
        for near in scan(turned[k], turned, shared, start):
            other = words[near]
            differs = first
            while differs < len(other) and word[differs] == other[differs]:
                differs += 1
            if differs < last:
                count(k, near)
                if len(other) < longer:
                    count(near, k)
    return [(words[k], seen, times, name) for k, (seen, times, name) in best.items()]


def most_frequent_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Per word of ``(word, n)`` that has near words, how many and the most frequent one (see ``_BEST``)."""
    sides = []
    for part in range(3):
        for more in (0, 1):
            longer = F.length("word") + more
            first, last = (F.floor((part + k) * longer / 3).cast("int") for k in (0, 1))
            turned = F.concat(F.substring("word", F.lit(1), first), F.right(F.col("word"), longer - last),
                              F.substring("word", first + 1, F.length("word") - first - longer + last))
            sides.append(F.struct(F.lit(part).alias("part"), longer.alias("longer"),
                                  F.substring(turned, F.lit(1), first + longer - last).alias("same"),
                                  turned.alias("turned")))
    keys = ["part", "longer", "same"]
    rows = (vocabulary.select("n", F.explode(F.array(*sides)).alias("s")).select("s.*", "n")
            .repartition(*keys).sortWithinPartitions(*keys, "turned"))
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        group: list[tuple[str, int]] = []
        now = (0, 0, "")
        for batch in batches:
            for part, longer, same, turned, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (part, longer, same) != now:
                    if len(group) > 1:
                        found += near_words(group, now[1], now[0])
                    now, group = (part, longer, same), []
                group.append((turned, n))
            if found:
                yield _rows(found, schema)
                found = []
        if len(group) > 1 and (found := near_words(group, now[1], now[0])):
            yield _rows(found, schema)

    largest = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("near")))
    return (rows.mapInArrow(search, _BEST).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), largest.alias("best"))
            .select("word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near")))


def _rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def follow_forms(forms: DataFrame) -> DataFrame:
    """From ``(word, form)`` rows to ``(word, root)``: the last form that each word leads to.

    Every round doubles the steps taken, so the number of rounds grows with the
    logarithm of the longest chain.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5,
                      word_col: str = "word") -> DataFrame:
    """Group the words of a corpus, given one row per occurrence, with their frequent near spellings.

    Returns per distinct word of at least ``shortest`` letters and ``least``
    occurrences: ``word``, ``form`` (its most frequent near word, if that is
    ``ratio`` times as frequent, else null), ``root`` (the last word reached by
    following forms), ``n``, ``n_near`` and ``form_n``.  Near words differ by one
    inserted, deleted or replaced letter.

    * Of equally frequent near words the first in code-point order counts.
    * Null words are left out; other columns are ignored.
    * An empty input gives an empty result.

    ``shortest`` is at least 2 and ``ratio`` above 1, so that forms never lead in circles.
    """
    word = F.col(word_col)
    vocabulary = (words.select(word.alias("word")).where(F.length("word") >= shortest)
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)).checkpoint()
    near = most_frequent_neighbours(vocabulary)
    better = F.col("near_n") >= ratio * F.col("n")
    found = (vocabulary.join(near, "word", "left")
             .select("word", F.when(better, F.col("near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(better, F.col("near_n")).alias("form_n"))).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
