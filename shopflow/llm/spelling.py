"""Group spelling variants: words that differ by one letter from a far more frequent word.

Near words are found by pivotal grams. The letter pairs of a word, rarest
first, give a short prefix, and two disjoint pairs of that prefix are its
pivots. One edit can't touch both, so of two near words one has a pivot that
is in the other's prefix.

Tables that grow with the vocabulary are joined by sorting. Spark judges their
size by the short list of words they come from, and would send them whole
through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, stored, text_rows

#: What counts as a word: Latin letters, with the accented ones of western Europe.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words a task counts before it passes its counts on.
COUNTED = 200_000


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A-Z lower-cased. Null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        pass_on = lambda: pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                counts.update(LETTERS.findall((text or "").encode().lower().decode()))
            if len(counts) > COUNTED:
                yield pass_on()
                counts.clear()
        yield pass_on()

    return text_rows(docs, id_col, text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(prefix: list[tuple[int, int]], weights: dict[int, int]) -> set[int]:
    """Positions of the two disjoint letter pairs in ``prefix`` (pairs of rank and position) with the smallest total weight.

    Goes through the prefix by position and keeps the lightest pair that
    ended before the current one starts.
    """
    by_place = sorted((place, weights[rank]) for rank, place in prefix)
    best: tuple[float, int, int] = (float("inf"), 0, 0)
    lightest: list[tuple[float, int]] = [(float("inf"), 0)]  # among the first i letter pairs
    ended = 0
    for place, weight in by_place:
        while ended < len(by_place) and by_place[ended][0] < place - 1:
            ended += 1
        before, at = lightest[ended]
        best = min(best, (before + weight, at, place))
        lightest.append(min(lightest[-1], (weight, place)))
    return {best[1], best[2]}


def _grams(words: DataFrame) -> DataFrame:
    """(word, n, at, pivot): position of each letter pair in a word's prefix, and whether it is a pivot.

    There are at most 8,100 different letter pairs, since words have 90
    different letters, so their frequencies fit into any task.
    """
    pairs = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
    frequency = {row["pair"]: row["count"] for row in pairs.groupBy("pair").count().collect()}
    order = {pair: rank for rank, pair in enumerate(sorted(frequency, key=lambda pair: (frequency[pair], pair)))}
    weights = {order[pair]: count for pair, count in frequency.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, pivots = [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                ranked = sorted((order[word[i : i + 2]], i) for i in range(len(word) - 1))
                # three pairs hold two disjoint ones; equal pairs count as one place in the order
                prefix = [pair for pair in ranked if pair[0] <= ranked[2][0]]
                chosen = choose_pivots(prefix, weights)
                rows += [row] * len(prefix)
                places += [place for _, place in prefix]
                pivots += [place in chosen for _, place in prefix]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*taken.columns, pa.array(places, pa.int32()), pa.array(pivots, pa.bool_())], ["word", "n", "at", "pivot"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, at int, pivot boolean")


def _keys() -> Column:
    """Keys under which a letter pair is compared with equal ones of other words.

    The one edit lies on one side of a letter pair that both words have. The
    other side is equal, and so is one half of the edited side. ``longer`` is
    true for keys that the word has as the one with the additional letter.
    """
    word, at, size = F.col("word"), F.col("at"), F.length("word")
    keys = []
    for side, same, edited, length in (
        (0, F.substring(word, F.lit(1), at + 2), F.substring(word, at + 3, size), size - at - 2),
        (1, F.substring(word, at + 1, size), F.substring(word, F.lit(1), at), at),
    ):
        for longer in (0, 1):
            shorter = length - longer
            half = (shorter / 2).cast("int")
            for end, part in ((0, F.substring(edited, F.lit(1), half)), (1, F.substring(edited, half + 1 + longer, length))):
                key = F.xxhash64(F.lit(side), same, shorter, F.lit(end), part)
                keys.append(F.struct(key.alias("key"), F.lit(bool(longer)).alias("longer")))
    return F.explode(F.array(*keys))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words that differ by exactly one letter inserted, deleted or replaced.

    ``words`` has distinct words (``word``, ``n``) of at least four letters.
    """
    keyed = _grams(words).select("word", "n", "pivot", _keys().alias("k")).select("word", "n", "pivot", "k.key", "k.longer")
    left, right = keyed.where("pivot").alias("a"), keyed.alias("b")
    near = F.expr("a.key = b.key AND NOT (a.longer AND b.longer) AND a.word <> b.word AND levenshtein(a.word, b.word, 1) = 1")
    both = F.array(
        F.struct(F.col("a.word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )
    return left.join(right.hint("merge"), near).select(F.inline(both)).groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from ``word`` to ``form`` lead in the end.

    Each round doubles the distance covered. A form is at least twice as
    frequent as its word, so there are few rounds.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Frequent words of all texts with the more frequent word that each is a spelling variant of.

    Returns word, form (the most frequent word one letter away, if it is at
    least twice as frequent; ties go to the first in code-point order; else
    null), root (the last word that forms lead to), n (occurrences), n_near
    (words one letter away) and form_n. Words have ``min_letters`` (four or
    more) and occur ``min_count`` times. Repeated rows count as often as they
    occur, null and empty texts have no words, and an empty table gives an
    empty result.
    """
    if min_letters < 4:
        raise ValueError("two disjoint letter pairs need words of at least four letters")
    counted = count_words(docs, id_col, text_col)
    words = stored(counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= 2 * F.col("n")
    found = words.join(near.hint("merge"), "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
