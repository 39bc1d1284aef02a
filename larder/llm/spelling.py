"""Spelling variants: each word beside the more frequent word it differs from by one letter.

Two words one letter apart share the first or the second half of either.  So a
word looks for near words in two places: among the words that begin with its
first half, and, read backwards, among those that end with its second half.

Each place is an index of its words in which a match grows letter by letter: the
words are written one after the other with a mark after each, and all their
endings are ranked, so that a string's occurrences are an interval of ranks and one
more letter narrows it.  One such index is read forwards and one backwards; each
finds its half exactly and then goes on over the other half, allowing one letter to
be replaced, inserted or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import map_texts, slices, stored

LETTERS = "A-Za-zÀ-ÿ"
BATCH_BYTES = 1 << 22
PLACE_WORDS = 50_000  # words with one half in common that are indexed together; more are dealt out over several places
TASK_ROWS = 80_000
ASKED = 8_000  # words looked for at once


def _counts(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(0), "")
        for part in slices(texts, BATCH_BYTES):
            # Runs of letters can't hold white space, so only distinct strings between it are looked at.
            strings = pc.ascii_split_whitespace(pc.ascii_lower(texts[part])).values.value_counts()
            runs = pc.split_pattern_regex(strings.field("values"), f"[^{LETTERS}]+")
            table = pa.table({"word": runs.values, "n": strings.field("counts").take(pc.list_parent_indices(runs))})
            table = table.filter(pc.greater_equal(pc.utf8_length(table["word"]), shortest))
            yield from table.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """word and n of all runs of letters with ``shortest`` or more letters that occur ``least`` times or more; A to Z in lower case."""
    counted = map_texts(docs.select("text"), lambda batches: _counts(batches, shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Index:
    """The words of one place, in rows of letters padded with zeros; a match grows to the right."""

    def __init__(self, words: np.ndarray):
        backwards = np.pad(words[:, ::-1], ((0, 0), (0, 1)))
        used = backwards > 0
        used[:, -1] = True  # the mark after each word
        self.owner = np.nonzero(used)[0]
        self.letters, signs = np.unique(backwards[used], return_inverse=True)
        self.size, self.words = len(signs), len(words)
        # Rank all endings; the marks are ranked by their place, so that an ending stops at its mark.
        rank = np.where(signs == 0, np.cumsum(signs == 0) - 1, self.words + signs)
        known, distinct = 1, 0
        while distinct < self.size:
            ordered, rank = np.unique(rank * (2 * self.size) + np.append(rank[known:], np.zeros(min(known, self.size), np.int64)), return_inverse=True)
            known, distinct = 2 * known, len(ordered)
        self.start = np.argsort(rank)  # where the ending of each rank begins
        self.before = signs[self.start - 1]  # the letter before it
        self.keys = np.sort(self.before * self.size + np.arange(self.size))

    def signs(self, letters: np.ndarray) -> np.ndarray:
        """Letters as numbers of this index; one that it lacks gets a number that matches nothing."""
        at = np.searchsorted(self.letters, letters)
        return np.where(self.letters[np.minimum(at, len(self.letters) - 1)] == letters, at, len(self.letters))

    def grow(self, low: np.ndarray, high: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches with one more letter."""
        return np.searchsorted(self.keys, sign * self.size + low), np.searchsorted(self.keys, sign * self.size + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval's number, letter) for each letter that goes on from some match in an interval."""
        kinds, sizes = len(self.letters), high - low
        wide, slim = np.flatnonzero(sizes > kinds), np.flatnonzero(sizes <= kinds)
        first = np.cumsum(sizes[slim]) - sizes[slim]
        ranks = np.arange(sizes[slim].sum()) + np.repeat(low[slim] - first, sizes[slim])
        pairs = np.unique(np.repeat(slim, sizes[slim]) * kinds + self.before[ranks])
        pairs = np.concatenate([pairs, (wide[:, None] * kinds + np.arange(kinds)).ravel()])
        pairs = pairs[pairs % kinds > 0]
        return pairs // kinds, pairs % kinds

    def near(self, asked: np.ndarray, half: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``asked``, row of the index) for all words one letter apart that share the first ``half`` letters.

        ``own`` tells which of the asked words are in the index.
        """
        sizes, signs = (asked > 0).sum(axis=1), self.signs(np.pad(asked, ((0, 0), (0, 2))))
        row, low, high = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), self.words)
        open_ends = []
        for at in range(asked.shape[1] + 1):
            if at >= half:
                more = (high - low > own[row]) & (at <= sizes[row])  # someone else begins like this
                row, low, high = row[more], low[more], high[more]
                inside = at < sizes[row]
                which, sign = self.next_letters(low, high)
                other = ~inside[which] | (sign != signs[row[which], at])
                which, sign = which[other], sign[other]
                new_low, new_high = self.grow(low[which], high[which], sign)
                open_ends.append((row[which], np.full(len(which), at), new_low, new_high))  # a letter more
                replaced = inside[which]
                open_ends.append((row[which][replaced], np.full(replaced.sum(), at + 1), new_low[replaced], new_high[replaced]))
                # Of equal letters in a row, only the last is left out.
                less = inside & ((at + 1 == sizes[row]) | (signs[row, at] != signs[row, at + 1]))
                open_ends.append((row[less], np.full(less.sum(), at + 1), low[less], high[less]))
            low, high = self.grow(low, high, signs[row, at])
        row, at, low, high = (np.concatenate(parts) for parts in zip(*open_ends, strict=True))
        rows, words = [], []
        while len(row):
            done = at == sizes[row]
            first, last = self.grow(low[done], high[done], np.zeros(done.sum(), np.int64))
            rows.append(row[done][last > first])
            words.append(self.owner[self.start[self.keys[first[last > first]]]])  # at most one: the words are distinct
            row, at, low, high = row[~done], at[~done], low[~done], high[~done]
            low, high = self.grow(low, high, signs[row, at])
            left = high > low
            row, at, low, high = row[left], at[left] + 1, low[left], high[left]
        return np.concatenate([row, *rows]), np.concatenate([row, *words])


def letters(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint32).reshape(len(words), -1).astype(np.int64)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word asked in this task, its near words of one place: their number and the most frequent."""
    rows = list(batches)
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    for backwards, half in zip(*table.group_by(["backwards", "half"]).aggregate([]).to_pydict().values(), strict=True):
        place = table.filter(pc.and_(pc.equal(table["backwards"], backwards), pc.equal(table["half"], half)))
        listed = place.filter(place["listed"])
        if not len(listed):
            continue
        width = f"<U{pc.max(pc.utf8_length(place['string'])).as_py()}"
        strings, first = np.unique(np.array(listed["string"].to_pylist(), width), return_index=True)
        counts, index = listed["n"].to_numpy()[first], Index(letters(strings))
        asked = np.unique(np.array(place.filter(place["asked"])["string"].to_pylist(), width))
        words = np.array([string[::-1] for string in strings.tolist()], width) if backwards else strings
        order = np.argsort(np.argsort(words))
        for start in range(0, len(asked), ASKED):
            some = asked[start:start + ASKED]
            row, word = index.near(letters(some), half, np.isin(some, strings).astype(np.int64))
            if backwards:  # words that share the other half too are found by reading forwards
                new = [not other.endswith(string[half:]) for string, other in zip(some[row].tolist(), strings[word].tolist(), strict=True)]
                row, word = row[new], word[new]
            best = np.lexsort([order[word], -counts[word], row])
            row, word = row[best], word[best]
            rows, first, times = np.unique(row, return_index=True, return_counts=True)
            names = [string[::-1] if backwards else string for string in some[rows].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(times), pa.array(words[word[first]].tolist(), pa.string()),
                                              pa.array(counts[word[first]])], ["word", "n_near", "near", "near_n"])


def places(words: DataFrame) -> DataFrame:
    """Where each word is listed and where it asks for near words: backwards, half (letters of it), string, n, listed, asked."""
    size = F.char_length("word")

    def side(backwards: bool, string: Column) -> Column:
        # A near word may be one letter shorter or longer, so a word is listed for two lengths of the half.
        least = F.floor((size - 1 + int(backwards)) / 2).cast("int")
        own = F.floor((size + int(backwards)) / 2).cast("int")
        return F.transform(F.array(least, least + 1), lambda half: F.struct(
            F.lit(backwards).alias("backwards"), half.alias("half"), string.alias("string"), (half == own).alias("asked")))

    rows = words.select("n", F.inline(F.concat(side(False, F.col("word")), side(True, F.reverse("word")))))
    rows = rows.withColumn("key", F.xxhash64("backwards", F.left("string", F.col("half"))))
    crowded = stored(rows.groupBy("key").count().where(F.col("count") > PLACE_WORDS), "crowded")
    rows = rows.join(crowded, "key", "left").withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / PLACE_WORDS).cast("int"))
    home = F.pmod(F.xxhash64("string"), F.col("parts"))
    rows = rows.select("*", home.alias("home"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return rows.withColumn("listed", F.col("part") == F.col("home")).where("listed or asked")


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near (the most frequent near word, then the first by code points) and near_n, for words that have any."""
    tasks = words.count() * 4 // TASK_ROWS + 1
    dealt = places(words).repartition(tasks, "key", "part").select("backwards", "half", "string", "n", "listed", "asked")
    found = dealt.mapInArrow(_near, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.col1")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root for all rows (word, form): the last word that forms lead to.

    A form is at least twice as frequent as its word, so chains are short; each
    round halves them.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of all words of the corpus.

    form is the most frequent near word if it occurs at least ``times`` as often as
    the word, else null; root is the word that forms lead to in the end, or the
    word itself.  Null and empty texts have no words; an empty table gives no rows;
    repeated rows count as often as they occur; other columns are ignored.
    """
    words = stored(count_words(docs, shortest, least), "words")
    near = near_words(words)
    form = F.when(F.col("near_n") >= times * F.col("n"), F.struct(F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    placed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("to")).select("word", "n", "n_near", "to.*"), "variants")
    ends = roots(placed.where("form is not null"))
    return placed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
