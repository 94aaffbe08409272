"""Spelling variants: group words that differ by one letter under their most frequent form.

Words are arranged in a trie by how often each group of letters stands in them, one
group after the other. An inserted letter adds one to one count, a deleted letter
takes one away, and a replaced letter does both or neither. So a search through the
trie that may spend one surplus and one deficit finds all words that differ by one
letter, and the words in the leaves it reaches are compared letter by letter.

The upper levels of the trie deal the words out to tasks, and every word is sent to
all nodes that its search reaches. The more words, the more levels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.session import stored_step

#: Latin letters: a-z, A-Z as a-z, and U+00C0 to U+00FF as they are. All else ends a word.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: The levels of the trie; the last stands for all other letters. Four bits of a key hold one count, at most 15.
GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "u", "cmg", "bfpvwy", "")
BITS, MOST = 4, 15
#: Words up to this length are compared in one go for many pairs.
WIDTH = 32
#: Counts are handed on when so many different words are held.
HELD_WORDS = 100_000
#: So many pairs of words are compared at once.
PAIRS = 100_000


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``least_length`` letters and ``least_count`` occurrences.

    Words are runs of Latin letters in whole texts; only A-Z are lower-cased. Null texts have none.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def close(found: Counter[bytes]) -> pa.RecordBatch:
        kept = [word for word in found if len(word) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array((w.decode("latin-1") for w in kept), pa.string()), pa.array((found[w] for w in kept), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch[0]:
                if text.is_valid:
                    found.update(text.as_py().encode("latin-1", "replace").translate(_LETTERS).split())
                if len(found) >= HELD_WORDS:
                    yield close(found)
                    found.clear()
        yield close(found)

    counted = docs.select(text_col).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_key(word: str) -> int:
    """The counts of the letter groups of a word, the first group in the highest bits."""
    key, rest = 0, len(word)
    for group in GROUPS[:-1]:
        n = sum(map(word.count, group))
        rest -= n
        key = key << BITS | min(n, MOST)
    return key << BITS | min(rest, MOST)


def near_keys(asked: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of equal keys, and of keys where ``stored`` has one more of one group and then, perhaps, one less of a later one.

    Both are sorted and without repeats. The trie's nodes are the beginnings of the
    stored keys; all searches go down it together, level by level.
    """
    who, node, spent = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int8)
    for level in range(len(GROUPS) - 1, -1, -1):
        nodes = np.unique(stored >> BITS * level)
        count = asked[who] >> BITS * level & MOST
        surplus, deficit = (spent == 0) & (count < MOST), (spent == 1) & (count > 0)
        child = (node << BITS) + count
        who = np.concatenate([who, who[surplus], who[deficit]])
        node = np.concatenate([child, child[surplus] + 1, child[deficit] - 1])
        spent = np.concatenate([spent, spent[surplus] + 1, spent[deficit] + 1])
        there = nodes[np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)] == node
        who, node, spent = who[there], node[there], spent[there]
    return who, np.searchsorted(stored, node)


def one_letter_apart(words: list[str]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells for pairs of positions in ``words`` whether one inserted, deleted or replaced letter separates the two words."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    rows = [np.array([w.encode("latin-1")[::step] if len(w) <= WIDTH else b"" for w in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH) for step in (1, -1)]

    def shared(letters: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differ = letters[left] != letters[right]
        return np.where(differ.any(1), differ.argmax(1), WIDTH)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        longest = np.maximum(sizes[left], sizes[right])
        near = np.abs(sizes[left] - sizes[right]) <= 1
        short = np.flatnonzero(near & (longest <= WIDTH))
        # All letters but one belong to the common beginning or the common end.
        near[short] = shared(rows[0], left[short], right[short]) + shared(rows[1], left[short], right[short]) >= longest[short] - 1
        for k in np.flatnonzero(near & (longest > WIDTH)):
            a, b = sorted((words[left[k]], words[right[k]]), key=len)
            at = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
            near[k] = a[at + (len(a) == len(b)):] == b[at + 1:]
        return near

    return compare


def _near_in_node(table: pa.Table) -> pa.Table:
    """For the words sent to one node of the trie (``own`` marks those that stand in it): how many near words each found, and the most frequent of them."""
    table = table.sort_by("key")
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    keys, own = table["key"].to_numpy(), np.flatnonzero(table["own"].to_numpy())
    asked, first, size = np.unique(keys, return_index=True, return_counts=True)
    stored, own_first, own_size = np.unique(keys[own], return_index=True, return_counts=True)
    who, leaf = near_keys(asked, stored)
    ends, compare = np.cumsum(size[who] * own_size[leaf]), one_letter_apart(words)
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        at = np.arange(start, min(start + PAIRS, ends[-1]))
        pair = np.searchsorted(ends, at, side="right")
        at = at - (ends[pair] - size[who[pair]] * own_size[leaf[pair]])
        left = first[who[pair]] + at // own_size[leaf[pair]]
        right = own[own_first[leaf[pair]] + at % own_size[leaf[pair]]]
        once = (keys[left] != keys[right]) | (left < right)  # words of one leaf meet twice
        left, right = left[once], right[once]
        near = compare(left, right)
        lefts.append(left[near])
        rights.append(right[near])
    word, other = np.concatenate(lefts + rights), np.concatenate(rights + lefts)
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(table["word"]).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], word))
    found, best, count = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][best]
    return pa.table({"word": table["word"].take(pa.array(found)), "n_near": pa.array(count, pa.int64()),
                     "best": table["word"].take(pa.array(best)), "best_n": pa.array(n[best], pa.int64())})


def near_words(words: DataFrame, words_per_node: int = 20_000) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` for every word with near words: their number, and the most frequent of them (then the smallest).

    ``words`` has distinct ``word`` and ``n``. Nodes hold up to ``words_per_node``
    words, unless even the whole trie can't tell more apart.
    """

    @F.arrow_udf("bigint")
    def key(column: pa.Array) -> pa.Array:
        return pa.array([letter_key(w.as_py()) for w in column], pa.int64())

    keyed = stored_step(words.select("word", "n", key("word").alias("key")), "spelling")
    for levels in range(2, len(GROUPS) + 1):
        node = F.shiftright("key", BITS * (len(GROUPS) - levels))
        nodes = keyed.groupBy(node.alias("node")).agg(F.count("*").alias("size"))
        if (nodes.agg(F.max("size")).first()[0] or 0) <= words_per_node:
            break
    ones = [1 << BITS * level for level in range(levels - 1, -1, -1)]
    steps = [0, *ones, *(up - down for k, up in enumerate(ones) for down in ones[k + 1:])]
    reached = F.array_distinct(F.array(*[F.col("at") + s for s in steps]))
    sent = keyed.select("*", node.alias("at")).select("word", "n", "key", "at", F.explode(reached).alias("node"))
    rows = sent.join(nodes.select("node"), "node", "left_semi").select("node", "word", "n", "key", (F.col("node") == F.col("at")).alias("own"))
    found = rows.groupBy("node").applyInArrow(lambda t: _near_in_node(t), "word string, n_near bigint, best string, best_n bigint")
    top = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("top"))
            .select("word", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n")))


def group_variants(words: DataFrame, ratio: float = 2, words_per_node: int = 20_000) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (distinct ``word`` and ``n``).

    A word's form is the most frequent word that differs by one letter, if it is at
    least ``ratio`` (over 1) times as frequent; otherwise null. Following forms to the
    last leads to the root, which names the group; a word without form is its own root.
    An empty table gives an empty result.
    """
    words = stored_step(words.select("word", "n"), "spelling")  # read several times below
    near = near_words(words, words_per_node)
    joined = words.join(near, "word", "left").withColumn("has", F.coalesce(F.col("best_n") >= ratio * F.col("n"), F.lit(False)))
    forms = stored_step(joined.select("word", F.when(F.col("has"), F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                                      F.when(F.col("has"), F.col("best_n")).alias("form_n")), "spelling")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the frequency, so chains are short; a round doubles how far a word looks along its chain.
    most, least = forms.agg(F.max("n"), F.min("n")).first()
    longest = math.log(max(most or 1, 1) / max(least or 1, 1), ratio)
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored_step(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
