"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, a
logistic regression on hashed character 1- to 3-grams, predicts that bit of a
text's codeword. Decoding sums each bit's logistic loss against every codeword,
weighted by how reliable the bit's classifier was in training, and takes the
nearest codeword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Buckets of the hashed n-gram counts.
BUCKETS = 4096
#: Characters looked at in one step; bounds the memory of a long text.
BLOCK = 1 << 20
UNKNOWN = "und"

_folded: np.ndarray | None = None


def _fold_table() -> np.ndarray:
    """Lower case for every letter's code point and 0 for all others, built once per process."""
    global _folded
    if _folded is None:
        table = np.zeros(0x110000, dtype=np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _folded = table
    return _folded


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Unit-length square roots of the hashed n-gram counts of a whole text; None if it has no letters.

    Runs of other characters count as one space.
    """
    if not text:
        return None
    fold, counts = _fold_table(), np.zeros(BUCKETS)
    tail = np.zeros(1, dtype=np.uint32)
    letters = False
    for start in range(0, len(text) + 1, BLOCK):
        part = text[start:start + BLOCK] + (" " if start + BLOCK > len(text) else "")
        codes = fold[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        letters = letters or bool(codes.any())
        codes = np.concatenate([tail, codes])
        codes = codes[np.concatenate([[True] * min(len(tail), 2), (codes[len(tail[:2]):] != 0) | (codes[len(tail[:2]) - 1:-1] != 0)])]
        one = codes * np.uint32(2654435761)
        two = (one[:-1] ^ (codes[1:] * np.uint32(2246822519))) * np.uint32(3266489917)
        three = (two[:-1] ^ (codes[2:] * np.uint32(668265263))) * np.uint32(374761393)
        fresh = max(len(tail) - 1, 0)
        for grams, width in ((one, 1), (two, 2), (three, 3)):
            counts += np.bincount(grams[max(fresh + 2 - width, 0) if start else 0:] >> np.uint32(20), minlength=BUCKETS)
        tail = codes[-2:]
    if not letters:
        return None
    profile = np.sqrt(counts)
    return (profile / np.linalg.norm(profile)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class. Up to six classes use every distinct split, more use a spread-out random code."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = np.arange(1, 2 ** (classes - 1))
        return np.where((splits[None, :] >> np.arange(classes)[:, None]) & 1, 1.0, -1.0)
    bits, rng, best = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(7), (-1, None)
    for _ in range(100):
        code = rng.choice([-1.0, 1.0], size=(classes, bits))
        agree = code @ code.T - 2 * bits * np.eye(classes)
        distance = (bits - agree.max()) / 2
        if distance > best[0] and np.all(np.abs(code.sum(axis=0)) < classes):
            best = (distance, code)
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, profiles: np.ndarray) -> np.ndarray:
        """Probability-like closeness of each profile to each language's codeword; rows sum to 1."""
        margins = profiles @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margins * word) * self.trust).sum(axis=1) for word in self.code], axis=1)
        closeness = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return closeness / closeness.sum(axis=1, keepdims=True)


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of ``y`` (+1, -1) at once, by accelerated gradient steps."""
    w = np.zeros((x.shape[1] + 1, y.shape[1]), dtype=np.float32)
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    ahead, t = w, 1.0
    for _ in range(steps):
        slope = x.T @ (-y / (1 + np.exp(y * (x @ ahead)))) / len(x) + penalty * ahead
        nearer = (ahead - 2.0 * slope).astype(np.float32)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = nearer + np.float32((t - 1) / later) * (nearer - w), nearer, later
    return w[:-1], w[-1]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 2048) -> LanguageModel:
    """Train on a sample of ``labelled`` of at most ``max_rows`` different texts, spread evenly over the languages.

    The sample is chosen by text hash. Rows with a null language and texts
    without letters are left out. Whole texts are profiled inside Spark tasks;
    only the sampled profiles reach the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), codewords(0), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    each, scale = max(max_rows // len(sizes), 1), 1 << 30
    share = F.create_map(*[v for k, n in sizes.items() for v in (F.lit(k), F.lit(int(scale * min(1.0, (1.5 * each + 20) / max(n, 1)))))])

    @F.arrow_udf("array<float>")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_profile(t.as_py()) for t in texts], type=pa.list_(pa.float32()))

    drawn = (rows.where(F.pmod("h", F.lit(scale)) < share[F.col("lang")]).dropDuplicates(["lang", "h"])
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("rank") <= each)
             .select("lang", "h", profile("text").alias("profile")).where("profile is not null").orderBy("lang", "h").toArrow())
    names = np.array(drawn["lang"].to_pylist())
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel((), codewords(0), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    x = drawn["profile"].combine_chunks().values.to_numpy(zero_copy_only=False).reshape(-1, BUCKETS)
    code = codewords(len(languages))
    y = code[np.searchsorted(languages, names)].astype(np.float32)
    weights, bias = _fit_bits(x, y)
    right = ((x @ weights + bias) * y > 0).mean(axis=0)
    return LanguageModel(languages, code, weights, bias, np.clip(2 * right - 1, 0.05, 1))


def language_column(model: LanguageModel, text: Column | str, least_score: float = 0.5) -> Column:
    """``struct<lang_pred, score, ambiguous>`` of a whole text.

    ``lang_pred`` is one of the learned languages, or ``und`` with score 0 for a
    null text, a text without letters, or a model that has learned none. A
    ``score`` under ``least_score`` says that other codewords are about as near
    and sets ``ambiguous``.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double, ambiguous boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        fitted, found = shared.value, []
        for item in texts:
            profile = ngram_profile(item.as_py()) if fitted.languages else None
            if profile is None:
                found.append((UNKNOWN, 0.0, True))
                continue
            near = fitted.decode(profile[None, :])[0]
            best = int(near.argmax())
            found.append((fitted.languages[best], float(near[best]), bool(near[best] < least_score)))
        names, scores, doubts = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())], fields=list(kind))

    return identify(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", max_rows: int = 2048) -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` and ``ambiguous``, learned from ``labelled``.

    Repeated rows and null ids are kept as they are; other columns are not looked at.
    """
    model = fit(labelled, text_col, lang_col, max_rows)
    return docs.select(F.col(id_col), language_column(model, F.col(text_col)).alias("found")).select(id_col, "found.*")
