"""Quality classifier: does a text compress better with a dictionary of good texts or with one of bad texts?

Zstandard dictionaries are built from labelled texts, several pairs of them, each
from a share of the texts. A text is compressed piece by piece with every
dictionary. The difference of the compressed sizes, divided by the size of the
text, becomes a score from 0 to 1 through a logistic curve fitted on labelled
texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Pairs of a good and a bad dictionary, and the curve from size difference to score."""

    pairs: tuple[tuple[bytes, bytes], ...]
    piece_bytes: int
    slope: float
    offset: float


def text_pieces(text: str | None, piece_bytes: int) -> list[bytes]:
    """The whole text in UTF-8, cut into pieces. Short pieces keep the dictionary, not the text before them, decisive."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[k:k + piece_bytes] for k in range(0, len(data), piece_bytes)]


def _compressors(pairs: Iterable[tuple[bytes, bytes]]) -> list[tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]]:
    def one(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)
    return [(one(good), one(bad)) for good, bad in pairs]


def _advantage(pieces: Sequence[bytes], compressors: list) -> float:
    """By how many bytes the good dictionaries compress better, for each byte of text; 0 for an empty text."""
    gain = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces for good, bad in compressors)
    return gain / max(1, len(compressors) * sum(map(len, pieces)))


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few or too small for training; such texts serve as they are
        return b"\n".join(pieces)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through 0/1 labels ``y``, by Newton's method with a weak pull to 0."""
    scale = max(float(np.abs(x).mean()), 1e-9)
    rows, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slopes = rows.T @ (y - chance) - 1e-2 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slopes)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", per_label: int = 3000) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_label`` documents for each label, chosen by a hash of their ids.

    Rows without id or label are left out. Only the chosen ids are joined to the
    documents, so no text is shuffled.
    """
    def some(label: int) -> DataFrame:
        return (labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lit(label).alias("label"))
                .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(per_label))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(some(0).union(some(1))), "id").select("text", "label")


def fit(labelled: DataFrame, pairs: int = 3, dictionary_bytes: int = 112_640, piece_bytes: int = 1024, pieces_per_text: int = 8) -> QualityModel:
    """Build dictionaries and curve from rows of ``text`` and ``label`` (see :func:`labelled_sample`).

    A text gives at most ``pieces_per_text`` pieces, spread over all of it, so the
    sample's size on the driver is bounded. A quarter of the texts fits the curve. If
    one label has no texts, every text gets the share of good labels as its score.
    """

    @F.arrow_udf("array<binary>")
    def spread(texts: pa.Array) -> pa.Array:
        def some(text: str | None) -> list[bytes]:
            pieces = text_pieces(text, piece_bytes)
            return [pieces[k * len(pieces) // pieces_per_text] for k in range(pieces_per_text)] if len(pieces) > pieces_per_text else pieces
        return pa.array([some(t.as_py()) for t in texts], type=pa.list_(pa.binary()))

    chosen = labelled.where(F.col("label").isin(0, 1)).select("label", F.xxhash64("text").alias("order"), spread("text").alias("pieces"))
    rows = sorted((r["order"], r["label"], [bytes(p) for p in r["pieces"]]) for r in chosen.toLocalIterator() if r["pieces"])
    learned, apart = [r for k, r in enumerate(rows) if k % 4], rows[::4]
    if {label for _, label, _ in learned} != {0, 1} or {label for _, label, _ in apart} != {0, 1}:
        good = sum(label for _, label, _ in rows)
        return QualityModel((), piece_bytes, 0.0, float(np.log((good + 1) / (len(rows) - good + 1))))
    # Every dictionary gets its own share of the texts, unless there are too few to share.
    shares = [[r for k, r in enumerate(learned) if k % pairs == n] for n in range(pairs)]
    if any({label for _, label, _ in share} != {0, 1} for share in shares):
        shares = [learned]
    built = tuple(tuple(_dictionary([p for _, label, pieces in share if label == wanted for p in pieces], dictionary_bytes) for wanted in (1, 0)) for share in shares)
    compressors = _compressors(built)
    slope, offset = _logistic(np.array([_advantage(pieces, compressors) for _, _, pieces in apart]), np.array([float(label) for _, label, _ in apart]))
    return QualityModel(built, piece_bytes, slope, offset)


def score_column(model: QualityModel, text: Column) -> Column:
    """The score of a whole text: the chance, from 0 to 1, that it is good. Null counts as empty, and an empty text compresses alike with all dictionaries."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        compressors = _compressors(model.pairs)
        gains = np.array([_advantage(text_pieces(t.as_py(), model.piece_bytes), compressors) if model.pairs else 0.0 for t in texts], dtype=np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * gains + model.offset, -700, 700))))

    return score(text)
