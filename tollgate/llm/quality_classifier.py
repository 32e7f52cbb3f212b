"""A quality classifier: regularised quadratic discriminant on text statistics.

Each class has a mean and a covariance of transformed statistics, shrunk towards
its diagonal. A document's score is the probability of the good class, from the
difference of the two log-densities by Mahalanobis distance. Spark sums the moments
of all labelled rows, so nothing but the moments reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.store import stored
from tollgate.llm.textstats import statistics

SHRINKAGE, RIDGE = 0.1, 1e-3
GOOD_FROM = 0.3


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    """Transformed statistics, one row for each text. Logarithms keep long tails short."""
    words, chars = np.maximum(1, found["n_words"]), np.maximum(1, found["word_chars"])
    share = lambda name, whole: np.log(found[name] / whole + 0.01)
    return np.stack([
        np.log1p(found["n_words"]), np.log(chars / words), share("n_symbols", chars), share("n_marks", chars), share("n_upper", chars),
        share("n_digits", chars), np.sqrt(found["n_wide"] / chars), share("n_dup_lines", np.maximum(1, found["n_lines"])), share("n_repeat_words", words),
        np.log(np.maximum(1, found["n_distinct_words"]) / words) / np.log1p(words), np.log1p(words / np.maximum(1, found["n_lines"])),
    ], 1)


def described(docs: DataFrame) -> DataFrame:
    """Features of each document's text; null counts as empty."""

    def run(batches):
        for batch in tb.slices(batches, "text"):
            x = features(statistics(*tb.buffers(tb.column(batch, "text")))[0])
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, sums and sums of products of ``x`` by ``label``."""

    def run(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            x, label = _matrix(batch.column("x")), batch.column("label").to_numpy()
            for c in np.unique(label).tolist():
                mine = x[label == c]
                part = np.concatenate([[len(mine)], mine.sum(0), (mine.T @ mine).ravel()])
                sums[c] = sums.get(c, 0) + part
        for c, total in sums.items():
            yield pa.RecordBatch.from_pydict({"label": pa.array([c] * len(total), pa.int32()), "i": pa.array(range(len(total)), pa.int32()), "v": pa.array(total)})

    rows = labelled.select("x", F.col("label").cast("int")).mapInArrow(run, "label int, i int, v double").groupBy("label", "i").agg(F.sum("v").alias("v")).collect()
    out = {}
    for c in {r.label for r in rows}:
        v = np.array([r.v for r in sorted((r for r in rows if r.label == c), key=lambda r: r.i)])
        d = round((np.sqrt(4 * len(v) - 3) - 1) / 2)
        out[c] = v[0], v[1 : d + 1], v[d + 1 :].reshape(d, d)
    return out


class Discriminant:
    """Class densities with their Cholesky factors, computed once."""

    def __init__(self, classes: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        self.parts, total = {}, sum(c[0] for c in classes.values())
        pooled = sum(c[2] - np.outer(c[1], c[1]) / c[0] for c in classes.values()) / max(1, total)
        for label, (n, sums, products) in classes.items():
            mean = sums / n
            own = products / n - np.outer(mean, mean)
            weight = n / (n + 2 * len(mean))  # few rows lean on all classes
            cov = weight * own + (1 - weight) * pooled
            cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + RIDGE * np.eye(len(mean))
            factor = np.linalg.cholesky(cov)
            self.parts[label] = mean, np.linalg.inv(factor).T, np.log(n / total) - np.log(np.diag(factor)).sum()

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        if len(self.parts) < 2:
            return np.full(len(x), float(1 in self.parts))
        log = {c: top - 0.5 * (((x - mean) @ inverse) ** 2).sum(1) for c, (mean, inverse, top) in self.parts.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def scored(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """Score and predicted quality of each document.

    ``labels`` has doc_id and quality (0 or 1). Rows whose id's checksum is divisible
    by five are held out of learning. Without labels all scores are 0; null and empty
    texts are scored like others. Repeated labels weigh as often as they occur.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = stored(described(docs), "text-features").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = Discriminant(moments(rows.where(~F.col("held_out")).join(known, "doc_id")))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                score = model.scores(_matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= good_from).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")
