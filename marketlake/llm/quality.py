"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are character and word statistics of the
line itself and of the lines before and after it; the chain learns how quality
runs on from line to line.  A document's score is the mean probability of its
lines being good, weighted by their length, from the forward-backward marginals.

Only document labels are known, so in training every line carries its document's
label, from a bounded sample of labelled documents (``per_label`` each).  Every
text is read whole.  Null or empty text is one empty line.  With no labels to
learn from, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.tables import labelled_sample, read

KEEP_FROM = 0.3
# Byte classes: lower case, upper case, beyond ASCII, digit, space, sentence marks, other symbols.
SENTENCE_MARKS = b".,;:'\"-()?"
CLASSES = 7
CLASS_OF = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if b > 127 else 3 if 48 <= b <= 57
    else 4 if b <= 32 else 5 if b in SENTENCE_MARKS else 6 for b in range(256)], dtype=np.uint8)
OWN = CLASSES + 5
WIDTH = 3 * OWN + 1
# Training cuts chains longer than this into pieces, which bounds the padding.
CHAIN = 64


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x WIDTH) and weights (length + 1) of a text's lines."""
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    length = np.array([len(x) for x in lines]) + 1
    classes = CLASS_OF[np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)]
    ends = np.cumsum(length)
    own = np.empty((len(lines), OWN))
    for c in range(CLASSES):
        total = np.concatenate([[0], np.cumsum(classes == c)[ends - 1]])
        own[:, c] = np.diff(total) / length
    seen: set[bytes] = set()
    for i, line in enumerate(lines):
        words = line.split()
        n = len(words) or 1
        own[i, CLASSES:] = (np.log(length[i]) / 5, len(set(words)) / n, min(len(line) / n, 30) / 10, line in seen, not words)
        seen.add(line)
    x = np.zeros((len(lines), WIDTH))
    x[:, :OWN], x[1:, OWN:2 * OWN], x[:-1, 2 * OWN:3 * OWN], x[:, -1] = own, own[:-1], own[1:], 1
    return x, length


def forward_backward(good: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected number of steps between the two states.

    ``good`` (chains x lines) is a line's score for good against bad, padded
    beyond the ``sizes`` of the chains; ``steps`` (2 x 2) scores neighbours.
    """
    chains, longest = good.shape
    score = np.stack([np.zeros_like(good), good], axis=-1)
    ahead, behind = np.zeros((longest, chains, 2)), np.zeros((longest, chains, 2))
    ahead[0] = score[:, 0]
    inside = np.arange(longest)[:, None, None] < sizes[None, :, None]
    for t in range(1, longest):
        came = ahead[t - 1][:, :, None] + steps
        ahead[t] = np.where(inside[t], np.logaddexp(came[:, 0], came[:, 1]) + score[:, t], ahead[t - 1])
    for t in range(longest - 2, -1, -1):
        goes = steps + (score[:, t + 1] + behind[t + 1])[:, None, :]
        behind[t] = np.where(inside[t + 1], np.logaddexp(goes[:, :, 0], goes[:, :, 1]), 0)
    total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
    sure = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
    after = (score.transpose(1, 0, 2) + behind)[1:, :, None, :]
    pairs = np.where(inside[1:, :, :, None], np.exp(ahead[:-1, :, :, None] + steps + after - total[None, :, None, None]), 0)
    return sure.T, pairs.sum((0, 1))


@dataclass
class LineModel:
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each text; texts of similar length run through the chain together."""
        made = [line_features(t) for t in texts]
        good, out = [x @ self.weights for x, _ in made], np.empty(len(texts))
        order = sorted(range(len(texts)), key=lambda i: len(good[i]))
        lo = 0
        while lo < len(order):
            hi = lo + 1
            while hi < len(order) and (hi - lo) * len(good[order[hi]]) < 20_000:
                hi += 1
            group = order[lo:hi]
            sizes = np.array([len(good[i]) for i in group])
            sure, _ = forward_backward(_padded([good[i] for i in group]), sizes, self.steps)
            for p, i in zip(sure, group):
                weight = made[i][1]
                out[i] = min(1.0, float(p[:len(weight)] @ weight / weight.sum()))
            lo = hi
        return out


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))))
    for at, row in zip(out, rows):
        at[:len(row)] = row
    return out


def fit_chain(texts: list[str | None], labels: list[int], rounds: int = 400, decay: float = 1e-5) -> LineModel:
    """Maximum likelihood by gradient ascent with adaptive steps."""
    chains = []
    for text, label in zip(texts, labels):
        x, _ = line_features(text)
        chains += [(x[i:i + CHAIN], label) for i in range(0, len(x), CHAIN)]
    chains.sort(key=lambda c: len(c[0]))
    groups = []
    for size in (1, 4, 16, CHAIN):
        group = [c for c in chains if len(c[0]) <= size]
        chains = chains[len(group):]
        if group:
            sizes = np.array([len(x) for x, _ in group])
            groups.append((np.concatenate([x for x, _ in group]), sizes, np.array([y for _, y in group])))
    n = sum(sizes.sum() for _, sizes, _ in groups)
    theta, slow, fast = np.zeros(WIDTH + 4), np.zeros(WIDTH + 4), np.zeros(WIDTH + 4)
    for k in range(1, rounds + 1 if groups else 0):
        slope = -decay * theta
        for x, sizes, y in groups:
            inside = np.arange(sizes.max()) < sizes[:, None]
            good = np.zeros(inside.shape)
            good[inside] = x @ theta[:WIDTH]
            sure, pairs = forward_backward(good, sizes, theta[WIDTH:].reshape(2, 2))
            real = np.diag([((sizes - 1) * (1 - y)).sum(), ((sizes - 1) * y).sum()])
            slope[:WIDTH] += (np.repeat(y, sizes) - sure[inside]) @ x / n
            slope[WIDTH:] += (real - pairs).ravel() / n
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2
        theta = theta + 0.2 * (slow / (1 - 0.9**k)) / (np.sqrt(fast / (1 - 0.99**k)) + 1e-8)
    return LineModel(theta[:WIDTH], theta[WIDTH:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> LineModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality)."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("of"), "quality").distinct()
    chosen = labelled_sample(known, "quality", "of", per_label)
    chosen = F.broadcast(chosen)  # about 2 * per_label rows of two numbers
    rows = docs.join(chosen, F.col("doc_id") == F.col("of")).select("doc_id", "text", "quality").toPandas()
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    return fit_chain(rows["text"].tolist(), rows["quality"].tolist())


def score(text: Column, model: LineModel) -> Column:
    """Quality of a text from 0 to 1."""

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.scores(list(texts[i:i + 500])) for i in range(0, len(texts), 500)] or [np.empty(0)]))

    return of(text)


def drop_poor(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``keep_from``."""
    model = fit(docs.select("doc_id", "text"), labels)
    held = docs.select(F.struct(*docs.columns).alias("row"), score(F.col("text"), model).alias("score"))
    return held.where(F.col("score") >= keep_from).select("row.*")


def score_landed(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each landed document; a fifth of them, held out, teach nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
