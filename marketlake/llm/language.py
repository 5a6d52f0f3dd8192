"""Language identification in two steps: the language family, then the language within it.

Texts become hashed counts of letter runs of one to three characters.  Linear
support vector machines, one for each pair of classes, vote for the family and
then for one of its languages, so that closely related languages are told apart
by machines that have seen nothing else.

The machines learn from a bounded sample of labelled rows (``per_language`` each);
every text is read whole.  A text that is null or has no letter gets ``und`` and
score 0, as does every text when there was nothing to learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.tables import labelled_sample, read, store

UNKNOWN = "und"
BITS = 12
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def letter_profile(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed 1-, 2- and 3-letter counts."""
    letters = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), dtype="<u4")
    two = letters[:-1] * np.uint32(0x01000193) + letters[1:]
    three = two[:-1] * np.uint32(0x01000193) + letters[2:]
    runs = np.concatenate([letters, two, three]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    counts = np.sqrt(np.bincount(runs, minlength=1 << BITS))
    return counts / np.linalg.norm(counts)


@dataclass
class Vote:
    """One machine for each pair of classes; a positive margin speaks for the pair's second class."""

    classes: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-3 * (self.weights @ x + self.biases)))
        wins = np.zeros((len(self.classes), len(self.classes)))
        for p, (i, j) in zip(sure, combinations(range(len(self.classes)), 2)):
            wins[i, j], wins[j, i] = 1 - p, p
        np.fill_diagonal(wins, 1)
        best = int(np.argmax((wins > 0.5).sum(1) + wins.mean(1) / 2))
        return self.classes[best], float(wins[best].min())


def _fit_vote(rows: DataFrame, column: str, classes: list[str]) -> Vote:
    def machine(pair: tuple[str, str]):
        labelled = rows.where(F.col(column).isin(*pair)).select("features", (F.col(column) == pair[1]).cast("double").alias("label"))
        return LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(labelled)

    with ThreadPool(4) as pool:  # the rows are a bounded sample, so several fits share the cluster
        machines = pool.map(machine, combinations(classes, 2))
    return Vote(classes, np.array([m.coefficients.toArray() for m in machines]), np.array([m.intercept for m in machines]))


class Model(NamedTuple):
    """A vote over language families, and one over the languages of each."""

    families: Vote
    within: dict[str, Vote]


def fit(labelled: DataFrame, per_language: int = 1000) -> Model | None:
    """Learn from ``labelled`` (doc_id, text, lang): one vote over families and one within each; None without any labelled text."""

    @pandas_udf("array<double>")
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(t) for t in texts])

    rows = labelled_sample(labelled.where(F.col("text").rlike(r"\p{L}")), "lang", "doc_id", per_language)
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    family = F.element_at(F.create_map(*[F.lit(v) for la in languages for v in (la, family_of(la))]), F.col("lang"))
    rows = store(rows.select("lang", family.alias("family"), profiles("text").alias("profile")), "language-sample")
    rows = rows.select("lang", "family", array_to_vector("profile").alias("features")).persist()
    families = sorted({family_of(la) for la in languages})
    model = Model(_fit_vote(rows, "family", families),
                  {name: _fit_vote(rows, "lang", [la for la in languages if family_of(la) == name]) for name in families})
    rows.unpersist()
    return model


def predict(text: Column, model: Model | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text."""

    @pandas_udf("struct<lang: string, score: double>")
    def tell(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if text is None or model is None:
                out.append((UNKNOWN, 0.0))
                continue
            x = letter_profile(text)
            name, sure = model.families.choose(x)
            language, more = model.within[name].choose(x)
            out.append((language, sure * more))
        return pd.DataFrame(out, columns=["lang", "score"])

    return tell(F.when(text.rlike(r"\p{L}"), text))


def identify_landed(spark: SparkSession, root: str) -> DataFrame:
    """The language of each landed document; a quarter of them, held out, teach nothing."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), fit(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
