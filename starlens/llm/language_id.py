"""Names the language of a text in two steps: first its family, then the language within the family.

A multinomial logistic regression over hashed letter groups picks the family.
Within it, one linear support vector machine per pair of languages votes, which
is where close relatives are told apart.  Both kinds of model are fitted on a
bounded random sample of labelled texts; every text is then judged whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from starlens.llm.common import held_out, lists_of, table

#: Languages of each family by their ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fo fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn mr gu pa ne si",
    "dravidian": "ta te kn ml",
    "iranian": "fa ps ku tg",
    "semitic": "ar he am mt",
    "austronesian": "id ms jv tl mg",
    "sinitic": "zh yue",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: At most about so many labelled texts of each language are learned from.
SAMPLE_PER_LANGUAGE = 400
FEATURES = 2048
UNKNOWN = "und"
#: ASCII characters that are no letters become spaces.
LETTER_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed groups of one to three bytes of the lower-case text; null without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(LETTER_BYTES).split()) + b" ", np.uint8).astype(np.uint32)
    pairs = raw[:-1] << 8 | raw[1:]
    triples = pairs[:-1] << 8 | raw[2:]
    keys = np.concatenate([raw + np.uint32(1 << 25), pairs + np.uint32(1 << 26), triples])
    counts = np.bincount(keys * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)
    vector = np.sqrt(counts)
    return vector / np.linalg.norm(vector)


@arrow_udf(ArrayType(FloatType()))
def text_features(column: pa.Array) -> pa.Array:
    rows = [features(t) for t in column.to_pylist()]
    rows = [np.zeros(FEATURES) if r is None else r for r in rows]
    return lists_of(np.concatenate([np.zeros(0), *rows]).astype(np.float32), [FEATURES] * len(rows))


class Model(NamedTuple):
    """Family weights (families, features) with intercepts, and per family its languages' pairwise machines."""

    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    languages: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, confidence from 0 to 1); ``und`` and 0 for a text without letters or a model without languages."""
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        scores = self.weights @ x + self.intercepts
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        sure = float(odds[best] / odds.sum())
        languages = self.languages[self.families[best]]
        votes, support = dict.fromkeys(languages, 0), dict.fromkeys(languages, 1.0)
        for a, b in itertools.combinations(languages, 2):
            weights, intercept = self.machines[a, b]
            margin = float(weights @ x + intercept)
            winner = a if margin > 0 else b
            votes[winner] += 1
            support[winner] = min(support[winner], 1 / (1 + np.exp(-2 * min(abs(margin), 20))))
        language = max(languages, key=lambda one: (votes[one], support[one]))
        return language, sure * support[language]


def descend(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steep: float, steps: int = 400) -> np.ndarray:
    """Minimum of a smooth convex function by accelerated gradient descent; ``steep`` bounds its curvature."""
    at = ahead = start
    for k in range(steps):
        moved = ahead - slope(ahead) / steep
        ahead = moved + (moved - at) * k / (k + 3)
        at = moved
    return at


def fit_families(x: np.ndarray, family: np.ndarray, n: int, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression: weights (n, features) and intercepts."""
    centre, wanted = x.mean(0), np.eye(n, dtype=x.dtype)[family]
    x = x - centre

    def slope(w: np.ndarray) -> np.ndarray:
        odds = np.exp((scores := x @ w.T) - scores.max(1, keepdims=True))
        return (odds / odds.sum(1, keepdims=True) - wanted).T @ x / len(x) + ridge * w

    weights = descend(slope, np.zeros((n, x.shape[1]), x.dtype), 0.5)
    return weights, -weights @ centre


def fit_pair(x: np.ndarray, first: np.ndarray, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss: weights and intercept, positive for the first language."""
    centre, side = x.mean(0), np.where(first, 1, -1).astype(x.dtype)
    x = x - centre

    def slope(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - side * (x @ w))
        return -2 * (side * short) @ x / len(x) + ridge * w

    weights = descend(slope, np.zeros(x.shape[1], x.dtype), 2.0)
    return weights, float(-weights @ centre)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from (text, lang) rows; rows without a label or letters teach nothing.

    The sample, and with it what the driver receives, is bounded by
    ``per_language`` feature vectors of each language on average.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    families = sorted({FAMILY_OF.get(n, n) for n in names})
    languages = {f: [n for n in names if FAMILY_OF.get(n, n) == f] for f in families}
    if len(names) < 2:
        return Model(families, np.zeros((len(families), FEATURES)), np.zeros(len(families)), languages, {})
    # The hash of a text is its place in [0, 1); the sample is the same on every run.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(v) for n in names for v in (n, min(1.0, per_language / sizes[n]))))
    sample = known.filter(place < share[F.col("lang")]).select("lang", text_features("text").alias("x")).toArrow()
    lang = np.array(sample["lang"].to_pylist())
    x = sample["x"].combine_chunks().values.to_numpy().reshape(-1, FEATURES)
    family = np.array([families.index(FAMILY_OF.get(n, n)) for n in lang], int)
    weights, intercepts = fit_families(x, family, len(families))
    machines = {}
    for a, b in (pair for f in families for pair in itertools.combinations(languages[f], 2)):
        rows = (lang == a) | (lang == b)
        machines[a, b] = fit_pair(x[rows], lang[rows] == a)
    return Model(families, weights, intercepts, languages, machines)


def language_of(spark: SparkSession, model: Model, text: Column) -> Column:
    """Struct of a text's predicted ``lang`` and its ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in column.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    # Spark would otherwise judge the text again for each use of the result.
    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw a quarter of them.

    ``held_out`` marks that quarter.  A text that is null or has no letter is ``und`` with score 0.
    """
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = fit(docs.filter(~F.col("held_out")))
    judged = docs.select("doc_id", "held_out", language_of(spark, model, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
