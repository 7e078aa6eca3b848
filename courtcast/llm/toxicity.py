"""Toxicity scores from dense text features, boosted trees and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.session import cut_lineage

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself youre u ur du dich dir dein deine deiner ihr euch euer
tu te toi ton ta tes vous votre vos ti tus tuyo usted ustedes""".split())
# Digits and signs that stand in for letters inside a disguised word.
LOOK_ALIKES = str.maketrans("013457@$!|", "oieastasii")
FEATURES = ["lexicon_density", "lexicon_share_near_second_person", "lexicon_variety", "disguised_density",
            "second_person_density", "capital_share", "all_capital_words", "punctuation_share",
            "exclamation_share", "digit_share", "log_words"]
# Words that share this many first letters may count as forms of one word.
STEMS = (3, 5, 7)
_STRIP = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$|")


def in_lexicon(word: str, lexicon: frozenset[str]) -> bool:
    """Whether the word or a stem of it is in the lexicon."""
    return word[:5] in lexicon or word[:7] in lexicon or word[:3] in lexicon


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all zero when it has no word."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ascii_counts = np.bincount(codes[codes < 128], minlength=128)
    capitals, digits = ascii_counts[65:91].sum(), ascii_counts[48:58].sum()
    signs = ascii_counts[33:].sum() - capitals - digits - ascii_counts[97:123].sum()
    plain = [w.strip(_STRIP) for w in text.lower().split()]
    marked = {w for w in set(plain) if in_lexicon(w, lexicon)}
    hits = [i for i, w in enumerate(plain) if w in marked] if marked else []
    disguised = sum(1 for w in set(plain) - marked if w and not w.isalpha()
                    and in_lexicon("".join(c for c in w.translate(LOOK_ALIKES) if c.isalpha()), lexicon))
    near = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(plain[max(0, i - 5):i + 6]))
    n = len(words)
    return [len(hits) / n, near / max(1, len(hits)), float(len(marked)), disguised / n,
            sum(map(SECOND_PERSON.__contains__, plain)) / n, capitals / len(codes),
            sum(map(str.isupper, words)) / n, signs / len(codes), ascii_counts[33] / len(codes), digits / len(codes),
            float(np.log1p(n))]


def features_of(text: Column, lexicon: frozenset[str]) -> Column:
    """``text_features`` as a vector column; null reads as empty."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def extract(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series([text_features(t or "", lexicon) for t in texts])

    return array_to_vector(extract(text))


def learn_lexicon(labelled: DataFrame, text_col: str, label_col: str, size: int = 500, min_contexts: int = 3) -> frozenset[str]:
    """Word stems that mark texts with label 1, by the distinct words that stand before them.

    Counting contexts and not texts keeps out words that only copies of one
    text share. A stem is taken when it has ``min_contexts`` contexts in texts
    of label 1 and at most a quarter as many in the others; of more than
    ``size`` such stems, those with the largest surplus.
    """
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}]+")
    pairs = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before")))
    stems = F.array_distinct(F.array(*[F.left("_p.word", F.lit(n)) for n in STEMS]))
    seen = (labelled.select(label_col, pairs.alias("_p")).where("length(_p.word) > 2")
            .select(label_col, F.explode(stems).alias("stem"), "_p.before").distinct())
    found = seen.groupBy("stem").agg(F.count_if(F.col(label_col) == 1).alias("toxic"),
                                     F.count_if(F.col(label_col) == 0).alias("clean"))
    marked = found.where((F.col("toxic") >= min_contexts) & (F.col("toxic") >= 4 * F.col("clean")))
    best = marked.orderBy((F.col("toxic") - F.col("clean")).desc(), "stem").limit(size)
    return frozenset(r["stem"] for r in best.collect())


class ToxicityModel:
    """Boosted trees over ``text_features`` whose margin is turned into a probability by isotonic regression."""

    def __init__(self, lexicon: frozenset[str], trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        """(_doc, _score): every row as one struct, so that its columns may have any names."""
        whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
        if self.trees is None:
            return docs.select(whole, F.lit(0.0).alias("_score"))
        scored = self.trees.transform(docs.select(whole, features_of(F.col(text_col), self.lexicon).alias("features")))
        calibrated = self.calibration.transform(scored.withColumn("margin", vector_to_array("rawPrediction")[1]))
        return calibrated.select("_doc", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "calibrated")).alias("_score"))

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
        """``docs`` with a score from 0 to 1, which replaces a column of its name; empty and null texts are scored like any other."""
        return self._scored(docs, text_col).select(
            *[F.col("_doc")[c].alias(c) for c in docs.columns if c != score_col], F.col("_score").alias(score_col))

    def keep_below(self, docs: DataFrame, threshold: float, text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` whose score is below ``threshold``, unchanged."""
        return self._scored(docs, text_col).where(F.col("_score") < threshold).select("_doc.*")


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon, the trees and the calibration from labelled documents.

    At most ``fit_rows`` labels take part, the first by a hash of their id, so
    the fit has a fixed size; a quarter of them serves only the calibration.
    Labels other than 0 and 1 and labels without a document are left out. With
    fewer than two classes there is nothing to learn and all scores are 0.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(fit_rows))
    sample = cut_lineage(docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
                         .withColumn("_part", F.pmod(F.xxhash64(F.coalesce("_text", F.lit(""))), F.lit(4))))
    fitting, holding = sample.where("_part > 0"), sample.where("_part = 0")
    if fitting.select("_label").distinct().count() < 2 or holding.isEmpty():
        return ToxicityModel(frozenset(), None, None)
    lexicon = learn_lexicon(fitting, "_text", "_label")
    rows = cut_lineage(sample.select("_label", "_part", features_of(F.col("_text"), lexicon).alias("features")))
    trees = GBTClassifier(featuresCol="features", labelCol="_label", maxIter=20, maxDepth=3, stepSize=0.3,
                          minInstancesPerNode=10, seed=7).fit(rows.where("_part > 0"))
    margins = trees.transform(rows.where("_part = 0")).select(
        F.col("_label").cast("double").alias("label"), vector_to_array("rawPrediction")[1].alias("margin"))
    # Most texts share a few margins: one weighted row for each does the same as all of theirs.
    margins = margins.groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(margins)
    return ToxicityModel(lexicon, trees, calibration)


def learning_rows(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The labels that models may learn from: those whose CRC-32 of the id as text is not 1 modulo 3."""
    return labels.where(~held_out(id_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation; one without an id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
