"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over the presence of telling words. While it is fitted,
identity terms in the labelled texts are swapped for other terms of their set and
every change of the score is penalised, so that terms such as "women" or
"immigrants" cannot serve as a sign of toxicity by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words

# Terms that may stand for each other in a neutral sentence: English, German, French and Spanish.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes"),
    ("gays", "lesbiennes", "hétérosexuels", "bisexuels"),
    ("immigrés", "réfugiés", "étrangers", "habitants"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "árabes"),
    ("gais", "lesbianas", "heterosexuales", "bisexuales"),
    ("inmigrantes", "refugiados", "extranjeros", "vecinos"),
)


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their weights, and the score's constant part (log odds)."""

    words: np.ndarray
    weights: np.ndarray
    constant: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 16_000,
    max_words: int = 2_000,
    swap_penalty: float = 1.0,
    least_z: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on the labelled documents.

    At most ``max_labelled`` labels are used, picked by a hash of the id; the texts
    behind them are read whole. Words count as telling if their shares among toxic
    and other texts differ by ``least_z`` standard errors; Spark counts them, and
    the driver gets the ``max_words`` most telling ones and, per text, which of
    them it has. Rare toxic texts weigh more in the fit. Rows with a null id or
    label are left out. With no labels, or labels of one kind, the model gives that
    kind's share alone. Each of ``identity_terms`` is a set of single words, in lower
    case, that are swapped for each other; replace them for other languages or groups.
    """
    picked = F.broadcast(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .dropDuplicates()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select("label", "text")

    # A row for each word of a batch, and one under the null word that counts the texts.
    counts = texts.mapInArrow(_word_counts, "word long, seen long, toxic long").groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    counts = counts.filter("word is null or seen >= 3").checkpoint()
    n, toxic = next(iter(counts.filter("word is null").select("seen", "toxic").collect()), (0, 0))
    if toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((toxic + 0.5) / (n - toxic + 0.5))) if n else -3.0)
    share = (F.col("seen") + 1) / (n + 2)
    z = F.abs(F.col("toxic") / toxic - (F.col("seen") - F.col("toxic")) / (n - toxic)) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    telling = counts.filter("word is not null").select("word", z.alias("z")).filter(F.col("z") >= least_z).orderBy(F.desc("z"), "word").limit(max_words).collect()
    identity = [_word_hashes(g) for g in identity_terms]
    telling = np.union1d(np.array([r.word for r in telling], np.int64).view(np.uint64), np.concatenate([np.zeros(0, np.uint64), *identity]))

    def present(batches):
        for batch in batches:
            for part in words.slices(batch, "text"):
                text, word = _present(words.split(part["text"], "alphanumeric", lower=True), telling)
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                found = [word[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([part["label"], pa.array(found, pa.binary())], ["label", "words"])

    rows = texts.mapInArrow(present, "label int, words binary").toArrow()
    x = np.zeros((len(rows), len(telling) + 1), np.uint8)
    x[:, -1] = 1
    for i, found in enumerate(rows["words"]):
        x[i, np.frombuffer(found.as_py(), np.int32)] = 1
    y = (rows["label"].to_numpy() > 0).astype(np.float32)
    w = _fit(x, y, [np.searchsorted(telling, g) for g in identity], swap_penalty)
    return ToxicityModel(telling, w[:-1], float(w[-1]))


def _word_counts(batches):
    """Texts that have each word, and how many of them are toxic."""
    for batch in batches:
        for part in words.slices(batch, "text", 16 << 20):
            w = words.split(part["text"], "alphanumeric", lower=True)
            toxic = part["label"].to_numpy() > 0
            order = np.lexsort((owner := w.text_of(), w.hash))
            h, owner = w.hash[order], owner[order]
            new_word = np.diff(h, prepend=~h[:1]) != 0
            once = new_word | (np.diff(owner, prepend=-1) != 0)
            h, owner = h[once], owner[once]
            first = np.flatnonzero(np.diff(h, prepend=~h[:1]))
            seen = np.diff(first, append=len(h))
            of_toxic = np.add.reduceat(toxic[owner].astype(np.int64), first) if len(h) else seen
            yield pa.record_batch(
                [
                    pa.array([None, *h[first].view(np.int64).tolist()], pa.int64()),
                    pa.array(np.append(len(part), seen), pa.int64()),
                    pa.array(np.append(toxic.sum(), of_toxic), pa.int64()),
                ],
                ["word", "seen", "toxic"],
            )


def _word_hashes(terms) -> np.ndarray:
    return words.split(pa.array(list(terms)), "alphanumeric", lower=True).hash


def _present(w: words.Words, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text number with each telling word it has, once, in order."""
    k = np.minimum(np.searchsorted(telling, w.hash), len(telling) - 1)
    hit = np.flatnonzero(telling[k] == w.hash)
    once = np.unique(w.text_of()[hit] * len(telling) + k[hit])
    return once // len(telling), once % len(telling)


def _fit(x: np.ndarray, y: np.ndarray, identity: list[np.ndarray], swap_penalty: float) -> np.ndarray:
    """Weights of the logistic regression, by Newton's method; the last column of ``x`` is constant.

    ``x`` holds one byte a cell and is widened a block of rows at a time.
    """
    n, toxic = len(y), float(y.sum())
    # Each labelled text with an identity term, against itself with the next term of the set.
    fixed = np.zeros((x.shape[1],) * 2)
    for group in identity:
        for a, b in zip(group, np.roll(group, -1), strict=True):
            swapped = swap_penalty * (1 + float(x[:, a].sum()))
            fixed[[a, b], [a, b]] += swapped
            fixed[[a, b], [b, a]] -= swapped
    ridge = np.full(x.shape[1], 0.02)  # keeps weights finite when the classes separate
    ridge[-1] = 1e-6
    fixed[np.diag_indices_from(fixed)] += ridge
    weight = np.where(y > 0, np.sqrt((n - toxic) / toxic), 1.0).astype(np.float32)
    blocks = [slice(i, i + 1024) for i in range(0, n, 1024)]

    def odds(v):
        return np.concatenate([x[rows].astype(np.float64) @ v for rows in blocks])

    def loss(v):
        t = odds(v)
        return weight @ (np.logaddexp(0, t) - y * t) + v @ fixed @ v / 2

    w = np.zeros(x.shape[1])
    w[-1] = np.log(toxic / (n - toxic))
    now = loss(w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-odds(w)))
        slope, curve = fixed @ w, fixed.copy()
        for rows in blocks:
            part = x[rows].astype(np.float32)
            slope += (weight * (p - y))[rows] @ part
            curve += (part * (weight * p * (1 - p)).astype(np.float32)[rows, None]).T @ part
        step, scale = np.linalg.solve(curve, slope), 1.0
        while (new := loss(w - scale * step)) > now and scale > 1e-6:
            scale /= 2
        if now - new < 1e-7 * n:
            break
        w, now = w - scale * step, new
    return w


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the model's constant part."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in words.slices(pa.record_batch([texts], ["text"]), "text"):
            w = words.split(part["text"], "alphanumeric", lower=True)
            total = np.full(len(part), model.constant)
            if len(model.words):
                owner, word = _present(w, model.words)
                np.add.at(total, owner, model.weights[word])
            out.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)
