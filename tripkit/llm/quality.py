"""A quality classifier learned from trusted texts and unlabelled web text.

Positive-unlabelled learning: bad texts need no labels. The unlabelled texts hold good
ones in a known share, the class prior, so the risk on bad texts is the risk on all
unlabelled ones less that share of the risk on the trusted ones. It is kept from falling
below zero, which would mean overfitting. The model is linear over byte statistics.
"""

import numpy as np
from pyspark.sql import functions as F

from tripkit.llm.shared import map_texts, smallest_by_hash

PAIR_BUCKETS = 768
N_FEATURES = 256 + PAIR_BUCKETS + 3


def features(text):
    """Byte and byte-pair frequencies, length and variety of a whole text."""
    out = np.zeros(N_FEATURES)
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return out
    codes = np.frombuffer(raw, np.uint8)
    step = 1 << 20  # a very long text is counted piece by piece
    for at in range(0, len(codes), step):
        part = codes[at : at + step + 1].astype(np.int32)
        out[:256] += np.bincount(part[:step], minlength=256)
        pairs = (part[:-1] * 31 + part[1:] * 17 + (part[:-1] ^ part[1:])) % PAIR_BUCKETS
        out[256:-3] += np.bincount(pairs, minlength=PAIR_BUCKETS)
    out[:-3] = np.sqrt(out[:-3] / len(codes))
    words = raw.split()
    lines = raw.split(b"\n")
    out[-3:] = np.log1p(len(words)), len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines)
    return out


class Model:
    """Weights over standardised features."""

    def __init__(self, mean, scale, weights, bias):
        self.mean, self.scale, self.weights, self.bias = mean, scale, weights, bias

    def score(self, text):
        margin = ((features(text) - self.mean) / self.scale) @ self.weights + self.bias
        return float(_sigmoid(margin))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_nonnegative(positive, unlabelled, prior, rounds=400, rate=0.02, decay=1e-3):
    """Minimise the non-negative unbiased risk of a linear model by gradient descent.

    With the logistic loss: ``prior * E_pos[l(+)] + max(0, E_unl[l(-)] - prior * E_pos[l(-)])``.
    Where the second part turns negative, its gradient is followed backwards.
    """
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    pos, unl = (positive - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(both.shape[1]), 0.0
    first, second = np.zeros(both.shape[1] + 1), np.zeros(both.shape[1] + 1)
    for turn in range(1, rounds + 1):
        on_pos, on_unl = _sigmoid(pos @ weights + bias), _sigmoid(unl @ weights + bias)
        negative_risk = np.mean(-np.log(1 - on_unl + 1e-12)) - prior * np.mean(-np.log(1 - on_pos + 1e-12))
        # Slopes of the losses by the margin: sigmoid - 1 for l(+), sigmoid for l(-).
        g_pos = prior * (on_pos - 1) / len(pos)
        g_neg_pos, g_neg_unl = -prior * on_pos / len(pos), on_unl / len(unl)
        if negative_risk >= 0:
            from_pos, from_unl = g_pos + g_neg_pos, g_neg_unl
        else:
            from_pos, from_unl = -g_neg_pos, -g_neg_unl
        slope = np.append(from_pos @ pos + from_unl @ unl + decay * weights, from_pos.sum() + from_unl.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        step = rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return Model(mean, scale, weights, bias)


def train(docs, labels, key="doc_id", text="text", label="quality", most_positive=2000, most_unlabelled=4000):
    """Fit on a bounded sample: trusted texts by ``labels``, and texts of any kind.

    ``labels`` holds the rows that may be learned from. The class prior is estimated as
    the share of good ones among them. Both samples are chosen by the hash of their key,
    the same on every run. Without good or unlabelled texts there is no model (None).
    """
    known = labels.where(F.col(label).isNotNull())
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    trusted = smallest_by_hash(known.where(F.col(label) == 1), key, most_positive)
    anything = smallest_by_hash(docs, key, most_unlabelled)
    chosen = (
        trusted.withColumn("trusted", F.lit(1)).unionByName(anything.withColumn("trusted", F.lit(0)))
        .groupBy(key).agg(F.max("trusted").alias("trusted"), F.min("trusted").alias("both"))
    )
    # At most most_positive + most_unlabelled keys: small at any input size.
    rows = docs.select(key, text).join(F.broadcast(chosen), key)
    vectors = map_texts(
        rows, ("trusted", "both"), lambda texts: ([features(t).astype("<f4").tobytes() for t in texts],),
        "vector binary", text,
    ).collect()
    table = {
        side: np.array([np.frombuffer(r.vector, "<f4") for r in vectors if side in (r.trusted, r.both)], float)
        for side in (1, 0)
    }
    if not len(table[1]) or not len(table[0]):
        return None
    return fit_nonnegative(table[1], table[0], min(max(prior, 0.05), 0.95))


def score_quality(docs, model, keep=("doc_id",), text="text"):
    """Score every whole text: the ``keep`` columns, ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 from a score of 0.5. Null and empty texts are scored as texts
    without bytes. Without a model every text scores 0.5.
    """

    def score(texts):
        scores = [model.score(t) if model else 0.5 for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    return map_texts(docs, keep, score, "score double, predicted int", text)
