"""Held-out accuracy, gradients and window coverage of the toxicity network, on made-up texts."""

import random

import numpy as np
import pyarrow as pa

from vitrine.llm import toxicity


def made_up_texts(count, seed):
    """Texts of invented words; toxic ones hold a few words with one of two invented stems."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "ro", "pin", "da", "gu"]
    texts, labels = [], []
    for _ in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
        label = int(rng.random() < 0.25)
        if label:
            for _ in range(1 + len(words) // 60):
                words[rng.randrange(len(words))] = rng.choice(["zorqu", "blixx"]) + rng.choice(syllables)
        texts.append(" ".join(words))
        labels.append(label)
    return texts, labels


def test_held_out_accuracy():
    network = toxicity.train(*made_up_texts(800, 1))
    texts, labels = made_up_texts(400, 2)
    predicted = network.score(pa.array(texts)) >= 0.7
    assert (predicted == np.array(labels, bool)).mean() > 0.97


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in toxicity._start_weights(rng).items()}
    x = rng.normal(size=(toxicity.WINDOW, 5, 2))
    real = np.arange(toxicity.WINDOW)[:, None] < np.array([32, 4, 1, 20, 32])[None, :]
    x *= real[:, :, None]
    wanted, weight = np.array([1, 0, 1, 0, 1.0]), np.ones(5)

    def loss():
        p = toxicity._forward(weights, x, real)[0]
        return -(wanted * np.log(p) + (1 - wanted) * np.log(1 - p)).sum()

    gradient = toxicity._gradient(weights, x, real, wanted, weight)
    for name, value in weights.items():
        at = tuple(0 for _ in value.shape)
        before = value[at]
        value[at] = before + 1e-2
        up = loss()
        value[at] = before - 1e-2
        down = loss()
        value[at] = before
        assert abs((up - down) / 2e-2 - gradient[name][at]) < 2e-2 * max(1, abs(gradient[name][at])), name


def test_windows_cover_every_word():
    for length in [0, 1, 31, 32, 33, 48, 49, 1000]:
        begins, owner = toxicity.windows(np.array([0, length]))
        covered = {w for b in begins for w in range(b, min(b + toxicity.WINDOW, length))}
        assert covered == set(range(length)) and len(begins) == len(owner)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.1), (2, " \n", 0.1), (None, "a b", 0.2), (3, "word " * 50_000, 0.3)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, toxic int")
    network = toxicity.learn(docs, labels, "doc_id", "text", "toxic")
    rows = toxicity.score(docs, "text", network).collect()
    assert [r.doc_id for r in rows] == [1, 2, 2, None, 3]
    assert [r.score for r in rows[:3]] == [0, 0, 0] and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(docs.limit(0), "text", network).count() == 0
