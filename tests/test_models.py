import numpy as np
from pyspark.sql import functions as F

from tarmac.plans import models
from tarmac.plans.layers import FeedLayers
from tarmac.schemas import FEEDBACK_COLUMNS


def test_driver_weights_equal_least_squares(spark, medium_dir):
    got = {r.term: r.coefficient for r in models.feedback_driver_weights(spark, medium_dir).collect()}
    rows = FeedLayers(spark, medium_dir).bookings.dropna(subset=FEEDBACK_COLUMNS).select(*FEEDBACK_COLUMNS).collect()
    data = np.array([[float(v) for v in r] for r in rows])
    y = data[:, FEEDBACK_COLUMNS.index("overall_experience_feedback")]
    x = np.delete(data, FEEDBACK_COLUMNS.index("overall_experience_feedback"), axis=1)
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    names = ["intercept"] + [c[: -len("_feedback")] for c in models.OTHER_SCORES]
    for name, value in zip(names, coef):
        assert abs(got[name] - value) < 1e-6
    resid = y - design @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert abs(got["r2"] - r2) < 1e-6


def test_overall_experience_beats_majority(spark, medium_dir):
    p = models.predict_overall_experience(spark, medium_dir).toPandas()
    assert len(p) > 0 and p["predicted"].between(1, 4).all()
    accuracy = (p["actual"] == p["predicted"]).mean()
    majority = p["actual"].value_counts(normalize=True).max()
    assert accuracy >= majority + 0.10


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_delay_model_has_useful_auc(spark, medium_dir):
    d = models.predict_departure_delay(spark, medium_dir).toPandas()
    assert d["p_delay"].between(0, 1).all()
    assert _auc(d["label"].values, d["p_delay"].values) >= 0.60


def test_every_booking_gets_a_segment(spark, small_dir):
    seg = models.passenger_segments(spark, small_dir)
    n = FeedLayers(spark, small_dir).bookings.count()
    assert seg.count() == n
    assert seg.agg(F.countDistinct("segment")).first()[0] == models.SEGMENTS


def test_segments_are_learned_by_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    dealt, fit = [], models.KMeans.fit
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(models.KMeans, "fit", lambda self, df: dealt.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = models.passenger_segments(spark, small_dir).count()
    assert dealt == [rows // 100 + 1] and rows > 100
