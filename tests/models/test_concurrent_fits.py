"""Tests for limiting concurrent model fits.

Each running fit holds a copy of its training data, so large fits must run sequentially.
"""

import threading
import time

import pytest

from signalmill.models import training
from signalmill.models.training import Predictor
from signalmill.runtime import MAX_CONCURRENT_ACTIONS, parallelism


@pytest.fixture
def alone(monkeypatch):
    """Treat every training set as large and record whether each fit ran without overlapping another."""
    lock, lock_results = threading.Lock(), []

    def fake_fit(*_):
        acquired = lock.acquire(blocking=False)
        lock_results.append(acquired)
        if acquired:
            time.sleep(0.5)
            lock.release()
        return Predictor(None, 0.5)

    monkeypatch.setattr(training, "FITTED_ROWS_PER_CORE", 1)
    monkeypatch.setattr(Predictor, "fit", fake_fit)
    return lock_results


def test_max_parallel_fits_decreases_with_row_count(spark):
    row_capacity = training.FITTED_ROWS_PER_CORE * parallelism(spark)
    limits = [
        training.max_parallel_fits(spark, num_rows)
        for num_rows in (0, row_capacity // 3, row_capacity, 9 * row_capacity)
    ]
    assert limits == [MAX_CONCURRENT_ACTIONS, 3, 1, 1]
