"""Double-precision log loss and logistic match their definitions without calling the slower tanh and log1p."""

import numpy as np
import pytest

from shelfcast.models.losses import log_loss, logistic


@pytest.mark.filterwarnings("error")
def test_float64_log_loss_and_logistic_are_accurate_without_tanh_or_log1p(monkeypatch):
    log_odds = np.array([-1e6, -800, *np.linspace(-40, 40, 801), 800, 1e6])
    monkeypatch.delattr(np, "tanh")
    monkeypatch.delattr(np, "log1p")
    for label in (0, 1):
        expected = np.logaddexp(0, log_odds * (1 - 2 * label))
        np.testing.assert_allclose(
            log_loss(label, log_odds), expected, rtol=1e-15, atol=1e-15
        )
    np.testing.assert_allclose(
        logistic(log_odds), np.exp(-np.logaddexp(0, -log_odds)), rtol=0, atol=1e-15
    )
    assert logistic(np.array([-1e6, 0, 1e6])).tolist() == [0, 0.5, 1]
