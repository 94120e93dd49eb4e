"""Simulated futures in bounded memory."""

import pandas as pd

from ecopanel.operators.simulation import SERIES_AT_ONCE, tonnes_of_futures


def test_few_futures_are_in_memory_at_a_time():
    steps = [{"step": 1, "year": 2020, "yhat": 6.0}, {"step": 2, "year": 2021, "yhat": 6.1}]
    trends = pd.DataFrame(
        [(f"c{i}", "m", steps, 0.1, 0.5, 0.01) for i in range(40)],
        columns=["country", "metric", "steps", "noise_sd", "change_rate", "change_scale"],
    )
    frames = list(tonnes_of_futures(iter([trends]), 1, seed=1))
    assert max(len(frame) for frame in frames) <= SERIES_AT_ONCE
    assert [year for frame in frames for year in frame["year"]] == [2021] * 40
