"""Fitting an additive piecewise-linear trend to short series (a per-task kernel).

The model is y(t) = m + k t + sum_j delta_j max(t - s_j, 0) + noise on time scaled to
[0, 1] over the history and y divided by max |y|, with priors k, m ~ N(0, 5^2),
delta ~ Laplace(0, 0.05) and sigma ~ half-N(0, 0.5^2) (Taylor & Letham, 2018).  The fit is
the posterior mode: for fixed sigma it is least squares with an L2 penalty on k and m and
an L1 penalty on the slope changes, solved exactly, alternated with the closed-form sigma
update.  The posterior can have several modes, so the fit starts from a small and a large
sigma and keeps the better one.  Changepoints are evenly spaced over the first 80% of the rows.
"""

from __future__ import annotations

import numpy as np

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
K_M_SCALE = 5.0
DELTA_SCALE = 0.05
SIGMA_SCALE = 0.5
SIGMA_FLOOR = 1e-3
SIGMA_STARTS = (1e-2, 0.5)
SEASON_SCALE = 10.0
YEAR_DAYS = 365.25
# Penalty that keeps the coefficients a shorter series doesn't have at zero.
UNUSED = 1e300


def changepoint_times(t: np.ndarray) -> np.ndarray:
    """Changepoints at evenly spaced rows of the first 80% of the (sorted) history."""
    n = len(t)
    s = min(MAX_CHANGEPOINTS, int(np.floor(CHANGEPOINT_RANGE * n)) - 1)
    if s <= 0:
        return np.zeros(0)
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    idx = np.linspace(0, hist - 1, s + 1).round().astype(int)[1:]
    return t[idx]


def design_matrix(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in cps]
    return np.column_stack(cols)


def _times(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Each series' matrix times its vector."""
    return (h @ x[..., None])[..., 0]


def _solve_each(h: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(h, rhs[..., None])[..., 0]
    except np.linalg.LinAlgError:  # one singular system is enough
        return np.stack([np.linalg.lstsq(a, b, rcond=None)[0] for a, b in zip(h, rhs)])


def _solve_fixed_sigma(h: np.ndarray, g: np.ndarray, beta: np.ndarray, max_steps: int, lam: np.ndarray) -> np.ndarray:
    """Exact minimisers of b' H b / 2 - g' b + sum lam_j |b_j|, one per row of ``beta``.

    Feature-sign search (Lee et al., 2007): keep a set of active coefficients with fixed
    signs, solve the resulting small linear system, and line-search back to the first sign
    change; add the inactive coefficient that violates optimality most, until none does.
    Coefficients without an L1 penalty (offset, slope, seasonal terms) are always active.
    All series take their steps side by side; settled ones leave the search.
    """
    found = beta.copy()
    x, always = beta.copy(), lam == 0
    theta = np.where(always, 0.0, np.sign(x))
    active = (x != 0) | always
    tol = 1e-9 * np.maximum(1.0, np.abs(g).max(axis=1))
    row, adding = np.arange(len(x)), np.ones(len(x), bool)
    inner, outer = np.zeros(len(x), int), np.zeros(len(x), int)
    diagonal = np.arange(x.shape[1])
    while len(row):
        grad = _times(h, x) - g
        excess = np.where(active, -np.inf, np.abs(grad) - lam)
        worst = excess.argmax(axis=1)
        new = np.flatnonzero(adding & (excess.max(axis=1) > tol))
        active[new, worst[new]] = True
        theta[new, worst[new]] = -np.sign(grad[new, worst[new]])

        system = np.where(active[:, :, None] & active[:, None, :], h, 0.0)
        system[:, diagonal, diagonal] += ~active
        target = _solve_each(system, np.where(active, g - lam * theta, 0.0))
        # Candidate points: the solution, and each zero crossing on the way to it.
        way = target - x
        crosses = active & ~always & (x != 0) & (np.sign(target) != np.sign(x))
        share = np.divide(x, -way, out=np.ones_like(x), where=crosses)
        points = np.concatenate([target[:, None], x[:, None] + share[:, :, None] * way[:, None], x[:, None]], axis=1)
        value = (points @ h * points).sum(axis=2) / 2 - _times(points, g) + _times(np.abs(points), lam)
        now = value[:, -1]
        value = np.where(np.pad(crosses, ((0, 0), (1, 0)), constant_values=True), value[:, :-1], np.inf)
        best = value.argmin(axis=1)
        stuck = now < value.min(axis=1) - 1e-15
        nearer = points[np.arange(len(x)), best]
        nearer[(np.abs(nearer) < 1e-14) & ~always] = 0.0
        x = np.where(stuck[:, None], x, nearer)
        active = np.where(stuck[:, None], active, (x != 0) | always)
        theta = np.where(stuck[:, None], theta, np.where(always, 0.0, np.sign(x)))

        grad = _times(h, x) - g
        fits = (np.where(active, np.abs(grad + lam * theta), 0.0) <= tol[:, None]).all(axis=1)
        inner += 1
        adding = stuck | fits | (inner >= max_steps)
        inner[adding] = 0
        outer += adding
        optimal = (np.where(active, -np.inf, np.abs(grad) - lam) <= tol[:, None]).all(axis=1)
        done = adding & (optimal | (outer >= max_steps))
        if done.any():
            found[row[done]] = x[done]
            h, g, lam, x, always, theta, active, tol, row, adding, inner, outer = (
                part[~done] for part in (h, g, lam, x, always, theta, active, tol, row, adding, inner, outer)
            )
    return found


def fourier_columns(days: np.ndarray, order: int) -> np.ndarray:
    """sin and cos of 2 pi k d / 365.25 for k = 1..order, interleaved, d = days since 1970."""
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * np.pi * k * days / YEAR_DAYS
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _model_matrix(t: np.ndarray, days: np.ndarray | None, yearly_order: int) -> tuple[np.ndarray, np.ndarray]:
    """The changepoints of one series and its columns: offset, slope, slope changes, seasons."""
    cps = np.unique(changepoint_times(t))
    x = design_matrix(t, cps)
    if yearly_order > 0 and days is not None and days.max() - days.min() >= 2 * YEAR_DAYS:
        x = np.column_stack([x, fourier_columns(days, yearly_order)])
    return cps, x


def fit_trend(
    t: np.ndarray,
    y: np.ndarray,
    iterations: int = 200,
    max_steps: int = 100,
    days: np.ndarray | None = None,
    yearly_order: int = 0,
) -> dict:
    """The fit of one series; see :func:`fit_trends`."""
    return fit_trends([(t, y, days)], iterations, max_steps, yearly_order)[0]


def fit_trends(
    series: list[tuple[np.ndarray, np.ndarray, np.ndarray | None]],
    iterations: int = 200,
    max_steps: int = 100,
    yearly_order: int = 0,
) -> list[dict]:
    """Posterior-mode fits of series (t, y, days): scaled time and values, both sorted by t.

    With ``yearly_order`` > 0 and ``days`` (days since 1970 of each point) spanning at least
    two years, a yearly Fourier series of that order is added with N(0, 10^2) priors on its
    coefficients.  Each sigma update is followed by an exact solve of the penalised least
    squares; the work per series is bounded by ``iterations`` and ``max_steps``, and
    ``converged`` tells whether sigma had settled by then.  A series' fit doesn't depend on
    the others, which only share the array operations.
    """
    models = [_model_matrix(t, days, yearly_order) for t, _, days in series]
    p = max((x.shape[1] for _, x in models), default=0)
    count = len(series)
    gram, xty, line = np.zeros((count, p, p)), np.zeros((count, p)), np.zeros((count, p))
    ridge, lam = np.zeros((count, p)), np.full((count, p), UNUSED)
    for i, ((t, y, _), (cps, x)) in enumerate(zip(series, models)):
        size, n_trend = x.shape[1], 2 + len(cps)
        gram[i, :size, :size], xty[i, :size] = x.T @ x, x.T @ y
        ridge[i, :2], ridge[i, n_trend:size] = 1.0 / K_M_SCALE**2, 1.0 / SEASON_SCALE**2
        lam[i, :size] = 0.0
        lam[i, 2:n_trend] = 1.0 / DELTA_SCALE
        # Start from the line through the first and last points.
        if t[-1] > t[0]:
            line[i, 1] = (y[-1] - y[0]) / (t[-1] - t[0])
        line[i, 0] = y[0] - line[i, 1] * t[0]
    n = np.array([len(y) for _, y, _ in series], float)
    c = 1.0 / SIGMA_SCALE**2
    penalty = ridge[:, :, None] * np.eye(p)
    least, kept = np.full(count, np.inf), [None] * count
    for first_sigma in SIGMA_STARTS:
        beta, sigma, rss = line.copy(), np.full(count, first_sigma), np.zeros(count)
        settled = np.zeros(count, bool)
        for _ in range(iterations):
            at = np.flatnonzero(~settled)
            if not len(at):
                break
            inv = 1.0 / (sigma[at] * sigma[at])
            h = inv[:, None, None] * gram[at] + penalty[at]
            beta[at] = _solve_fixed_sigma(h, inv[:, None] * xty[at], beta[at], max_steps, lam[at])
            for i in at:
                x = models[i][1]
                resid = series[i][1] - x @ beta[i, : x.shape[1]]
                rss[i] = resid @ resid
            # Minimiser over sigma of rss / (2 s^2) + n log s + s^2 / (2 * 0.25).
            root = np.sqrt(n[at] * n[at] + 4.0 * c * rss[at])
            new_sigma = np.maximum(np.sqrt((root - n[at]) / (2.0 * c)), SIGMA_FLOOR)
            settled[at] = np.abs(new_sigma - sigma[at]) <= 1e-5 * sigma[at]
            sigma[at] = new_sigma
        loss = rss / (2 * sigma**2) + n * np.log(sigma) + c * sigma**2 / 2
        loss += (ridge * beta**2).sum(axis=1) / 2 + (lam * np.abs(beta)).sum(axis=1)
        for i in np.flatnonzero(loss < least):
            least[i], kept[i] = loss[i], (beta[i], float(sigma[i]), bool(settled[i]))
    fits = []
    for (cps, x), (beta, sigma, settled) in zip(models, kept):
        n_trend = 2 + len(cps)
        fits.append(
            {
                "m": float(beta[0]),
                "k": float(beta[1]),
                "changepoints": cps.tolist(),
                "deltas": beta[2:n_trend].tolist(),
                "fourier": beta[n_trend : x.shape[1]].tolist(),
                "sigma": sigma,
                "converged": settled,
            }
        )
    return fits
