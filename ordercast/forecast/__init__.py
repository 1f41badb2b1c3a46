"""The seasonal trend model: parameters as rows, scoring as Spark expressions,
fitting as a grouped pandas function run on the executors, one group per series.

Model (per series, on the scaled target ``y / y_scale`` and scaled time
``t = (ds - t_start) / t_span``)::

    g(t)    = k t + m + sum_j delta_j max(t - c_j, 0)          piecewise-linear trend
    yhat    = y_scale g(t) (1 + X(ds) . beta)                    multiplicative seasonality
    X       = Fourier terms of each season, then holiday indicators
    width   = z y_scale sqrt(sigma^2 + (1 + X.beta)^2 2 S b^2 h^3 / 3)

with ``S`` changepoints, ``b`` the mean absolute slope change, ``h`` the time
past the end of history and ``z`` the normal quantile of the interval.
"""
