"""KPI time-series jobs: regular grids, decompositions, windows and forecasts."""
