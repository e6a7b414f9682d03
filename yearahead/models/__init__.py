"""Forecasting models, hyperparameter tuning and backtesting."""
