"""Applying saved models to the portfolio: scores, premiums, evaluation and explanations."""
