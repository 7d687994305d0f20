"""Models trained on the curated tables: lateness, amounts, forecasts and customer segments."""
