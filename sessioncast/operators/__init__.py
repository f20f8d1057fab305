"""Table operators: sessions, series shaping, quality checks, forecasting and sketches."""
