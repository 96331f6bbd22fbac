"""Settings and models fitted to historical data: bin edges, grades, baselines and operating modes."""
