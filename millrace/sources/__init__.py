"""Sources that parse raw device records from the landing zone into readings and facts."""
