"""Jobs that analyse hourly wages using census employment and household data."""
