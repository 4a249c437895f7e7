"""Tree cover classification for land patches: stratified splits and random forests."""
