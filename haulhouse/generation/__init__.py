"""Generate consistent synthetic fleet data at any scale. The same seed produces the same rows on any cluster."""
