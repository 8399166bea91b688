"""Jobs that compose the operators with storage: models, exports, replay and the daily run."""
