"""Machine learning models trained on ratings and tags, as opposed to exactly computed ones."""
