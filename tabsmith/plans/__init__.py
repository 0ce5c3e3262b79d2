"""End-to-end jobs built from steps and models: preparation, search, training, prediction and reporting."""
