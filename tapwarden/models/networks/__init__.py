"""CNN and LSTM detectors, with training and inference running inside Spark tasks."""
