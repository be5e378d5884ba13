"""Traffic model constants and defaults for all tunable parameters."""

# Message feed: topic name, micro-batch trigger interval and lateness threshold.
TOPIC = "traffic"
TRIGGER = "5 seconds"
LATE_AFTER_SECONDS = 120

# Speed classes: 0-9 km/h is class 0, 60 km/h and up is class 6. Class 3 and up is free flow.
CLASS_WIDTH = 10
CLASSES = 7
MIN_FREE_FLOW_CLASS = 3

# Features: number of one-minute lags, and the speed imputed for minutes with no vehicles (empty road).
LAGS = 3
FILL_SPEED = 60.0

# Training: hours of history, train/test split, and the accuracy threshold a model must exceed.
HOURS = 1
TRAIN_FRACTION = 0.6
SEED = 11
MIN_ACCURACY = 0.0

# Hyperparameter grid: lag counts and hours of history.
TUNING_LAGS = (1, 3, 5)
TUNING_HOURS = (1, 48)

# Default targets and their neighbour lists for the CLI commands.
NEIGHBOURS = {
    "0005": ["0003", "0004", "0005", "0006", "0007"],
    "0015": ["0013", "0014", "0015", "0016", "0017"],
}
