"""Exceptions raised for invalid input."""


class NoTrainingRowsError(ValueError):
    """Raised when fitting on a table with no valid training rows."""

    def __init__(self, subject: str = "the input"):
        super().__init__(
            f"no training rows: {subject} holds no usable row to learn from"
        )


class OtherRunError(ValueError):
    """Raised when resuming from a checkpoint written with different input or settings."""
