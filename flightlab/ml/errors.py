"""Exceptions raised during model fitting."""


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""

    def __init__(self):
        super().__init__("there are no rows to fit")
