"""Exception types that jobs need to distinguish."""


class TooLargeError(RuntimeError):
    """A table that must fit on one machine, such as model parameters, exceeds its size limit."""


class ModelUnavailableError(RuntimeError):
    """A saved model is missing or corrupt. This error is not retryable."""


class ModelMismatchError(ValueError):
    """The scoring inputs do not match the inputs the model was trained on."""
