"""Custom exceptions raised by tallywatch jobs."""


class TallywatchError(Exception):
    """Base class for all tallywatch exceptions."""


class InvalidInputError(TallywatchError, ValueError):
    """A table, path or setting is invalid."""


class NotFoundError(TallywatchError, FileNotFoundError):
    """An input, a stored table or a saved model does not exist."""


class RunInProgressError(TallywatchError):
    """Another run is writing to the same output directory."""


class StageFailedError(TallywatchError):
    """A pipeline stage failed after exhausting its retries."""

    def __init__(self, stage: str, finished: list[str]):
        super().__init__(
            f"stage '{stage}' failed; finished: {', '.join(finished) or 'none'}"
        )
        self.stage = stage
        self.finished = finished
