"""Exceptions raised by the jobs for expected failure conditions."""


class MissingInputError(FileNotFoundError):
    """A required file, directory or table is missing or empty."""


class UnusableDataError(ValueError):
    """The input exists, but the job cannot produce a meaningful result from it."""


class ForeignOutputError(FileExistsError):
    """Writing an output would overwrite files that this library did not create."""
